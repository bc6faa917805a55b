"""Tests for connected components, SimHash and MinHash against brute-force pairwise comparison."""

import random
import re
from functools import partial

import pytest
import xxhash

from barsmith.llm import minhash, queries
from barsmith.llm.buckets import link_buckets
from barsmith.llm.components import connected_components
from barsmith.llm.minhash import MinHash, fingerprint, likeness, minhash_classes
from barsmith.llm.simhash import SimHashRules, cluster_fingerprints, simhash_classes
from barsmith.sources.tables import create_local_dataframe
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    cluster_by_brute_force,
    make_documents_df,
    make_multi_slice_text,
    read_input_texts,
    replace_random_words,
    make_random_text,
)


def shingles(text: str | None, size: int) -> list[str]:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def simhash(text: str | None) -> int:
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 4)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within(bits: int, left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= bits


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def corpus() -> dict[int, str | None]:
    """Build a corpus with edge cases, exact duplicates, a large near-duplicate cluster and a chain of cumulative edits."""
    rng = random.Random(0)
    base_text = make_random_text(rng, 200)
    chain = [make_random_text(rng, 300)]
    long_text = make_multi_slice_text(rng)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], rng.choice([1, 1, 4])))
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text(rng, 30)] * 40,
        "Two words",
        "two\nWORDS",
        *chain,
        long_text,
        f"{long_text} end",
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 5)) for _ in range(80)
    ]
    texts += [make_random_text(rng, 40) for _ in range(20)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_connected_components_of_chain_and_star_across_many_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    edges_df = create_local_dataframe(
        spark,
        [*zip(chain, chain[1:]), *star_edges, *star_edges[:9], (300, 300)],
        "a BIGINT, b BIGINT",
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        assert (
            collect_by_doc_id(
                connected_components(edges_df, links_per_task=16), "class_id"
            )
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("max_distance, tile_size", [(4, 2048), (4, 16), (3, 2)])
def test_fingerprint_clusters_match_brute_force_across_distances_and_tile_sizes(
    spark, max_distance, tile_size
):
    rng = random.Random(tile_size)
    values = {rng.getrandbits(64) for _ in range(6)}
    while len(values) < 270:
        flip_mask = sum(
            1 << 8 * byte + rng.randrange(8)
            for byte in rng.sample(range(8), rng.randint(2, 5))
        )
        values.add(rng.choice(sorted(values)) ^ flip_mask)
    fingerprints = dict(
        zip(
            rng.sample(range(1000), len(values)),
            (value - 2**63 for value in sorted(values)),
        )
    )
    df = create_local_dataframe(
        spark, fingerprints.items(), "doc_id BIGINT, fingerprint BIGINT"
    )
    actual = collect_by_doc_id(
        cluster_fingerprints(df, SimHashRules(4, max_distance, tile_size)), "class_id"
    )
    expected = cluster_by_brute_force(fingerprints, partial(within, max_distance))
    assert actual == {
        doc_id: class_id for doc_id, class_id in expected.items() if doc_id != class_id
    }


@pytest.mark.parametrize("count", [8192, 8193])
def test_mean_bucket_size_stays_in_range_as_key_length_grows(spark, monkeypatch, count):
    monkeypatch.setattr(
        "barsmith.llm.simhash.link_buckets", lambda members, verify: members
    )
    fingerprints_df = spark.range(count).selectExpr(
        "id AS doc_id", "xxhash64(id) AS fingerprint"
    )
    bucket_sizes_df = (
        cluster_fingerprints(fingerprints_df, SimHashRules(tile_size=64))
        .groupBy("bucket")
        .count()
    )
    assert 8 <= bucket_sizes_df.selectExpr("avg(count)").first()[0] <= 32


def test_simhash_classes_match_brute_force(spark):
    fingerprints = {doc_id: simhash(text) for doc_id, text in corpus().items()}
    result_df = simhash_classes(make_documents_df(spark, corpus()))
    assert {
        doc_id: value % 2**64
        for doc_id, value in collect_by_doc_id(result_df, "fingerprint").items()
    } == fingerprints
    assert collect_by_doc_id(result_df, "class_id") == cluster_by_brute_force(
        fingerprints, partial(within, 4)
    )


def test_simhash_query_matches_brute_force_on_input_documents(spark, data_dir):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in read_input_texts(data_dir).items()
    }
    class_ids = cluster_by_brute_force(fingerprints, partial(within, 4))
    expected = {
        doc_id: (f"{value:016x}", class_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        collect_by_doc_id(
            queries.simhash_groups(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("tile_shingles", [1 << 18, 2048])
def test_minhash_classes_match_exact_jaccard_clusters(spark, tile_shingles):
    boundary_text = make_random_text(random.Random(1), 14)
    texts = corpus() | {
        600: boundary_text,
        601: boundary_text.rsplit(" ", 2)[0],
        602: boundary_text.split(" ", 3)[3],
    }
    shingle_sets = {doc_id: set(shingles(text, 5)) for doc_id, text in texts.items()}
    expected = cluster_by_brute_force(
        shingle_sets, lambda left, right: jaccard(left, right) >= 0.8
    )
    assert (expected[601], expected[602]) == (600, 602)
    assert (
        collect_by_doc_id(
            minhash_classes(
                make_documents_df(spark, texts), MinHash(tile_shingles=tile_shingles)
            ),
            "class_id",
        )
        == expected
    )


def test_texts_that_share_only_boilerplate_are_not_compared_pairwise(
    spark, monkeypatch
):
    rng, compared_ids = random.Random(3), []
    boilerplate = make_random_text(rng, 150)
    texts = [f"{boilerplate} {make_random_text(rng, 50)}" for _ in range(300)]

    def spy_link_buckets(members, verify):
        compared_ids.extend(row.doc_id for row in members.collect())
        return link_buckets(members, verify)

    monkeypatch.setattr(minhash, "link_buckets", spy_link_buckets)
    classes_df = minhash_classes(
        make_documents_df(spark, [*texts, f"{texts[7]} more"]),
        MinHash(tile_shingles=2048),
    )
    assert collect_by_doc_id(classes_df.filter("class_id != doc_id"), "class_id") == {
        300: 7
    }
    # A few other documents collide in a small LSH band bucket by chance and are compared as usual.
    assert {7, 300} <= set(compared_ids) and len(set(compared_ids)) < 10


def test_minhash_similarity_estimates_jaccard_without_bias(spark):
    rng = random.Random(2)
    originals = [make_random_text(rng, 300) for _ in range(100)]
    pairs = [
        (n, text, replace_random_words(rng, text, n))
        for n, text in enumerate(originals)
    ] + [(100, None, " ")]
    pairs_df = create_local_dataframe(spark, pairs, "doc_id BIGINT, a STRING, b STRING")
    signatures_df = pairs_df.select(
        "doc_id", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    estimates = collect_by_doc_id(
        signatures_df.withColumn("likeness", likeness("a", "b")), "likeness"
    )
    errors = [
        estimates[n] - jaccard(set(shingles(a, 5)), set(shingles(b, 5)))
        for n, a, b in pairs
    ]
    assert estimates[0] == estimates[100] == 1.0
    assert max(map(abs, errors)) < 0.16 and abs(sum(errors)) / len(errors) < 0.015

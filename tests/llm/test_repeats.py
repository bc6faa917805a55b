"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm import queries
from barsmith.llm.repeats import remove_repeats
from barsmith.llm.suffix_index import build_suffix_and_lcp_arrays
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_multi_slice_text,
    read_input_texts,
    add_typos,
    make_random_text,
)


def remove_repeats_by_brute_force(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(data[start : start + window])
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            len(data),
            list(map(tuple, spans)),
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab\x00é", min_size=1, max_size=60), st.integers(1, 4), st.integers(1, 70)
)
def test_suffix_and_lcp_arrays_are_exact_up_to_limit(text, copies, limit):
    data = text.encode() * copies
    suffix_array, lcp_array = build_suffix_and_lcp_arrays(
        np.frombuffer(data, np.uint8), limit
    )
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(
        data[start : start + limit] for start in range(len(data) + 1)
    )
    assert lcp_array.tolist()[1:] == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize(
    "window, max_fragments", [(100, 2048), (100, 2), (7, 3), (1, 2048)]
)
def test_remove_repeats_matches_brute_force(spark, window, max_fragments):
    rng = random.Random(window)
    passage = make_random_text(rng, 60)
    phrase = make_random_text(rng, 14)
    long_text = make_multi_slice_text(rng)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "a" * 100,
        "ab" * 300,
        "é" * 200,
        passage[:60],
        passage[60:140],
    ]
    texts += [
        make_random_text(rng, 20)
        + add_typos(rng, passage, rng.randint(0, 3))
        + make_random_text(rng, 9)
        for _ in range(25)
    ]
    texts += [
        make_random_text(rng, 20) + phrase + make_random_text(rng, 20)
        for _ in range(25)
    ]
    texts += [
        passage * 3,
        *[phrase * 2] * 30,
        *([long_text, long_text[1000:] + passage] if window == 100 else []),
    ]
    doc_ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    result_df = remove_repeats(
        make_documents_df(spark, dict(zip(doc_ids, texts))), window, max_fragments
    )
    assert collect_by_doc_id(
        result_df, "n_bytes", "spans", "kept"
    ) == remove_repeats_by_brute_force(dict(zip(doc_ids, texts)), window)


def test_split_multibyte_character_becomes_replacement_character(spark):
    assert (
        collect_by_doc_id(
            remove_repeats(make_documents_df(spark, ["abcä", "abcö!"]), 4), "text"
        )[1]
        == "\N{REPLACEMENT CHARACTER}!"
    )


def test_repeated_passages_query_matches_brute_force_on_input_documents(
    spark, data_dir
):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in remove_repeats_by_brute_force(
            read_input_texts(data_dir), 100
        ).items()
    }
    actual = collect_by_doc_id(
        queries.repeated_passages(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == expected and any(n_spans for _, _, n_spans, _ in actual.values())

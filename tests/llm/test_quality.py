"""Tests for quality metrics against a pure Python reference, and for per-group thresholds."""

import random
import re
from collections import Counter

from barsmith.llm import queries
from barsmith.llm.quality import (
    compute_thresholds,
    filter_quality,
    judge_quality,
    compute_text_metrics,
    sketch_signals,
)
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_multi_slice_text,
    read_input_rows,
    read_input_texts,
    make_random_text,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def by_brute_force(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile("[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    phrase = make_random_text(rng, 9)
    long_text = make_multi_slice_text(rng)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\nx",
        long_text + long_text[:999],
        make_random_text(rng, 19),
        make_random_text(rng, 20),
    ]
    texts += [f"{phrase} {make_random_text(rng, count)} {phrase}" for count in (41, 42)]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "\n", "<é\t"], [9, 9, 2, 1], k=rng.randint(0, 150))
        )
        for _ in range(60)
    ]
    assert collect_by_doc_id(
        compute_text_metrics(make_documents_df(spark, texts)), *BASE_COLUMNS
    ) == dict(enumerate(map(by_brute_force, texts)))


def test_thresholds_are_computed_per_group(spark):
    rng = random.Random(1)

    def make_tabular_text():
        return make_random_text(rng, 60).replace(" ", "| ")

    prose_df = make_documents_df(
        spark,
        {n: make_random_text(rng, 60) for n in range(60)} | {60: make_tabular_text()},
    )
    tabular_df = make_documents_df(
        spark, {n: make_tabular_text() for n in range(100, 160)}, lang="de", source=None
    )
    small_group_df = make_documents_df(
        spark, {200: make_tabular_text(), 201: make_random_text(rng, 60)}, source="tiny"
    )
    docs_df = prose_df.union(tabular_df).union(small_group_df)
    results = collect_by_doc_id(judge_quality(docs_df), "kept", "failed_signals")
    assert {
        doc_id: failed_signals
        for doc_id, (passed, failed_signals) in results.items()
        if not passed
    } == {
        60: ["symbols"],
        200: ["symbols"],
    }
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_by_doc_id(
        filtered_df, "text"
    ).keys() == results.keys() - {60, 200}


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    rng = random.Random(2)
    metrics_df = compute_text_metrics(
        make_documents_df(spark, [make_random_text(rng, 25, "aB#") for _ in range(120)])
    )
    sketches_df = sketch_signals(metrics_df.filter("doc_id < 70")).union(
        sketch_signals(metrics_df.filter("doc_id >= 70"))
    )
    assert (
        compute_thresholds(sketches_df).collect()
        == compute_thresholds(sketch_signals(metrics_df)).collect()
    )


def test_quality_query_agrees_with_labels(spark, larger_data_dir):
    actual = collect_by_doc_id(
        queries.quality_verdicts(spark, larger_data_dir), *BASE_COLUMNS, "kept"
    )
    expected = {
        doc_id: by_brute_force(text)
        for doc_id, text in read_input_texts(larger_data_dir).items()
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    labels = [
        row
        for row in read_input_rows(larger_data_dir, "labels")
        if not expected[row["doc_id"]][-1]
    ]
    for quality in (0, 1):
        is_correct = [
            actual[row["doc_id"]][-1] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 0

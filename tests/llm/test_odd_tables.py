"""Tests for every operator and stage on empty tables, nulls, duplicate rows and conflicting column names."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm import bpe
from barsmith.llm.documents import COLUMNS, deduplicate_by_doc_id
from barsmith.llm.language import identify_language, train_language_model
from barsmith.llm.licenses import scan_licenses
from barsmith.llm.lines import dedup_lines
from barsmith.llm.minhash import minhash_classes
from barsmith.llm.mixing import add_tokens_and_topic, plan_mixture
from barsmith.llm.quality import judge_quality
from barsmith.llm.queries import TOKENIZER_FILE
from barsmith.llm.repeats import remove_repeats
from barsmith.llm.simhash import simhash_classes
from barsmith.llm.toxicity import learn_lexicon, score_toxicity
from barsmith.llm.vocabulary import Vocabulary
from barsmith.sources.tables import create_local_dataframe, write_stage
from tests.llm.made_up_texts import (
    DOCUMENT_SCHEMA,
    make_multi_slice_text,
    make_random_text,
)

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score SCORE_ terms labels lang_pred n_words n_tokens topic probability sampled fingerprint class_id ids decoded kept
    line line_no length words lines i row count data unique toxic payload bucket salt _fields _kept _reused _cell _rate
    _lines _n
""".split() + ["a.b"]

PER_ROW_TRANSFORMS = {
    "quality": judge_quality,
    "language": lambda docs_df: identify_language(
        docs_df, train_language_model(docs_df)
    ),
    "licenses": scan_licenses,
    "mixing": lambda docs_df: plan_mixture(add_tokens_and_topic(docs_df)),
    "toxicity": lambda docs_df: score_toxicity(
        docs_df,
        learn_lexicon(docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 toxic")),
    ),
}
PER_DOCUMENT_TRANSFORMS = {
    "repeats": remove_repeats,
    "minhash": minhash_classes,
    "bpe": lambda docs_df: bpe.encode(
        docs_df, Vocabulary(docs_df.sparkSession, TOKENIZER_FILE)
    ),
    "lines": dedup_lines,
    "simhash": simhash_classes,
}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    rng = random.Random(0)
    text = make_random_text(rng, 40)
    rows = [
        *[(1, text, "en", "web", 1)] * 2,
        (2, text, "en", "web", None),
        (3, None, "en", "web", 0),
        (3, "b " + make_random_text(rng, 40), None, None, 0),
        (3, "a " + make_random_text(rng, 40), None, None, 0),
        (4, None, None, None, None),
        (5, "", "en", "web", 0),
        (6, make_multi_slice_text(rng), "en", None, 0),
        (None, make_random_text(rng, 40), "en", "web", 0),
        (None, None, None, None, None),
    ]
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 7L, 'abc ' || string(X'FFC3'), 'en', 'web', 0L")
    docs_df = (
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .union(invalid_utf8_df)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))
    )
    return write_stage(
        docs_df.coalesce(2), str(tmp_path_factory.mktemp("odd") / "documents")
    )


@pytest.fixture(scope="module")
def no_docs(spark, tmp_path_factory):
    return write_stage(
        create_local_dataframe(spark, [], DOCUMENT_SCHEMA),
        str(tmp_path_factory.mktemp("empty") / "documents"),
    )


def test_deduplicate_by_doc_id_keeps_lexicographically_smallest_text(odd_docs):
    rows = deduplicate_by_doc_id(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1, 8))
    assert [row.text[:2] for row in rows if row.doc_id == 3] == ["a "]


@pytest.mark.parametrize("name", PER_ROW_TRANSFORMS | PER_DOCUMENT_TRANSFORMS)
def test_operators_handle_edge_case_rows(odd_docs, name):
    result_df = (PER_ROW_TRANSFORMS | PER_DOCUMENT_TRANSFORMS)[name](odd_docs)
    rows = result_df.collect()
    expected = (
        [row.doc_id for row in odd_docs.collect()]
        if name in PER_ROW_TRANSFORMS
        else range(1, 8)
    )
    assert Counter(row.doc_id for row in rows) == Counter(expected)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if "a.b" in result_df.columns:
        assert {
            row[column]
            for row in rows
            for column in ("a.b", "_fields", "_kept", "_reused", "_cell")
        } == {"clash"}


@pytest.mark.parametrize("name", PER_ROW_TRANSFORMS | PER_DOCUMENT_TRANSFORMS)
def test_operators_handle_empty_input(no_docs, name):
    assert (PER_ROW_TRANSFORMS | PER_DOCUMENT_TRANSFORMS)[name](no_docs).collect() == []


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [1, 1, 2, 3, 3, 6, 7, None]),
        ("line_dedup", [1, 3, 6, 7]),
        ("simhash_near_dedup", [1, 3, 4, 6, 7]),
        ("bpe_encoding", range(1, 8)),
    ],
)
def test_stages_handle_edge_case_rows(spark, odd_docs, name, expected):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected)
    assert (
        name == "bpe_encoding" or result_df.dtypes == odd_docs.select(*COLUMNS).dtypes
    )


def test_mixing_drops_empty_texts_and_samples_duplicate_rows_consistently(
    spark, odd_docs
):
    sampled_df = corpus_pipeline.mix_sources(spark, odd_docs, "")
    counts = Counter(row.doc_id for row in sampled_df.collect())
    assert (
        sampled_df.columns == list(COLUMNS)
        and counts
        and counts[1] in (0, 2)
        and not counts[4] + counts[5]
    )


def test_stages_handle_empty_input(spark, no_docs):
    assert [
        stage(spark, no_docs, "").count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5

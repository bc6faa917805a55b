"""Test language identification against a pure-Python naive Bayes reference and on held-out documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barsmith.errors import DataError
from barsmith.llm import queries
from barsmith.llm.documents import held_out, load_documents
from barsmith.llm.language import Ngrams, identify_language, train_language_model
from barsmith.sources.tables import table_path
from tests.llm.made_up_texts import (
    collect_by_doc_id,
    make_documents_df,
    make_multi_slice_text,
    read_input_rows,
    make_random_text,
)

ALPHABETS_BY_LANGUAGE = {"aa": "abcd", "bb": "bcdé", "cc": "aéжю"}


def ngrams(text: str) -> Counter:
    padded = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    counts = Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    return counts - Counter({" ": counts[" "]})


def test_predictions_match_naive_bayes_reference(spark):
    rng = random.Random(0)
    training_texts = {
        lang: make_random_text(rng, 150, alphabet)
        for lang, alphabet in ALPHABETS_BY_LANGUAGE.items()
    }
    docs = make_documents_df(spark, [None, "12 !"], lang="zz").union(
        make_documents_df(spark, ["abc"], lang=None)
    )
    for lang, text in training_texts.items():
        docs = docs.union(make_documents_df(spark, [text], lang=lang))
    model = train_language_model(docs, Ngrams(bits=22))
    assert model.languages == tuple(ALPHABETS_BY_LANGUAGE)

    texts = [
        make_random_text(rng, rng.randint(1, 6), "abcdéжQ1,") + "A" for _ in range(30)
    ]
    actual = collect_by_doc_id(
        identify_language(make_documents_df(spark, [*texts, None, "", "3 + 4"]), model),
        "lang_pred",
        "score",
    )
    assert [actual[n] for n in (30, 31, 32)] == [("und", 0.0)] * 3
    counts_by_lang = {lang: ngrams(text) for lang, text in training_texts.items()}
    vocab = set().union(*counts_by_lang.values())
    for doc_id, text in enumerate(texts):
        features = ngrams(text)
        log_likelihoods = np.array(
            [
                sum(
                    features[ngram]
                    * math.log(
                        (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocab))
                    )
                    for ngram in vocab
                )
                for counts in counts_by_lang.values()
            ]
        )
        score = (
            1
            / np.exp(
                (log_likelihoods - log_likelihoods.max()) / math.sqrt(features.total())
            ).sum()
        )
        assert actual[doc_id] == (
            model.languages[log_likelihoods.argmax()],
            pytest.approx(score, abs=1e-4),
        )


def test_scores_long_text_in_full_and_breaks_ties_by_language_order(spark):
    rng = random.Random(1)
    shared_text = make_random_text(rng, 99)
    docs = make_documents_df(spark, [shared_text], lang="b").union(
        make_documents_df(spark, [shared_text], lang="a")
    )
    model = train_language_model(
        docs.union(
            make_documents_df(spark, [make_random_text(rng, 99, "жюя")], lang="c")
        )
    )
    long_text = make_multi_slice_text(rng) + make_random_text(rng, 200_000, "жюя")
    assert collect_by_doc_id(
        identify_language(make_documents_df(spark, [shared_text, long_text]), model),
        "lang_pred",
    ) == {0: "a", 1: "c"}


def test_rejects_model_too_large_to_broadcast(spark):
    docs = spark.range(3).selectExpr("'text' AS text", "string(id) AS lang")
    with pytest.raises(DataError, match="can hold 2 languages"):
        train_language_model(docs, Ngrams(bits=25))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    predictions = collect_by_doc_id(
        queries.predicted_languages(spark, data_dir), "held_out", "lang_pred", "score"
    )
    is_correct = [
        predictions[row["doc_id"]][1] == row["lang"]
        for row in read_input_rows(data_dir)
        if predictions[row["doc_id"]][0]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

    docs = load_documents(spark, data_dir)
    relabelled = docs.filter(held_out()).replace(["en", "de"], ["de", "xx"], "lang")
    docs.filter(~held_out()).union(relabelled).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert (
        collect_by_doc_id(
            queries.predicted_languages(spark, str(tmp_path)),
            "held_out",
            "lang_pred",
            "score",
        )
        == predictions
    )

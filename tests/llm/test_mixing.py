"""Test that the fitted sampling probabilities and the resulting sample match the target marginals."""

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from barsmith.errors import DataError
from barsmith.llm import queries
from barsmith.llm.mixing import Mixture, add_tokens_and_topic, fit_cells, plan_mixture
from barsmith.sources.tables import create_local_dataframe
from tests.llm.made_up_texts import collect_by_doc_id, make_documents_df

TARGETS = {"source": {"web": 2, "books": 1, "code": 1}, "lang": {"en": 0.6, "de": 0.4}}


@pytest.fixture(scope="module")
def corpus(spark):
    """Synthetic corpus with a skewed source distribution and correlated dimensions."""
    rng, size = np.random.default_rng(0), 30_000
    source = rng.choice(
        ["web", "books", "code", "spam"], size, p=[0.7, 0.15, 0.1, 0.05]
    )
    lang = np.where(rng.random(size) < np.where(source == "web", 0.8, 0.5), "en", "de")
    topic = np.where(rng.random(size) < np.where(lang == "en", 0.7, 0.4), "news", None)
    columns = {
        "source": source,
        "lang": lang,
        "topic": topic,
        "n_tokens": rng.integers(0, 200, size),
    }
    return spark.createDataFrame(pd.DataFrame({"doc_id": range(size), **columns}))


def shares(plan: pd.DataFrame, dimension: str, weight_col: str) -> dict:
    tokens = (
        (plan["n_tokens"] * plan[weight_col])
        .groupby(plan[dimension].fillna("none"))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_mixture_matches_all_target_marginals(corpus):
    plan = plan_mixture(
        corpus, Mixture(targets=TARGETS, flattening=0, fraction=0.25)
    ).toPandas()
    expected = {
        "source": {"web": 0.5, "books": 0.25, "code": 0.25, "spam": 0},
        "lang": TARGETS["lang"],
        "topic": {"news": 0.5, "none": 0.5},
    }
    for dimension, target in expected.items():
        assert shares(plan, dimension, "probability") == pytest.approx(target, abs=1e-3)
        assert shares(plan, dimension, "sampled") == pytest.approx(target, abs=0.02)
    assert plan["n_tokens"] @ plan["probability"] == pytest.approx(
        0.25 * plan["n_tokens"].sum(), rel=1e-3
    )
    assert (
        plan["probability"].between(0, 1).all()
        and not plan.query("n_tokens == 0")["sampled"].any()
    )


def test_sample_size_is_capped_by_rarest_target_category(corpus):
    plan = plan_mixture(
        corpus, Mixture(("source",), {"source": {"web": 1, "spam": 1}}, fraction=1)
    ).toPandas()
    assert shares(plan, "source", "probability")["spam"] == pytest.approx(0.5, abs=1e-3)
    assert plan.query("source == 'spam' and n_tokens > 0")[
        "probability"
    ].min() == pytest.approx(1)


def test_rare_category_is_fully_sampled_without_shrinking_flattened_sample(spark):
    docs = create_local_dataframe(
        spark, [("a", 1), ("b", 10**6), ("c", 10**6)], "source STRING, n_tokens BIGINT"
    )
    actual = {
        cell.source: probability
        for cell, _, probability in fit_cells(docs, Mixture(("source",))).collect()
    }
    assert actual == pytest.approx({"a": 1, "b": 0.5, "c": 0.5}, abs=1e-5)


def test_join_based_raking_matches_in_memory_raking(corpus, request):
    mixture = Mixture(targets=TARGETS, fraction=0.3, max_sweeps=2)
    in_memory = {
        cell: probability
        for cell, _, probability in fit_cells(corpus, mixture).collect()
    }
    request.getfixturevalue("no_broadcast")
    assert {
        cell: value for cell, _, value in fit_cells(corpus, mixture).collect()
    } == pytest.approx(in_memory)


def test_reports_infeasible_targets(spark, caplog):
    docs = create_local_dataframe(
        spark,
        [("a", "x", 50), ("b", "y", 50)],
        "source STRING, lang STRING, n_tokens BIGINT",
    )
    mixture = Mixture(
        ("source", "lang"), {"source": {"a": 9, "b": 1}, "lang": {"x": 1, "y": 9}}
    )
    with caplog.at_level(logging.WARNING, "barsmith"):
        assert all(
            0 <= row.probability <= 1 for row in fit_cells(docs, mixture).collect()
        )
    assert "cannot all be met" in caplog.text
    with pytest.raises(DataError, match="no document has a source"):
        fit_cells(docs, replace(mixture, targets={"source": {"absent": 1}}))


def test_assigns_topic_by_most_frequent_long_word(spark):
    texts = ["Planets and planets orbiting", "a a a a planets", "a b", None]
    actual = collect_by_doc_id(
        add_tokens_and_topic(make_documents_df(spark, texts), topics=1000),
        "n_tokens",
        "topic",
    )
    assert (
        actual
        == {0: (4, actual[1][1]), 1: (5, actual[0][1]), 2: (2, None), 3: (0, None)}
        and actual[0][1]
    )


def test_mixture_plan_query_samples_half_of_tokens_and_flattens_language_shares(
    spark, larger_data_dir
):
    plan = queries.mixture_plan(spark, larger_data_dir).toPandas().assign(whole=1)
    assert plan["n_tokens"] @ plan["probability"] == pytest.approx(
        plan["n_tokens"].sum() / 2, rel=1e-2
    )
    weights = {
        lang: share**0.7 for lang, share in shares(plan, "lang", "whole").items()
    }
    expected = {
        lang: weight / sum(weights.values()) for lang, weight in weights.items()
    }
    assert shares(plan, "lang", "probability") == pytest.approx(expected, abs=2e-3)

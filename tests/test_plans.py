"""Tests for the physical plan properties needed to scale to large inputs."""

import pytest

from barsmith.operators.cleaning import filter_min_date
from barsmith.operators.indicators import add_indicators
from barsmith.plans.features import STANDARD_INDICATORS
from barsmith.queries import datasets, indicators, ingest, metrics
from barsmith.sources.tables import load_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cut", [False, True])
def test_all_indicators_share_one_shuffle_and_one_python_pass(
    spark, data_dir, request, cut
):
    if cut:
        request.getfixturevalue("short_segments")
    plan = get_executed_plan(
        add_indicators(
            filter_min_date(load_table(spark, data_dir, "bars")), *STANDARD_INDICATORS
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("- Sort ") == 1
    assert plan.count("MapInArrow") == 1
    assert "GreaterThanOrEqual(date" in plan


@pytest.mark.parametrize(
    "query", [indicators.sma, indicators.obv, indicators.vpt, ingest.csv_file_status]
)
def test_native_queries_avoid_python_udfs(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert "Python" not in plan and "Arrow" not in plan


def test_scans_prune_unused_columns(spark, data_dir):
    plan = get_executed_plan(indicators.trend_risk_and_label(spark, data_dir))
    assert "ReadSchema: struct<date:timestamp_ntz,close:float,ticker:string>" in plan


@pytest.mark.usefixtures("short_segments")
@pytest.mark.parametrize(
    "query",
    [
        datasets.ordered_split,
        datasets.chronological_split,
        datasets.lookback_windows,
        indicators.obv,
    ],
)
def test_rows_are_shuffled_once_by_segment(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    (shuffle,) = [line for line in plan.splitlines() if "- Exchange" in line]
    assert "_segment" in shuffle
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, data_dir):
    assert "row_number(), 1, Partial" in get_executed_plan(
        metrics.forecast_outcomes(spark, data_dir)
    )

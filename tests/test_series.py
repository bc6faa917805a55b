"""Tests that splitting series into segments mitigates data skew without changing results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsmith.functions.frames import lag, lead, rolling
from barsmith.operators.series import (
    IS_PRIMARY_ROW,
    SEGMENT,
    Series,
    join_per_series,
    filter_series,
)
from barsmith.sources.scratch import summarize
from tests.comparison import assert_same_rows
from tests.made_up_data import to_arrow_table, make_bar_series

TICKER_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"


@pytest.fixture(scope="module")
def bars(spark):
    """Return skewed bars where one ticker has most of the rows, nearly all within the same hour."""
    hot_key_rows = make_bar_series(
        "BUSY",
        3000,
        step=timedelta(seconds=1),
        faults={0: {"date": datetime(1970, 1, 1)}},
    )
    rows = [*hot_key_rows, *make_bar_series("QUIET", 40), *make_bar_series("ONE", 1)]
    return spark.createDataFrame(to_arrow_table("bars", rows)).select(
        "ticker", "date", "volume"
    )


def test_skewed_series_is_segmented_by_default(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id < 500000, 'BUSY', string(id DIV 500)) AS ticker",
        "CAST(timestamp_micros(id * id) AS TIMESTAMP_NTZ) AS date",
    )
    segment_counts = Series.of(df, before=49).rows.groupBy("ticker", SEGMENT).count()
    max_segment_rows, total_rows = segment_counts.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_segment_rows < 100_000
    assert total_rows < 1_500_000 * 1.06


@pytest.mark.usefixtures("short_segments")
def test_plan_scales_to_thousands_of_segments(spark):
    df = spark.range(200_000).selectExpr(
        "'BUSY' || id DIV 1000000 AS ticker", "id AS date"
    )
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        segmented = Series.of(df)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert segmented.rows.selectExpr(f"max({SEGMENT})").first()[0] == 10_000
    assert segmented.with_position("place").result().filter("place != date").isEmpty()


def test_short_series_are_not_segmented(bars):
    assert not Series.of(bars, before=49).is_cut


@pytest.mark.usefixtures("short_segments")
@pytest.mark.parametrize("before, after", [(1, 0), (0, 3), (60, 1), (150, 150)])
def test_window_frames_span_segment_boundaries(bars, before, after):
    segmented = Series.of(bars, before=before, after=after)
    assert segmented.is_cut
    columns = {
        "back": lag("date", before),
        "ahead": lead("date", after),
        "total": rolling("sum", "volume", before + 1),
    }
    expected = bars.selectExpr(
        "*",
        f"lag(date, {before}) OVER ({TICKER_WINDOW_SPEC}) AS back",
        f"lead(date, {after}) OVER ({TICKER_WINDOW_SPEC}) AS ahead",
        f"sum(volume) OVER ({TICKER_WINDOW_SPEC} ROWS {before} PRECEDING) AS total",
    )
    assert_same_rows(segmented.with_columns(columns).result(), expected)


@pytest.mark.usefixtures("short_segments")
def test_running_aggregates_span_segments_and_ignore_overlap_rows(bars):
    segmented = Series.of(bars, before=5, after=2)
    assert not segmented.rows.filter(f"NOT {IS_PRIMARY_ROW}").isEmpty()
    actual = segmented.with_position("place").with_running(
        "max", {"record": "volume"}, inclusive=False
    )
    expected = bars.selectExpr(
        "*",
        f"row_number() OVER ({TICKER_WINDOW_SPEC}) - 1L AS place",
        f"max(volume) OVER ({TICKER_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record",
    )
    assert_same_rows(actual.result(), expected)


@pytest.mark.usefixtures("short_segments", "no_broadcast")
def test_tables_too_large_to_broadcast_are_joined_by_segment(bars):
    ticker_counts = bars.groupBy("ticker").count()
    joined_df = join_per_series(bars, ticker_counts)
    assert_same_rows(
        joined_df, bars.selectExpr("*", "count(*) OVER (PARTITION BY ticker) AS count")
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "SortMergeJoin" in line and SEGMENT in line for line in plan.splitlines()
    )
    assert_same_rows(
        filter_series(bars, "count(*) < 100"), bars.filter("ticker != 'BUSY'")
    )
    assert_same_rows(
        Series.of(bars, before=3, keep="count(*) > 1").result(),
        bars.filter("ticker != 'ONE'"),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_table_over_broadcast_limit_is_computed_once_and_fully_materialized(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    summary = summarize(spark.range(50).mapInArrow(count_rows, "id BIGINT"))
    assert not summary.is_small and not summary.narrowed("id < 0").is_small
    assert summary.table.count() == rows_computed.value == 50


def test_broadcast_row_limit_is_lower_for_wide_rows(spark):
    df = spark.range(20_000)
    assert summarize(df).is_small and not summarize(df.select(F.array("id"))).is_small

"""Tests for building samples in place, without shuffling the stored labeled rows. All bars are synthetic."""

import pytest
from pyspark.sql import functions as F

from barsmith.operators.neighbours import repeatable_scans
from barsmith.operators.series import profile_series
from barsmith.operators.windows import (
    build_indexed_samples,
    build_time_split_samples,
    compute_sample_offsets,
)
from barsmith.plans.samples import build_samples, store_samples
from barsmith.schemas import LABEL, MEASURES
from barsmith.settings import BROADCAST_ROWS, MIN_SEGMENT_ROWS, preferring
from barsmith.sources.tables import write_stage
from tests.comparison import assert_same_rows
from tests.made_up_data import DAY, START, to_arrow_table, make_bar_series
from tests.test_footprint import recorded, read_row_group_metadata

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    MIN_SEGMENT_ROWS: "100",
}


@pytest.fixture(scope="module")
def labeled(spark):
    lengths = [900, 1, 30, 31, 500, 45, 70, 80, 90, 100, 110, 120]
    rows = [
        row
        for i, length in enumerate(lengths)
        for row in make_bar_series(f"T{i:02d}", length)
    ]
    return spark.createDataFrame(to_arrow_table("bars", rows)).withColumn(
        LABEL, F.expr("float(close / 1000)")
    )


def write_repartitioned(df, sort_expr, output_dir):
    return write_stage(
        df.repartition(3, F.year("date")).sortWithinPartitions(F.expr(sort_expr)),
        str(output_dir),
    )


def test_stored_rows_are_not_shuffled_when_offsets_exceed_broadcast_limit(
    spark, labeled, tmp_path
):
    sorted_df = labeled.repartitionByRange(2, "ticker").sortWithinPartitions(
        "ticker", "date"
    )
    stored_df = write_stage(sorted_df, f"{tmp_path}/in")
    with preferring(spark, {BROADCAST_ROWS: "7"}), recorded(spark) as stage_metrics:
        stage = store_samples(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    (write_metrics,) = [
        metrics for metrics in stage_metrics if metrics.outputRecords() > 1000
    ]
    assert write_metrics.shuffleReadRecords() == 0
    assert {
        group.column(0).compression for group in read_row_group_metadata(stage.rows)
    } == {"ZSTD"}
    assert_same_rows(stage.rows, build_samples(stored_df), atol=0)


@pytest.mark.parametrize(
    ("order", "lookback", "gap"),
    [
        ("struct(ticker, date)", 30, 1),
        ("struct(hash(ticker), month(date) % 2, date)", 20, 3),
        ("struct(quarter(date), ticker, date)", 1, 0),
        ("hash(date)", 4, 0),
    ],
)
def test_samples_are_independent_of_stored_row_order(
    spark, labeled, tmp_path, order, lookback, gap
):
    stored_df = write_repartitioned(labeled, order, tmp_path)
    profile = profile_series(stored_df, "count(*) != 80")
    args = (
        stored_df,
        MEASURES,
        profile,
        compute_sample_offsets(profile, lookback, gap),
        lookback,
        gap,
    )
    with repeatable_scans(spark), preferring(spark, SMALL_BATCH_CONF):
        actual = build_indexed_samples(*args, in_place=True)
        assert "collect_list" not in actual._jdf.queryExecution().analyzed().toString()
        assert_same_rows(actual, build_indexed_samples(*args), atol=0)


def test_in_place_samples_match_default_with_duplicate_rows(spark, labeled, tmp_path):
    stored_df = write_repartitioned(
        labeled.union(labeled.filter("day(date) = 7")), "struct(ticker, date)", tmp_path
    )
    profile = profile_series(stored_df)
    args = stored_df, MEASURES, profile, compute_sample_offsets(profile)
    with repeatable_scans(spark):
        assert_same_rows(
            build_indexed_samples(*args, in_place=True),
            build_indexed_samples(*args),
            atol=0,
        )


@pytest.mark.parametrize(
    "starts", [(START + 60 * DAY, START + 700 * DAY), (START + 400 * DAY, None)]
)
def test_time_split_samples_are_built_in_place(spark, labeled, tmp_path, starts):
    with_inf_df = labeled.withColumn(
        "high", F.expr("if(dayofyear(date) = 350, float('inf'), high)")
    )
    stored_df = write_repartitioned(with_inf_df, "struct(ticker, date)", tmp_path)
    with repeatable_scans(spark), preferring(spark, SMALL_BATCH_CONF):
        actual = build_time_split_samples(stored_df, MEASURES, *starts, in_place=True)
        assert "collect_list" not in actual._jdf.queryExecution().analyzed().toString()
        assert_same_rows(
            actual, build_time_split_samples(stored_df, MEASURES, *starts), atol=0
        )

"""Tests for row numbering, splits, batches, lookback windows and approximate aggregates."""

import numpy as np
import pytest

from barsmith.operators.ordering import Shares, assign_batches, sort_series
from barsmith.operators.windows import lookback_windows
from barsmith.queries import datasets, datasets_sql, quality
from barsmith.settings import MIN_SEGMENT_ROWS, preferring
from barsmith.sources.tables import load_table
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_data import to_arrow_table, make_bar_series


def test_split_boundaries_use_exact_arithmetic():
    assert [len(rows) for rows in Shares().ranges(19).values()] == [15, 2, 2]
    assert [len(rows) for rows in Shares(0.7, 0.1).ranges(10).values()] == [7, 1, 2]
    assert Shares().ranges(10**18 + 5)["train"].stop == 8 * 10**17 + 4
    with pytest.raises(ValueError):
        Shares(0.9, 0.2)


@pytest.mark.usefixtures("short_segments", "no_broadcast")
def test_assigns_row_numbers_when_tickers_exceed_broadcast_limit(spark, odd_dir):
    expected = run_sql(datasets_sql.ORDERED_SPLIT, odd_dir).drop_columns("split")
    assert_same_rows(
        sort_series(load_table(spark, odd_dir, "bars")).select(*expected.column_names),
        expected,
    )


def test_shuffled_batches_permute_all_training_rows_and_leave_remainder_unassigned(
    spark, odd_dir
):
    ordered = (
        run_sql(datasets_sql.ORDERED_SPLIT, odd_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    shuffled = datasets.shuffled_train_batches(spark, odd_dir).toArrow().to_pandas()
    merged = ordered.merge(shuffled, on=["ticker", "date"], how="outer").sort_values(
        "row_idx"
    )
    assert sorted(merged["position"]) == list(range(len(ordered)))
    assert abs(merged["position"].corr(merged["row_idx"])) < 0.1
    assert abs(merged["position"].corr(merged["date"].rank())) < 0.1
    assert (merged["position"].diff().abs() == 1).mean() < 0.01
    in_full_batch = merged["position"] < len(merged) // 4096 * 4096
    np.testing.assert_array_equal(
        merged["batch_no"], np.where(in_full_batch, merged["position"] // 4096, np.nan)
    )


def test_batch_assignment_depends_only_on_seed_and_keys(spark):
    keys = spark.createDataFrame(
        to_arrow_table("bars", [*make_bar_series("A", 300), *make_bar_series("B", 50)])
    ).select("ticker", "date")
    baseline = assign_batches(keys, "train", 64, seed=1).toArrow()
    with preferring(spark, {MIN_SEGMENT_ROWS: "20"}):
        assert_same_rows(
            assign_batches(keys.repartition(3), "train", 64, seed=1), baseline
        )
    reseeded = assign_batches(keys, "train", 64, seed=2).toArrow()
    assert reseeded.sort_by("position")["date"] != baseline.sort_by("position")["date"]


@pytest.mark.parametrize("gap, first_row", [(1, 3), (0, 2)])
def test_gap_controls_whether_window_includes_current_row(spark, gap, first_row):
    bars = spark.createDataFrame(
        to_arrow_table(
            "bars", make_bar_series("A", 6, faults={n: {"close": n} for n in range(6)})
        )
    )
    windows = (
        lookback_windows(bars, ["close"], lookback=3, gap=gap).orderBy("date").collect()
    )
    assert [row.close for row in windows] == list(range(first_row, 6))
    assert windows[0].x == [[0], [1], [2]]


def test_approx_split_dates_are_within_tolerance_and_row_counts_are_exact(
    spark, odd_dir
):
    dates = run_sql("SELECT date FROM bars", odd_dir).to_pandas()["date"]
    splits = datasets.approx_split_dates(spark, odd_dir).first()
    for level, cutoff in ((0.8, splits.train_end), (0.9, splits.val_end)):
        assert (dates == cutoff).any()
        assert (dates < cutoff).sum() <= (level + 0.001) * len(dates) + 1
        assert (dates <= cutoff).sum() >= (level - 0.001) * len(dates) - 1
    assert (splits.train_rows, splits.test_rows) == (
        (dates <= splits.train_end).sum(),
        (dates > splits.val_end).sum(),
    )
    assert (
        splits.train_rows + splits.val_rows + splits.test_rows
        == splits.total_rows
        == len(dates)
    )


def test_approx_ticker_counts_are_within_tolerance_and_row_counts_are_exact(
    spark, odd_dir
):
    exact = run_sql(
        """SELECT exchange, date_trunc('month', date)::DATE AS month, count(*) AS bar_rows,
                  count(DISTINCT ticker)::DOUBLE AS tickers FROM bars GROUP BY ALL""",
        odd_dir,
    )
    estimated = quality.approx_ticker_counts(spark, odd_dir)
    assert_same_rows(
        estimated.withColumn("tickers", estimated["tickers"].cast("double")),
        exact,
        atol=1,
    )

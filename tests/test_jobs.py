"""Tests for pipeline stages run as jobs on stored tables: outputs, validation failures and resume behavior."""

import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barsmith.errors import DataError
from barsmith.operators.csv_files import expand_extras
from barsmith.operators.indicators import simple_return
from barsmith.operators.ordering import Shares
from barsmith.plans import prepare
from barsmith.plans.bars import (
    FAILED_LOAD_SUFFIX,
    FILE_STATUS_FOLDER,
    IngestRules,
    store_bars,
)
from barsmith.plans.features import FeatureRules, build_features
from barsmith.plans.labels import LabelRules, store_labels
from barsmith.plans.samples import SampleRules, build_samples, store_samples
from barsmith.queries import ingest, stages
from barsmith.schemas import BAR_COLUMNS, LABEL
from barsmith.sources.tables import create_local_dataframe, write_stage
from tests.made_up_data import (
    DAY,
    CSV_HEADER,
    START,
    to_arrow_table,
    make_csv_text,
    make_bar_series,
    write_tables,
    write_tree,
)

SMALL_WINDOW_RULES = SampleRules(lookback=3, min_rows=5, shares=Shares(0.5, 0.25))


def write_labeled_table(spark, path: Path, date_column="Date", label=0.01) -> str:
    rows = [
        (ticker, START + n * DAY, n, -2.0 * n, label * n)
        for ticker in "BA"
        for n in range(9)
    ]
    schema = (
        f"ticker STRING, {date_column} TIMESTAMP_NTZ, b INT, a DOUBLE, {LABEL} DOUBLE"
    )
    write_stage(create_local_dataframe(spark, rows, schema), str(path))
    return str(path)


def test_store_bars_logs_unreadable_files_and_loads_valid_files(
    spark, tmp_path, caplog
):
    # The second file deliberately contains invalid UTF-8.
    contents = {
        "nyse/csv/GOOD.csv": make_csv_text(100),
        "nyse/csv/BYTES.csv": b"\xff\xfe",
        "sp500/csv/VOID.csv": "",
    }
    root = write_tree(tmp_path / "a tree [1]", contents)
    output = tmp_path / "bars"
    write_stage(spark.range(3), str(output))
    with caplog.at_level(logging.WARNING, "barsmith"):
        stage = store_bars(spark, root, str(output))
    assert [record.args[0] for record in caplog.records] == [
        "nyse/csv/BYTES.csv",
        "sp500/csv/VOID.csv",
    ]
    assert tuple(stage.report().first())[:5] == (3, 2, 0, 1, 100)
    assert pq.read_table(output).column_names == list(BAR_COLUMNS)
    assert (
        pq.read_metadata(next(output.glob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )
    assert spark.read.parquet(str(output / FILE_STATUS_FOLDER)).count() == 3


@pytest.mark.parametrize("contents", [{}, {"nyse/csv/SHORT.csv": make_csv_text(99)}])
def test_store_bars_fails_when_no_file_qualifies(spark, tmp_path, contents):
    with pytest.raises(DataError, match="no file"):
        store_bars(
            spark, write_tree(tmp_path / "tree", contents), str(tmp_path / "bars")
        )
    assert not (tmp_path / "bars").exists()
    assert pq.read_table(tmp_path / f"bars{FAILED_LOAD_SUFFIX}")[
        "path"
    ].to_pylist() == list(contents)


def test_missing_extra_columns_are_null_and_do_not_drop_rows(spark, tmp_path):
    contents = {
        "nyse/csv/A.csv": make_csv_text(2, f"{CSV_HEADER},Split Ratio", extra="2:1"),
        "nyse/csv/B.csv": make_csv_text(2),
    }
    config = IngestRules(min_rows=2, keep_extras=True)
    stored_df = store_bars(
        spark, write_tree(tmp_path / "tree", contents), str(tmp_path / "bars"), config
    ).rows
    split_ratios = sorted(
        (row.ticker, row["split ratio"]) for row in stored_df.collect()
    )
    assert split_ratios == [("A", "2:1")] * 2 + [("B", None)] * 2
    features = build_features(
        stored_df, FeatureRules(min_history=2, min_rows=1, indicators=[simple_return()])
    )
    assert sorted(row.ticker for row in features.collect()) == ["A", "B"]


def test_expand_extras_has_no_column_limit(spark):
    bars = spark.range(1001).selectExpr("id", "map('note ' || id, 'text') AS extras")
    assert expand_extras(bars).columns == [
        "id",
        *sorted(f"note {i}" for i in range(1001)),
    ]


def test_dividends_from_mixed_format_csvs_propagate_to_windows(spark, tmp_path):
    csv_parts = make_csv_text(
        175, f"{CSV_HEADER}, Dividends", date_format="%-d/%-m/%Y", extra="?"
    ).split("?")
    dividends = [
        "0.5" if row_idx % 10 == 0 else ("", "inf", "none")[row_idx % 3]
        for row_idx in range(175)
    ]
    contents = {
        "nyse/csv/PAYS.csv": "".join(
            part + dividend for part, dividend in zip(csv_parts, [*dividends, ""])
        ),
        "nyse/csv/KEEPS.csv": make_csv_text(
            172, date_format="%Y-%m-%dT%H:%M:%S.000-05:00"
        ),
    }
    tables = {
        "csv_files": [
            {"path": path, "modified_at": START, "content": text}
            for path, text in contents.items()
        ]
    }
    samples = stages.downloads_to_samples(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert Counter(row.ticker for row in samples) == {"PAYS": 95, "KEEPS": 92}
    for row in samples:
        row_idx = (row.date - START).days
        expected = [
            0.5 / 1e-6 * (row.ticker == "PAYS" and step % 10 == 0)
            for step in range(row_idx - 30, row_idx)
        ]
        assert row.x_dividends == expected and row.x_newest[30:] == expected[-1:]


def test_date_format_detection_handles_day_first_and_month_first_files(spark, odd_dir):
    dates_by_ticker = (
        ingest.bars_with_detected_dates(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .groupby("ticker")["date"]
    )
    for ticker, length in {"DAYFIRST": 120, "MONTHFIRST": 120, "PLAIN": 200}.items():
        assert sorted(dates_by_ticker.get_group(ticker)) == [
            START + n * DAY for n in range(length)
        ]


def test_labels_that_fail_validation_are_not_written(spark, tmp_path, monkeypatch):
    pq.write_table(
        to_arrow_table("bars", make_bar_series("A", 130, faults={7: {"close": -1.0}})),
        tmp_path / "features.parquet",
    )
    monkeypatch.setattr(LabelRules, "keep", "true")
    with pytest.raises(DataError, match="finite_label .* positive_close"):
        store_labels(
            spark, str(tmp_path / "features.parquet"), str(tmp_path / "labeled")
        )
    assert not (tmp_path / "labeled").exists()


@pytest.mark.parametrize(
    "table, message",
    [({"date_column": "day"}, "lacks .* date"), ({"label": 1e300}, "finite_y")],
)
def test_samples_that_fail_validation_are_not_written(spark, tmp_path, table, message):
    with pytest.raises(DataError, match=message):
        store_samples(
            spark,
            write_labeled_table(spark, tmp_path / "labeled", **table),
            str(tmp_path / "out"),
            SMALL_WINDOW_RULES,
        )
    assert not (tmp_path / "out").exists()

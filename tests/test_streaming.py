"""Test that each streaming job matches the full-input result across multiple batches, a crash and a restart."""

import os
from datetime import timedelta
from itertools import pairwise
from threading import Event

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from barsmith.operators.scaling import robust_scale
from barsmith.operators.windows import lookback_windows
from barsmith.plans.features import build_features
from barsmith.queries import streams_sql
from barsmith.streaming.bars import FileIngestionJob, UpsertBars
from barsmith.streaming.indicators import RunningIndicators
from barsmith.streaming.samples import LiveLabels, LiveWindows
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_data import (
    DAY,
    to_arrow_table,
    make_csv_text,
    make_edge_case_tables,
    make_bar_series,
    write_tables,
    write_tree,
)

JOBS_REQUIRING_HISTORY = (UpsertBars, RunningIndicators)
JOBS_REQUIRING_FEED_ORDER = (RunningIndicators, LiveWindows)


def split_into_three_batches(table, in_feed_order):
    """Split the table into three batches.

    If `in_feed_order` is set, sort by `feed_id` and redeliver every third row of the first batch in the last.
    """
    if in_feed_order:
        table = table.sort_by("feed_id")
    boundaries = [int(fraction * table.num_rows) for fraction in (0, 0.55, 0.75, 1)]
    batch_indices = [np.arange(start, stop) for start, stop in pairwise(boundaries)]
    if in_feed_order:
        batch_indices[2] = np.concatenate([batch_indices[2], batch_indices[0][::3]])
    return [table.take(indices) for indices in batch_indices]


def test_running_job_ingests_new_hidden_files_and_reports_empty_files(
    spark, tmp_path, monkeypatch
):
    root, stop_event = tmp_path / "tree", Event()
    job = FileIngestionJob(
        spark,
        write_tree(root, {"nyse/csv/GOOD.csv": make_csv_text(100)}),
        str(tmp_path / "job"),
    )
    late_files = {
        "nyse/csv/_IDX.csv": make_csv_text(100),
        "nyse/csv/.DJI.csv": make_csv_text(100),
        "nyse/csv/VOID.csv": "",
    }
    wait_callbacks = iter([lambda: write_tree(root, late_files), stop_event.set])
    monkeypatch.setattr(stop_event, "wait", lambda _: next(wait_callbacks)())
    job.keep_up(job.source(), timedelta(minutes=1), stop_event)
    assert {row.ticker for row in job.result().collect()} == {"GOOD", "_IDX", ".DJI"}
    assert job.file_status().where("problem = 'empty'").first().ticker == "VOID"


def make_feed_messages(bars, first_id=0):
    return [
        bar | {"feed_id": first_id + i, "received_at": bar["date"]}
        for i, bar in enumerate(bars)
    ]


def take(job, rows, batch_tag):
    feed_table = to_arrow_table("bar_feed", rows)
    batch_df = job.spark.createDataFrame(
        feed_table, from_arrow_schema(feed_table.schema, prefer_timestamp_ntz=True)
    )
    job.process(job.prepare(batch_df), batch_tag)


def test_labels_are_updated_across_months_without_bars(spark, tmp_path):
    bars = make_feed_messages(
        [
            *make_bar_series("A", 40, step=17 * DAY),
            *make_bar_series("B", 12, step=70 * DAY),
        ]
    )
    late_bars = [bars[i] for i in (0, 5, 6, 7, 8, 30, 39, 41, 49)]
    corrections = make_feed_messages(
        [bars[i] | {"close": 40.0} for i in (9, 25, 44)], first_id=100
    )
    job = LiveLabels(spark, str(tmp_path / "job"))
    for batch_id, rows in enumerate(
        [
            [bar for bar in bars if bar not in late_bars],
            late_bars[::2],
            corrections,
            late_bars[1::2],
        ]
    ):
        take(job, rows, f"batch{batch_id}")
    data_dir = write_tables(tmp_path, {"bar_feed": bars + corrections})
    assert_same_rows(job.result(), run_sql(streams_sql.LIVE_LABELS, data_dir))

"""Tests for keyed tables, the metrics log and scratch space."""

from datetime import datetime

import pytest
from barsmith.sources import files
from barsmith.sources.scratch import create_scratch_folder, scratch_scope
from barsmith.sources.tables import create_local_dataframe

SCHEMA = "ticker STRING, date TIMESTAMP_NTZ, close INT"


def rows(spark, *bars):
    return create_local_dataframe(
        spark,
        [(ticker, datetime(2024, 1, day), close) for ticker, day, close in bars],
        SCHEMA,
    )


def content(df):
    return sorted((row.ticker, row.date.day, row.close) for row in df.collect())


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = create_scratch_folder(spark, "test")
    assert outer_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    ) and files.exists(spark, outer_dir)
    with scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark, "test")
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, outer_dir) and not files.exists(spark, scoped_dir)

"""End-to-end tests that run the CLI commands in sequence, as a user would."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from barsmith.cli import main
from barsmith.functions.tensors import as_windows
from barsmith.queries.metrics_sql import VALIDATION_METRICS
from barsmith.sources.tables import table_path
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_data import make_csv_text, write_tree


@pytest.mark.usefixtures("spark")
def test_pipeline_from_csv_files_to_forecasts(tmp_path, capsys):
    write_tree(
        tmp_path / "tree",
        {
            "amex/csv/a.csv": make_csv_text(90),
            "amex/csv/b.csv": make_csv_text(80, price=30),
        },
    )
    commands = [
        "bars /tree /bars --exchanges amex --min-rows 10 --quarantine /rejected",
        "features /bars /features --min-rows 10",
        "verify /features",
        "labels /features /labeled --min-rows 10",
        "samples /labeled /samples --lookback 4 --min-rows 10",
        "train /samples /lstm --epochs 1 --batch-size 16 --hidden-dim 4 --num-layers 2",
        "ridge /samples /ridge",
        "score /samples /scores --ridge /ridge --splits val test",
        "forecast /features /samples /forecasts --training /lstm",
        "forecast /features /samples /from_table --checkpoints /lstm/networks",
    ]
    for command in commands:
        assert (
            main(
                [
                    f"{tmp_path}{arg}" if arg.startswith("/") else arg
                    for arg in command.split()
                ]
            )
            == 0
        )
    assert "files_scanned" in capsys.readouterr().out
    scores = pq.read_table(tmp_path / "scores").sort_by("sample_idx")
    held_out = pq.read_table(tmp_path / "samples" / "windows").sort_by("sample_idx")[
        -13:
    ]
    feature_matrix = as_windows(held_out["x"].combine_chunks()).reshape(13, 4 * 30)
    intercept, *weights = (
        pq.read_table(tmp_path / "ridge").sort_by("place")["weight"].to_pylist()
    )
    np.testing.assert_allclose(
        scores["y_hat"], intercept + feature_matrix @ weights, rtol=1e-6
    )
    assert sorted(pq.read_table(tmp_path / "forecasts")["ticker"].to_pylist()) == [
        "A",
        "B",
    ]
    assert_same_rows(
        pq.read_table(tmp_path / "from_table"),
        pq.read_table(tmp_path / "forecasts"),
        atol=1e-6,
    )


@pytest.mark.usefixtures("spark")
def test_prepare_accepts_options_for_each_stage(tmp_path):
    root = write_tree(
        tmp_path / "tree", {"nyse/csv/a.csv": make_csv_text(90, date_format="%d.%m.%Y")}
    )
    options = "--date-formats dd.MM.yyyy --min-file-rows 9 --min-feature-rows 9 --min-label-rows 9 --lookback 4"
    assert (
        main(["prepare", root, str(tmp_path / "out"), *options.split(), "--leak-free"])
        == 0
    )
    assert (
        pq.read_table(tmp_path / "out" / "samples" / "windows").num_rows
        == 90 - 49 - 1 - 4 - 2
    )


def test_stream_processes_available_data_and_stops(spark, data_dir, tmp_path):
    job_dir = str(tmp_path / "job")
    export_dir = str(tmp_path / "export")
    assert (
        main(
            [
                "stream",
                "validation",
                table_path(data_dir, "predictions"),
                job_dir,
                "--export",
                export_dir,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(export_dir), run_sql(VALIDATION_METRICS, data_dir)
    )


@pytest.mark.usefixtures("spark")
def test_strict_check_exits_nonzero_on_rule_violations(odd_dir, caplog):
    assert main(["check", table_path(odd_dir, "bars"), "--strict"]) == 1
    assert "positive_close" in caplog.text

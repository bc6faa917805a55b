"""Tests that shuffle, storage and memory usage scale to large inputs. All bars and files are synthetic."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barsmith.functions.tensors import pack_rows, unpack_feature
from barsmith.operators.cleaning import latest_rows
from barsmith.operators.indicators import (
    add_indicators,
    continue_indicators,
    output_columns,
    start_indicators,
)
from barsmith.operators.labels import forward_log_return
from barsmith.operators.scaling import robust_stats, robust_stats_by_subset
from barsmith.operators.series import Series
from barsmith.operators.windows import build_return_samples
from barsmith.plans.bars import BarsStage
from barsmith.plans.features import STANDARD_INDICATORS, FeatureStage, build_features
from barsmith.plans.labels import (
    build_labels,
    store_labels,
    materialize_labelable_values,
)
from barsmith.plans.prepare import stage_attrition
from barsmith.plans.samples import SampleStage
from barsmith.queries import stages
from barsmith.schemas import MEASURES
from barsmith.settings import BROADCAST_ROWS, SMALL_FILES_CONF, TASK_ROWS, preferring
from barsmith.sources.tables import write_stage
from tests.comparison import assert_same_rows
from tests.made_up_data import (
    DAY,
    START,
    to_arrow_table,
    make_csv_text,
    make_bar_series,
    write_tree,
)


@contextmanager
def recorded(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_metrics += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )


def read_row_group_metadata(df) -> list[pq.RowGroupMetaData]:
    footers = [pq.read_metadata(urlparse(path).path) for path in df.inputFiles()]
    return [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]


@pytest.fixture(scope="module")
def bars(spark):
    return spark.createDataFrame(
        to_arrow_table(
            "bars", [row for ticker in "ABCD" for row in make_bar_series(ticker, 1000)]
        )
    )


@pytest.fixture(scope="module")
def features(bars):
    return build_features(bars)


@pytest.fixture(scope="module")
def labeled(features, tmp_path_factory):
    return write_stage(build_labels(features), str(tmp_path_factory.mktemp("labeled")))


def test_write_stage_cleans_up_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    write_stage(spark.range(1000).repartition(3, "id"), str(tmp_path))
    deadline = time.monotonic() + 3
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files


def test_window_row_groups_are_capped_to_limit_dictionary_size(spark, tmp_path):
    windows = spark.range(120_000, numPartitions=1).selectExpr(
        "array(binary(string(id)), binary(string(id + 1))) AS x"
    )
    assert [
        group.num_rows
        for group in read_row_group_metadata(write_stage(windows, str(tmp_path)))
    ] == [50_000, 50_000, 20_000]


def test_scaler_fit_avoids_shuffle_when_profile_exceeds_broadcast_limit(spark, labeled):
    conf = {BROADCAST_ROWS: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with preferring(spark, conf), recorded(spark) as stage_metrics:
        stage = SampleStage(labeled)
    assert labeled.count() not in [
        stage.shuffleWriteRecords() for stage in stage_metrics
    ]
    assert_same_rows(stage.scaler, robust_stats(labeled, stage.features))


def test_stored_features_are_labeled_without_a_shuffle(
    spark, features, labeled, tmp_path
):
    write_stage(features, str(tmp_path / "features"))
    with recorded(spark) as stage_metrics:
        stage = store_labels(
            spark, str(tmp_path / "features"), str(tmp_path / "labeled")
        )
    assert sum(stage.shuffleWriteRecords() for stage in stage_metrics) < 100
    assert_same_rows(stage.rows, labeled, atol=0)


@pytest.mark.parametrize(
    "order",
    ["ticker, date", "ticker, month(date) % 2, date", "date, ticker", "hash(date)"],
)
@pytest.mark.parametrize("limit", ["10", "100000"])
def test_labels_are_independent_of_stored_row_order(
    spark, bars, tmp_path, order, limit
):
    repartitioned_df = bars.repartition(3, F.year("date")).sortWithinPartitions(
        F.expr(f"struct({order})")
    )
    stored_df = write_stage(repartitioned_df, str(tmp_path))
    with preferring(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "37", BROADCAST_ROWS: limit},
    ):
        assert_same_rows(
            forward_log_return(stored_df, in_place=True),
            forward_log_return(stored_df),
            atol=0,
        )


def test_prices_are_dictionary_encoded_but_indicators_are_not(spark, tmp_path):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "float(id % 300 / 100) AS close", "float(id % 300) AS sma_20"
    )
    (group,) = read_row_group_metadata(write_stage(df, str(tmp_path)))
    assert [group.column(i).has_dictionary_page for i in (0, 1)] == [True, False]
    assert group.column(0).compression == "SNAPPY"


def test_float_scratch_tables_use_zstd_compression(spark, features, trending_dir):
    for df in (features, stages.labeled_rows(spark, trending_dir)):
        assert {
            group.column(0).compression for group in read_row_group_metadata(df)
        } == {"ZSTD"}


def test_small_files_are_coalesced_without_session_config(spark, tmp_path):
    cores, ((conf_key, conf_value),) = (
        spark.sparkContext.defaultParallelism,
        SMALL_FILES_CONF.items(),
    )
    root = write_tree(
        tmp_path,
        {f"nyse/csv/T{i}.csv": make_csv_text(2) for i in range(96 * (cores + 8))},
    )
    spark.conf.unset(conf_key)
    try:
        with recorded(spark) as stage_metrics:
            BarsStage.from_tree(spark, root)
    finally:
        spark.conf.set(conf_key, conf_value)
    assert max(stage.numTasks() for stage in stage_metrics) < 3 * (cores + 8)


@pytest.mark.parametrize("place", [0, 2, -1, -3])
def test_unpack_feature_slices_windows_in_the_jvm(spark, place):
    feature_matrix = np.arange(12, dtype=np.float32).reshape(4, 3)
    windows = spark.createDataFrame(
        pa.table({"x": pa.ListArray.from_arrays([0, 4], pack_rows(feature_matrix))})
    )
    feature_df = windows.select(unpack_feature("x", place))
    assert feature_df.first()[0] == feature_matrix[:, place].tolist()
    assert "substring" in feature_df._jdf.queryExecution().analyzed().toString()


def test_robust_stats_by_subset_matches_separate_computations(bars):
    subsets = ["ticker < 'C'", "if(close > 50, true, NULL)", "false"]
    for subset, actual in zip(
        subsets, robust_stats_by_subset(bars, subsets, MEASURES), strict=True
    ):
        assert_same_rows(actual, robust_stats(bars.filter(subset), MEASURES), atol=0)


@pytest.mark.usefixtures("short_segments")
def test_segmented_series_filter_is_pushed_down_to_scan(bars, tmp_path):
    stored_df = write_stage(
        bars.filter("ticker = 'A' OR dayofyear(date) = 100"), str(tmp_path)
    )
    _, segmented = Series.of(stored_df, before=1).whole_and_cut()
    assert (
        "EqualTo(ticker,A)"
        in segmented.rows._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(segmented.result(), stored_df.filter("ticker = 'A'"))


@pytest.mark.usefixtures("no_broadcast")
def test_held_out_samples_do_not_shuffle_training_tickers(spark, labeled):
    stage = SampleStage(labeled)
    with recorded(spark) as stage_metrics:
        held_out = stage.held_out_rows().toArrow()
    assert (
        max(metrics.shuffleWriteRecords() for metrics in stage_metrics)
        <= labeled.filter("ticker = 'D'").count()
    )
    assert_same_rows(held_out, stage.rows.filter("split != 'train'"), atol=0)


def test_stage_attrition_materializes_only_one_table(spark, bars, features, labeled):
    with recorded(spark) as stage_metrics:
        attrition = stage_attrition(bars).collect()
    assert sum(stage.outputRecords() for stage in stage_metrics) == features.count()
    assert sum(row.labeled_rows for row in attrition) == labeled.count()
    assert all(
        row.samples == row.labeled_rows - 30 == row.feature_rows - 31
        for row in attrition
    )


@pytest.mark.usefixtures("no_broadcast")
def test_scaler_inputs_are_read_without_a_shuffle(spark, bars, labeled):
    values_df = materialize_labelable_values(FeatureStage(bars))
    with recorded(spark) as stage_metrics:
        actual = values_df.collect()
    assert sum(stage.shuffleWriteRecords() for stage in stage_metrics) == 0
    assert sorted(actual) == sorted(labeled.select(values_df.columns).collect())


@pytest.mark.usefixtures("short_segments")
def test_incremental_indicators_match_full_recompute(bars):
    is_new = f"date >= if(ticker = 'A', TIMESTAMP_NTZ '{START + 20 * DAY}', TIMESTAMP_NTZ '{START + 600 * DAY}')"
    initial_df = start_indicators(bars.filter(f"NOT ({is_new})"), STANDARD_INDICATORS)
    history_df = (
        latest_rows(initial_df, 49)
        .drop(*output_columns(STANDARD_INDICATORS))
        .localCheckpoint()
    )
    actual = continue_indicators(
        bars.filter(is_new), STANDARD_INDICATORS, history_df
    ).filter(is_new)
    expected = add_indicators(bars, *STANDARD_INDICATORS).filter(is_new)
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_return_samples_scale_sort_tasks_with_input_size_in_one_shuffle(spark, bars):
    with preferring(spark, {TASK_ROWS: "40"}), recorded(spark) as stage_metrics:
        samples = build_return_samples(bars).toArrow()
    (sort_stage,) = [
        stage for stage in stage_metrics if stage.shuffleReadRecords() >= bars.count()
    ]
    assert sort_stage.numTasks() >= bars.count() / 40
    assert_same_rows(samples, build_return_samples(bars), atol=0)

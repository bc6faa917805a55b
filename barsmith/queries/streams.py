"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.models.scoring import newest_network
from barsmith.queries.ingest import unpack_csv_tree
from barsmith.queries.stages import robust_stats
from barsmith.schemas import TABLES
from barsmith.sources.scratch import create_scratch_folder
from barsmith.sources.tables import load_table, stream_table, table_path
from barsmith.streaming.bars import FileIngestionJob, UpsertBars
from barsmith.streaming.forecasts import LiveForecastJob
from barsmith.streaming.indicators import RollingSnapshot, RunningIndicators
from barsmith.streaming.monitoring import FeedQuality, ValidationMetrics
from barsmith.streaming.samples import LiveLabels, LiveWindows


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bars from landed CSV files, using the highest-priority source for each ticker."""
    job = FileIngestionJob(
        spark, unpack_csv_tree(spark, data_dir), _create_stream_folder(spark)
    )
    return job.catch_up(job.source())


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed into the stored bars."""
    job = UpsertBars(
        spark, _create_stream_folder(spark), history=load_table(spark, data_dir, "bars")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "bar_feed"))


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed and cumulative indicators for live bars, initializing state from the stored history."""
    job = RunningIndicators(
        spark, _create_stream_folder(spark), history=load_table(spark, data_dir, "bars")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "bar_feed"))


def stream_rolling_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest moving averages, volatility and volume z-score for each ticker in the live feed."""
    return RollingSnapshot(spark, _create_stream_folder(spark)).catch_up(
        _read_table_stream(spark, data_dir, "bar_feed")
    )


def stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each live bar whose next bar has arrived."""
    return LiveLabels(spark, _create_stream_folder(spark)).catch_up(
        _read_table_stream(spark, data_dir, "bar_feed")
    )


def stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30-step lookback window for each incoming bar."""
    return LiveWindows(spark, _create_stream_folder(spark)).catch_up(
        _read_table_stream(spark, data_dir, "bar_feed")
    )


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a forecast for each live bar that completes a window, using the latest model and the training scaler."""
    network = newest_network(load_table(spark, data_dir, "model_checkpoints"))
    scaler = robust_stats(spark, data_dir)
    history = load_table(spark, data_dir, "bars")
    return LiveForecastJob(
        spark, _create_stream_folder(spark), network, scaler, history
    ).catch_up(_read_table_stream(spark, data_dir, "bar_feed"))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live feed's messages, tickers and data quality issues per arrival day."""
    return FeedQuality(spark, _create_stream_folder(spark)).catch_up(
        _read_table_stream(spark, data_dir, "bar_feed")
    )


def stream_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics per run and epoch from the predictions written so far."""
    return ValidationMetrics(spark, _create_stream_folder(spark)).catch_up(
        _read_table_stream(spark, data_dir, "predictions")
    )


def _create_stream_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a stored table as a stream. Its files are unordered, so they are processed in a single micro-batch."""
    return stream_table(spark, table_path(data_dir, table_name), TABLES[table_name])

"""Queries that scale, window, split and batch the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import ordering
from barsmith.operators.windows import labeled_windows
from barsmith.plans.scaling import scale_with_train_stats, scale_measures
from barsmith.schemas import BAR_KEY
from barsmith.sources.scratch import create_scratch_folder
from barsmith.sources.tables import load_table


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each measure on its global median and divide by its interquartile range."""
    return scale_measures(load_table(spark, data_dir, "bars"))


def train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bars chronologically and scale them using only training statistics, which are saved for reuse."""
    return scale_with_train_stats(
        load_table(spark, data_dir, "bars"), create_scratch_folder(spark, "scaler")
    )


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled 30-step sliding windows over the raw measures."""
    return labeled_windows(load_table(spark, data_dir, "bars"))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all bars in (ticker, date) order and split them 80/10/10."""
    return ordering.assign_splits(_load_bar_keys(spark, data_dir)).selectExpr(
        *BAR_KEY, "row_idx", "series_idx", "split"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all bars in (date, ticker) order and split them 80/10/10, so no held-out row precedes a training row."""
    return ordering.assign_splits(
        _load_bar_keys(spark, data_dir), order=("date", "ticker")
    )


def approx_split_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two cutoff dates that split the bars roughly 80/10/10, keeping each date within a single split."""
    return ordering.approx_split_dates(_load_bar_keys(spark, data_dir))


def shuffled_train_batches(
    spark: SparkSession, data_dir: str, seed: int = 0, batch_size: int = 4096
) -> DataFrame:
    """Assign training rows to full batches in a seeded random order. Remaining rows are not assigned a batch."""
    return ordering.assign_batches(
        _load_bar_keys(spark, data_dir), "train", batch_size, seed, drop_last=True
    ).drop("batch_rows")


def validation_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 1024
) -> DataFrame:
    """Assign validation rows to batches in order, keeping the final partial batch."""
    return ordering.assign_batches(_load_bar_keys(spark, data_dir), "val", batch_size)


def _load_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bars").selectExpr(*BAR_KEY)

"""Profiling and data quality queries for the stored bars and the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import labels, quality, screening
from barsmith.operators.cleaning import filter_min_date
from barsmith.operators.series import filter_series
from barsmith.schemas import MEASURES
from barsmith.sources.tables import load_table


def screen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rule each ticker fails (length, price, label or finiteness), or 'ok'."""
    return screening.screen_series(load_table(spark, data_dir, "bars"))


def sound_series_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars from 1990 onward for tickers that pass every ``screen_series`` rule."""
    rules = (
        screening.has_min_rows(120),
        screening.has_no_nonpositive_values(),
        screening.has_finite_values(MEASURES),
    )
    return filter_series(
        filter_min_date(load_table(spark, data_dir, "bars")), " AND ".join(rules)
    )


def exchange_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count, ticker count, date range and series lengths per exchange."""
    return quality.exchange_summary(load_table(spark, data_dir, "bars"))


def rows_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and date range per ticker."""
    return quality.rows_per_series(load_table(spark, data_dir, "bars"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, ticker and column counts and the date range of the bars table."""
    return quality.dataset_summary(load_table(spark, data_dir, "bars"))


def series_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum number of bars per ticker."""
    return quality.series_length_stats(load_table(spark, data_dir, "bars"))


def approx_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and approximate distinct ticker count per exchange and month."""
    return quality.approx_ticker_counts(load_table(spark, data_dir, "bars"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in each column of the raw feed."""
    return quality.null_audit(load_table(spark, data_dir, "bar_feed"))


def check_invariants(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of each data quality rule in the bars table. In strict mode, any violation raises an error."""
    return quality.check_bars(load_table(spark, data_dir, "bars"), strict)


def label_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label's mean, standard deviation, and positive and clipped counts per exchange and year."""
    return labels.label_stats_by_year(load_table(spark, data_dir, "bars"))

"""Queries over downloaded CSV files, stored one file per row in the ``csv_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import csv_files
from barsmith.operators.quality import preview_rows
from barsmith.plans.bars import (
    BarsStage,
    IngestRules,
    quarantine_lines,
    read_csv_tree,
    store_bars,
)
from barsmith.sources.csv_tree import write_file_tree
from barsmith.sources.scratch import materialize, create_scratch_folder
from barsmith.sources.tables import load_table, write_stage


def unpack_csv_tree(spark: SparkSession, data_dir: str) -> str:
    """Write the downloaded files to a scratch directory tree and return its root path."""
    return write_file_tree(
        load_table(spark, data_dir, "csv_files"), create_scratch_folder(spark, "tree")
    )


def build_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the directory tree, using one source file per ticker, and return the stored bars table."""
    return store_bars(
        spark, unpack_csv_tree(spark, data_dir), create_scratch_folder(spark, "bars")
    ).rows


def bars_with_detected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars with per-file date format detection, so day-first files are not dropped."""
    config = IngestRules(date_formats=csv_files.DATE_FORMATS, detect_dates=True)
    return BarsStage(load_table(spark, data_dir, "csv_files"), config).rows


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scanned, skipped and too-short files and the retained data. Also print the first five bars."""
    stage = BarsStage(load_table(spark, data_dir, "csv_files"))
    preview_rows(stage.rows).show()
    return stage.report()


def csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header, the source of its adjusted close, and any error that prevents loading it."""
    return _load_inspected_files(spark, data_dir).select(
        "path", "header", "adj_source", "problem"
    )


def csv_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all valid files into typed rows, deriving ticker and exchange from the file path."""
    return csv_files.parse_rows(read_csv_tree(spark, unpack_csv_tree(spark, data_dir)))


def csv_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as its ticker's selected source, a duplicate, invalid or too short."""
    summaries = csv_files.file_summaries(
        csv_files.parse_lines(_load_inspected_files(spark, data_dir))
    )
    return csv_files.assign_file_status(summaries).drop("problem")


def csv_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected lines, with their raw text and invalid columns."""
    return quarantine_lines(
        load_table(spark, data_dir, "csv_files"),
        create_scratch_folder(spark, "quarantine"),
    )


def csv_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the best-matching date format for each valid file."""
    return csv_files.detect_date_formats(_load_inspected_files(spark, data_dir))


def csv_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars with all non-standard source columns, and return one row per non-blank value in those columns."""
    stage = BarsStage(
        load_table(spark, data_dir, "csv_files"), IngestRules(keep_extras=True)
    )
    bars = materialize(stage.rows, "bars")
    write_stage(
        csv_files.expand_extras(bars), create_scratch_folder(spark, "wide-bars")
    )
    return bars.selectExpr(
        "ticker", "date", "explode(extras) AS (column_name, value)"
    ).filter("value IS NOT NULL")


def _load_inspected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.inspect_files(load_table(spark, data_dir, "csv_files"))

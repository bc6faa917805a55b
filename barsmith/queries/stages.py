"""Queries that run the data preparation stages and report on them."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.tensors import unpack_feature
from barsmith.operators import quality, scaling
from barsmith.operators.cleaning import feature_columns, union_sources
from barsmith.operators.csv_files import DOWNLOAD_DATE_FORMATS
from barsmith.plans import features, prepare
from barsmith.plans.bars import IngestRules
from barsmith.plans.correlations import rank_correlations
from barsmith.plans.labels import (
    LabelStage,
    label_new_rows,
    filter_labelable_rows,
    store_labels,
    materialize_labelable_values,
)
from barsmith.plans.samples import SampleRules, SampleStage, store_samples
from barsmith.queries.ingest import unpack_csv_tree
from barsmith.schemas import LABEL, SPLITS
from barsmith.sources import files
from barsmith.sources.samples import describe_samples, read_samples, window_edges
from barsmith.sources.scratch import FLOAT_CODEC, create_scratch_folder, scratch_scope
from barsmith.sources.tables import load_table, read_stage, table_path


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the bars in ``data_dir``."""
    return features.build_features(load_table(spark, data_dir, "bars"))


def labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labeled table from the bars in ``data_dir``."""
    return read_stage(spark, _write_scratch_labels(spark, data_dir))


def sample_stage(spark: SparkSession, data_dir: str) -> SampleStage:
    """Create the sample stage for the bars in ``data_dir`` without writing any samples."""
    return SampleStage(labeled_rows(spark, data_dir))


def write_scratch_samples(
    spark: SparkSession, data_dir: str, config: SampleRules = SampleRules()
) -> str:
    """Write the samples for the bars in ``data_dir`` to a scratch directory and return its path."""
    output_dir = create_scratch_folder(spark, "samples")
    with scratch_scope(spark):
        store_samples(spark, _write_scratch_labels(spark, data_dir), output_dir, config)
    return output_dir


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: 24 indicators per bar, without warm-up rows, invalid rows or short series."""
    return read_stage(spark, _write_scratch_features(spark, data_dir))


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and tickers dropped at each step of the feature stage. Prints the first five feature rows."""
    stage = features.store_features(
        spark, table_path(data_dir, "bars"), create_scratch_folder(spark, "features")
    )
    quality.preview_rows(stage.rows).show()
    return stage.report()


def verify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored feature table."""
    return quality.profile_table(build_features(spark, data_dir))


def build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labeled table from the stored feature table, then write and return it."""
    return store_labels(
        spark,
        _write_scratch_features(spark, data_dir),
        create_scratch_folder(spark, "labeled"),
    ).rows


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and tickers dropped during labeling, and the label's mean and standard deviation."""
    return LabelStage(feature_rows(spark, data_dir)).report()


def robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each feature in the labeled table."""
    labeled = materialize_labelable_values(
        features.FeatureStage(load_table(spark, data_dir, "bars"))
    )
    return scaling.robust_stats(labeled, feature_columns(labeled))


def approx_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each feature in the labeled table in a single pass."""
    labeled = filter_labelable_rows(feature_rows(spark, data_dir))
    return scaling.approx_robust_stats(labeled, feature_columns(labeled))


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples and return each with the first and last time step of its window."""
    return window_edges(read_samples(spark, write_scratch_samples(spark, data_dir)))


def leak_free_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return chronologically split samples, with no leakage from later splits into the scaler or labels."""
    samples_dir = write_scratch_samples(spark, data_dir, SampleRules(leak_free=True))
    return window_edges(read_samples(spark, samples_dir)).drop("sample_idx")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations of the stored labeled table's numeric columns, including the label."""
    labeled = build_labels(spark, data_dir)
    return rank_correlations(labeled, [*feature_columns(labeled), LABEL])


def sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and tickers retained by the sample stage, and the size of each split."""
    return sample_stage(spark, data_dir).report()


def split_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stored split separately, as a trainer would, and report its size, date range, window shape and means."""
    samples_dir = write_scratch_samples(spark, data_dir)
    return describe_samples(
        union_sources(*(read_samples(spark, samples_dir, split) for split in SPLITS))
    )


def csv_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the downloaded CSV files and return the samples."""
    output_dir = create_scratch_folder(spark, "prepared")
    prepare.prepare_samples(spark, unpack_csv_tree(spark, data_dir), output_dir)
    return window_edges(read_samples(spark, files.join(output_dir, "samples")))


def downloads_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples from CSV files, detecting each file's date format and adding dividends as the last feature."""
    output_dir = create_scratch_folder(spark, "prepared")
    ingest_config = IngestRules(
        date_formats=DOWNLOAD_DATE_FORMATS,
        detect_dates=True,
        numeric_extras=("dividends",),
    )
    prepare.prepare_samples(
        spark,
        unpack_csv_tree(spark, data_dir),
        output_dir,
        prepare.PreparationRules(bars=ingest_config),
    )
    samples = read_samples(spark, files.join(output_dir, "samples"))
    return window_edges(samples, unpack_feature("x", -1).alias("x_dividends"))


def stage_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's row count per stage and the stage that drops the ticker, if any."""
    return prepare.stage_attrition(load_table(spark, data_dir, "bars"))


def _write_scratch_features(spark: SparkSession, data_dir: str) -> str:
    output_dir = create_scratch_folder(spark, "features")
    with scratch_scope(spark):
        features.store_features(spark, table_path(data_dir, "bars"), output_dir)
    return output_dir


def _write_scratch_labels(spark: SparkSession, data_dir: str) -> str:
    output_dir = create_scratch_folder(spark, "labeled")
    with scratch_scope(spark):
        label_new_rows(
            features.FeatureStage(load_table(spark, data_dir, "bars")),
            output_dir,
            codec=FLOAT_CODEC,
        )
    return output_dir

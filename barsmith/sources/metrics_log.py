"""A CSV log of epoch metrics, partitioned by run."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources import files
from barsmith.sources.scratch import materialize_summary
from barsmith.sources.tables import create_local_dataframe

_LOG_SCHEMA = (
    "run_id BIGINT, epoch INT, train_loss DOUBLE, val_mae DOUBLE, val_dir_acc DOUBLE"
)
_COLUMNS = ("run_id", "epoch", "train_loss", "val_mae", "val_dir_acc")


def log_metrics(metrics_df: DataFrame, log_dir: str) -> None:
    """Append only the epochs that are not yet logged, so rerunning after an interruption adds no duplicates."""
    logged_df = read_metrics_log(metrics_df.sparkSession, log_dir)
    new_df = materialize_summary(
        metrics_df.select(*_COLUMNS).join(logged_df, ["run_id", "epoch"], "left_anti")
    )
    partitioned_df = new_df.repartition("run_id").sortWithinPartitions(
        "run_id", "epoch"
    )
    partitioned_df.write.partitionBy("run_id").csv(log_dir, mode="append", header=True)


def read_metrics_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the logged epochs of all runs. Metrics that were not measured are null."""
    if not files.exists(spark, log_dir):
        return create_local_dataframe(spark, [], _LOG_SCHEMA)
    return spark.read.csv(
        log_dir, schema=_LOG_SCHEMA, header=True, mode="FAILFAST"
    ).select(*_COLUMNS)

"""Performance settings read from the Spark session. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barsmith.schemas import SPLITS

# Minimum segment size when splitting a series. Below this, the overhead outweighs the benefit.
MIN_SEGMENT_ROWS = "spark.barsmith.minSegmentRows"
# Row threshold for broadcasting a per-series table. Larger tables use a shuffle join.
BROADCAST_ROWS = "spark.barsmith.broadcastRows"
# Approximate cap on narrow rows sorted per task. Spark sizes tasks by compressed bytes, a poor proxy for row count.
TASK_ROWS = "spark.barsmith.taskRows"

# For narrow numeric rows, the row limit already bounds an Arrow batch, and the per-row byte size check is expensive.
NARROW_ROWS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
# Shuffle files are not reused once a result is complete, so clean them up without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# One concurrent writer per split lets Spark skip sorting the samples by split before writing.
CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(SPLITS) + 1)
}
# The CSV files are small, and the default open cost of 4 MB would limit each task to 32 files.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(256 << 10)}

_DEFAULTS = {MIN_SEGMENT_ROWS: 50_000, BROADCAST_ROWS: 200_000, TASK_ROWS: 500_000}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a ``spark.barsmith.*`` setting, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to keep the cluster busy."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def preferring(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark options for the actions in a block, without overriding any already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

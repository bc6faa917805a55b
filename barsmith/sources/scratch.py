"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType

from barsmith.settings import BROADCAST_ROWS, preferring, get_setting
from barsmith.sources.files import OwnedPaths
from barsmith.sources.tables import write_stage

# Codec for scratch tables that consist mostly of floats, which Snappy cannot compress.
FLOAT_CODEC = "zstd"

_scope: ContextVar[OwnedPaths | None] = ContextVar("scratch_scope", default=None)
# Lets adaptive query execution coalesce a summary's small partitions even though it is cached.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# The broadcast row threshold assumes 8 values per row. An array, map or binary value counts as 16 such rows.
_NARROW_ROW, _VALUES_PER_LIST = 8, 128


class Summary(NamedTuple):
    """A materialized table and whether it is known to be small enough to broadcast."""

    table: DataFrame
    is_small: bool

    def narrowed(self, condition: str, *columns: str) -> "Summary":
        """Filter rows and optionally select columns, reusing the result of the size check."""
        return Summary(
            self.table.filter(condition).selectExpr(*columns or "*"), self.is_small
        )

    def rechecked(self) -> "Summary":
        """Repeat a failed size check, since a subset of a large table may be small enough to broadcast."""
        return Summary(
            self.table,
            self.is_small or self.table.count() <= _broadcast_limit(self.table),
        )


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir``. It lasts as long as the ``scratch_scope``, or the application."""
    owned_paths = _scope.get() or OwnedPaths(spark)
    return owned_paths.temporary_folder(_get_scratch_root(spark), f"barsmith-{name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. DataFrames backed by them must not be used afterwards."""
    owned_paths = OwnedPaths(spark)
    token = _scope.set(owned_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        owned_paths.release_all()


def materialize(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it can be reused without recomputation."""
    return materialize_steps(df.sparkSession, name, lambda: df, codec)


def materialize_steps(
    spark: SparkSession,
    name: str,
    build_fn: Callable[[], DataFrame],
    codec: str = "snappy",
) -> DataFrame:
    """Write the result of ``build_fn`` to a scratch table, then clean up its intermediate tables and shuffle files."""
    folder = create_scratch_folder(spark, name)
    with scratch_scope(spark):
        return write_stage(build_fn(), folder, codec=codec)


def summarize(df: DataFrame | Summary) -> Summary:
    """Materialize a summary table and check whether it is small enough to broadcast.

    Results of up to ``spark.barsmith.broadcastRows`` narrow rows, or fewer wide rows, are returned as a local table.
    Larger results are written to a scratch table instead, so they are never truncated.
    """
    if isinstance(df, Summary):
        return df
    spark = df.sparkSession
    was_cached = df.storageLevel != StorageLevel.NONE
    limit = _broadcast_limit(df)
    with preferring(spark, _ADAPTIVE_CACHE_CONF):
        df.persist()
    try:
        head = df.limit(limit + 1).toArrow()
        if head.num_rows > limit:
            return Summary(materialize(df, "summary"), is_small=False)
        return Summary(spark.createDataFrame(head, df.schema), is_small=True)
    finally:
        if not was_cached:
            df.unpersist()


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a summary table and return it without the size flag."""
    return summarize(df).table


def broadcast_if_small(df: DataFrame | Summary) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the broadcast threshold."""
    table, is_small = summarize(df)
    return F.broadcast(table) if is_small else table


def _broadcast_limit(df: DataFrame) -> int:
    width = sum(
        (
            _VALUES_PER_LIST
            if isinstance(f.dataType, ArrayType | MapType | BinaryType)
            else 1
        )
        for f in df.schema
    )
    return (
        get_setting(df.sparkSession, BROADCAST_ROWS)
        * _NARROW_ROW
        // max(width, _NARROW_ROW)
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='barsmith-')}"

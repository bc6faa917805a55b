"""Base class for streaming jobs, providing the directory layout, triggers and exactly-once commits.

On restart, Spark replays the micro-batch that was in flight. Every commit is tagged with its batch ID, so tables
that already committed the batch are skipped, and the rest receive the same rows as they would have originally.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from barsmith.settings import preferring, task_count
from barsmith.sources import files
from barsmith.sources.keyed_table import KeyedTable
from barsmith.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its output, state and Spark checkpoint under one directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Commit one micro-batch under ``tag``. Must be idempotent, since a batch can be replayed."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self._take_backlog(stream_df)
        return self.result()

    def keep_up(
        self, stream_df: DataFrame, interval: timedelta, stop_event: Event | None = None
    ) -> None:
        """Process the available data once per ``interval`` until ``stop_event`` is set."""
        stop_event = stop_event or Event()
        while not stop_event.is_set():
            next_run_time = time.monotonic() + interval.total_seconds()
            self._take_backlog(stream_df)
            stop_event.wait(next_run_time - time.monotonic())

    def caught_up(self) -> None:
        """Hook called after the backlog is processed, for work that requires the stream to be stopped."""

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        whole_series: bool = False,
        part: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table stored under the job's directory."""
        return KeyedTable(
            self.spark, files.join(self.folder, name), schema, keys, whole_series, part
        )

    def _take_backlog(self, stream_df: DataFrame) -> None:
        # Cap file listing parallelism. By default, Spark launches one task per file for a large backlog.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_count(self.spark)
            )
        }
        with preferring(self.spark, listing_conf):
            (
                self.prepare(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", files.join(self.folder, "checkpoint"))
                .foreachBatch(self._take)
                .trigger(availableNow=True)
                .start()
                .awaitTermination()
            )
        with scratch_scope(self.spark):
            self.caught_up()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, f"batch{batch_id}")


def merge_batch_once(
    table: KeyedTable, tag: str, build_updates: Callable[[], DataFrame]
) -> None:
    """Merge ``build_updates()`` into the table, unless the batch with this tag is already committed."""
    if table.last_tag != tag:
        table.merge(build_updates(), tag=tag)

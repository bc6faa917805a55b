"""Incrementally update the bars table from incoming CSV files or a live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.cleaning import dedup_keep_last
from barsmith.operators.csv_files import assign_file_status
from barsmith.operators.feed import clean_feed
from barsmith.plans.bars import (
    IngestRules,
    ParsedFiles,
    log_unreadable,
    summarize_unread_files,
)
from barsmith.schemas import BAR_KEY, BARS
from barsmith.sources.csv_tree import list_csv_tree, read_hidden_files, stream_csv_tree
from barsmith.sources.scratch import materialize_summary
from barsmith.streaming.job import StreamJob, merge_batch_once

_FILE_SUMMARY_SCHEMA = (
    "path STRING, ticker STRING, exchange STRING, problem STRING, complete_rows BIGINT"
)


class FileIngestionJob(StreamJob):
    """Ingests each ticker's bars from its highest-priority source file seen so far.

    Files must arrive atomically, for example via a rename. An eligible file with higher priority replaces all rows
    for its ticker. Other files leave the bars unchanged, so the result is independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        rules: IngestRules = IngestRules(),
    ) -> None:
        super().__init__(spark, folder)
        self._root, self._rules = root, rules
        self._bars = self.table("bars", BARS, ["ticker"], whole_series=True)
        self._files = self.table("files", _FILE_SUMMARY_SCHEMA, ["path"])

    def source(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the files arriving in the CSV tree."""
        return stream_csv_tree(
            self.spark, self._root, self._rules.exchanges, files_per_batch
        )

    def result(self) -> DataFrame:
        return self._bars.read()

    def file_status(self) -> DataFrame:
        """Return the ingestion status of every file seen so far."""
        return self._status(self._files.read())

    def process(self, batch_df: DataFrame, tag: str) -> None:
        # No tag check is needed: reprocessing a file overwrites its summary and its ticker's rows with identical data.
        parsed_files = ParsedFiles(batch_df, self._rules)
        incoming_df = materialize_summary(parsed_files.summaries)
        existing_df = (
            self._files.read()
            .join(incoming_df, "ticker", "left_semi")
            .join(incoming_df, "path", "left_anti")
        )
        self._bars.merge(
            parsed_files.bars(self._status(incoming_df.unionByName(existing_df))),
            tag=tag,
        )
        self._record(incoming_df, tag)

    def caught_up(self) -> None:
        """Reconcile the hidden, empty and unreadable files that Spark's file source skips."""
        listing_df = list_csv_tree(self.spark, self._root, self._rules.exchanges)
        skipped_df = materialize_summary(
            listing_df.join(self._files.read(), "path", "left_anti")
        )
        if skipped_df.isEmpty():
            return
        hidden_df = read_hidden_files(skipped_df, self._root)
        if not hidden_df.isEmpty():
            self.process(hidden_df, "sweep")
        self._record(
            materialize_summary(
                summarize_unread_files(skipped_df, self._files.read(), self._rules)
            ),
            "sweep",
        )

    def _status(self, summaries_df: DataFrame) -> DataFrame:
        return assign_file_status(
            summaries_df, self._rules.exchanges, self._rules.min_rows
        )

    def _record(self, summaries_df: DataFrame, tag: str) -> None:
        log_unreadable(summaries_df)
        self._files.merge(summaries_df.hint("rebalance"), tag=tag)


class UpsertBars(StreamJob):
    """Upserts a live feed into the bars table, keeping the highest ``feed_id`` per bar regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ) -> None:
        """Initialize the table from ``history`` with a null ``feed_id``, unless the table already exists."""
        super().__init__(spark, folder)
        self._bars = self.table(
            "bars", f"{BARS}, feed_id BIGINT", BAR_KEY, part="year(date)"
        )
        if history is not None and self._bars.last_tag is None:
            self._bars.replace_all(history.selectExpr("*", "NULL AS feed_id"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_feed(stream_df)

    def result(self) -> DataFrame:
        return self._bars.read()

    def process(self, batch_df: DataFrame, tag: str) -> None:
        merge_batch_once(self._bars, tag, lambda: self._news(batch_df))

    def _news(self, batch_df: DataFrame) -> DataFrame:
        min_feed_id = batch_df.selectExpr("coalesce(min(feed_id), 0)").collect()[0][0]
        # Within the affected year partitions, Parquet statistics prune the history and nearly all earlier batches.
        existing_df = (
            self._bars.versions(self._bars.parts_of(batch_df))
            .filter(f"feed_id >= {min_feed_id}L")
            .alias("old")
        )
        is_stale = F.expr(
            "old.ticker = new.ticker AND old.date = new.date AND old.feed_id >= new.feed_id"
        )
        return (
            dedup_keep_last(batch_df, BAR_KEY, ["feed_id"])
            .alias("new")
            .join(existing_df, is_stale, "left_anti")
        )

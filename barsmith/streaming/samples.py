"""Streaming jobs that incrementally build sample labels and lookback windows from a live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numeric import all_finite
from barsmith.operators.cleaning import (
    dedup_keep_last,
    filter_min_date,
    latest_rows,
    union_sources,
)
from barsmith.operators.feed import advancing_bars, clean_feed
from barsmith.operators.labels import (
    clip_label,
    drop_unlabeled_tail,
    forward_log_return,
)
from barsmith.operators.series import join_per_series
from barsmith.operators.windows import LOOKBACK, lookback_windows
from barsmith.schemas import BAR_KEY, LABEL, MEASURES
from barsmith.sources.samples import unpack_samples
from barsmith.sources.scratch import Summary, materialize, summarize
from barsmith.streaming.job import StreamJob, merge_batch_once

_KEY_SCHEMA = "ticker STRING, date TIMESTAMP_NTZ"
_YEAR_MONTH_SQL = "year(date) * 100 + month(date)"


class LiveLabels(StreamJob):
    """Labels each bar once the next bar arrives, and updates labels for late or corrected bars.

    The table also stores each ticker's latest bar, which has no label yet. Each batch recomputes a ticker's labels
    starting from the bar before its earliest incoming bar, and upserts only the changed rows.

    Labels are partitioned by month, and a small index table lists the months in which each ticker has bars. A batch
    reads only the partitions containing its bars and their neighbours, regardless of the length of the history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{_KEY_SCHEMA}, close FLOAT, feed_id BIGINT, next_date TIMESTAMP_NTZ, next_close FLOAT, {LABEL} FLOAT"
        self._labels = self.table("labels", schema, BAR_KEY, part=_YEAR_MONTH_SQL)
        self._months = self.table(
            "months", "ticker STRING, months ARRAY<INT>", ["ticker"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_feed(stream).select(*BAR_KEY, "close", "feed_id")

    def result(self) -> DataFrame:
        return drop_unlabeled_tail(self._labels.read()).select(
            *BAR_KEY, "next_date", LABEL
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        batch_tickers = batch.groupBy("ticker").agg(
            F.expr("min(date) AS since"),
            F.expr(f"collect_set({_YEAR_MONTH_SQL}) AS touched"),
        )
        ticker_summary = batch_tickers.join(self._months.read(), "ticker", "left")
        ticker_summary = summarize(
            ticker_summary.withColumn("months", F.expr("coalesce(months, array())"))
        )
        merge_batch_once(
            self._labels, tag, lambda: self._changes(batch, ticker_summary)
        )
        index_updates = ticker_summary.table.filter(
            "size(array_except(touched, months)) > 0"
        )
        merge_batch_once(
            self._months,
            tag,
            lambda: index_updates.selectExpr(
                "ticker", "array_union(months, touched) AS months"
            ),
        )

    def _changes(self, batch: DataFrame, ticker_summary: Summary) -> DataFrame:
        adjacent_months_sql = "array(m, array_max(filter(months, x -> x < m)), array_min(filter(months, x -> x > m)))"
        months = (
            ticker_summary.table.selectExpr(
                f"explode(flatten(transform(touched, m -> {adjacent_months_sql})))"
            )
            .distinct()
            .collect()
        )
        candidate_labels = self._labels.read({month for (month,) in months})
        stored_bars = (
            join_per_series(
                candidate_labels, ticker_summary.narrowed("true", "ticker", "since")
            )
            .filter("next_date IS NULL OR next_date >= since")
            .selectExpr(*batch.columns, "struct(next_date, next_close) AS stored_next")
        )
        # A redelivery has the same feed_id as the stored row, so stored_next breaks the tie in the stored row's favour.
        deduplicated = dedup_keep_last(
            union_sources(batch, stored_bars), BAR_KEY, ["feed_id", "stored_next"]
        )
        relabeled = clip_label(forward_log_return(materialize(deduplicated, "bars")))
        # next_date can only move earlier. A later value means the actual next bar is in a partition that was not read.
        valid_updates = relabeled.filter(
            "stored_next.next_date IS NULL OR next_date <= stored_next.next_date"
        )
        return valid_updates.filter(
            "NOT (stored_next <=> struct(next_date, next_close))"
        )


class LiveWindows(StreamJob):
    """Appends a lookback window for each bar that has finite measures and is newer than its ticker's latest bar.

    The state holds the last ``lookback`` accepted bars per ticker. Batches must arrive in ``feed_id`` order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lookback: int = LOOKBACK
    ) -> None:
        super().__init__(spark, folder)
        self._lookback = lookback
        schema = f"{_KEY_SCHEMA}, feed_id BIGINT, window_start TIMESTAMP_NTZ, x ARRAY<BINARY>"
        self._windows = self.table("windows", schema)
        self._state = self.table(
            "state",
            ", ".join([_KEY_SCHEMA, *(f"{name} FLOAT" for name in MEASURES)]),
            ["ticker"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_min_date(clean_feed(stream))
            .filter(all_finite(MEASURES))
            .select(*BAR_KEY, "feed_id", *MEASURES)
        )

    def result(self) -> DataFrame:
        return unpack_samples(self.packed_windows())

    def packed_windows(self) -> DataFrame:
        """Return the windows in their packed storage format, which is the fastest to score."""
        return self._windows.read()

    def process(self, batch: DataFrame, tag: str) -> None:
        if self._state.last_tag == tag:
            return
        state = self._state.read().join(
            batch.select("ticker").distinct(), "ticker", "left_semi"
        )
        new_bars = advancing_bars(
            batch, state.groupBy("ticker").agg(F.expr("max(date) AS last_date"))
        )
        bars = materialize(union_sources(new_bars, state), "accepted")
        windows = lookback_windows(bars, MEASURES, self._lookback, packed=True).filter(
            "feed_id IS NOT NULL"
        )
        merge_batch_once(self._windows, tag, lambda: windows)
        self._state.merge(latest_rows(bars, self._lookback), tag=tag)

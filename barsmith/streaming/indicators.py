"""Incrementally update indicators from a live feed without rereading the stored history for each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import indicators
from barsmith.operators.cleaning import dedup_keep_last, latest_rows
from barsmith.operators.feed import advancing_bars, clean_feed
from barsmith.operators.indicators import (
    add_indicators,
    output_columns,
    resume_indicators,
    state_columns,
)
from barsmith.schemas import BAR_KEY
from barsmith.sources.scratch import materialize, materialize_summary
from barsmith.streaming.job import StreamJob, merge_batch_once

RUNNING_INDICATORS = (
    indicators.ema(12),
    indicators.ema(26),
    indicators.macd(),
    indicators.rsi(),
    indicators.atr(),
    indicators.obv(),
    indicators.vpt(),
)
SNAPSHOT_INDICATORS = (
    indicators.sma(20),
    indicators.sma(50),
    indicators.volatility(20),
    indicators.volume_zscore(),
)

_KEY_SCHEMA = "ticker STRING, date TIMESTAMP_NTZ"


class RunningIndicators(StreamJob):
    """Appends smoothed and cumulative indicators for each bar that is newer than its ticker's latest bar.

    The state has one row per ticker, with its latest bar and running sums. Batches must arrive in ``feed_id`` order.
    They use the same operator as stored bars, so a batch skewed toward one ticker is still spread over many tasks.
    """

    _INPUTS = ("high", "low", "close", "volume")

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ) -> None:
        """Initialize the state from the bars in ``history``, which is read only if no state exists yet."""
        super().__init__(spark, folder)
        output_fields = _fields(output_columns(RUNNING_INDICATORS), "FLOAT")
        state_fields = _fields(state_columns(RUNNING_INDICATORS), "DOUBLE")
        self._rows = self.table(
            "indicators", f"{_KEY_SCHEMA}, feed_id BIGINT, {output_fields}"
        )
        self._state = self.table(
            "state",
            f"{_KEY_SCHEMA}, {_fields(self._INPUTS, 'FLOAT')}, {state_fields}",
            ["ticker"],
        )
        if history is not None and self._state.last_tag is None:
            indicators_df = resume_indicators(
                history.select(*BAR_KEY, *self._INPUTS), RUNNING_INDICATORS
            )
            self._state.replace_all(latest_rows(indicators_df, 1))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_feed(stream_df).select(*BAR_KEY, "feed_id", *self._INPUTS)

    def result(self) -> DataFrame:
        return self._rows.read()

    def process(self, batch_df: DataFrame, tag: str) -> None:
        if self._state.last_tag == tag:
            return
        state_df = materialize_summary(
            self._state.read().join(
                batch_df.select("ticker").distinct(), "ticker", "left_semi"
            )
        )
        new_bars_df = materialize(
            advancing_bars(
                batch_df, state_df.selectExpr("ticker", "date AS last_date")
            ),
            "accepted",
        )
        indicators_df = materialize(
            resume_indicators(new_bars_df, RUNNING_INDICATORS, state_df).filter(
                "feed_id IS NOT NULL"
            ),
            "rows",
        )
        merge_batch_once(self._rows, tag, lambda: indicators_df)
        self._state.merge(latest_rows(indicators_df, 1), tag=tag)


class RollingSnapshot(StreamJob):
    """Maintains one row per ticker with its latest rolling indicators, accounting for late bars and corrections.

    Each row also buffers enough recent bars to cover the longest window frame. Bars are never deleted, so a bar
    evicted from the buffer cannot affect later results.
    """

    _KEPT_BARS = 1 + max(indicator.history for indicator in SNAPSHOT_INDICATORS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        output_fields = _fields(output_columns(SNAPSHOT_INDICATORS), "FLOAT")
        recent_type = "ARRAY<STRUCT<date: TIMESTAMP_NTZ, close: FLOAT, volume: FLOAT, feed_id: BIGINT>>"
        self._snapshot = self.table(
            "snapshot",
            f"{_KEY_SCHEMA}, close FLOAT, {output_fields}, recent {recent_type}",
            ["ticker"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_feed(stream_df).select(*BAR_KEY, "close", "volume", "feed_id")

    def result(self) -> DataFrame:
        return self._snapshot.read().drop("recent")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        merge_batch_once(self._snapshot, tag, lambda: self._updated(batch_df))

    def _updated(self, batch_df: DataFrame) -> DataFrame:
        existing_df = self._snapshot.read().join(
            batch_df.select("ticker").distinct(), "ticker", "left_semi"
        )
        versions_df = batch_df.unionByName(
            existing_df.selectExpr("ticker", "inline(recent)")
        )
        recent_df = materialize(
            latest_rows(
                dedup_keep_last(versions_df, BAR_KEY, ["feed_id"]), self._KEPT_BARS
            ),
            "recent",
        )
        snapshot_columns = ", ".join(
            ["date", "close", *output_columns(SNAPSHOT_INDICATORS)]
        )
        return (
            add_indicators(recent_df, *SNAPSHOT_INDICATORS)
            .groupBy("ticker")
            .agg(
                F.expr(f"max_by(struct({snapshot_columns}), date) AS latest"),
                F.expr("collect_list(struct(date, close, volume, feed_id)) AS recent"),
            )
            .selectExpr("ticker", "latest.*", "recent")
        )


def _fields(names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)

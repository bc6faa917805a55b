"""Streaming aggregations for feed quality and training-run validation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numeric import INFINITY
from barsmith.operators.cleaning import MIN_DATE, is_missing, on_or_after
from barsmith.operators.metrics import EPOCH, validation_metrics
from barsmith.schemas import BAR_COLUMNS, MEASURES
from barsmith.sources.scratch import materialize
from barsmith.streaming.job import StreamJob, merge_batch_once

# Merge keys cannot be null. The placeholder is lowercase, so it cannot collide with an uppercased ticker.
_PLACEHOLDER_TICKER_SQL = "'none'"
_EPOCH_DAY_SQL = "unix_date(day)"


class FeedQuality(StreamJob):
    """Maintains message, ticker and data quality issue counts per arrival day, excluding redelivered messages.

    Late messages are never dropped. A redelivery has the same arrival time as the original message, so the
    deduplication state is partitioned by arrival day and each batch reads only the affected partitions.
    """

    _FAULTS = ("incomplete", "infinite", "nonpositive_close", "before_1990", "late")

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self._late_after_hours = late_after_hours
        faults_ddl = ", ".join(f"{name} BIGINT" for name in self._FAULTS)
        # Distinct counts are not additive, so store totals per day and ticker and roll them up by day.
        totals_ddl = f"messages BIGINT, {faults_ddl}"
        self._seen = self.table("seen", "day DATE, feed_id BIGINT", part=_EPOCH_DAY_SQL)
        self._tickers = self.table(
            "tickers",
            f"day DATE, symbol STRING, {totals_ddl}",
            ["day", "symbol"],
            part=_EPOCH_DAY_SQL,
        )
        self._days = self.table(
            "days", f"day DATE, messages BIGINT, tickers BIGINT, {faults_ddl}", ["day"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "feed_id",
            "date(received_at) AS day",
            f"coalesce(upper(ticker), {_PLACEHOLDER_TICKER_SQL}) AS symbol",
            f"{' OR '.join(is_missing(stream, name) for name in BAR_COLUMNS)} AS incomplete",
            f"{' OR '.join(f'abs({name}) = {INFINITY}' for name in MEASURES)} AS infinite",
            "close <= 0 AS nonpositive_close",
            f"NOT {on_or_after(MIN_DATE)} AS before_1990",
            f"received_at - INTERVAL {self._late_after_hours} HOURS > date AS late",
        )

    def result(self) -> DataFrame:
        return self._days.read()

    def process(self, batch: DataFrame, tag: str) -> None:
        if self._seen.last_tag == tag:
            return
        partitions = self._seen.parts_of(batch)
        min_feed_id = batch.selectExpr("coalesce(min(feed_id), 0)").first()[0]
        seen_ids = self._seen.read(partitions).filter(f"feed_id >= {min_feed_id}L")
        new_messages = materialize(
            batch.dropDuplicates(["feed_id"]).join(seen_ids, "feed_id", "left_anti"),
            "new",
        )
        sum_exprs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("messages", *self._FAULTS)
        ]
        increments = new_messages.selectExpr(
            "day",
            "symbol",
            "1L AS messages",
            *(f"bigint({name})" for name in self._FAULTS),
        )
        stored_totals = self._tickers.read(partitions).selectExpr(
            "*", "false AS changed"
        )
        grouped = stored_totals.union(increments.selectExpr("*", "true")).groupBy(
            "day", "symbol"
        )
        merge_batch_once(
            self._tickers,
            tag,
            lambda: grouped.agg(F.expr("any(changed) AS changed"), *sum_exprs).filter(
                "changed"
            ),
        )
        ticker_count = F.expr(
            f"count_if(symbol != {_PLACEHOLDER_TICKER_SQL}) AS tickers"
        )
        merge_batch_once(
            self._days,
            tag,
            lambda: self._tickers.read(partitions)
            .groupBy("day")
            .agg(ticker_count, *sum_exprs),
        )
        self._seen.merge(new_messages, tag=tag)


class ValidationMetrics(StreamJob):
    """Updates validation error and directional accuracy per run and epoch as predictions arrive.

    Spark's state store holds the aggregates. Each batch emits cumulative values, so the upsert is idempotent on replay.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "run_id BIGINT, epoch INT, samples BIGINT, non_finite BIGINT, val_mae DOUBLE, val_dir_acc DOUBLE"
        self._metrics = self.table("metrics", schema, EPOCH)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validation_metrics(stream)

    def result(self) -> DataFrame:
        return self._metrics.read()

    def process(self, batch: DataFrame, tag: str) -> None:
        self._metrics.merge(batch.repartition(1), tag=tag)

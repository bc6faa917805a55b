"""Look up adjacent rows in a stored table without shuffling it.

A ticker's next row is usually the next one in storage order. This assumption is validated on the few columns involved,
and mismatches are corrected with a broadcast join. Storage order affects performance, never the result.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barsmith.functions.frames import SERIES_WINDOW, lag, lead, rolling
from barsmith.functions.numeric import quote
from barsmith.operators.series import Series, join_per_series
from barsmith.schemas import BAR_KEY
from barsmith.settings import preferring
from barsmith.sources.scratch import materialize, materialize_summary, summarize


class ScanLayout(NamedTuple):
    """How tickers map to scan partitions. A *run* is consecutive rows of a ticker that one task reads in order.

    ``tickers`` records whether each ticker is a single run (``_is_whole``) and, if so, its partition ID (``_task``)
    and its sort position among that partition's tickers (``_place``).

    ``seams`` holds the keys of the rows near the boundaries of the other runs, if there are any. Each has its index
    within the ticker (``_row``), its ``_next_date``, and flags for whether it starts a run (``_starts``) and whether
    its window frame crosses the start of one (``_looks_across``).
    """

    tickers: DataFrame
    seams: DataFrame | None


def repeatable_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that keeps file scan partitioning stable, even if executors are added or removed."""
    return preferring(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )


def with_next_values(scan_df: DataFrame, value_cols: Sequence[str]) -> DataFrame | None:
    """Add ``next_date``, and ``next_<name>`` for each of ``value_cols``, from the ticker's next row in date order.

    ``scan_df`` must be a table scan, and the result must be computed within the same ``repeatable_scans`` block.
    Return ``None`` if a shuffle is required: too many rows are out of order, or a key is null or duplicated.
    """
    columns = ["date", *value_cols]
    with_next_df = _with_following_row(scan_df, columns)
    run_counts_df = with_next_df.filter("next_date IS NULL").groupBy("ticker").count()
    fragmented = summarize(run_counts_df.filter("count > 1").select("ticker"))
    if not fragmented.is_small or fragmented.table.filter("ticker IS NULL").take(1):
        return None
    if fragmented.table.isEmpty():
        return with_next_df
    candidates_df = materialize(
        join_per_series(with_next_df, fragmented, "left_semi").select(
            "ticker", *columns, "next_date"
        ),
        "keys",
    )
    lead_exprs = {f"_next_{name}": lead(name) for name in columns}
    actual_next_df = Series.of(candidates_df, after=1).with_columns(lead_exprs).result()
    mismatches = summarize(
        actual_next_df.filter("NOT (next_date <=> _next_date)").select(
            *BAR_KEY, *lead_exprs
        )
    )
    if not mismatches.is_small or mismatches.table.filter(
        "(date < _next_date) IS NOT TRUE"
    ).take(1):
        return None
    corrections = {
        f"next_{name}": F.expr(f"if(_next_date IS NULL, next_{name}, _next_{name})")
        for name in columns
    }
    joined_df = with_next_df.join(F.broadcast(mismatches.table), list(BAR_KEY), "left")
    return joined_df.withColumns(corrections).selectExpr(
        *map(quote, with_next_df.columns)
    )


def detect_scan_layout(scan_df: DataFrame, lookback: int) -> ScanLayout | None:
    """Detect how a scan's rows are partitioned, for window frames with ``lookback`` preceding rows.

    The layout is valid within the same ``repeatable_scans`` block. Return ``None`` if a shuffle is required: too
    many rows are out of order, or a key is null or duplicated.
    """
    keys_df = _with_following_row(scan_df.select(*BAR_KEY), ["date"])
    tickers_df = materialize_summary(
        keys_df.filter("next_date IS NULL")
        .selectExpr(
            "ticker",
            "spark_partition_id() AS _task",
            "monotonically_increasing_id() AS _place",
        )
        .groupBy("ticker")
        .agg(
            F.expr("count(ticker) = 1 AS _is_whole"),
            F.expr("min(_task) AS _task"),
            F.expr("min(_place) AS _place"),
        )
    )
    fragmented = summarize(tickers_df.filter("NOT _is_whole").select("ticker"))
    if not fragmented.is_small or fragmented.table.filter("ticker IS NULL").take(1):
        return None
    if fragmented.table.isEmpty():
        return ScanLayout(tickers_df, None)
    flag_exprs = {
        "_looks_across": rolling("max", "_starts", lookback) if lookback else "false",
        "_near_end": f"max(_ends) OVER ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND {max(lookback - 1, 0)} FOLLOWING)",
        "_faulty": "date IS NULL OR date <=> _next_date",
    }
    boundaries = summarize(
        Series.of(
            materialize(join_per_series(keys_df, fragmented, "left_semi"), "keys"),
            before=lookback + 1,
            after=lookback + 1,
        )
        .with_position("_row")
        .with_columns(
            {
                "_next_date": lead("date"),
                "_ends": f"(next_date = {lead('date')}) IS NOT TRUE",
            }
        )
        .with_columns({"_starts": lag("_ends", default="true")})
        .with_columns(flag_exprs)
        .result()
        .filter(" OR ".join(["_starts", *flag_exprs]))
        .select(*BAR_KEY, "_row", "_next_date", "_starts", "_looks_across", "_faulty")
    )
    return (
        ScanLayout(tickers_df, boundaries.table)
        if boundaries.is_small and not boundaries.table.filter("_faulty").take(1)
        else None
    )


def _with_following_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the values of the next row in the partition, if it has the same ticker and a later date."""
    next_schema = StructType(
        [StructField(f"next_{name}", df.schema[name].dataType) for name in columns]
    )

    def get_next_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            next_rows = pa.concat_arrays(
                [batch[1:], batch[-1:] if next_batch is None else next_batch[:1]]
            )
            same_ticker = pc.equal(batch.field("ticker"), next_rows.field("ticker"))
            has_next = pc.and_(
                same_ticker, pc.less(batch.field("date"), next_rows.field("date"))
            )
            values = [
                pc.if_else(has_next, next_rows.field(name), None) for name in columns
            ]
            yield pa.StructArray.from_arrays(values, next_schema.names)

    # The result depends on adjacent rows, so Catalyst must not push a filter or a join below the UDF.
    next_row = F.arrow_udf(get_next_values, next_schema).asNondeterministic()(
        F.struct("ticker", *columns)
    )
    return (
        df.drop(*next_schema.names)
        .withColumn("_following", next_row)
        .select("*", "_following.*")
        .drop("_following")
    )

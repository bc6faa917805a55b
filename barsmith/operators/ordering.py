"""Global row numbering, and the dataset splits and batches derived from it.

A global ``row_number`` would move every row to a single partition. Instead, rows are numbered within bounded segments,
and each segment is offset by the number of rows before it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import text
from barsmith.operators.quantiles import SKETCH_SIZE, approx_quantiles
from barsmith.operators.series import Series
from barsmith.schemas import BAR_KEY, SPLITS
from barsmith.sources.scratch import (
    Summary,
    materialize,
    materialize_summary,
    summarize,
)


@dataclass(frozen=True)
class Shares:
    """The fractions of the ordered rows assigned to training and validation. The remainder is the test split."""

    train: float = 0.8
    val: float = 0.1

    def __post_init__(self) -> None:
        if self.train < 0 or self.val < 0 or self.ends[1] > 1:
            raise ValueError(
                f"shares must be non-negative and add up to at most 1: {self}"
            )

    @property
    def ends(self) -> tuple[Fraction, Fraction]:
        """The exact cumulative fractions at which the training and validation splits end."""
        train = Fraction(str(self.train))
        val = Fraction(str(self.val))
        return train, train + val

    @property
    def levels(self) -> tuple[float, ...]:
        """The quantile levels at which the training and validation splits end."""
        return tuple(map(float, self.ends))

    def ranges(self, total: int) -> dict[str, range]:
        """Return the row index range of each split, given ``total`` rows."""
        bounds = [0, *(math.floor(total * end) for end in self.ends), total]
        return {
            name: range(start, stop)
            for name, start, stop in zip(SPLITS, bounds, bounds[1:])
        }

    def split_of(self, index: str, total: int) -> str:
        """Return the SQL expression that maps row ``index`` to its split, given ``total`` rows."""
        cases = " ".join(
            f"WHEN {index} < {indexes.stop}L THEN '{name}'"
            for name, indexes in self.ranges(total).items()
        )
        return f"CASE {cases} END"

    def split_within(self, index: str, total: str) -> str:
        """Like ``split_of``, but ``total`` is a column."""
        train_cond, val_cond = (
            f"{index} < {total} * {end.numerator} DIV {end.denominator}"
            for end in self.ends
        )
        return f"CASE WHEN {train_cond} THEN 'train' WHEN {val_cond} THEN 'val' ELSE 'test' END"


class Offsets(NamedTuple):
    """Each ticker's item count (``_items``) and global start index (``_offset``), plus the ``total`` item count."""

    tickers: Summary
    total: int

    def reaching_into(self, *ranges: range) -> "Offsets":
        """Filter to the tickers that overlap any of the index ranges."""
        overlaps = (
            f"_offset < {indexes.stop}L AND _offset + _items > {indexes.start}L"
            for indexes in ranges
        )
        return Offsets(self.tickers.narrowed(" OR ".join(overlaps)), self.total)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str = "row_idx",
    weight: str = "1L",
    total: int | None = None,
) -> DataFrame:
    """Add a 0-based global index sorted by ``order``, which must be unique. Each row advances it by ``weight``.

    Pass the row count as ``total`` to avoid an extra ``count()``.
    """
    series = Series.single(df, order, df.count() if total is None else total)
    return (
        series.with_running("sum", {name: weight})
        .with_columns({name: f"{name} - {weight}"})
        .result()
    )


def series_offsets(sizes: DataFrame | Summary) -> Offsets:
    """Compute cumulative ticker offsets in code-point order. ``sizes`` has one row per ticker, with its ``_items``."""
    sizes, is_small = summarize(sizes).narrowed("_items > 0")
    if not is_small:
        table = materialize(
            number_rows(sizes, ["ticker"], "_offset", weight="_items"), "offsets"
        )
        return Offsets(
            Summary(table, is_small),
            sizes.selectExpr("coalesce(sum(_items), 0)").collect()[0][0],
        )
    # A table that passed the size check will be broadcast anyway, so computing its offsets on the driver is faster.
    sorted_sizes = sizes.toArrow().sort_by("ticker")
    counts = sorted_sizes["_items"].to_numpy()
    table = sorted_sizes.append_column("_offset", pa.array(counts.cumsum() - counts))
    return Offsets(
        Summary(sizes.sparkSession.createDataFrame(table), is_small), int(counts.sum())
    )


def sort_series(df: DataFrame) -> DataFrame:
    """Add ``row_idx``, the global index in ticker and date order, and ``series_idx``, the index within the ticker."""
    return _with_row_indexes(df, _row_offsets(df).tickers)


def assign_splits(
    df: DataFrame, shares: Shares = Shares(), order: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Add ``row_idx`` and ``split``.

    The default order splits alphabetically by ticker, so the splits overlap in time; it also adds ``series_idx``.
    ``order=("date", "ticker")`` gives a chronological split.
    """
    if tuple(order) == BAR_KEY:
        offsets = _row_offsets(df)
        indexed_df = _with_row_indexes(df, offsets.tickers)
        total = offsets.total
    else:
        total = df.count()
        indexed_df = number_rows(df, order, total=total)
    return indexed_df.selectExpr("*", f"{shares.split_of('row_idx', total)} AS split")


def assign_batches(
    df: DataFrame,
    split: str,
    batch_size: int = 4096,
    seed: int | None = None,
    drop_last: bool = False,
    shares: Shares = Shares(),
) -> DataFrame:
    """Assign the rows of one split to batches, adding ``position``, ``batch_no`` and ``batch_rows``.

    With a ``seed`` the rows are first shuffled, in an order that depends only on the seed and their keys. With
    ``drop_last`` the rows of a partial last batch stay in the result with a null ``batch_no``.
    """
    if batch_size < 1:
        raise ValueError(f"a batch needs at least one row, not {batch_size}")
    offsets = _row_offsets(df)
    row_range = shares.ranges(offsets.total)[split]
    split_df = (
        _with_ordered_position(df, offsets, row_range)
        if seed is None or not row_range
        else _with_shuffled_position(df, offsets, row_range, seed)
    )
    total = len(row_range)
    in_full_batch = f"position < {total - total % batch_size}L"
    return split_df.selectExpr(
        "*",
        f"if({in_full_batch if drop_last else 'true'}, position DIV {batch_size}, NULL) AS batch_no",
        f"if({in_full_batch}, {batch_size}L, {total % batch_size}L) AS batch_rows",
    )


def date_quantiles(df: DataFrame, levels: Sequence[Fraction]) -> list[datetime | None]:
    """Return the exact date quantile at each level, counting duplicates, or ``None`` past the last row."""
    counts_df = materialize_summary(df.groupBy("date").agg(F.expr("count(*) AS _rows")))
    num_dates, total = counts_df.selectExpr(
        "count(*)", "coalesce(sum(_rows), 0)"
    ).first()
    ranks = [math.floor(total * level) for level in levels]
    indexed_df = number_rows(
        counts_df, ["date"], "_first", weight="_rows", total=num_dates
    )
    return list(
        indexed_df.selectExpr(
            *(f"min(date) FILTER (WHERE _first + _rows > {rank}L)" for rank in ranks)
        ).first()
    )


def approx_split_dates(
    df: DataFrame, shares: Shares = Shares(), sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Return two approximate cutoff dates and each split's exact row count. No date spans two splits."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    micros_df = df.selectExpr(f"timestampdiff(MICROSECOND, {epoch}, date) AS micros")
    estimate = approx_quantiles(
        micros_df, ["micros"], shares.levels, sketch_size
    ).first()
    cutoffs = estimate.quantiles if estimate else ["NULL", "NULL"]
    train_end, val_end = (
        f"timestampadd(MICROSECOND, {micros}, {epoch})" for micros in cutoffs
    )
    return df.selectExpr(
        "count(*) AS total_rows",
        f"{train_end} AS train_end",
        f"{val_end} AS val_end",
        f"count_if(date <= {train_end}) AS train_rows",
        f"count_if(date > {train_end} AND date <= {val_end}) AS val_rows",
        f"count_if(date > {val_end}) AS test_rows",
    )


def _row_offsets(df: DataFrame) -> Offsets:
    return series_offsets(df.groupBy("ticker").agg(F.expr("count(*) AS _items")))


def _with_ordered_position(
    df: DataFrame, offsets: Offsets, row_range: range
) -> DataFrame:
    """Return the rows in ``row_range`` with their ``position`` in it. Only tickers that overlap it are shuffled."""
    return (
        _with_row_indexes(df, offsets.reaching_into(row_range).tickers)
        .filter(f"row_idx >= {row_range.start}L AND row_idx < {row_range.stop}L")
        .selectExpr("*", f"row_idx - {row_range.start}L AS position")
        .drop("row_idx", "series_idx")
    )


def _with_shuffled_position(
    df: DataFrame, offsets: Offsets, row_range: range, seed: int
) -> DataFrame:
    """Return the rows in ``row_range`` with their ``position`` in a seeded random order.

    Rows are filtered by the range's first and last keys, so only the boundary tickers need row indexes.
    """
    bounds_df = _with_row_indexes(
        df.select(*BAR_KEY),
        offsets.reaching_into(row_range[:1], row_range[-1:]).tickers,
    )
    bounds_df = bounds_df.filter(
        f"row_idx IN ({row_range[0]}L, {row_range[-1]}L)"
    ).selectExpr("row_idx", "ticker", "string(date)")
    date_type = df.schema["date"].dataType.simpleString()
    boundary_keys = {
        index: f"struct({text(ticker)} AS ticker, CAST({text(date)} AS {date_type}) AS date)"
        for index, ticker, date in bounds_df.collect()
    }
    range_df = df.filter(
        f"struct(ticker, date) BETWEEN {boundary_keys[row_range[0]]} AND {boundary_keys[row_range[-1]]}"
    )
    hashed_df = range_df.selectExpr("*", f"xxhash64({seed}L, ticker, date) AS _draw")
    return number_rows(
        hashed_df, ["_draw", *BAR_KEY], "position", total=len(row_range)
    ).drop("_draw")


def _with_row_indexes(df: DataFrame, offsets: Summary) -> DataFrame:
    series = Series.of(df).join(offsets).with_position("series_idx")
    return (
        series.with_columns({"row_idx": "_offset + series_idx"})
        .drop("_items", "_offset")
        .result()
    )

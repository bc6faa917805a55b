"""Lookback windows: each row together with the rows that precede it in its series.

Windows multiply the data volume by their length, so they are built last, after any shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.frames import lag, lead, rolling
from barsmith.functions.numeric import all_finite, clip, log_change, quote
from barsmith.functions.tensors import pack_step
from barsmith.operators.cleaning import earlier_than, latest_rows
from barsmith.operators.labels import (
    LABEL_BOUND,
    NEXT_ROW,
    clipped_label,
    drop_unlabeled_tail,
)
from barsmith.operators.ordering import Offsets, Shares, series_offsets
from barsmith.operators.screening import (
    has_finite_values,
    has_valid_closes,
    has_min_rows,
)
from barsmith.operators.series import Series, join_per_series, profile_series
from barsmith.operators.stored_windows import windows_in_place
from barsmith.schemas import LABEL, MEASURES
from barsmith.sources.scratch import Summary

LOOKBACK = 30


def lookback_windows(
    df: DataFrame,
    columns: Sequence[str],
    lookback: int = LOOKBACK,
    gap: int = 1,
    packed: bool = False,
    finite_only: bool = False,
) -> DataFrame:
    """Return the rows that have a full window, with ``x``, ``window_start`` and ``window_end`` added.

    ``x`` holds ``columns`` for ``lookback`` rows, oldest first, ending ``gap`` rows before the current row. The
    current row is excluded by default; ``gap=0`` includes it. Time steps are arrays, or ``packed`` for storage.
    With ``finite_only``, rows whose window contains a null, NaN or infinite value are dropped.
    """
    series = Series.of(
        _with_steps(df, columns, packed), before=_preceding_row_count(lookback, gap)
    )
    return (_finite_windows if finite_only else _full_windows)(
        series, lookback, gap
    ).drop("_finite")


def labeled_windows(
    bars: DataFrame,
    columns: Sequence[str] = MEASURES,
    lookback: int = LOOKBACK,
    min_rows: int = 60,
) -> DataFrame:
    """Build windows of unscaled bars with label ``y``, for tickers with enough rows and no invalid values."""
    is_valid = f"{has_min_rows(min_rows)} AND {has_finite_values(columns)} AND {has_valid_closes()}"
    series = Series.of(bars, before=lookback, after=1, keep=is_valid).with_columns(
        {"_step": _step_sql(columns), **NEXT_ROW}
    )
    return drop_unlabeled_tail(_full_windows(series, lookback, gap=1)).selectExpr(
        "ticker",
        "date",
        "window_start",
        "window_end",
        "x",
        f"float({clipped_label()}) AS y",
    )


def compute_sample_offsets(
    profile: Summary, lookback: int = LOOKBACK, gap: int = 1
) -> Offsets:
    """Compute the global sample offset of each retained ticker in a ``profile_series`` result."""
    return series_offsets(
        profile.narrowed(
            "_kept",
            "ticker",
            f"_rows - {_preceding_row_count(lookback, gap)} AS _items",
        )
    )


def build_indexed_samples(
    df: DataFrame,
    features: Sequence[str],
    profile: Summary,
    offsets: Offsets,
    lookback: int = LOOKBACK,
    gap: int = 1,
    split_ratios: Shares = Shares(),
    in_place: bool = False,
) -> DataFrame:
    """Build samples from labeled rows, each with an index, a split, a packed window ``x`` and a label ``y``.

    ``in_place`` avoids shuffling a stored table that meets the requirements of ``neighbours.detect_scan_layout``.
    """
    preceding_rows = _preceding_row_count(lookback, gap)
    split_expr = f"{split_ratios.split_of('sample_idx', offsets.total)} AS split"
    if (
        in_place
        and (
            windows := windows_in_place(df, features, lookback, preceding_rows, offsets)
        )
        is not None
    ):
        return windows.selectExpr("ticker", "date", "sample_idx", "x", "y", split_expr)
    steps_df = df.select(
        "ticker",
        "date",
        F.expr(f"float({LABEL}) AS y"),
        _packed_step(features).alias("_step"),
    )
    return (
        Series.of(steps_df, before=preceding_rows, profile=profile)
        .join(offsets.tickers)
        .with_position("_row")
        .with_columns({"x": rolling("collect_list", "_step", lookback, gap)})
        .result()
        .filter(f"_row >= {preceding_rows}")
        .selectExpr(
            "ticker",
            "date",
            f"_offset + _row - {preceding_rows} AS sample_idx",
            "x",
            "y",
        )
        .selectExpr("*", split_expr)
    )


def build_time_split_samples(
    df: DataFrame,
    features: Sequence[str],
    val_start: datetime | None,
    test_start: datetime | None,
    lookback: int = LOOKBACK,
    gap: int = 1,
    in_place: bool = False,
) -> DataFrame:
    """Build samples from labeled rows and split them by date. A start of ``None`` means that split never begins.

    Each ticker's last 'train' and last 'val' samples are dropped, because their labels could leak data from the next
    split. Windows with non-finite values are also dropped. See ``build_indexed_samples`` for ``in_place``.
    """
    split_expr, next_split_expr = (
        f"if({earlier_than(val_start, date_column)}, 'train', if({earlier_than(test_start, date_column)}, 'val', 'test'))"
        for date_column in ("date", "_next_date")
    )
    if (
        in_place
        and (
            windows := windows_in_place(
                df, features, lookback, _preceding_row_count(lookback, gap)
            )
        )
        is not None
    ):
        valid_windows = windows.filter(
            f"_finite AND {split_expr} IN ('test', if(_next_date IS NULL, NULL, {next_split_expr}))"
        )
        return valid_windows.selectExpr(
            "ticker", "date", "x", "y", f"{split_expr} AS split"
        )
    steps_df = _with_steps(df, features, packed=True).selectExpr(
        "ticker",
        "date",
        f"float({LABEL}) AS y",
        f"{split_expr} AS split",
        "_step",
        "_finite",
    )
    series = Series.of(
        steps_df, before=_preceding_row_count(lookback, gap), after=1
    ).with_columns({"_next_split": lead("split")})
    windows = _finite_windows(series, lookback, gap).filter(
        "split IN ('test', _next_split)"
    )
    return windows.select("ticker", "date", "x", "y", "split")


def get_full_window_keys(
    df: DataFrame, lookback: int = LOOKBACK, gap: int = 1
) -> DataFrame:
    """Return the keys of rows that have a full window. Only each ticker's first rows are shuffled to find them."""
    keys = df.select("ticker", "date")
    numbered_df = keys.selectExpr(
        "*", "row_number() OVER (PARTITION BY ticker ORDER BY date) AS _row"
    )
    first_dates = numbered_df.filter(
        f"_row = {_preceding_row_count(lookback, gap) + 1}"
    ).selectExpr("ticker", "date AS _first")
    return join_per_series(keys, first_dates).filter("date >= _first").drop("_first")


def build_return_samples(
    bars: DataFrame,
    lookback: int = LOOKBACK,
    split_ratios: Shares = Shares(),
    split_each_ticker: bool = False,
) -> DataFrame:
    """Build samples of clipped log returns only, for tickers whose closes are all finite and positive.

    For the bar at ``t``, ``x`` holds the returns ending at bars ``t - lookback`` to ``t - 1``, ``last_return`` is
    the latest of these, and ``y`` is the return ending at bar ``t + 1``. Splits are assigned across all samples in
    ticker and date order, or within each ticker if ``split_each_ticker`` is set.
    """
    closes = bars.select("ticker", "date", "close")
    first_sample_row = lookback + 1
    profile = profile_series(closes, has_valid_closes())
    offsets = series_offsets(
        profile.narrowed("_kept", "ticker", f"_rows - {first_sample_row + 1} AS _items")
    )
    index_in_ticker = f"(_row - {first_sample_row})"
    split_expr = (
        split_ratios.split_within(index_in_ticker, "_items")
        if split_each_ticker
        else split_ratios.split_of(f"_offset + {index_in_ticker}", offsets.total)
    )
    return (
        Series.of(
            closes, before=first_sample_row, after=1, profile=profile, narrow=True
        )
        .join(offsets.tickers)
        .with_position("_row")
        .with_columns({"_previous": lag("close"), **NEXT_ROW})
        .with_columns({"_return": log_change("_previous", "close")})
        .with_columns({"_return": clip("_return", LABEL_BOUND)})
        .with_columns(
            {
                "x": rolling("collect_list", "_return", lookback, gap=1),
                "last_return": lag("_return"),
            }
        )
        .result()
        .filter(f"{index_in_ticker} BETWEEN 0 AND _items - 1")
        .selectExpr(
            "ticker",
            "date",
            f"{split_expr} AS split",
            "x",
            "last_return",
            f"{clipped_label()} AS y",
        )
    )


def get_latest_windows(
    df: DataFrame, columns: Sequence[str], lookback: int = LOOKBACK
) -> DataFrame:
    """Return the window ending at each ticker's last row, unless it is incomplete or has non-finite values."""
    return (
        latest_rows(df, lookback)
        .groupBy("ticker")
        .agg(
            F.expr("min(date) AS window_start"),
            F.expr("max(date) AS window_end"),
            F.expr(
                f"sort_array(collect_list(struct(date, {_step_sql(columns)} AS step))).step AS x"
            ),
            F.expr(
                f"{has_min_rows(lookback)} AND {has_finite_values(columns)} AS _usable"
            ),
        )
        .filter("_usable")
        .drop("_usable")
    )


def _preceding_row_count(lookback: int, gap: int) -> int:
    if lookback < 1 or gap < 0:
        raise ValueError(
            f"a window needs a positive length and no negative gap, not {lookback} and {gap}"
        )
    return lookback + gap - 1


def _step_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(map(quote, columns))})"


def _packed_step(columns: Sequence[str]) -> Column:
    return pack_step(F.expr(f"CAST({_step_sql(columns)} AS ARRAY<FLOAT>)"))


def _with_steps(df: DataFrame, columns: Sequence[str], packed: bool) -> DataFrame:
    step = _packed_step(columns) if packed else F.expr(_step_sql(columns))
    return df.withColumns({"_step": step, "_finite": F.expr(all_finite(columns))})


def _finite_windows(series: Series, lookback: int, gap: int) -> DataFrame:
    flagged_series = series.with_columns(
        {"_finite": rolling("min", "_finite", lookback, gap)}
    )
    return _full_windows(flagged_series, lookback, gap).filter("_finite")


def _full_windows(series: Series, lookback: int, gap: int) -> DataFrame:
    window_columns = {
        "window_start": lag("date", _preceding_row_count(lookback, gap)),
        "window_end": lag("date", gap),
        "x": rolling("collect_list", "_step", lookback, gap),
    }
    return (
        series.with_columns(window_columns)
        .drop("_step")
        .result()
        .filter("window_start IS NOT NULL")
    )

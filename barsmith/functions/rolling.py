"""Rolling sums, standard deviations and maxima computed from block-level partial aggregates.

Spark recomputes a sliding frame for every row, so a 50-row average costs 50 aggregate updates per row. Here a
helper column pre-aggregates the last few rows, and each frame combines a few lags of that column. This halves
the runtime and, unlike subtracting cumulative sums, prevents values outside the frame from affecting the result.

The input column must be a non-null DOUBLE. The result is NaN if the frame is incomplete or contains a NaN.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

from barsmith.functions.frames import lag
from barsmith.functions.numeric import NAN

_MIN_BLOCK_ROWS = 5


class RollingExpression(NamedTuple):
    """A SQL expression and its helper columns. Add the columns in ``blocks`` before evaluating ``sql``."""

    blocks: dict[str, str]
    sql: str


def rolling_sum(column: str, n: int) -> RollingExpression:
    """Return the sum of the last ``n`` values."""
    block_size, block_lags, row_lags = _split_frame_into_blocks(n)
    block_col = f"{column}_block_sum_{block_size}"
    terms = [*_lags(block_col, block_lags), *_lags(column, row_lags)]
    return RollingExpression(
        {block_col: _sum_terms(_lags(column, range(block_size)))}, _sum_terms(terms)
    )


def rolling_mean(column: str, n: int) -> RollingExpression:
    """Return the mean of the last ``n`` values."""
    blocks, sum_expr = rolling_sum(column, n)
    return RollingExpression(blocks, f"({sum_expr} / {n})")


def rolling_max(column: str, n: int) -> RollingExpression:
    """Return the maximum of the last ``n`` values."""
    block_size, block_lags, _ = _split_frame_into_blocks(n)
    block_col = f"{column}_block_max_{block_size}"
    offsets = sorted({*block_lags, n - block_size})
    return RollingExpression(
        {block_col: _greatest(_lags(column, range(block_size)))},
        _greatest(_lags(block_col, offsets)),
    )


def rolling_squared_diffs(column: str, n: int) -> RollingExpression:
    """Return the sum of squared differences between the last ``n`` values and the current value.

    Centering on a value inside the frame avoids the catastrophic cancellation of a naive sum of squares.
    """
    block_size, block_lags, row_lags = _split_frame_into_blocks(n)
    sum_col = f"{column}_block_sum_{block_size}"
    squares_col = f"{column}_block_squares_{block_size}"
    terms = [squares_col]
    for offset in block_lags[1:]:
        # Re-centering a block from its last value a to b adds (a - b) * (2 * block_sum - block_size * (a + b)).
        block_last, block_sum, block_squares = (
            lag(name, offset, NAN) for name in (column, sum_col, squares_col)
        )
        terms.append(
            f"{block_squares} + ({block_last} - {column}) * (2 * {block_sum} - {block_size} * ({block_last} + {column}))"
        )
    terms += _squared_distances(column, row_lags)
    squares_expr = _sum_terms(_squared_distances(column, range(1, block_size)))
    return RollingExpression(
        rolling_sum(column, n).blocks | {squares_col: squares_expr}, _sum_terms(terms)
    )


def rolling_stddev(
    column: str, mean: str, squared_diffs: str, n: int, sample: bool
) -> str:
    """Return the standard deviation of an ``n``-row frame from its ``rolling_mean`` and ``rolling_squared_diffs``."""
    squared_deviations = f"abs({squared_diffs} - {n} * pow({mean} - {column}, 2))"
    return f"sqrt(try_divide({squared_deviations}, {n - 1 if sample else n}))"


def _split_frame_into_blocks(n: int) -> tuple[int, range, range]:
    """Return the block size, full-block lag offsets and remaining-row lag offsets for an ``n``-row frame."""
    if n < 1:
        raise ValueError(f"a rolling frame needs at least one row, not {n}")
    block_size = min(n, max(_MIN_BLOCK_ROWS, math.isqrt(n // 2)))
    covered_rows = n - n % block_size
    return block_size, range(0, covered_rows, block_size), range(covered_rows, n)


def _lags(column: str, offsets: Iterable[int]) -> list[str]:
    return [lag(column, offset, NAN) if offset else column for offset in offsets]


def _squared_distances(column: str, offsets: Iterable[int]) -> list[str]:
    return [f"pow({value} - {column}, 2)" for value in _lags(column, offsets)]


def _sum_terms(terms: list[str]) -> str:
    return f"({' + '.join(terms) or 0})"


def _greatest(terms: list[str]) -> str:
    return terms[0] if len(terms) == 1 else f"greatest({', '.join(terms)})"

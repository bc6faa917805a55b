"""Floating-point expressions with explicit handling of null, NaN and infinity.

Spark orders NaN above infinity, so ``NaN > 0`` is true and ``least(NaN, 1)`` is 1. These helpers prevent such values
from being treated as valid numbers.
"""

from collections.abc import Iterable

NAN = "double('NaN')"
INFINITY = "float('Infinity')"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a DOUBLE literal that represents ``value`` exactly."""
    return f"double('{float(value)!r}')"


def finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < {INFINITY}, false)"


def all_finite(columns: Iterable[str]) -> str:
    """Check that all the given columns are finite."""
    predicate = " AND ".join(f"abs({quote(name)}) < {INFINITY}" for name in columns)
    return f"coalesce({predicate or 'true'}, false)"


def is_null_or_nan(value: str) -> str:
    """Check whether the value is null or NaN. Infinity does not count as missing."""
    return f"({value} IS NULL OR isnan({value}))"


def is_positive(value: str) -> str:
    """Check that the value is positive, including positive infinity. Null and NaN evaluate to false."""
    return f"coalesce({value} > 0 AND NOT isnan({value}), false)"


def is_valid_price(value: str) -> str:
    """Check that the value is finite and positive, so its logarithm is defined."""
    return f"coalesce({value} > 0 AND {value} < {INFINITY}, false)"


def finite_or_nan(value: str) -> str:
    """Cast to DOUBLE, mapping null and non-finite values to NaN. Unlike null, NaN propagates through sums and means."""
    return f"coalesce(if(abs({value}) < {INFINITY}, double({value}), NULL), {NAN})"


def float_or_null(value: str) -> str:
    """Cast to FLOAT, returning null if the result is not finite."""
    return f"if(abs(float({value})) < {INFINITY}, float({value}), NULL)"


def clip(value: str, bound: float) -> str:
    """Clip the value to ``[-bound, bound]``, preserving null and NaN."""
    upper, lower = double(bound), double(-bound)
    return (
        f"CASE WHEN {value} > {upper} AND NOT isnan({value}) THEN {upper} "
        f"WHEN {value} < {lower} THEN {lower} ELSE {value} END"
    )


def log_change(start: str, end: str) -> str:
    """Return the log return ``ln(end) - ln(start)`` in double precision, or null if either price is invalid."""
    return f"if({is_valid_price(start)} AND {is_valid_price(end)}, ln({end}) - ln({start}), NULL)"

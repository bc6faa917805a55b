"""Validation rules that filter entire series. A single invalid row excludes its ticker.

Each rule is an aggregate predicate over a ticker's rows. It is evaluated with partial aggregation, and only the
failing tickers are joined back.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import all_finite, finite, quote, is_valid_price
from barsmith.functions.text import text
from barsmith.operators.cleaning import MIN_DATE, on_or_after
from barsmith.operators.scan import split_runs
from barsmith.operators.series import filter_series
from barsmith.schemas import MEASURES


def has_min_rows(min_rows: int) -> str:
    """Build a rule that requires at least ``min_rows`` rows in the series."""
    return f"count(*) >= {min_rows}"


def has_no_nonpositive_values(column: str = "close") -> str:
    """Build a rule that rejects zero or negative values in ``column``. Null and NaN values pass."""
    return f"count_if({quote(column)} <= 0) = 0"


def has_finite_labels() -> str:
    """Build a rule that requires a finite forward log return on every row except the last."""
    return f"(count(*) < 2 OR bool_and({is_valid_price('close')}))"


def has_finite_values(columns: Sequence[str]) -> str:
    """Build a rule that rejects null, NaN or infinite values in ``columns``."""
    return f"bool_and({all_finite(columns)})"


def has_valid_closes() -> str:
    """Build a rule that requires every close to be finite and positive."""
    return f"bool_and({is_valid_price('close')})"


def first_failed_rule(rules: Mapping[str, str]) -> str:
    """Build a SQL expression for the name of the first rule that is not true, or 'ok' if all pass."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {text(name)}" for name, rule in rules.items()
    )
    return f"CASE {cases} ELSE 'ok' END"


def drop_short_series(df: DataFrame, min_rows: int) -> DataFrame:
    """Drop every ticker with fewer than ``min_rows`` rows."""
    return filter_series(df, has_min_rows(min_rows))


def drop_short_contiguous_series(df: DataFrame, min_rows: int) -> DataFrame:
    """Single-pass version of ``drop_short_series``. Requires each ticker's rows to be contiguous."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_ticker, row_count, buffer = None, 0, []
        for batch in batches:
            valid_runs = []
            for ticker, run in split_runs(batch, ["ticker"]):
                if ticker != current_ticker:
                    current_ticker, row_count, buffer = ticker, 0, []
                row_count += len(run)
                buffer.append(run)
                if row_count >= min_rows:
                    valid_runs += buffer
                    buffer = []
            if valid_runs:
                yield pa.concat_batches(valid_runs)

    return df.mapInArrow(filter_partition, df.schema)


def drop_nonpositive_series(df: DataFrame, column: str = "close") -> DataFrame:
    """Drop every ticker with a zero or negative value in ``column``."""
    return filter_series(df, has_no_nonpositive_values(column))


def drop_invalid_label_series(df: DataFrame) -> DataFrame:
    """Drop every ticker that would have a non-finite label on any row except its last."""
    return filter_series(df, has_finite_labels())


def drop_non_finite_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop every ticker with a null, NaN or infinite value in any of ``columns``."""
    return filter_series(df, has_finite_values(columns))


def screen_series(
    bars: DataFrame, min_rows: int = 120, min_date: str = MIN_DATE
) -> DataFrame:
    """Return each ticker's row count, date range and first failed rule (or 'ok') for bars on or after ``min_date``."""
    verdict_expr = first_failed_rule(
        {
            "short": f"count_if(_counted) >= {min_rows}",
            "nonpositive_close": "count_if(_counted AND close <= 0) = 0",
            "bad_label": f"count_if(_counted AND NOT {finite('close')}) = 0",
            "non_finite": f"count_if(_counted AND NOT {all_finite(MEASURES)}) = 0",
        }
    )
    return (
        bars.selectExpr("*", f"{on_or_after(min_date)} AS _counted")
        .groupBy("ticker")
        .agg(
            F.expr("count_if(_counted) AS bar_rows"),
            F.expr("min(date) FILTER (WHERE _counted) AS first_date"),
            F.expr("max(date) FILTER (WHERE _counted) AS last_date"),
            F.expr(f"{verdict_expr} AS verdict"),
        )
    )

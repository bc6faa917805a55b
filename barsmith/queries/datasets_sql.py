"""DuckDB reference SQL for the scaling, window and split queries."""

from collections.abc import Sequence

from barsmith.queries.indicators_sql import as_float, with_next_bar
from barsmith.schemas import MEASURES

STEP = f"[{', '.join(MEASURES)}]"


def all_finite(columns: Sequence[str] = MEASURES) -> str:
    """Return a SQL predicate that is true when every column is finite."""
    return (
        "coalesce(" + " AND ".join(f"isfinite({name})" for name in columns) + ", false)"
    )


def split_of(index: str, total: str) -> str:
    """Return a SQL expression that assigns a split to row ``index`` out of ``total`` rows."""
    return f"""CASE WHEN {index} < {total} * 8 // 10 THEN 'train'
                    WHEN {index} < {total} * 9 // 10 THEN 'val' ELSE 'test' END"""


def scaler(relation: str, columns: Sequence[str]) -> str:
    """Return a subquery that computes the quartiles and interquartile range of each column."""
    return f"""(
        SELECT feature,
               quantile_cont(value::DOUBLE, 0.25) AS q25,
               quantile_cont(value::DOUBLE, 0.5) AS median,
               quantile_cont(value::DOUBLE, 0.75) AS q75,
               CASE WHEN q75 = q25 THEN 1e-6 ELSE q75 - q25 END AS iqr
        FROM (SELECT {", ".join(columns)} FROM {relation}) UNPIVOT (value FOR feature IN ({", ".join(columns)}))
        GROUP BY feature)"""


def scaled(columns: Sequence[str]) -> str:
    """Return a select list that scales the columns using the ``stats`` table. Non-finite FLOAT results become null."""
    formula = "({0} - (SELECT median FROM stats WHERE feature = '{0}')) / (SELECT iqr FROM stats WHERE feature = '{0}')"
    return ", ".join(f"{as_float(formula.format(name))} AS {name}" for name in columns)


def filter_series_sql(relation: str, condition: str) -> str:
    """Return a subquery that keeps only tickers whose rows all satisfy ``condition``."""
    return f"(SELECT * FROM {relation} QUALIFY bool_and({condition}) OVER (PARTITION BY ticker))"


def _with_index_and_split(relation: str, order_by: str) -> str:
    split_expr = split_of("row_idx", "count(*) OVER ()")
    return f"(SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS row_idx, {split_expr} AS split FROM {relation})"


_FINITE_BARS = filter_series_sql("bars", all_finite())

ROBUST_SCALE = f"""
    WITH stats AS {scaler(_FINITE_BARS, MEASURES)}
    SELECT * FROM {filter_series_sql(f"(SELECT ticker, date, {scaled(MEASURES)} FROM {_FINITE_BARS})", all_finite())}"""

TRAIN_ONLY_SCALING = f"""
    WITH numbered AS {_with_index_and_split(_FINITE_BARS, "date, ticker")},
    stats AS {scaler("numbered WHERE split = 'train'", MEASURES)}
    SELECT ticker, date, split, {scaled(MEASURES)} FROM numbered"""

LOOKBACK_WINDOWS = f"""
    SELECT ticker, date, lag(date, 30) OVER w AS window_start, lag(date) OVER w AS window_end,
           list({STEP}) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x, label::FLOAT AS y
    FROM {with_next_bar(filter_series_sql("bars", f"{all_finite()} AND close > 0"))}
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY count(*) OVER (PARTITION BY ticker) >= 60 AND window_start IS NOT NULL AND next_date IS NOT NULL"""

ORDERED_SPLIT = f"""
    SELECT ticker, date, row_idx, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS series_idx, split
    FROM {_with_index_and_split("bars", "ticker, date")}"""

CHRONOLOGICAL_SPLIT = f"SELECT ticker, date, row_idx, split FROM {_with_index_and_split('bars', 'date, ticker')}"

VALIDATION_BATCHES = f"""
    SELECT *, count(*) OVER (PARTITION BY batch_no) AS batch_rows
    FROM (
        SELECT ticker, date, row_idx - min(row_idx) OVER () AS position, position // 1024 AS batch_no
        FROM {_with_index_and_split("bars", "ticker, date")} WHERE split = 'val')"""

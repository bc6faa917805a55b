"""Row-level cleaning and schema conformance."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from barsmith.errors import DataError
from barsmith.functions.numeric import INFINITY, is_null_or_nan, quote
from barsmith.functions.text import ISO_FORMATS, parse_date, parse_number
from barsmith.schemas import LABEL, MEASURES

# Earlier dates are assumed to be placeholders or too old for training.
MIN_DATE = "1990-01-01"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``DataError`` if any required column is missing."""
    missing_columns = [name for name in required if name not in df.columns]
    if missing_columns:
        raise DataError(f"the table lacks these columns: {', '.join(missing_columns)}")
    return df


def resolve_date_column(df: DataFrame) -> DataFrame:
    """Rename ``Date`` to ``date`` if present. Raise ``DataError`` if neither column exists."""
    return require_columns(
        df.withColumnRenamed("Date", "date") if "Date" in df.columns else df, ["date"]
    )


def coerce_dates(df: DataFrame, formats: Sequence[str] = ISO_FORMATS) -> DataFrame:
    """Convert ``date`` to TIMESTAMP_NTZ. Strings that match none of the formats become null."""
    data_type = df.schema["date"].dataType
    if isinstance(data_type, TimestampNTZType):
        return df
    date_expr = (
        parse_date("trim(date)", formats)
        if isinstance(data_type, StringType)
        else "CAST(date AS TIMESTAMP_NTZ)"
    )
    return df.withColumn("date", F.expr(date_expr))


def coerce_numeric(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Parse the string columns in ``columns`` as DOUBLE. Non-numeric values become null."""
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns(
        {name: F.expr(parse_number(f"trim({quote(name)})")) for name in string_columns}
    )


def downcast_floats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast the given columns to FLOAT. Defaults to all DOUBLE columns."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, DoubleType)
        ]
    return df.withColumns({name: F.expr(f"float({quote(name)})") for name in columns})


def on_or_after(min_date: str) -> str:
    """Return a SQL predicate matching rows dated on or after ``min_date``."""
    return f"date >= TIMESTAMP_NTZ '{datetime.fromisoformat(min_date)}'"


def earlier_than(cutoff: datetime | None, column: str = "date") -> str:
    """Return a SQL predicate matching rows dated before ``cutoff``, or all rows if ``cutoff`` is None."""
    return f"{column} < TIMESTAMP_NTZ '{cutoff}'" if cutoff else "true"


def filter_min_date(df: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """Keep rows dated on or after ``min_date``. Rows with a null date are dropped."""
    return df.where(on_or_after(min_date))


def is_missing(df: DataFrame, column: str) -> str:
    """Return a SQL predicate that checks a column for null, and also for NaN if it is floating-point."""
    return (
        is_null_or_nan(quote(column))
        if column in float_columns(df)
        else f"({quote(column)} IS NULL)"
    )


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = ("date", *MEASURES)
) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN. Infinite and negative values are kept."""
    return df.where(" AND ".join(f"NOT {is_missing(df, name)}" for name in columns))


def drop_non_finite_rows(df: DataFrame) -> DataFrame:
    """Drop rows where any column is null, NaN or infinite."""
    float_names = float_columns(df)
    not_null_checks = [
        f"{quote(name)} IS NOT NULL" for name in df.columns if name not in float_names
    ]
    finite_checks = [f"abs({quote(name)}) < {INFINITY}" for name in float_names]
    return df.where(" AND ".join([*not_null_checks, *finite_checks]))


def float_columns(df: DataFrame) -> list[str]:
    """Return the FLOAT and DOUBLE column names in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def feature_columns(df: DataFrame, target: str = LABEL) -> list[str]:
    """Return the numeric column names in schema order, excluding the target and any stored pandas index."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in numeric_columns
        if name != target and not name.startswith("__index_level_")
    ]


def select_features(df: DataFrame, target: str = LABEL) -> DataFrame:
    """Select the key, feature and target columns."""
    return df.selectExpr(
        "ticker", "date", *map(quote, [*feature_columns(df, target), target])
    )


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Rows are reduced map-side before the shuffle."""
    window_spec = f"PARTITION BY {', '.join(map(quote, keys))} ORDER BY {', '.join(f'{quote(name)} DESC' for name in order_by)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _age")
        .where("_age = 1")
        .drop("_age")
    )


def latest_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` rows per ticker. The limit is also applied map-side before the shuffle."""
    ranked_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS _age"
    )
    return ranked_df.where(f"_age <= {num_rows}").drop("_age")

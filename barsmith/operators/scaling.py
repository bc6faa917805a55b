"""Robust scaling: centre each feature on its median and divide by its interquartile range.

Fit and transform are separate steps, and the statistics are an ordinary DataFrame with one row per feature. They can
be fitted on any subset of rows, stored, and applied later.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from barsmith.functions.numeric import double, quote
from barsmith.operators.quantiles import (
    SKETCH_SIZE,
    approx_quantiles,
    exact_quantiles,
    exact_quantiles_by_subset,
)
from barsmith.sources.tables import create_local_dataframe

# Replaces an interquartile range of exactly 0 to avoid division by zero.
MIN_IQR = 1e-6
QUARTILES = (0.25, 0.5, 0.75)
SCALER = "feature STRING, q25 DOUBLE, median DOUBLE, q75 DOUBLE, iqr DOUBLE"


def robust_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles and interquartile range of each column's finite values."""
    return _scaler(df.sparkSession, exact_quantiles(df, columns, QUARTILES))


def robust_stats_by_subset(
    df: DataFrame, predicates: Sequence[str], columns: Sequence[str]
) -> list[DataFrame]:
    """Compute ``robust_stats`` for the rows matching each of ``predicates``, sharing the table scans."""
    return [
        _scaler(df.sparkSession, quartiles)
        for quartiles in exact_quantiles_by_subset(df, predicates, columns, QUARTILES)
    ]


def approx_robust_stats(
    df: DataFrame, columns: Sequence[str], sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Estimate ``robust_stats`` in a single pass, and include each column's ``value_count``."""
    quartile_exprs = (
        f"double(quantiles[{index}]) AS {name}"
        for index, name in enumerate(("q25", "median", "q75"))
    )
    return (
        approx_quantiles(df, columns, QUARTILES, sketch_size)
        .selectExpr("name AS feature", "value_count", *quartile_exprs)
        .selectExpr("*", f"if(q75 = q25, {double(MIN_IQR)}, q75 - q25) AS iqr")
    )


def robust_scale(
    df: DataFrame, stats: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scale ``columns`` (by default, every feature in ``stats``) to ``(value - median) / iqr`` as FLOAT.

    Outliers are not clipped, so a result can overflow to infinity. A column without statistics becomes null.
    """
    scaled_exprs = {
        row.feature: scaled_value(quote(row.feature), row) for row in stats.collect()
    }
    return df.withColumns(
        {
            name: F.expr(scaled_exprs.get(name, "float(NULL)"))
            for name in columns or scaled_exprs
        }
    )


def scaled_value(value_expr: str, stats: Row, sql_type: str = "float") -> str:
    """Build a SQL expression that scales a value using one feature's statistics."""
    return f"{sql_type}(({value_expr} - {double(stats.median)}) / {double(stats.iqr)})"


def find_overflow_prone_features(df: DataFrame, stats: DataFrame) -> list[str]:
    """Return the features whose finite values can overflow when scaled. FLOAT features whose range shrinks are safe."""
    float32_max = float(np.finfo(np.float32).max)
    return [
        row.feature
        for row in stats.select("feature", "median", "iqr").collect()
        if not isinstance(df.schema[row.feature].dataType, FloatType)
        or float32_max + abs(row.median) > float32_max * row.iqr
    ]


def _scaler(spark: SparkSession, quartiles: dict[str, list[float]]) -> DataFrame:
    rows = [
        (name, q25, median, q75, (q75 - q25) or MIN_IQR)
        for name, (q25, median, q75) in quartiles.items()
    ]
    return create_local_dataframe(spark, rows, SCALER)

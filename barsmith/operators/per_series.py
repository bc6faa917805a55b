"""Apply a user-defined pandas function to each series."""

from collections.abc import Callable
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.operators.scan import ScanAccumulator, scan_series
from barsmith.operators.screening import has_min_rows
from barsmith.operators.series import IS_PRIMARY_ROW, SEGMENT, Series, filter_series


def apply_per_series(
    df: DataFrame,
    fn: Callable[..., pd.DataFrame],
    schema: StructType | str,
    min_history: int = 60,
    accumulator: ScanAccumulator | None = None,
    history: int | None = None,
) -> DataFrame:
    """Apply ``fn`` to each ticker's rows in date order. Tickers with fewer than ``min_history`` rows are dropped.

    Set one of these options to distribute a series of any length across the cluster:

    * ``history``: no output row depends on a later row, or on more than this many preceding rows. ``fn(pdf)`` is then
      called on overlapping segments, and must preserve the input ``date`` of each output row.
    * ``accumulator``: ``fn(pdf, state)`` is called on consecutive chunks, where ``state`` is the accumulated state of
      all preceding rows, or ``None``.

    With neither, ``fn(pdf)`` receives each series as one pandas DataFrame, which must fit in a single task's memory.
    """
    if accumulator is not None and history is not None:
        raise ValueError("a function has either a carry or a bounded history")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if history is not None:
        return _apply_to_segments(
            Series.of(df, before=history, keep=has_min_rows(min_history)), fn, schema
        )
    if accumulator is None:
        return _apply_to_whole_series(
            filter_series(df, has_min_rows(min_history)), fn, schema
        )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_batch(batch: pa.RecordBatch, state: Any) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(
            fn(batch.to_pandas(), state), arrow_schema, preserve_index=False
        )

    arrow_accumulator = ScanAccumulator(
        lambda batch: accumulator.summarize(batch.to_pandas()),
        accumulator.combine,
        accumulator.columns,
    )
    return scan_series(
        Series.of(df, keep=has_min_rows(min_history)),
        apply_to_batch,
        schema,
        arrow_accumulator,
    )


def _apply_to_segments(
    series: Series, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType
) -> DataFrame:
    def apply_and_drop_overlap(pdf: pd.DataFrame) -> pd.DataFrame:
        result = fn(
            pdf.sort_values("date", ignore_index=True).drop(
                columns=[SEGMENT, IS_PRIMARY_ROW]
            )
        )
        return result[result["date"].isin(pdf["date"][pdf[IS_PRIMARY_ROW]])]

    return series.rows.groupBy(*series.groups).applyInPandas(
        apply_and_drop_overlap, schema
    )


def _apply_to_whole_series(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType
) -> DataFrame:
    def sort_and_apply(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values("date", ignore_index=True))

    return df.groupBy("ticker").applyInPandas(sort_and_apply, schema)

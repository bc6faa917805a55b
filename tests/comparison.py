"""Compare a DataFrame with a DuckDB query result or another DataFrame, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barsmith.schemas import TABLES

# float32 values may differ in the last bit or two, and float64 values may differ due to summation order.
_RELATIVE_TOLERANCES = {pa.float32(): 3e-7, pa.float64(): 1e-9}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-9
) -> None:
    """Assert that columns, types and rows match. Null equals null and NaN equals NaN, but null does not equal NaN."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    if sort_keys:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_keys])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks(), atol
        )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, atol: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), atol)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        actual_np, expected_np = (
            values.drop_null().to_numpy() for values in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_np,
            expected_np,
            rtol=_RELATIVE_TOLERANCES[actual.type],
            atol=atol,
            err_msg=name,
        )
    else:
        assert actual.equals(expected), f"{name} differs: {actual.diff(expected)[:500]}"

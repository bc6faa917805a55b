"""Pack and unpack numeric vectors stored as BINARY values of little-endian floats.

A lookback window is an array of packed time steps. Spark then handles 30 values per window instead of 900, which
makes writing and reading samples several times faster and gives NumPy zero-copy access to the bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType

from barsmith.errors import DataError

FLOAT = np.dtype("<f4")
DOUBLE = np.dtype("<f8")


def pack_step(features: Column | str) -> Column:
    """Pack a time step's ARRAY<FLOAT> into a BINARY value."""
    return F.arrow_udf(_pack_lists, BinaryType())(features)


def unpack_step(step: Column | str) -> Column:
    """Convert a packed time step to ARRAY<FLOAT>."""
    return F.arrow_udf(_unpack_steps, ArrayType(FloatType()))(step)


def unpack_window(window: Column | str) -> Column:
    """Convert an array of packed time steps to ARRAY<ARRAY<FLOAT>>."""
    return F.arrow_udf(_unpack_windows, ArrayType(ArrayType(FloatType())))(window)


def unpack_feature(window: Column | str, feature_index: int) -> Column:
    """Extract one feature from each packed time step as ARRAY<FLOAT>. Only that feature's bytes are sent to Python."""

    def extract_feature(windows: pa.Array) -> pa.Array:
        return _as_lists(as_windows(windows)[:, :, 0])

    start = feature_index * FLOAT.itemsize + (feature_index >= 0)
    feature_bytes = F.transform(
        window, lambda step: F.substring(step, start, FLOAT.itemsize)
    )
    return F.arrow_udf(extract_feature, ArrayType(FloatType()))(feature_bytes)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of an array into one binary value, preserving the array's dtype."""
    matrix = np.ascontiguousarray(matrix)
    offsets = np.arange(len(matrix) + 1) * (matrix.nbytes // max(len(matrix), 1))
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix)],
    )
    return packed.cast(pa.binary())


def as_matrix(packed: pa.Array, dtype: np.dtype = FLOAT) -> np.ndarray:
    """Return a read-only matrix with one row per packed value. All values must have the same length."""
    if packed.null_count:
        raise DataError("a window lacks a step")
    bytes_per_row = _common_length(pc.binary_length(packed), "features per step")
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    _, offsets, data = packed.buffers()
    start = np.frombuffer(offsets, offset_type, count=packed.offset + 1)[-1]
    return np.frombuffer(data.slice(start, bytes_per_row * len(packed)), dtype).reshape(
        len(packed), -1
    )


def as_windows(windows: pa.Array) -> np.ndarray:
    """Convert a column of windows to an array of shape (samples, steps, features).

    Time steps may be packed binary values, lists of numbers, or scalars.
    """
    if windows.null_count:
        raise DataError("a sample has no window")
    num_steps = _common_length(pc.list_value_length(windows), "steps per window")
    values = windows.flatten()
    if pa.types.is_list(values.type):
        _common_length(pc.list_value_length(values), "features per step")
        values = values.flatten()
    features = (
        values.to_numpy(zero_copy_only=False)
        if pa.types.is_floating(values.type)
        else as_matrix(values)
    )
    return features.reshape(len(windows), num_steps, -1)


def _common_length(lengths: pa.Array, dimension_name: str) -> int:
    bounds = pc.min_max(lengths).as_py()
    if bounds["min"] != bounds["max"] or not bounds["min"]:
        raise DataError(
            f"the samples do not all have the same, positive number of {dimension_name}"
        )
    return bounds["min"]


def _pack_lists(lists: pa.Array) -> pa.Array:
    _common_length(pc.list_value_length(lists), "features per step")
    return pack_rows(
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(FLOAT, copy=False)
        .reshape(len(lists), -1)
    )


def _unpack_steps(steps: pa.Array) -> pa.Array:
    return _as_lists(as_matrix(steps))


def _unpack_windows(windows: pa.Array) -> pa.Array:
    return _as_lists(as_windows(windows))


def _as_lists(values: np.ndarray) -> pa.Array:
    nested = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, length, dtype=np.int32), nested
        )
    return nested

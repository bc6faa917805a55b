"""Apply Python functions to Arrow batches in slices sized by bytes, independent of document length.

These helpers cap the session's Arrow batches at 8 MiB unless a limit is already configured. With Spark's default,
a task can hold several copies of 64 MiB of text in off-heap memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized code uses tens of bytes per byte of text and is fastest when its working set fits in the CPU cache.
SLICE_BYTES = 1 << 18
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class TextSlice(NamedTuple):
    """A span of text. ``owner`` is a caller-assigned ID for the source text."""

    owner: int
    start: int
    content: str | bytes


def map_slices(
    fn: Callable[..., Iterable[tuple]], schema: str, *columns: Column | str
) -> Column:
    """Build a struct column slice by slice. ``fn`` takes one list per input column and returns one tuple per row."""
    _limit_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(spark_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                results = zip(
                    *fn(*(column.to_pylist() for column in batch_slice.flatten())),
                    strict=True,
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, spark_schema).asNondeterministic()(
        F.struct(*columns)
    )


def map_rows(fn: Callable[..., tuple], schema: str, *columns: Column | str) -> Column:
    """Build a struct column row by row. ``fn`` takes one row's values and returns a tuple."""
    return map_slices(lambda *values: map(fn, *values), schema, *columns)


def flat_map_slices(
    df: DataFrame, fn: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Flat-map ``df`` slice by slice. ``fn`` takes one list per input column and yields zero or more columnar batches."""
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                for columns in fn(
                    *(column.to_pylist() for column in batch_slice.columns)
                ):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def group_by_size(
    text_slices: Iterable[TextSlice], overlap: int = 0
) -> Iterator[list[TextSlice]]:
    """Group short text slices and split long ones so each group's total length is roughly ``SLICE_BYTES``.

    Every window of ``overlap + 1`` items appears in exactly one output slice. Inputs shorter than that are skipped.
    """
    group, group_size = [], 0
    for text_id, start, content in text_slices:
        for offset in range(0, len(content) - overlap, SLICE_BYTES):
            group.append(
                TextSlice(
                    text_id,
                    start + offset,
                    content[offset : offset + SLICE_BYTES + overlap],
                )
            )
            group_size += len(group[-1].content)
            if group_size >= SLICE_BYTES:
                yield group
                group, group_size = [], 0
    if group:
        yield group


def compress_bytes(data: Column) -> Column:
    """Zstd-compress shuffle data consumed in Python, to two thirds of its size with the shuffle codec alone."""

    def compress(values: list[bytes]) -> Iterator[tuple[bytes]]:
        compressor = zstandard.ZstdCompressor(level=1)
        return ((compressor.compress(value),) for value in values)

    return map_slices(compress, "data BINARY", data)["data"]


def decompress_bytes(values: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress values produced by ``compress_bytes``."""
    return map(zstandard.ZstdDecompressor().decompress, values)


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def _iter_slices[Rows: (pa.Array, pa.RecordBatch)](batch: Rows) -> Iterator[Rows]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _iter_slices(batch[: len(batch) // 2])
        yield from _iter_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch

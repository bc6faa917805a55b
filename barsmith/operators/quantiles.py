"""Multi-column quantiles without a full sort: approximate in one pass, or exact in a few.

Spark's ``percentile`` collects every distinct value of a column in a single task. This module computes exact
quantiles by radix selection instead. Each value is encoded as an order-preserving unsigned integer. Each pass builds
a histogram of the next few bits and keeps only the prefix that contains each target rank. Tasks pre-aggregate their
counts, and the histogram size is fixed by the number of bits, so outliers and duplicate values do not cause skew.
FLOAT columns take two passes regardless of data size, and wider types take four.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType

from barsmith.functions.numeric import INFINITY, double, quote
from barsmith.functions.text import text
from barsmith.settings import NARROW_ROWS_CONF, preferring

_BUFFERED_VALUES = 1 << 23
# At this sketch size, the normalised rank error is below 0.04% with 99% confidence and almost never reaches 0.1%.
SKETCH_SIZE = 8192
# Sketches are first merged into this many groups, so that no single task has to merge a sketch from every partition.
_MERGE_GROUPS = 512


class _FloatFormat(NamedTuple):
    """A floating-point type and the number of bits resolved in each radix pass."""

    sql: str
    floating: type
    unsigned: type
    digit_bits: tuple[int, ...]

    @property
    def bits(self) -> int:
        return sum(self.digit_bits)

    def keys(self, values: np.ndarray) -> np.ndarray:
        """Encode the values as order-preserving unsigned integer keys."""
        raw_bits = values.view(self.unsigned)
        return np.where(
            np.signbit(values),
            ~raw_bits,
            raw_bits | self.unsigned(1 << (self.bits - 1)),
        )

    def value(self, key: int) -> float:
        """Decode a key back to its floating-point value."""
        sign_mask = 1 << (self.bits - 1)
        return float(
            self.unsigned(
                key ^ sign_mask if key & sign_mask else key ^ (2 * sign_mask - 1)
            ).view(self.floating)
        )


class _RadixBucket(NamedTuple):
    """The values of a column whose keys start with ``prefix``. ``below`` counts the column's smaller values.

    Columns are indexed consecutively across row subsets: ``subset_index * num_columns + column_index``.
    """

    column: int
    prefix: int = 0
    below: int = 0


_FLOAT32 = _FloatFormat("float", np.float32, np.uint32, (15, 17))
_FLOAT64 = _FloatFormat("double", np.float64, np.uint64, (18, 16, 15, 15))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return each column's ``name``, and the ``value_count`` and approximate ``quantiles`` of its finite values.

    The estimates come from KLL sketches (Karnin, Lang and Liberty, 2016). They are values that occur in the column,
    and may vary slightly between runs. Columns with no finite values are omitted.
    """
    data_types = {df.schema[name].dataType for name in columns}
    sql_type = (
        "float"
        if data_types == {FloatType()}
        else "bigint" if data_types == {LongType()} else "double"
    )
    partial_aggs, final_aggs = [], []
    for index, name in enumerate(columns):
        value_expr = (
            f"if(abs({quote(name)}) < {INFINITY}, {sql_type}({quote(name)}), NULL)"
        )
        partial_aggs.append(f"count({value_expr}) AS count_{index}")
        partial_aggs.append(
            f"kll_sketch_agg_{sql_type}({value_expr}, {sketch_size}) AS sketch_{index}"
        )
        merge_expr = (
            f"kll_merge_agg_{sql_type}(sketch_{index}, {sketch_size}) AS sketch"
        )
        final_aggs.append(
            f"struct({text(name)} AS name, sum(count_{index}) AS value_count, {merge_expr})"
        )
    quantiles_expr = f"kll_sketch_get_quantile_{sql_type}(sketch, {_array_sql(map(double, probabilities))}) AS quantiles"
    return (
        df.groupBy(F.expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(*map(F.expr, partial_aggs))
        .selectExpr(f"{_array_sql(final_aggs)} AS estimates")
        .selectExpr("inline(estimates)")
        .filter("value_count > 0")
        .selectExpr("name", "value_count", quantiles_expr)
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the quantiles of each column's finite values, linearly interpolated at ``(n - 1) * probability``.

    Columns with no finite values are omitted.
    """
    return exact_quantiles_by_subset(df, ["true"], columns, probabilities)[0]


def exact_quantiles_by_subset(
    df: DataFrame,
    predicates: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> list[dict[str, list[float]]]:
    """Compute ``exact_quantiles`` for the rows matching each of ``predicates``, sharing the table scans."""
    float_format = (
        _FLOAT32
        if all(isinstance(df.schema[name].dataType, FloatType) for name in columns)
        else _FLOAT64
    )
    select_exprs = [
        *(f"{float_format.sql}({quote(name)})" for name in columns),
        *(f"({predicate}) IS TRUE" for predicate in predicates),
    ]
    projected_df = df.selectExpr(
        *(f"{sql} AS _{index}" for index, sql in enumerate(select_exprs))
    )
    num_columns = len(columns)
    buckets = [_RadixBucket(column) for column in range(len(predicates) * num_columns)]
    ranks_expr = _array_sql(
        f"{round_fn}((total - 1) * {double(probability)})"
        for probability in probabilities
        for round_fn in ("floor", "ceil")
    )
    counts: dict[int, int] = {}
    ranks_by_bucket: dict[_RadixBucket, set[int]] = {}
    for pass_index, bits in enumerate(float_format.digit_bits):
        if not buckets:
            break
        ranks_by_bucket = {}
        with preferring(df.sparkSession, NARROW_ROWS_CONF):
            rank_locations = _locate_ranks(
                _count_digits(
                    projected_df, num_columns, float_format, pass_index, buckets
                ),
                ranks_expr,
            )
        for location in rank_locations:
            column, prefix, rank_offset = buckets[location.scope]
            counts.setdefault(column, location.total)
            child_bucket = _RadixBucket(
                column, prefix << bits | location.digit, rank_offset + location.below
            )
            ranks_by_bucket.setdefault(child_bucket, set()).add(
                rank_offset + location.rank
            )
        buckets = sorted(ranks_by_bucket)
        ranks_expr = (
            _array_sql(
                _array_sql(
                    f"{rank - bucket.below}L" for rank in ranks_by_bucket[bucket]
                )
                for bucket in buckets
            )
            + "[scope]"
        )
    values = {
        (bucket.column, rank): float_format.value(bucket.prefix)
        for bucket, ranks in ranks_by_bucket.items()
        for rank in ranks
    }

    def interpolate(column: int, probability: float) -> float:
        position = (counts[column] - 1) * probability
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    subset_quantiles = [{} for _ in predicates]
    for column in sorted(counts):
        subset_quantiles[column // num_columns][columns[column % num_columns]] = [
            interpolate(column, probability) for probability in probabilities
        ]
    return subset_quantiles


def _count_digits(
    df: DataFrame,
    num_columns: int,
    float_format: _FloatFormat,
    pass_index: int,
    buckets: Sequence[_RadixBucket],
) -> DataFrame:
    """Return partial counts of each bucket's values, grouped by the radix digit that follows its prefix.

    ``df`` has ``num_columns`` value columns, followed by one boolean membership column per subset.
    """
    bits = float_format.digit_bits[pass_index]
    shift = sum(float_format.digit_bits[pass_index + 1 :])

    def compute_bin_ids(batch: pa.RecordBatch) -> np.ndarray:
        arrays = [array.to_numpy(zero_copy_only=False) for array in batch.columns]
        leading_bits = [
            float_format.keys(values) >> shift for values in arrays[:num_columns]
        ]
        prefixes = [keys >> bits for keys in leading_bits]
        finite_masks = list(map(np.isfinite, arrays[:num_columns]))
        include_masks = [
            in_subset & is_finite
            for in_subset in arrays[num_columns:]
            for is_finite in finite_masks
        ]
        bin_ids = []
        for bucket_index, (column, prefix, _) in enumerate(buckets):
            bucket_keys = leading_bits[column % num_columns][
                (prefixes[column % num_columns] == prefix) & include_masks[column]
            ]
            bin_ids.append(
                (bucket_keys & ((1 << bits) - 1)).astype(np.int64)
                | bucket_index << bits
            )
        return np.concatenate(bin_ids)

    def build_histogram_batch(
        bin_ids: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "scope": (bin_ids >> bits).astype(np.int32),
                "digit": bin_ids % (1 << bits),
                "held": counts,
            }
        )

    def count_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(buckets) << bits, np.int64)
        for batch in batches:
            np.add.at(counts, compute_bin_ids(batch), 1)
        yield build_histogram_batch(bin_ids := np.flatnonzero(counts), counts[bin_ids])

    def count_by_sorting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_ids = []
        for batch in batches:
            bin_ids.append(compute_bin_ids(batch))
            if sum(map(len, bin_ids)) >= _BUFFERED_VALUES:
                yield build_histogram_batch(
                    *np.unique(np.concatenate(bin_ids), return_counts=True)
                )
                bin_ids = []
        if bin_ids:
            yield build_histogram_batch(
                *np.unique(np.concatenate(bin_ids), return_counts=True)
            )

    count_fn = (
        count_in_place if len(buckets) << bits <= _BUFFERED_VALUES else count_by_sorting
    )
    return df.mapInArrow(count_fn, "scope INT, digit BIGINT, held BIGINT")


def _locate_ranks(counts: DataFrame, ranks_expr: str) -> list[Row]:
    """Collect one row per bucket and target rank, with the digit at that rank and the count of values ``below`` it."""
    return (
        counts.groupBy("scope", "digit")
        .agg(F.expr("sum(held) AS held"))
        .selectExpr(
            "*",
            "sum(held) OVER (PARTITION BY scope ORDER BY digit ROWS UNBOUNDED PRECEDING) - held AS below",
            "sum(held) OVER (PARTITION BY scope) AS total",
        )
        .selectExpr("*", f"explode({ranks_expr}) AS rank")
        .filter("rank >= below AND rank < below + held")
        .collect()
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"

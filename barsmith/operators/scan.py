"""Stream each series, in order, through a stateful Python function.

The function receives one *chunk* at a time: consecutive rows of one series, at most one Arrow batch long. Preceding
rows are passed in as a small summary state. States can be merged, so the segments of a long series are first
summarised in parallel and then processed in parallel, each starting from the merged state of all preceding segments.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barsmith.operators.series import IS_PRIMARY_ROW, SEGMENT, Series
from barsmith.sharing import BroadcastValue

Segment = tuple[Any, int]


@dataclass(frozen=True)
class ScanAccumulator:
    """Defines how a scan accumulates state from the preceding rows of a series.

    ``summarize(rows)`` reduces consecutive rows to a small, fixed-size state. ``combine(earlier, later)`` merges
    the states of two adjacent row ranges, and must be associative. If ``columns`` is given, ``summarize`` may
    read only those columns.
    """

    summarize: Callable[[Any], Any]
    combine: Callable[[Any, Any], Any]
    columns: Sequence[str] | None = None

    def extend(self, earlier: Any | None, later: Any) -> Any:
        """Merge two states with ``combine``. ``earlier`` is ``None`` if there are no preceding rows."""
        return later if earlier is None else self.combine(earlier, later)


def scan_series(
    series: Series,
    step: Callable[[pa.RecordBatch, Any], pa.RecordBatch],
    schema: StructType,
    accumulator: ScanAccumulator,
) -> DataFrame:
    """Call ``step(chunk, state)`` on every chunk. ``state`` is ``None`` at the start of a series."""
    key = series.key
    broadcast_states = (
        BroadcastValue(
            series.rows.sparkSession, _compute_initial_states(series, accumulator)
        )
        if series.is_cut
        else None
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_states = broadcast_states.fetch() if broadcast_states else {}
        previous_segment = None
        previous_chunk = None
        state = None
        for batch in batches:
            results = []
            for segment, chunk in _split_by_segment(batch, key):
                if segment == previous_segment:
                    state = accumulator.extend(
                        state, accumulator.summarize(previous_chunk)
                    )
                else:
                    state = initial_states.get(segment)
                results.append(step(chunk, state))
                previous_segment, previous_chunk = segment, chunk
            yield from pa.Table.from_batches(results).combine_chunks().to_batches()

    return _partition_and_sort(series, series.rows).mapInArrow(scan_partition, schema)


def split_runs(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(values, rows)`` for each run of consecutive rows that have the same values in ``columns``."""
    boundaries = find_run_boundaries(batch, columns)
    for start, stop in zip([0, *boundaries], [*boundaries, batch.num_rows]):
        yield tuple(batch.column(name)[start].as_py() for name in columns), batch.slice(
            start, stop - start
        )


def align_batches_to_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no ticker's run spans two batches. Yield each batch with its run boundary offsets."""

    def flush_buffer(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(parts)
        parts.clear()
        return combined, np.array(
            [0, *find_run_boundaries(combined, ["ticker"]), len(combined)]
        )

    buffer = []
    for batch in filter(len, batches):
        last_run_start = find_run_boundaries(batch, ["ticker"]).max(initial=0)
        if last_run_start:
            buffer.append(batch.slice(0, last_run_start))
        if buffer and buffer[-1]["ticker"][-1].as_py() != batch["ticker"][-1].as_py():
            yield flush_buffer(buffer)
        buffer.append(batch.slice(last_run_start))
    if buffer:
        yield flush_buffer(buffer)


def find_run_boundaries(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the indices of rows that differ from the previous row in any of ``columns``."""
    codes = [
        batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
        for name in columns
    ]
    return np.flatnonzero(np.diff(codes).any(axis=0)) + 1


def _partition_and_sort(series: Series, df: DataFrame) -> DataFrame:
    """Co-locate and sort each segment's primary rows. Spark skips the shuffle and sort if a window already did them."""
    primary_df = df.filter(IS_PRIMARY_ROW).drop(IS_PRIMARY_ROW)
    partitioned_df = (
        primary_df if series.is_gathered else primary_df.repartition(*series.groups)
    )
    return partitioned_df.sortWithinPartitions(*series.groups, *series.order)


def _split_by_segment(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[Segment, pa.RecordBatch]]:
    for segment, run in split_runs(batch, [key, SEGMENT]):
        yield segment, run.drop_columns(SEGMENT)


def _compute_initial_states(
    series: Series, accumulator: ScanAccumulator
) -> dict[Segment, Any]:
    """Compute the initial state of each segment of a split series from all the rows that precede it.

    Only split series are read. The result has one entry per segment boundary, so its size is bounded by
    ``series.MAX_SEGMENT_BOUNDARIES``.
    """
    key = series.key
    segmented_df = series.rows.filter(f"{SEGMENT} > 0")
    if accumulator.columns is not None:
        segmented_df = segmented_df.select(
            *dict.fromkeys(
                [key, SEGMENT, IS_PRIMARY_ROW, *series.order, *accumulator.columns]
            )
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_summaries = {}
        for batch in batches:
            for segment, chunk in _split_by_segment(batch, key):
                partition_summaries[segment] = accumulator.extend(
                    partition_summaries.get(segment), accumulator.summarize(chunk)
                )
        yield pa.record_batch({"summaries": [cloudpickle.dumps(partition_summaries)]})

    summaries = {}
    for row in (
        _partition_and_sort(series, segmented_df)
        .mapInArrow(summarize_partition, "summaries BINARY")
        .collect()
    ):
        summaries.update(cloudpickle.loads(row.summaries))
    initial_states, running_states = {}, {}
    for series_id, segment_id in sorted(summaries):
        initial_states[series_id, segment_id] = running_states.get(series_id)
        running_states[series_id] = accumulator.extend(
            running_states.get(series_id), summaries[series_id, segment_id]
        )
    return initial_states

"""Exact substring deduplication with suffix arrays: remove every passage that occurs earlier in the corpus.

A *window* is a substring of ``min_bytes`` bytes, and it is *first-seen* if no equal window starts earlier. A corpus's
suffix array does not fit on one machine, so windows are partitioned into blocks that co-locate equal windows:

1. A window's *anchor* is its minimizer, the shorter substring with the minimum hash. Consecutive windows with the
   same anchor form a *fragment*. Only anchors are shuffled at first, because a fragment with a unique anchor does
   not need to be shuffled.
2. The other fragments are deduplicated, keeping the earliest occurrence, and shuffled by anchor. A hot anchor that
   still has too many fragments is split by re-fragmenting them with longer anchors.
3. A suffix array and a Burrows-Wheeler transform of each block of fragments identify its first-seen windows.
4. The bytes covered by all other windows are removed from each document.

Hashes only determine partitioning. Duplicates are identified by comparing bytes, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    SLICE_BYTES,
    TextSlice,
    group_by_size,
    flat_map_slices,
    map_rows,
)
from barsmith.llm.documents import deduplicate_by_doc_id, text_bytes
from barsmith.llm.hashing import rolling_hashes
from barsmith.llm.suffix_index import first_occurrences
from barsmith.sources.scratch import broadcast_if_small, materialize, materialize_steps

# A run of windows is packed into one integer: start offset in the high bits, window count in this many low bits.
_COUNT_BITS = 32
# The low bits of a hash are replaced by its position within a group of slices, to break ties by leftmost position.
_POSITION_MASK = np.uint64(2**24 - 1)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_fragments: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset; they may overlap but never span documents. The result
    has one row per document: ``doc_id``, ``n_bytes``, the removed byte ranges ``spans``, the remaining bytes
    ``kept``, and ``text``, which is ``kept`` with any truncated UTF-8 character replaced.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Rows with a null id are
    dropped, the rest are deduplicated by id, and other columns are ignored. ``max_fragments`` limits the fragments
    per anchor sent to a task, and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    texts = deduplicate_by_doc_id(docs).select("doc_id", text_bytes().alias("data"))
    anchor_lengths = sorted({-(-min_bytes // 3), -(-min_bytes * 4 // 5), min_bytes})
    unique_runs = materialize(
        _find_unique_runs(texts, min_bytes, anchor_lengths[0]), "unique-runs"
    )
    annotated = texts.join(unique_runs, "doc_id", "left")
    slices = annotated.select("doc_id", F.lit(0).alias("start"), "data", "unique")
    indexed_runs = materialize_steps(
        docs.sparkSession,
        "fresh-runs",
        lambda: _find_indexed_runs(slices, min_bytes, anchor_lengths, max_fragments),
    )
    deduped = map_rows(
        partial(_remove_repeated_spans, window=min_bytes),
        "n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY",
        "data",
        F.flatten(F.array_compact(F.array("unique", "indexed"))),
    )
    result = (
        annotated.join(indexed_runs, "doc_id", "left")
        .select("doc_id", deduped.alias("cut"))
        .select("doc_id", "cut.*")
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _find_unique_runs(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return, per document, the runs of windows whose anchor occurs in only one fragment."""

    def extract_anchors(ids: list[int], contents: list[bytes]) -> Iterator[tuple]:
        for group in group_by_size(
            (TextSlice(id_, 0, data) for id_, data in zip(ids, contents)), window - 1
        ):
            hashes, slice_idx, offsets, counts = _extract_fragments(
                group, window, anchor_length
            )
            doc_ids, starts = np.array(
                [(doc_id, start) for doc_id, start, _ in group]
            ).T
            yield hashes, doc_ids[slice_idx], (
                starts[slice_idx] + offsets
            ) << _COUNT_BITS | counts

    return (
        flat_map_slices(
            texts, extract_anchors, "anchor BIGINT, doc_id BIGINT, run BIGINT"
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("fragments"),
            F.min("doc_id").alias("doc_id"),
            F.min("run").alias("run"),
        )
        .filter("fragments = 1")
        .select("doc_id", "run")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("unique"))
    )


def _find_indexed_runs(
    slices: DataFrame, window: int, anchor_lengths: list[int], max_fragments: int
) -> DataFrame:
    """Return, per document, the runs of first-seen windows among those with a non-unique anchor."""
    fragment_dfs = []
    for anchor_length in anchor_lengths:
        fragments = materialize(
            _distinct_fragments(slices, window, anchor_length), "fragments"
        )
        hot_anchors = broadcast_if_small(
            fragments.groupBy("anchor").count().filter(F.col("count") > max_fragments)
        )
        # An anchor as long as the window has only one distinct fragment, barring hash collisions.
        if anchor_length == window or hot_anchors.isEmpty():
            fragment_dfs.append(fragments)
            break
        fragment_dfs.append(fragments.join(hot_anchors, "anchor", "left_anti"))
        slices = fragments.join(hot_anchors, "anchor", "left_semi").selectExpr(
            "doc_id", "start", "data", "CAST(NULL AS ARRAY<BIGINT>) AS unique"
        )
    return (
        reduce(DataFrame.union, fragment_dfs)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(partial(_index_blocks, window=window), "doc_id BIGINT, run BIGINT")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("indexed"))
    )


def _distinct_fragments(
    slices: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Extract the fragments outside the slices' unique runs and deduplicate them by content, keeping the earliest."""

    def split_slices(
        ids: list[int],
        starts: list[int],
        contents: list[bytes],
        unique_runs: list[list[int] | None],
    ) -> Iterator:
        candidate_slices = (
            TextSlice(id_, start + gap_start, data[gap_start : gap_stop + window - 1])
            for id_, start, data, runs in zip(ids, starts, contents, unique_runs)
            for gap_start, gap_stop in _complement_ranges(
                runs or [], len(data) - window + 1
            )
        )
        for group in group_by_size(candidate_slices, window - 1):
            earliest_rows = {}
            for anchor, slice_idx, offset, count in zip(
                *(a.tolist() for a in _extract_fragments(group, window, anchor_length))
            ):
                doc_id, start, content = group[slice_idx]
                data = content[offset : offset + count + window - 1]
                row = (doc_id, start + offset, anchor, data)
                earliest_rows[data] = min(row, earliest_rows.get(data, row))
            yield zip(*earliest_rows.values())

    return (
        flat_map_slices(
            slices,
            split_slices,
            "doc_id BIGINT, start BIGINT, anchor BIGINT, data BINARY",
        )
        .groupBy("anchor", "data")
        .agg(F.min(F.struct("doc_id", "start")).alias("place"))
        .select("anchor", "place.*", "data")
    )


def _extract_fragments(
    slices: list[TextSlice], window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor hash, slice index, offset within the slice and window count."""
    boundaries = np.cumsum([0, *(len(text_slice.content) for text_slice in slices)])
    hashes = rolling_hashes(
        np.frombuffer(b"".join(text_slice.content for text_slice in slices), np.uint8),
        anchor_length,
    )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_start[boundaries[:-1]] = True
    starts = np.flatnonzero(is_start)
    slice_idx = np.searchsorted(boundaries, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], len(minimizers)),
            boundaries[slice_idx + 1] - window + 1,
        )
        - starts
    )
    starts = starts[counts > 0]
    slice_idx = slice_idx[counts > 0]
    counts = counts[counts > 0]
    # Truncate to 48 bits to reduce shuffle size. A collision only causes a fragment to be indexed unnecessarily.
    anchors = (hashes[minimizers[starts] & _POSITION_MASK] >> np.uint64(16)).astype(
        np.int64
    )
    return anchors, slice_idx, starts - boundaries[slice_idx], counts


def _index_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of first-seen windows. Fragments must be sorted by ``anchor``, ``doc_id`` and ``start``."""
    for fragments in _rebatch_by_anchor(batches):
        ids = fragments["doc_id"].to_numpy()
        starts = fragments["start"].to_numpy()
        contents = fragments["data"].to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, contents), np.int64)
        _, first_rows, sizes = np.unique(
            fragments["anchor"].to_numpy(), return_index=True, return_counts=True
        )
        is_unique = np.repeat(sizes == 1, sizes)
        yield pa.record_batch(
            {
                "doc_id": ids[is_unique],
                "run": (starts << _COUNT_BITS | lengths - window + 1)[is_unique],
            }
        )
        block_ids = np.repeat(
            np.cumsum(lengths * ~is_unique)[first_rows] // SLICE_BYTES, sizes
        )
        for block_id in np.unique(block_ids[~is_unique]):
            rows = np.flatnonzero((block_ids == block_id) & ~is_unique)
            fragment_idx, offsets, counts = _find_first_seen_windows(
                contents[rows], lengths[rows], window
            )
            rows = rows[fragment_idx]
            yield pa.record_batch(
                {
                    "doc_id": ids[rows],
                    "run": (starts[rows] + offsets) << _COUNT_BITS | counts,
                }
            )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no anchor is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        pending = [rows[last_anchor_start:]]
        if last_anchor_start:
            yield rows[:last_anchor_start]
    yield from pending


def _find_first_seen_windows(
    contents: Iterable[bytes], lengths: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the fragment index, offset within the fragment and window count of each first-seen run in a block."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    ends = np.cumsum(lengths)
    within_fragment = np.arange(len(data)) + window <= np.repeat(ends, lengths)
    first_seen = np.flatnonzero(first_occurrences(data, within_fragment, window))
    fragment_idx = np.searchsorted(ends, first_seen, "right")
    starts = np.flatnonzero(np.diff(first_seen + fragment_idx, prepend=-2) != 1)
    return (
        fragment_idx[starts],
        first_seen[starts] - (ends - lengths)[fragment_idx[starts]],
        np.diff(starts, append=len(first_seen)),
    )


def _complement_ranges(runs: list[int], n_windows: int) -> Iterator[tuple[int, int]]:
    """Yield the half-open ranges of window offsets in ``[0, n_windows)`` that no run covers."""
    prev_stop = 0
    for run in sorted(runs):
        start, count = divmod(run, 1 << _COUNT_BITS)
        if start > prev_stop:
            yield prev_stop, start
        prev_stop = start + count
    if n_windows > prev_stop:
        yield prev_stop, n_windows


def _remove_repeated_spans(
    data: bytes, fresh: list[int], window: int
) -> tuple[int, list[tuple[int, int]], bytes]:
    spans = []
    for gap_start, gap_stop in _complement_ranges(fresh, len(data) - window + 1):
        start = spans.pop()[0] if spans and gap_start <= spans[-1][1] else gap_start
        spans.append((start, gap_stop + window - 1))
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return (
        len(data),
        spans,
        b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ),
    )

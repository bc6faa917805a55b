"""SimHash near-deduplication using an inverted index on the bytes of 64-bit fingerprints.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each fingerprint is
therefore indexed by its (position, byte) keys. Within a posting list, pairs with at least ``8 - d`` matching bytes
become candidates, which are then verified by their exact Hamming distance.

Such a pair must match in one of its first ``d + 1`` bytes, so only those positions are indexed. When there are enough
fingerprints for posting lists to exceed the tile size, the index uses composite keys of two, three or four bytes,
chosen so that the pair is still guaranteed to share a key. Each additional byte makes the lists 256 times shorter, so
short lists are combined into one bucket to amortize the Python call overhead over many postings.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_rows
from barsmith.llm.buckets import propagate_class_ids, link_buckets
from barsmith.llm.documents import deduplicate_by_doc_id, text_bytes, with_struct_fields
from barsmith.llm.hashing import shingle_hashes
from barsmith.sources.scratch import broadcast_if_small, materialize, materialize_steps

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 14
# Short posting lists are combined until the average bucket fills this fraction of a tile.
_MIN_FILL_RATIO = 1 / 8


@dataclass(frozen=True)
class SimHashRules:
    """Shingle length and maximum Hamming distance for near-duplicates. ``tile_size`` does not affect results."""

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _FINGERPRINT_BYTES or self.shingle_words < 1:
            raise ValueError(
                f"a shingle needs a word, and linked fingerprints must be sure to share a byte: {self}"
            )


def add_simhash(docs: DataFrame, rules: SimHashRules = SimHashRules()) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority vote of the shingle hashes. Text with no words gets 0."""

    def compute_fingerprint(data: bytes) -> tuple[int]:
        hashes = shingle_hashes(data, rules.shingle_words)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)

    return with_struct_fields(
        docs, map_rows(compute_fingerprint, "fingerprint BIGINT", text_bytes())
    )


def simhash_classes(docs: DataFrame, rules: SimHashRules = SimHashRules()) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``class_id``, the minimum id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """

    def build_classes() -> DataFrame:
        fingerprints = materialize(
            add_simhash(deduplicate_by_doc_id(docs), rules).select(
                "doc_id", "fingerprint"
            ),
            "fingerprints",
        )
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.expr("bigint(min(doc_id)) AS doc_id")
            ),
            "distinct",
        )
        classes = cluster_fingerprints(distinct_fingerprints, rules)
        return propagate_class_ids(
            fingerprints, distinct_fingerprints, classes, "fingerprint"
        ).select("doc_id", "fingerprint", "class_id")

    return materialize_steps(docs.sparkSession, "simhash-classes", build_classes)


def drop_simhash_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_classes`` cluster, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        simhash_classes(docs, rules).filter("class_id != doc_id").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def cluster_fingerprints(
    distinct_fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values and return ``class_id`` for each ``doc_id`` connected to a smaller id."""
    return link_buckets(
        _build_postings(distinct_fingerprints, rules),
        partial(_close_pairs, max_distance=rules.max_distance),
    )


def _build_postings(distinct_fingerprints: DataFrame, rules: SimHashRules) -> DataFrame:
    """Build the inverted index, with one row per bucket member."""
    num_fingerprints, key_bytes = distinct_fingerprints.count(), 1
    while (
        num_fingerprints > 256**key_bytes * rules.tile_size / 2
        and key_bytes < _FINGERPRINT_BYTES - rules.max_distance
    ):
        key_bytes += 1
    num_buckets = max(
        int(num_fingerprints / max(rules.tile_size * _MIN_FILL_RATIO, 1)), 1
    )
    bucket_keys = [
        key_index * num_buckets + _extract_bytes(positions) % num_buckets
        for key_index, positions in enumerate(
            combinations(range(rules.max_distance + key_bytes), key_bytes)
        )
    ]
    postings = distinct_fingerprints.select(
        F.explode(F.array(bucket_keys)).alias("bucket"),
        "doc_id",
        F.expr("fingerprint AS payload"),
    )
    part_counts = postings.groupBy("bucket").agg(
        F.ceil(F.count("*") / rules.tile_size).alias("parts")
    )
    return postings.join(
        broadcast_if_small(part_counts.filter("parts > 1")), "bucket", "left"
    ).fillna({"parts": 1})


def _extract_bytes(positions: tuple[int, ...]) -> Column:
    """Pack the fingerprint bytes at the given positions into a single integer."""
    return sum(
        F.shiftright("fingerprint", 8 * position).bitwiseAND(255) * 256**i
        for i, position in enumerate(positions)
    )


def _close_pairs(
    left: pa.ChunkedArray, right: pa.ChunkedArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    left = left.to_numpy().view(np.uint64)
    right = right.to_numpy().view(np.uint64)
    matching_bytes = np.zeros((len(left), len(right)), np.uint8)
    for shift in np.arange(0, 64, 8, dtype=np.uint64):
        matching_bytes += (left >> shift).astype(np.uint8)[:, None] == (
            right >> shift
        ).astype(np.uint8)
    left_idx, right_idx = np.divmod(
        np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance), len(right)
    )
    within_distance = (
        np.bitwise_count(left[left_idx] ^ right[right_idx]) <= max_distance
    )
    return left_idx[within_distance], right_idx[within_distance]

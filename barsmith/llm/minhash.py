"""MinHash signatures and near-duplicate clustering with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's word shingles under each of many universal hash functions. The
fraction of matching positions in two signatures estimates the Jaccard similarity of the two shingle sets.
Documents that match on an entire LSH band are candidates, and their similarity is verified on the shingle sets.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    flat_map_slices,
    compress_bytes,
    map_rows,
    decompress_bytes,
)
from barsmith.llm.buckets import propagate_class_ids, link_buckets
from barsmith.llm.documents import deduplicate_by_doc_id, text_bytes
from barsmith.llm.hashing import lower_case_words, rolling_hashes
from barsmith.llm.skew import join_salted, join_splittable
from barsmith.sources.scratch import broadcast_if_small, materialize, materialize_steps

_POSITION_BYTES = 4
_SHINGLE_BATCH_SIZE = 256
# Minimum weight per document, which bounds a tile's document count as well as its total size.
_MIN_WEIGHT = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and the Jaccard similarity threshold for near duplicates.

    The default bands give a false negative rate of 1 in 20,000 at the threshold. ``tile_shingles`` does not affect
    the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    seed: int = 0
    tile_shingles: int = 1 << 18

    @property
    def places(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_size

    def shingles(self, data: bytes) -> np.ndarray:
        """Return a text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lower_case_words(data)), np.uint64
        )
        hashes = np.sort(
            rolling_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the minimum value of each hash function over a set of shingles."""
        multipliers, offsets = self._coefficients
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(self.places, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            permuted = keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(">u4").tobytes()

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd multipliers and their offsets, derived only from the seed. Each pair permutes the 32-bit keys."""
        random_bytes = hashlib.shake_128(str(self.seed).encode()).digest(
            8 * self.places
        )
        multipliers, offsets = np.frombuffer(random_bytes, "<u4").reshape(2, -1)
        return multipliers | np.uint32(1), offsets


def fingerprint(column: str = "text", minhash: MinHash = MinHash()) -> Column:
    """Compute the binary MinHash signature of a text column. Null, empty and blank texts get the same signature."""
    result = map_rows(
        lambda data: (minhash.signature(minhash.shingles(data)),),
        "signature BINARY",
        text_bytes(column),
    )
    return result["signature"]


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching positions in two signatures."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_POSITION_BYTES))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _POSITION_BYTES)
        == F.substring(right, pos, _POSITION_BYTES),
    )
    return F.size(matches) / F.size(starts)


def minhash_classes(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates. Return each ``doc_id`` with ``class_id``, the smallest id in its connected component.

    The similarity threshold is inclusive. All texts without words, including nulls, form one cluster. Rows with a
    null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs).select(F.col("doc_id").cast("bigint"), "text")

    def compute_features(data: bytes) -> tuple[bytes, int, bytes]:
        shingles = minhash.shingles(data)
        return (
            hashlib.blake2b(shingles, digest_size=16).digest(),
            len(shingles),
            minhash.signature(shingles),
        )

    def build_clusters() -> DataFrame:
        features = map_rows(
            compute_features,
            "content BINARY, shingles BIGINT, signature BINARY",
            text_bytes(),
        )
        hashed_docs = docs.select("doc_id", features.alias("described")).select(
            "doc_id", "described.*"
        )
        hashed_docs = materialize(
            hashed_docs.withColumn("bands", _band_keys(minhash)).drop("signature"),
            "bands",
        )
        distinct_docs = materialize(
            hashed_docs.groupBy("content").agg(F.min("doc_id").alias("doc_id")),
            "distinct",
        )
        postings = _shared_bands(hashed_docs.join(distinct_docs, "doc_id", "left_semi"))
        candidates = docs.join(
            broadcast_if_small(postings.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        texts = materialize(
            candidates.select("doc_id", compress_bytes(text_bytes()).alias("payload")),
            "candidates",
        )
        members = materialize(
            _build_buckets(_prune_oversized_bands(postings, texts, minhash), minhash),
            "buckets",
        )
        clusters = link_buckets(
            members.join(texts, "doc_id"), partial(_similar_pairs, minhash=minhash)
        )
        return propagate_class_ids(
            hashed_docs.select("doc_id", "content"), distinct_docs, clusters, "content"
        ).drop("content")

    return materialize_steps(docs.sparkSession, "minhash-classes", build_clusters)


def _band_keys(minhash: MinHash) -> Column:
    width = minhash.band_size * _POSITION_BYTES
    return F.array(
        [
            F.xxhash64(F.lit(n), F.substring("signature", n * width + 1, width))
            for n in range(minhash.bands)
        ]
    )


def _shared_bands(hashed_docs: DataFrame) -> DataFrame:
    """Return postings (``band``, ``doc_id``, ``weight``) for band keys shared by multiple documents."""
    weight = F.greatest("shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    postings = hashed_docs.select(F.explode("bands").alias("band"), "doc_id", weight)
    shared_bands = postings.groupBy("band").count().filter("count > 1").select("band")
    return materialize(
        join_splittable(postings, shared_bands, "band", "left_semi"), "shared-bands"
    )


def _prune_oversized_bands(
    postings: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """In bands that exceed the tile size, drop documents with too many unique shingles to reach the threshold.

    Oversized bands often come from boilerplate, and their many unrelated members would otherwise be compared pairwise.
    """

    def explode_shingles(
        doc_ids: list[int], payloads: list[bytes]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        shingle_sets = [
            minhash.shingles(data).view(np.int64) for data in decompress_bytes(payloads)
        ]
        sizes = list(map(len, shingle_sets))
        yield np.concatenate(shingle_sets), np.repeat(doc_ids, sizes), np.repeat(
            sizes, sizes
        )

    band_weights = postings.groupBy("band").agg(F.sum("weight").alias("weight"))
    hot_bands = broadcast_if_small(
        band_weights.filter(F.col("weight") > minhash.tile_shingles).select("band")
    )
    if hot_bands.isEmpty():
        return postings
    hot_postings = postings.join(hot_bands, "band", "left_semi")
    hot_texts = texts.join(
        broadcast_if_small(hot_postings.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    dissimilar_docs = (
        flat_map_slices(
            hot_texts, explode_shingles, "shingle BIGINT, doc_id BIGINT, size BIGINT"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(F.expr("(size - count) / size") < minhash.threshold)
    )
    pruned = postings.join(hot_bands, "band", "left_anti").unionByName(
        hot_postings.join(dissimilar_docs, "doc_id", "left_anti")
    )
    return materialize(pruned, "shared-bands")


def _build_buckets(postings: DataFrame, minhash: MinHash) -> DataFrame:
    """Group documents into buckets by band key. Bands with identical members are deduplicated into one bucket."""
    buckets = postings.groupBy("band").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        F.ceil(F.sum("weight") / minhash.tile_shingles).alias("parts"),
    )
    return (
        join_salted(postings, buckets, "band")
        .select("bucket", "doc_id", "parts")
        .distinct()
    )


def _similar_pairs(
    left: pa.ChunkedArray, right: pa.ChunkedArray, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of the pairs that meet the Jaccard similarity threshold.

    Intersections are counted by looking up the right texts' shingles in a boolean mask of each left text's shingles.
    """
    right_sets = [
        minhash.shingles(data) for data in decompress_bytes(right.to_pylist())
    ]
    left_sets = (
        right_sets
        if left.equals(right)
        else [minhash.shingles(data) for data in decompress_bytes(left.to_pylist())]
    )
    is_similar = np.zeros((len(left_sets), len(right_sets)), bool)
    if is_similar.size:
        sizes = np.array([len(shingles) for shingles in right_sets])
        vocabulary, indices = np.unique(
            np.concatenate(right_sets + left_sets), return_inverse=True
        )
        indices = indices[: sizes.sum()]
        ends = np.cumsum(sizes)
        for row, shingles in enumerate(left_sets):
            left_mask = np.zeros(len(vocabulary), bool)
            left_mask[np.searchsorted(vocabulary, shingles)] = True
            overlap = np.diff(
                np.searchsorted(np.flatnonzero(left_mask.take(indices)), ends),
                prepend=0,
            )
            is_similar[row] = (
                overlap / np.maximum(sizes + len(shingles) - overlap, 1)
                >= minhash.threshold
            )
    return np.nonzero(is_similar)

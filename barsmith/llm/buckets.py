"""Cluster buckets of candidate documents into verified near duplicates, including heavily skewed buckets.

Candidate pairs are never materialized. Each task compares the members of one bounded-size *tile* and returns a
spanning forest. A bucket larger than one tile is processed in two rounds:

1. Split the bucket into parts, one tile each. This is enough to merge a large group of duplicates into one cluster.
2. Compare the members outside the largest cluster against every part. Members of the same cluster need no edge.

This preserves connectivity, and the cost of a bucket of mutual duplicates is linear in its size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from barsmith.llm.skew import join_salted
from barsmith.sources.scratch import materialize

# Takes two payload columns and returns the left and right indices of the near-duplicate pairs.
Verifier = Callable[[pa.ChunkedArray, pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


def link_buckets(members: DataFrame, verify: Verifier) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each document connected to a smaller id by verified edges.

    ``members`` has ``bucket``, ``doc_id``, ``payload`` and ``parts``, the number of tile-sized parts in the bucket.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_left"])
        right = tile.filter(tile["is_right"])
        left_idx, right_idx = verify(left["payload"], right["payload"])
        return pa.table(
            spanning_edges(
                left["doc_id"].to_numpy()[left_idx],
                right["doc_id"].to_numpy()[right_idx],
            )
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return tiles.groupBy("tile").applyInArrow(verify_tile, EDGE_SCHEMA)

    clusters = connected_components(
        find_edges(
            _assign_tiles(
                members, "0", _hash_to_part("parts"), is_left=True, is_right=True
            )
        )
    )
    split_members = members.filter("parts > 1")
    if split_members.isEmpty():
        return clusters
    return connected_components(
        clusters.union(find_edges(_build_cross_part_tiles(split_members, clusters)))
    )


def propagate_class_ids(
    docs: DataFrame, representatives: DataFrame, clusters: DataFrame, key: str
) -> DataFrame:
    """Propagate each representative's ``class_id`` to all documents with the same ``key``."""
    class_ids = representatives.join(clusters, "doc_id", "left").selectExpr(
        key, "coalesce(class_id, doc_id) AS class_id"
    )
    return join_salted(docs, class_ids, key)


def _build_cross_part_tiles(members: DataFrame, clusters: DataFrame) -> DataFrame:
    clustered = members.join(clusters, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    clustered = materialize(clustered, "split-buckets")
    unresolved_buckets = (
        clustered.groupBy("bucket", "parts", "class_id")
        .count()
        .groupBy("bucket", "parts")
        .agg(
            F.expr("max(struct(count, class_id)).class_id AS largest"),
            F.expr("1 - max(count) / sum(count) AS rest"),
        )
        .filter("rest > 0")
        .selectExpr("bucket", "largest", "ceil(parts * rest) AS outsider_parts")
    )
    members = join_salted(clustered, unresolved_buckets, "bucket")
    outside_largest = members.filter("class_id != largest")
    return _assign_tiles(
        outside_largest,
        _hash_to_part("outsider_parts"),
        _replicate_to_parts("parts"),
        is_left=True,
        is_right=False,
    ).union(
        _assign_tiles(
            members,
            _replicate_to_parts("outsider_parts"),
            _hash_to_part("parts"),
            is_left=False,
            is_right=True,
        )
    )


def _assign_tiles(
    members: DataFrame, left_part: str, right_part: str, is_left: bool, is_right: bool
) -> DataFrame:
    with_parts = members.selectExpr(
        "*", f"{left_part} AS left_part", f"{right_part} AS right_part"
    )
    # Use one hashed key: grouping by all three columns could reuse a partitioning by bucket, which would send all
    # of a bucket's tiles to a single task.
    tile_expr = "xxhash64(bucket, bigint(left_part), bigint(right_part)) AS tile"
    return with_parts.selectExpr(
        tile_expr,
        "doc_id",
        "payload",
        f"{is_left} AS is_left",
        f"{is_right} AS is_right",
    )


def _hash_to_part(parts_col: str) -> str:
    # Including the bucket in the hash splits each bucket differently, so overlapping buckets connect each other's parts.
    return f"pmod(xxhash64(bucket, doc_id), {parts_col})"


def _replicate_to_parts(parts_col: str) -> str:
    return f"explode(sequence(0, {parts_col} - 1))"

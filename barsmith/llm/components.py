"""Distributed connected components over a document graph, without collecting the graph on one machine.

Each iteration alternates the large-star step of Kiveris et al., "Connected components in MapReduce and beyond" (2014),
with a union-find over each bounded batch of edges, which subsumes their small-star step.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.skew import join_salted
from barsmith.sources.scratch import materialize

EDGE_SCHEMA = "doc_id BIGINT, class_id BIGINT"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to ``class_id``, the minimum id in its component.

    No row is returned for the minimum id itself.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("doc_id"),
        F.least(*edges.columns).alias("class_id"),
    )
    edges = materialize(oriented.filter("doc_id != class_id"), "links")

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, links_per_task):
            yield spanning_edges(
                batch["doc_id"].to_numpy(), batch["class_id"].to_numpy()
            )

    num_tasks = max(math.ceil(edges.count() / links_per_task), 1)
    while True:
        partitioned = (
            edges.repartition("doc_id")
            .sortWithinPartitions("doc_id")
            .coalesce(num_tasks)
        )
        edges = materialize(
            partitioned.mapInArrow(contract_edges, EDGE_SCHEMA), "links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _shortcut_edges(edges)


def spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each id to the minimum id in its component."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, parents = (
        indices[: len(left)],
        indices[len(left) :],
        np.arange(len(ids)),
    )
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    non_root = ids != ids[parents]
    return pa.record_batch(
        {"doc_id": ids[non_root], "class_id": ids[parents[non_root]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, class_id, false) AS (id, points)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(points) AND count(*) > 1 AS inner_node"))
        .filter("inner_node")
        .isEmpty()
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint (the large-star step)."""
    min_neighbours = (
        edges.groupBy("doc_id").agg(F.min("class_id")).toDF("class_id", "onward")
    )
    joined = join_salted(edges, min_neighbours, "class_id", "left")
    return joined.selectExpr("doc_id", "coalesce(onward, class_id) AS class_id")


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)

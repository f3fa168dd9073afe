"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wattspan.operators.skew import skew_aware_join
from wattspan.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a representative node of its ``component``.

    Each round ranks the nodes by a newly seeded hash and merges every node into the lowest-ranked
    of itself and its neighbours. This removes a constant fraction of the nodes on average, so even
    a long chain needs few rounds. Once at most ``links_per_task`` edges remain, a single task
    computes their components.
    """
    edges, merge_maps = _materialize_links(edges), []
    while edges.count() > links_per_task:
        merge_maps.append(
            materialize(_select_merge_targets(edges, seed=len(merge_maps)), "merges")
        )
        for endpoint in ("a", "b"):
            joined = skew_aware_join(
                edges, merge_maps[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = materialize(
                joined.withColumn(endpoint, col("into")).drop("into"), "links"
            )
        edges = _materialize_links(edges)

    labels = edges.repartition(1).mapInArrow(
        _label_partition_components, "node long, component long"
    )
    for merge_map in reversed(merge_maps):
        joined = skew_aware_join(
            merge_map, labels.withColumnRenamed("node", "into"), "into", "left"
        )
        labels = joined.select("node", coalesce("component", "into").alias("component"))
    return materialize(labels, "components")


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return nodes, nodes[parent]


def _materialize_links(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(normalized.filter(col("a") != col("b")).distinct(), "links")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("offer"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "rank").alias("into"))


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})

"""Build connected components from verified links within candidate buckets of any size.

Each task generates and verifies candidate pairs one tile at a time and emits only a spanning
forest of the links. Oversized buckets are split into multiple tiles. Members already connected
after this first pass need no further comparison, so a large cluster of near-duplicates takes
linear work. A second tiled pass compares members outside a bucket's largest component with all
members of that bucket, so no link that would change a component is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattspan.llm.components import connected_components, local_connected_components
from wattspan.operators.skew import skew_aware_join
from wattspan.session import get_shuffle_partitions
from wattspan.sources.scratch import materialize

# Takes the members of several tiles and the row offsets of the tile boundaries. Yields pairs of
# arrays containing the row indices of linked members.
type LinkFinder = Callable[
    [pa.Table, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


def link_bucket_members(
    members: DataFrame,
    find_links: LinkFinder,
    tile_rows: int,
    payloads: DataFrame | None = None,
) -> DataFrame:
    """Return the ``component`` of each linked ``node``, given distinct ``(bucket, node)`` rows.

    ``payloads`` has one row per node, with any additional columns that ``find_links`` requires.
    """
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    large_buckets = materialize(
        bucket_sizes.filter(col("size") > tile_rows), "large-buckets"
    )
    sized_df = skew_aware_join(members, large_buckets, "bucket", "left")
    chunk_id = _chunk_id(ceil(coalesce("size", lit(1)) / tile_rows))
    components = connected_components(
        _find_spanning_links(
            sized_df.withColumn("tile", chunk_id), find_links, payloads
        )
    )
    if large_buckets.isEmpty():
        return components

    remaining_tiles = _build_remaining_tiles(
        sized_df.filter(col("size").isNotNull()), components, tile_rows
    )
    known_links = components.toDF("a", "b")
    return connected_components(
        known_links.union(_find_spanning_links(remaining_tiles, find_links, payloads))
    )


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), n_chunks)


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, tile_rows: int
) -> DataFrame:
    """Build a tile for each pair of a bucket's chunks, unless both are in its largest component."""
    labelled = members.join(components, "node", "left")
    labelled = labelled.select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    labelled = materialize(labelled, "large-members")
    component_sizes = labelled.groupBy("bucket", "component").count()
    chunk_layouts = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil(F.max("count") / tile_rows).alias("n_inner"),
        ceil((F.sum("count") - F.max("count")) / tile_rows).alias("n_outer"),
    )
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    in_largest = col("component") == col("largest")
    chunk_id = when(in_largest, n_outer + _chunk_id(n_inner)).otherwise(
        _chunk_id(n_outer)
    )
    n_partners = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    return (
        skew_aware_join(labelled, chunk_layouts.filter(n_outer > 0), "bucket")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter(chunk_id != col("partner"))
        .withColumn(
            "tile", greatest(chunk_id, "partner") * n_outer + least(chunk_id, "partner")
        )
    )


def _find_spanning_links(
    tiles: DataFrame, find_links: LinkFinder, payloads: DataFrame | None
) -> DataFrame:
    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members, tile_offsets in _rebatch_by_tile(batches):
            node_ids = members["node"].to_numpy()
            nodes = roots = node_ids[:0]
            for left, right in find_links(members, tile_offsets):
                nodes, roots = local_connected_components(
                    np.concatenate([nodes, node_ids[left]]),
                    np.concatenate([roots, node_ids[right]]),
                )
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    tiles = tiles.select("bucket", "tile", "node")
    if payloads is not None:
        tiles = tiles.join(payloads, "node")
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "bucket", "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions("bucket", "tile")
    return sorted_df.mapInArrow(build_spanning_forests, "a long, b long")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables of complete tiles, yielding each with its tile offsets."""
    pending_batches = []
    for batch in batches:
        members = pa.Table.from_batches([*pending_batches, batch])
        bucket = members["bucket"].to_numpy()
        tile = members["tile"].to_numpy()
        is_tile_start = (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])
        tile_offsets = np.append(0, np.flatnonzero(is_tile_start) + 1)
        if len(tile_offsets) > 1:
            yield members.slice(0, tile_offsets[-1]), tile_offsets
        pending_batches = members.slice(tile_offsets[-1]).to_batches()
    if pending_batches:
        members = pa.Table.from_batches(pending_batches)
        yield members, np.array([0, len(members)])

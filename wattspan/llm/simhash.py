"""Near-duplicate detection with SimHash and an inverted index on (byte position, byte value).

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index counts
matching bytes per pair, keeps pairs that reach this minimum, and verifies their exact distance.

The posting list for one byte holds 1/256 of all fingerprints, too many to compare pairwise. Spark
therefore first buckets them by an *anchor*: the positions and values of what may be a pair's first
matching bytes. Each bucket's members are then indexed by the bytes after the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftright,
    struct,
)

from wattspan.llm import columns
from wattspan.llm.buckets import link_bucket_members
from wattspan.llm.columns import ROW_KEY_COLUMNS
from wattspan.llm.shingles import split_lowercase_words, concat_ranges
from wattspan.llm.steps import frees_shuffles, stream_rows
from wattspan.operators.skew import skew_aware_join
from wattspan.sources.scratch import materialize

_N_BYTES = 8
_POSITIONS_SHIFT = 32
_POSTINGS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class SimHash:
    """``tile_rows`` is the number of fingerprints indexed together; it doesn't affect results."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_rows: int = 4096

    def __post_init__(self):
        if not 0 <= self.max_distance < _N_BYTES:
            raise ValueError(
                "max_distance must be 0 to 7, so that some byte is sure to be shared"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority of the shingles' XXH64 hashes as a signed integer."""
        words = split_lowercase_words(text)
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(self.seed)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


@frees_shuffles
def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in
    its connected component of near-duplicates.

    A text shorter than the shingle size is one shingle. Null texts and texts without words have
    fingerprint zero and are matched as usual. Duplicate rows are preserved; null ids sort last.
    """
    return _with_group_representative(docs, simhash).select(
        columns.restore_doc_id(col("doc")).alias("doc_id"),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        columns.restore_doc_id(col("first.doc")).alias("component_id"),
    )


@frees_shuffles
def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id.

    Only the keys of duplicates are joined back to the documents. Rows with the same id and text
    are deduplicated within each partition before any shuffle, however often they occur.
    """
    key = concat_ws(":", *ROW_KEY_COLUMNS).alias("key")
    is_representative = struct(*ROW_KEY_COLUMNS) == col("first")
    key_counts = (
        _with_group_representative(docs, simhash)
        .groupBy(key, is_representative.alias("is_first"))
        .count()
    )
    duplicates = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "duplicates"
    )

    keyed_docs = docs.select(*columns.row_keys(), columns.row_struct()).select(
        key, "row"
    )
    deduplicated = skew_aware_join(
        keyed_docs, duplicates.select("key"), "key", "left_anti"
    )
    repeated_keys = duplicates.filter("is_first").select("key")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            skew_aware_join(
                keyed_docs, repeated_keys, "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _with_group_representative(docs: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprints = stream_rows(
        docs.select(*columns.row_keys(), columns.text_bytes()),
        lambda rows: ((doc, key, simhash.fingerprint(text)) for doc, key, text in rows),
        "doc long, text_key long, node long",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    row_key = struct(*ROW_KEY_COLUMNS)
    nodes = fingerprints.groupBy("node").agg(
        F.min(row_key).alias("first"), count("*").alias("n_rows")
    )
    nodes = materialize(nodes, "distinct-fingerprints")

    anchors = _generate_anchors(nodes.count(), simhash)
    members = nodes.select(
        explode(array(*map(_bucket_key, anchors))).alias("bucket"), "node"
    )
    find_pairs = partial(_find_near_duplicate_pairs, max_distance=simhash.max_distance)
    components = link_bucket_members(members, find_pairs, simhash.tile_rows)

    grouped = nodes.join(components, "node", "left")
    grouped = grouped.filter(col("component").isNotNull() | (col("n_rows") > 1))
    grouped = grouped.withColumn("component", coalesce("component", "node"))
    grouped = materialize(grouped, "grouped-fingerprints")
    representatives = grouped.groupBy("component").agg(F.min("first").alias("first"))
    representatives = skew_aware_join(
        grouped.select("node", "component"), representatives, "component"
    )
    labelled = skew_aware_join(
        fingerprints, representatives.drop("component"), "node", "left"
    )
    return labelled.withColumn("first", coalesce("first", row_key))


def _generate_anchors(n_fingerprints: int, simhash: SimHash) -> list[tuple[int, ...]]:
    """List a pair's possible first matching positions: two, or more if buckets get too large."""
    width = 2
    while width < 4 and n_fingerprints > 256**width * simhash.tile_rows / 2:
        width += 1
    width = min(width, _N_BYTES - simhash.max_distance - 1)
    return list(combinations(range(simhash.max_distance + width), width))


def _bucket_key(anchor: tuple[int, ...]) -> Column:
    """Pack a bitmask of the anchor positions and the fingerprint's bytes there into a long."""
    bucket = lit(sum(1 << position for position in anchor) << _POSITIONS_SHIFT).cast(
        "long"
    )
    for i, position in enumerate(anchor):
        bucket += shiftleft(shiftright("node", 8 * position).bitwiseAND(255), 8 * i)
    return bucket


def _find_near_duplicate_pairs(
    members: pa.Table, tile_bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count matching bytes within each tile, apply the count filter and verify Hamming distance."""
    fingerprints = members["node"].to_numpy()
    n = len(members)
    anchor_masks = members["bucket"].to_numpy() >> _POSITIONS_SHIFT
    min_matches = _N_BYTES - max_distance - np.bitwise_count(anchor_masks)
    tile_ids = np.repeat(np.arange(len(tile_bounds) - 1), np.diff(tile_bounds))

    # Build one posting per member and position after its anchor, keyed by (tile, position, byte).
    member_idx, position = np.nonzero(anchor_masks[:, None] >> np.arange(_N_BYTES) == 0)
    posting_keys = (tile_ids[member_idx] * _N_BYTES + position) * 256 + (
        fingerprints[member_idx] >> 8 * position & 255
    )
    order = np.argsort(posting_keys, kind="stable")
    sorted_members = member_idx[order]
    sorted_keys = posting_keys[order]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    n_following = (
        np.searchsorted(sorted_keys, sorted_keys, side="right")[ranks] - ranks - 1
    )

    # Keep each member's postings in one batch so that its match counts are complete.
    batch_ids = (
        np.cumsum(np.bincount(member_idx, n_following, n)) // _POSTINGS_PER_BATCH
    )[member_idx]
    for probes in np.split(
        np.arange(len(member_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        candidates = sorted_members[
            concat_ranges(ranks[probes] + 1, n_following[probes])
        ]
        pair_keys = np.repeat(member_idx[probes], n_following[probes]) * n + candidates
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs[match_counts >= min_matches[pairs // n]], n)
        within_distance = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[within_distance], right[within_distance]

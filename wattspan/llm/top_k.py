"""Exact top-k maximum inner product search over vectors bucketed by norm.

Implements the method of Teflioudi, Gemulla and Mykytiuk (2015). Buckets are searched in descending
norm order, in geometrically growing waves. A query's current k-th best score is its threshold for
the next wave, and it probes only buckets whose norms are large enough to reach it. Within a bucket,
this becomes a local cosine threshold. A high one restricts each coordinate to a narrow interval,
allowing coordinate-based pruning; a low one uses norm-based pruning. The remaining candidates are
verified by computing their inner products.

Neither side is broadcast: query blocks are cogrouped with item buckets in tasks of bounded size,
and each task emits only results that beat the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wattspan.llm.steps import frees_shuffles
from wattspan.session import get_shuffle_partitions
from wattspan.sources.dataset import empty_dataframe
from wattspan.sources.scratch import materialize

# Norms within a band differ by less than this factor, so doubles span fewer than 8,000 bands.
_BAND_RATIO = 1.1
_MIN_NORM = 1e-150
_WAVE_GROWTH = 16
_QUERIES_PER_BATCH = 128
_COORDINATE_COSINE = 0.8
_FOCUS_COORDINATES = 4
# Bounds are widened by this fraction so that rounding errors never prune a valid result.
_TOLERANCE = 1e-6


@frees_shuffles
def top_k_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_same_id: bool = True,
    bucket_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``. Scores are exact longs if both hold integers, and
    doubles otherwise. Ties go to the smaller id, and shorter vectors are zero-padded. Rows are
    dropped if their id, vector or any component is null or not finite, or if their squared norm
    overflows. Queries are deduplicated; duplicate items are separate candidates.
    """
    spark = items.sparkSession
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, items)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    items = _with_norms(items.select("vec_id", "vector"), score_type)
    queries = _with_norms(queries.select("vec_id", "vector").distinct(), score_type)
    bands = items.groupBy("band").count().toArrow().sort_by([("band", "descending")])
    n_blocks = math.ceil(queries.count() / block_rows)
    top_k = empty_dataframe(
        spark, f"query_id long, rank int, vec_id long, score {score_type}"
    )
    if not len(bands) or not n_blocks:
        return top_k

    layout = _BucketLayout(
        bands["band"].to_numpy(), bands["count"].to_numpy(), bucket_rows
    )
    bucket_ranges = broadcast(spark.createDataFrame(layout.buckets_by_band()))
    bucket = col("first") + pmod("salt", col("end") - col("first"))
    items = items.join(bucket_ranges, "band").withColumn("bucket", bucket)
    queries = queries.withColumn("block", pmod("salt", lit(n_blocks)))

    def search(query_block: pa.Table, item_bucket: pa.Table) -> pa.Table:
        return _search_bucket(query_block, item_bucket, k, skip_same_id)

    for start, end in layout.waves(k):
        if start:
            top_k = materialize(top_k, "best-so-far")
        bounded_queries = _with_score_thresholds(
            queries, top_k, k, score_type, layout.lowest_band
        ).join(bucket_ranges, "band")
        end = min(end, bounded_queries.agg(F.max("end")).first()[0] or 0)
        if end <= start:
            break
        wave_queries = _explode_range(
            bounded_queries, "bucket", start, least("end", lit(end))
        )
        wave_items = _explode_range(
            items.filter(bucket.between(start, end - 1)), "block", 0, lit(n_blocks)
        )
        candidates = _search_cogroups(
            wave_queries,
            wave_items,
            search,
            f"query_id long, vec_id long, score {score_type}",
        )
        top_k = _select_top_k(candidates.union(top_k.drop("rank")), k)
    return top_k


class _BucketLayout:
    """Numbers buckets in descending order of norm band, based on each band's item count."""

    def __init__(self, bands: np.ndarray, n_items: np.ndarray, bucket_rows: int):
        self._bands = bands
        self.lowest_band = int(bands[-1])
        self._items_before = np.append(0, np.cumsum(n_items))
        self._buckets_before = np.append(0, np.cumsum(-(-n_items // bucket_rows)))

    def buckets_by_band(self) -> pa.Table:
        """Return each band's bucket range ``[first, end)``, including empty bands in between."""
        all_bands = np.arange(self.lowest_band, self._bands[0] + 1)
        start, end = (
            self._buckets_before[np.searchsorted(-self._bands, -all_bands, side)]
            for side in ("left", "right")
        )
        return pa.table({"band": all_bands, "first": start, "end": end})

    def waves(self, k: int) -> Iterator[tuple[int, int]]:
        """Return bucket ranges that grow the cumulative item count geometrically."""
        item_counts = [0, max(k, 1) * _WAVE_GROWTH]
        while item_counts[-1] < self._items_before[-1]:
            item_counts.append(item_counts[-1] * _WAVE_GROWTH)
        boundaries = np.interp(item_counts, self._items_before, self._buckets_before)
        return pairwise(sorted(set(map(math.ceil, boundaries))))


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame, k: int, score_type: str, lowest_band: int
) -> DataFrame:
    """Add each query's current k-th best score and id, and the lowest ``band`` able to match it."""
    thresholds = (
        top_k.filter(col("rank") == k).drop("rank").toDF("vec_id", "bar_id", "bar")
    )
    defaults = {"bar_id": 0, "bar": -(2**63) if score_type == "long" else -math.inf}
    joined = queries.join(thresholds, "vec_id", "left")
    joined = joined.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )
    required_norm = col("bar") * (1 - _TOLERANCE) / greatest("length", lit(_MIN_NORM))
    return joined.withColumn(
        "band", greatest(_norm_band(required_norm), lit(lowest_band))
    )


def _explode_range(
    df: DataFrame, output_col: str, start: int, end: Column
) -> DataFrame:
    indices = sequence(lit(start).cast("long"), end - 1)
    return df.filter(end > start).withColumn(output_col, explode(indices))


def _search_cogroups(
    queries: DataFrame,
    items: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    keys = ("block", "bucket")
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    common_cols = (*keys, "vec_id", "vector", "length")
    sides = (queries.select(*common_cols, "bar", "bar_id"), items.select(*common_cols))
    queries, items = (
        side.repartition(n_partitions, *keys).groupBy(*keys) for side in sides
    )
    return queries.cogroup(items).applyInArrow(search, schema)


def _select_top_k(df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _norm_band(norm: Column) -> Column:
    return floor(log(_BAND_RATIO, greatest(norm, lit(_MIN_NORM))))


def _with_norms(df: DataFrame, element_type: str) -> DataFrame:
    """Keep valid rows and add the norm (``length``), ``band`` and a ``salt`` to avoid skew."""
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    df = df.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        col("vector").cast(f"array<{element_type}>"),
        sqrt(squared_norm).alias("length"),
        xxhash64(monotonically_increasing_id()).alias("salt"),
    )
    valid = df.filter(
        col("length")
        < (2**31.5 * (1 - _TOLERANCE) if element_type == "long" else math.inf)
    )
    return materialize(valid.withColumn("band", _norm_band(col("length"))), "vectors")


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, n_dims: int) -> _Vectors:
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        flat = pc.list_flatten(table["vector"]).to_numpy()
        values = np.zeros((len(table), n_dims), flat.dtype)
        values[np.arange(n_dims) < sizes[:, None]] = flat
        return cls(table["vec_id"].to_numpy(), values, table["length"].to_numpy())

    def take(self, indices: np.ndarray | slice) -> _Vectors:
        return _Vectors(*(field[indices] for field in self))


class _Bucket:
    """Vectors in descending norm order, with a lazily built sorted index per coordinate."""

    def __init__(self, vectors: _Vectors):
        self.vectors = vectors.take(np.argsort(-vectors.lengths))
        self._sorted_by = cache(self._sort_by)

    def long_enough(self, min_norm: float) -> _Vectors:
        return self.vectors.take(
            slice(np.searchsorted(-self.vectors.lengths, -min_norm, "right"))
        )

    def within_angle(self, direction: np.ndarray, min_cosine: float) -> _Vectors:
        """Return vectors within the bounds ``min_cosine`` implies on the query's dominant axes."""
        focus_dims = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        angles = np.arccos(np.clip(direction[focus_dims], -1, 1))
        max_angle = np.arccos(min_cosine)
        low = np.cos(np.minimum(angles + max_angle, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE
        order, values = self._sorted_by(focus_dims[0])
        indices = order[
            np.searchsorted(values, low[0]) : np.searchsorted(values, high[0])
        ]
        coords = self._directions[np.ix_(indices, focus_dims)]
        return self.vectors.take(
            indices[((low <= coords) & (coords <= high)).all(axis=1)]
        )

    @cached_property
    def _directions(self) -> np.ndarray:
        return (
            self.vectors.values / np.maximum(self.vectors.lengths, _MIN_NORM)[:, None]
        )

    def _sort_by(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self._directions[:, coordinate])
        return order, self._directions[order, coordinate]


def _search_bucket(
    query_block: pa.Table, items: pa.Table, k: int, skip_same_id: bool
) -> pa.Table:
    """Return each query's top-k items in one bucket, keeping only those that beat its threshold."""
    sizes = (
        pc.max(pc.list_value_length(side["vector"])).as_py()
        for side in (query_block, items)
    )
    n_dims = max(size or 0 for size in sizes)
    queries = _Vectors.of(query_block, n_dims)
    bucket = _Bucket(_Vectors.of(items, n_dims))
    thresholds = query_block["bar"].to_numpy()
    threshold_ids = query_block["bar_id"].to_numpy()
    min_scores = thresholds - _TOLERANCE * np.abs(thresholds.astype(float))
    required_norms = np.maximum(min_scores, 0) / np.maximum(queries.lengths, _MIN_NORM)
    min_cosines = required_norms / bucket.vectors.lengths.max(initial=_MIN_NORM)

    def iter_candidates() -> Iterator[tuple[np.ndarray, _Vectors]]:
        for i in np.flatnonzero(
            (min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1)
        ):
            direction = queries.values[i] / queries.lengths[i]
            yield np.array([i]), bucket.within_angle(direction, min_cosines[i])
        low_cosine_idx = np.flatnonzero(min_cosines < _COORDINATE_COSINE)
        low_cosine_idx = low_cosine_idx[np.argsort(required_norms[low_cosine_idx])]
        for start in range(0, len(low_cosine_idx), _QUERIES_PER_BATCH):
            query_idx = low_cosine_idx[start : start + _QUERIES_PER_BATCH]
            yield query_idx, bucket.long_enough(required_norms[query_idx[0]])

    matches = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, queries.values.dtype),
        )
    ]
    for query_idx, candidates in iter_candidates():
        if len(candidates.ids):
            local_idx, ids, scores = _verify_candidates(
                queries.take(query_idx),
                min_scores[query_idx],
                candidates,
                k,
                skip_same_id,
            )
            matches.append((query_idx[local_idx], ids, scores))
    query_idx, ids, scores = (np.concatenate(column) for column in zip(*matches))
    beats_threshold = (scores > thresholds[query_idx]) | (
        scores == thresholds[query_idx]
    ) & (ids < threshold_ids[query_idx])
    results = pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
    )
    return results.filter(beats_threshold)


def _verify_candidates(
    queries: _Vectors,
    min_scores: np.ndarray,
    items: _Vectors,
    k: int,
    skip_same_id: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Multiplying doubles is much faster, and they represent integers of this size exactly.
    score_dtype = queries.values.dtype
    compute_dtype = (
        float if queries.lengths.max() * items.lengths.max() < 2**52 else score_dtype
    )
    scores = (
        queries.values.astype(compute_dtype) @ items.values.astype(compute_dtype).T
    ).astype(score_dtype)
    eligible = scores >= min_scores[:, None]
    if skip_same_id:
        eligible &= queries.ids[:, None] != items.ids
    if eligible.sum() > 4 * k * len(scores):
        kth_scores = np.partition(np.where(eligible, scores, scores.min()), -k)[:, -k]
        eligible &= scores >= kth_scores[:, None]
    query_idx, item_idx = np.nonzero(eligible)
    ids = items.ids[item_idx]
    scores = scores[query_idx, item_idx]
    order = np.lexsort((ids, -scores, query_idx))
    top_k_idx = order[_rank_within_groups(query_idx[order]) < k]
    return query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(groups))
    return indices - np.maximum.accumulate(
        np.where(np.diff(groups, prepend=-1), indices, 0)
    )

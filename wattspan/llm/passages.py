"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Each paragraph (a line of text) gets a MinHash signature over its word shingles. Candidate pairs
that collide in a band are verified by exact Jaccard similarity, and each connected component of
verified pairs is retained only in its first document.

Paragraph matching misses passages that are quoted inside a longer paragraph or span several short
ones. To detect these, the same shingles are also used to extract *excerpts*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    get,
    inline,
    sort_array,
    struct,
    transform,
)

from wattspan.llm import columns
from wattspan.llm.buckets import link_bucket_members
from wattspan.llm.columns import ROW_KEY_COLUMNS
from wattspan.llm.excerpts import find_core_starts, find_duplicate_spans
from wattspan.llm.shingles import (
    extend_hashes,
    split_lowercase_words,
    concat_ranges,
    hash_windows,
    hash_words,
)
from wattspan.llm.steps import frees_shuffles, batch_rows, iter_rows, stream_rows
from wattspan.operators.skew import skew_aware_join
from wattspan.sources.scratch import materialize

_UNITS_SCHEMA = (
    "doc long, text_key long, start int, end int, content long, core long, line_no int, "
    "bands array<long>"
)
_BATCH_BYTES = 1 << 20
_SHINGLES_PER_BATCH = 4096
_PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and tuning parameters for passage deduplication.

    Paragraphs of at least ``min_words`` words are near-duplicates if their Jaccard similarity is at
    least ``similarity``. LSH uses at most ``n_hashes`` hashes, banded so that a pair exactly at the
    threshold collides with probability at least ``recall``. Exact duplicates of at least
    ``min_words`` words are removed at word granularity, regardless of position. ``stride`` (the
    distance between excerpts) and ``tile_rows`` (the number of paragraphs compared together) affect
    performance but not results.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    n_hashes: int = 64
    stride: int = 11
    tile_rows: int = 512

    def __post_init__(self):
        if not 1 <= self.stride <= self.min_words - self.shingle_words + 1:
            raise ValueError(
                "stride must lie between 1 and the number of shingles in min_words"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that still meet the recall target."""
        for rows in range(self.n_hashes, 0, -1):
            miss_prob = 1 - self.similarity**rows
            if miss_prob ** (self.n_hashes // rows) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows
        raise ValueError(
            f"{self.n_hashes} hashes can't reach a recall of {self.recall}"
        )

    @property
    def stretch_shingles(self) -> int:
        return (self.min_words - self.shingle_words + 1) // self.stride * self.stride

    @property
    def core_words(self) -> int:
        return self.stretch_shingles + self.shingle_words - self.stride


@frees_shuffles
def dedup_passages(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` word spans for each row.

    A span covers the zero-based word range [``start``, ``end``), and ``kept_in`` identifies an
    earlier document that contains part of it. Word matching is ASCII case-insensitive. Duplicates
    within a single document are retained, and short, empty and null texts are unchanged. Rows that
    share an id are treated as one document, but each produces its own output row.
    """
    rows = docs.select(*columns.row_keys(), "text")
    extract = partial(_extract_units, rules=rules)
    units = materialize(
        rows.select(*ROW_KEY_COLUMNS, columns.text_bytes()).mapInArrow(
            extract, _UNITS_SCHEMA
        ),
        "units",
    )

    paragraphs = units.filter(col("line_no").isNotNull())
    similar = skew_aware_join(
        paragraphs, _cluster_similar_paragraphs(rows, paragraphs, rules), "content"
    )
    exact_spans = find_duplicate_spans(rows, units, rules.min_words)
    removals = exact_spans.union(
        similar.filter("doc > kept_in").select(exact_spans.columns)
    )
    spans = sort_array(collect_set(array("start", "end", "kept_in"))).alias("spans")
    removals = materialize(removals.groupBy(*ROW_KEY_COLUMNS).agg(spans), "removals")
    rows_with_spans = rows.join(
        removals.hint("shuffle_hash"), ROW_KEY_COLUMNS, "left"
    ).select(
        columns.restore_doc_id(col("doc")), col("text").cast("binary"), flatten("spans")
    )
    cleaned = stream_rows(
        rows_with_spans,
        lambda records: (
            (doc_id, *_remove_spans(text, spans)) for doc_id, text, spans in records
        ),
        "doc_id long, text binary, n_removed_words long, "
        "removed array<struct<start: long, end: long, kept_in: long>>",
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _cluster_similar_paragraphs(
    rows: DataFrame, occurrences: DataFrame, rules: PassageRules
) -> DataFrame:
    """Map each ``content`` hash with a near-duplicate to the first document of its component."""
    first_location = F.min(struct(*ROW_KEY_COLUMNS, "line_no")).alias("place")
    paragraphs = occurrences.groupBy(col("content").alias("node"))
    paragraphs = paragraphs.agg(first_location, first("bands").alias("bands"))
    paragraphs = materialize(
        paragraphs.select("node", "place.*", "bands"), "paragraphs"
    )

    banded = paragraphs.select(explode("bands").alias("bucket"), "node")
    shared_buckets = (
        banded.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    members = materialize(
        skew_aware_join(banded, shared_buckets, "bucket"), "collisions"
    )

    candidates = paragraphs.join(members, "node", "left_semi").groupBy(*ROW_KEY_COLUMNS)
    candidates = candidates.agg(collect_list(struct("node", "line_no")).alias("wanted"))
    with_text = columns.let(
        columns.split_lines(col("text")),
        lambda lines: transform(
            "wanted",
            lambda x: x.withField("text", get(lines, x["line_no"]).cast("binary")),
        ),
    )
    texts = rows.join(candidates.hint("shuffle_hash"), ROW_KEY_COLUMNS).select(
        inline(with_text)
    )
    texts = materialize(
        texts.select("node", "text").dropDuplicates(["node"]), "paragraph-texts"
    )

    verify = partial(_find_similar_pairs, rules=rules)
    components = link_bucket_members(members, verify, rules.tile_rows, texts)
    clustered = materialize(
        components.join(paragraphs.select("node", "doc"), "node"), "linked"
    )
    first_docs = clustered.groupBy("component").agg(F.min("doc").alias("kept_in"))
    clustered = skew_aware_join(clustered, first_docs, "component")
    return clustered.select(col("node").alias("content"), "kept_in")


def _extract_units(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Extract long paragraphs and excerpts. ``line_no`` and ``bands`` are null for excerpts.

    ``content`` and ``core`` are sums of shingle hashes. A paragraph's core is the whole paragraph.
    """
    for batch in batch_rows(iter_rows(batches), _BATCH_BYTES):
        docs, text_keys, texts = zip(*batch)
        lines = [
            split_lowercase_words(line) for text in texts for line in text.split(b"\n")
        ]
        n_lines = np.array([text.count(b"\n") + 1 for text in texts])
        line_bounds = np.cumsum([0, *map(len, lines)])
        doc_bounds = line_bounds[np.append(0, np.cumsum(n_lines))]
        shingles = hash_windows(hash_words(list(chain(*lines))), rules.shingle_words)
        prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
        overlap = rules.shingle_words - 1

        is_long = np.diff(line_bounds) >= rules.min_words
        starts = line_bounds[:-1][is_long]
        ends = line_bounds[1:][is_long]
        line_nos = pa.array(concat_ranges(0, n_lines)[is_long], pa.int32())
        bands = _compute_band_keys(shingles, starts, ends - overlap, rules)

        excerpts = _find_excerpt_bounds(shingles, doc_bounds, rules)
        starts, ends, core_starts, core_ends = np.hstack(
            [[starts, ends, starts, ends], excerpts]
        )
        doc_idx = np.searchsorted(doc_bounds, starts, side="right") - 1
        n_excerpts = excerpts.shape[1]
        yield pa.record_batch(
            {
                "doc": np.array(docs)[doc_idx],
                "text_key": np.array(text_keys)[doc_idx],
                "start": (starts - doc_bounds[doc_idx]).astype(np.int32),
                "end": (ends - doc_bounds[doc_idx]).astype(np.int32),
                "content": (prefix_sums[ends - overlap] - prefix_sums[starts]).view(
                    np.int64
                ),
                "core": (
                    prefix_sums[core_ends - overlap] - prefix_sums[core_starts]
                ).view(np.int64),
                "line_no": pa.concat_arrays(
                    [line_nos, pa.nulls(n_excerpts, line_nos.type)]
                ),
                "bands": pa.concat_arrays([bands, pa.nulls(n_excerpts, bands.type)]),
            }
        )


def _compute_band_keys(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, rules: PassageRules
) -> pa.ListArray:
    """Compute one LSH bucket key per band for each range of shingles."""
    n_bands, n_rows = rules.banding()
    sizes = ends - starts
    values = shingles[concat_ranges(starts, sizes)].astype(np.uint32)
    range_starts = np.cumsum(sizes) - sizes
    seeds = hash_words([b"%d" % i for i in range(n_bands * n_rows)])
    keys = np.empty((len(starts), n_bands), np.uint64)
    for band, band_seeds in enumerate(seeds.reshape(n_bands, n_rows)):
        key = np.full(len(starts), band_seeds[0])
        for multiplier in band_seeds.astype(np.uint32) | np.uint32(1):
            key = extend_hashes(
                key, np.minimum.reduceat(values * multiplier, range_starts)
            )
        keys[:, band] = key
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * n_bands
    return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))


def _find_excerpt_bounds(
    shingles: np.ndarray, doc_bounds: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return four rows of word offsets: excerpt starts, excerpt ends, core starts and core ends."""
    selected_starts = find_core_starts(shingles, rules.stretch_shingles, rules.stride)
    core_starts = np.flatnonzero(np.bincount(selected_starts))
    doc_idx = np.searchsorted(doc_bounds, core_starts, side="right") - 1
    core_ends = core_starts + rules.core_words
    starts = np.maximum(core_ends - rules.min_words, doc_bounds[doc_idx])
    ends = np.minimum(core_starts + rules.min_words, doc_bounds[doc_idx + 1])
    is_valid = (core_ends <= ends) & (ends - starts >= rules.min_words)
    return np.stack([starts, ends, core_starts, core_ends])[:, is_valid]


def _find_similar_pairs(
    members: pa.Table, bounds: np.ndarray, rules: PassageRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in each tile whose shingle sets meet the Jaccard similarity threshold."""
    texts = members["text"].to_pylist()
    pairs = []
    n_pairs = 0
    for start, end in pairwise(bounds):
        words = [split_lowercase_words(text) for text in texts[start:end]]
        overlaps = _count_shared_shingles(words, rules.shingle_words)
        sizes = overlaps.diagonal()
        is_similar = overlaps / (sizes + sizes[:, None] - overlaps) >= rules.similarity
        pairs.append(np.argwhere(is_similar) + start)
        n_pairs += len(pairs[-1])
        if n_pairs >= _PAIRS_PER_BATCH or end == bounds[-1]:
            left, right = np.concatenate(pairs).T
            yield left[left < right], right[left < right]
            pairs, n_pairs = [], 0


def _count_shared_shingles(
    paragraphs: list[list[bytes]], shingle_words: int
) -> np.ndarray:
    """Return pairwise intersection sizes of the shingle sets, with set sizes on the diagonal."""
    n = len(paragraphs)
    lengths = np.array([len(words) for words in paragraphs])
    n_shingles = lengths - shingle_words + 1
    shingles = hash_windows(hash_words(list(chain(*paragraphs))), shingle_words)
    shingles = shingles[concat_ranges(np.cumsum(lengths) - lengths, n_shingles)]
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    paragraph_idx = np.repeat(np.arange(n), n_shingles)[order]

    is_new = np.append(True, shingles[1:] != shingles[:-1])
    is_distinct = is_new | np.append(True, paragraph_idx[1:] != paragraph_idx[:-1])
    paragraph_idx = paragraph_idx[is_distinct]
    is_new = is_new[is_distinct]
    is_singleton = is_new & np.append(is_new[1:], True)
    overlaps = np.diag(
        np.bincount(paragraph_idx[is_singleton], minlength=n).astype(float)
    )

    paragraph_idx = paragraph_idx[~is_singleton]
    column_idx = np.cumsum(is_new[~is_singleton]) - 1
    n_columns = column_idx[-1] + 1 if len(column_idx) else 0
    for offset in range(0, n_columns, _SHINGLES_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(column_idx, [offset, offset + _SHINGLES_PER_BATCH])
        )
        incidence = np.zeros(
            (n, min(_SHINGLES_PER_BATCH, n_columns - offset)), np.float32
        )
        incidence[paragraph_idx[batch_slice], column_idx[batch_slice] - offset] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _remove_spans(
    text: bytes | None, spans: list[int] | None
) -> tuple[bytes | None, int, list[tuple]]:
    """Merge overlapping or adjacent word spans and remove them from the text.

    ``spans`` is a flattened list of sorted (start, end, kept_in) triples.
    """
    if not spans:
        return text, 0, []
    merged = []
    for start, end, kept_in in zip(spans[::3], spans[1::3], spans[2::3]):
        if merged and start <= merged[-1][1]:
            start, prev_end, prev_kept_in = merged.pop()
            end, kept_in = max(end, prev_end), min(kept_in, prev_kept_in)
        merged.append((start, end, kept_in))

    codes = np.frombuffer(text, np.uint8)
    in_word = (codes != 32) & ((codes < 9) | (codes > 13))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    parts, offset = [], 0
    for start, end, _ in merged:
        byte_start = word_bounds[start - 1, 1] if start else 0
        byte_end = word_bounds[end, 0] if end < len(word_bounds) else len(text)
        parts.append(text[offset:byte_start])
        if start and end < len(word_bounds):
            parts.append(b"\n" if b"\n" in text[byte_start:byte_end] else b" ")
        offset = byte_end
    return (
        b"".join([*parts, text[offset:]]),
        sum(end - start for start, end, _ in merged),
        merged,
    )

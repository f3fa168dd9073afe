"""Find exact duplicate spans within or across paragraphs, at word granularity.

The minimum shingle hash in each sliding window selects a *core* that depends only on the window's
content (mod-sampling; Groot Koerkamp and Pibiri, 2024). An *excerpt* is a core plus enough context
to cover every window around it. Identical excerpts are matched as a whole, so duplicated text costs
about one row per ten words. Only excerpts that share a core but differ in context, at the
boundaries of a duplicate span, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    spark_partition_id,
    when,
    xxhash64,
)

from wattspan.llm import columns
from wattspan.llm.columns import ROW_KEY_COLUMNS
from wattspan.llm.shingles import split_lowercase_words
from wattspan.llm.steps import stream_rows
from wattspan.operators.skew import has_hot_key
from wattspan.sources.scratch import materialize

_SPAN_COLUMNS = [*ROW_KEY_COLUMNS, "start", "end"]
_WINDOWS_SCHEMA = "doc long, text_key long, start array<int>, content array<long>"


def find_core_starts(
    shingles: np.ndarray, shingles_per_window: int, stride: int
) -> np.ndarray:
    """Return each sliding window's core start index, one of its first ``stride`` positions."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = shingles & ~index_mask | np.arange(len(shingles), dtype=np.uint64)
    width = 1
    while width < shingles_per_window:
        step = min(width, shingles_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = np.arange(len(minima))
    return (
        window_starts + ((minima & index_mask).view(np.int64) - window_starts) % stride
    )


def find_duplicate_spans(
    docs: DataFrame, excerpts: DataFrame, window_size: int
) -> DataFrame:
    """Return spans covering exactly the ``window_size``-word windows seen in an earlier document.

    ``excerpts`` holds the row keys, the word offsets ``start`` and ``end``, and hashes of the
    ``core`` and full ``content``. A span's ``kept_in`` is an earlier document that contains it.
    """
    is_shared = col("kept_in") < col("last_in")
    is_duplicate = col("kept_in") < col("doc")
    shared = _with_first_and_last_doc(
        excerpts.select(*_SPAN_COLUMNS, "core", "content"), "core"
    ).filter(is_shared)
    shared = materialize(shared.drop("kept_in", "last_in"), "shared-excerpts")
    shared = materialize(
        _with_first_and_last_doc(shared, "content").drop("last_in"), "compared-excerpts"
    )

    first_occurrences = shared.filter(~is_duplicate).select(*_SPAN_COLUMNS, "core")
    partial_candidates = _with_first_and_last_doc(first_occurrences, "core").filter(
        is_shared
    )
    windows = _with_first_and_last_doc(
        _hash_span_windows(docs, partial_candidates, window_size), "content"
    )
    full_matches, partial_matches = (
        spans.filter(is_duplicate).select(*_SPAN_COLUMNS, "kept_in")
        for spans in (shared, windows)
    )
    return full_matches.union(partial_matches)


def _with_first_and_last_doc(spans: DataFrame, key: str) -> DataFrame:
    """Add the first and last document containing each span's key, using a single shuffle.

    Hot keys are salted in the shuffle. Their number is bounded, so their unsalted aggregates are
    computed separately and broadcast.
    """
    first_doc = F.min("doc")
    last_doc = F.max("doc")
    is_hot = has_hot_key(spans, key)
    hot_key_bounds = (
        spans.filter(is_hot)
        .groupBy(key)
        .agg(first_doc.alias("kept_in"), last_doc.alias("last_in"))
    )
    salt = when(is_hot, xxhash64("doc", spark_partition_id()))
    salted = spans.withColumn("salt", salt).join(broadcast(hot_key_bounds), key, "left")
    window_spec = Window.partitionBy(key, "salt")
    doc_bounds = {
        "kept_in": coalesce("kept_in", first_doc.over(window_spec)),
        "last_in": coalesce("last_in", last_doc.over(window_spec)),
    }
    return salted.withColumns(doc_bounds).drop("salt")


def _hash_span_windows(
    docs: DataFrame, spans: DataFrame, window_size: int
) -> DataFrame:
    """Return every window of ``window_size`` words within the spans, with its ``content`` hash."""

    def hash_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text_key, text, span_bounds in rows:
            words = split_lowercase_words(text)
            starts = sorted(
                {
                    pos
                    for start, end in span_bounds
                    for pos in range(start, end - window_size + 1)
                }
            )
            window_texts = (b" ".join(words[pos : pos + window_size]) for pos in starts)
            yield doc, text_key, starts, [
                xxhash.xxh3_64_intdigest(window_text) >> 1
                for window_text in window_texts
            ]

    spans_by_row = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        collect_set(array("start", "end")).alias("wanted")
    )
    texts = docs.join(spans_by_row.hint("shuffle_hash"), ROW_KEY_COLUMNS).select(
        *ROW_KEY_COLUMNS, columns.text_bytes(), "wanted"
    )
    hashed = materialize(stream_rows(texts, hash_windows, _WINDOWS_SCHEMA), "windows")
    windows = hashed.select(*ROW_KEY_COLUMNS, inline(arrays_zip("start", "content")))
    return windows.withColumn("end", col("start") + window_size)

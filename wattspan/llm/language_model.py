"""Score documents with an unpruned n-gram model of the corpus that need not fit on one machine.

Documents are stored in batches of about a million tokens, identified by the ``lot`` column. For
each order, a batch's distinct n-grams and their training counts are hash-partitioned into shards,
and each shard returns the totals over all batches. An n-gram is therefore shuffled once per batch,
however frequent it is. Each batch then has the part of the model that its own texts need, builds
the backoff automaton for it and scores them.

N-grams are identified by 64-bit hashes and shuffled as packed arrays, one per batch and shard.
Higher-order hashes are larger than the text, so they are processed in rounds, each of which frees
its disk space afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from wattspan.llm import columns
from wattspan.llm.automaton import BackoffAutomaton, NGrams
from wattspan.llm.shingles import (
    factorize_hashes,
    split_lowercase_words,
    concat_ranges,
    hash_windows,
    hash_words,
)
from wattspan.llm.steps import frees_shuffles, batch_rows, stream_rows
from wattspan.session import get_shuffle_partitions
from wattspan.sources.scratch import materialize

_BATCH_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, "
    "vocabulary binary, labels binary"
)
_COUNT_REQUEST_SCHEMA = "lot long, shard int, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "lot long, shard int, small binary, large binary, n_tokens long, n_distinct long"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
# End-of-text token. It is whitespace, so it cannot collide with a word.
_END_TOKEN = b"\n"
_ROUNDS = 2
# Most totals fit in a byte. This sentinel means the total is the next value in ``large``.
_LARGE_COUNT_THRESHOLD = 255


@frees_shuffles
def score_documents(
    docs: DataFrame,
    held_out: Column,
    weights: Sequence[float] = (0.3, 0.2),
    lot_bytes: int = 7 << 20,
) -> DataFrame:
    """Train on the rows that aren't ``held_out`` and return a log10 ``score`` for every row.

    Tokens are the words, with A-Z lowercased, plus one end token; a null or empty text has only the
    end token. ``base_score`` is the unigram score, with add-one smoothing and one extra vocabulary
    entry for unknown tokens. Each interpolation weight in ``weights`` adds an order, so two give a
    trigram model. A null ``held_out`` is treated as false, and duplicate rows count each time.
    Without any training rows, every token is unknown and scores are 0.
    """
    if not all(0 <= weight < 1 for weight in weights):
        raise ValueError("each share of trust must be at least 0 and below 1")
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    rows = docs.select("doc_id", coalesce(held_out, lit(False)), columns.text_bytes())
    batches = stream_rows(
        rows,
        lambda rows: map(_encode_batch, batch_rows(rows, lot_bytes)),
        _BATCH_SCHEMA,
        1,
    )
    batches = materialize(
        batches.withColumn("lot", monotonically_increasing_id()), "token-lots"
    )
    shards_per_round = max(batches.count() // _ROUNDS, n_partitions)
    n_shards = shards_per_round * _ROUNDS

    def count_ngrams(order: int, shards: range) -> DataFrame:
        build_requests = partial(
            _build_count_requests, order=order, shards=shards, n_shards=n_shards
        )
        requests = batches.mapInArrow(
            build_requests, _COUNT_REQUEST_SCHEMA
        ).repartitionById(n_partitions, "shard")
        shard_counts = requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA
        )
        return materialize(shard_counts, "counts", compression="zstd").withColumn(
            "order", lit(order)
        )

    rounds = [
        range(start, start + shards_per_round)
        for start in range(0, n_shards, shards_per_round)
    ]
    responses = [
        count_ngrams(order, shards)
        for order in range(len(weights) + 1, 1, -1)
        for shards in rounds
    ]
    responses.append(count_ngrams(1, range(n_shards)))
    n_tokens, n_distinct = (
        responses[-1].agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
    )

    def score_batch(batch: pa.Table, batch_responses: pa.Table) -> pa.Table:
        return _score(
            _TokenBatch(batch), batch_responses, weights, n_tokens, n_distinct
        )

    cogroup_inputs = (
        batches,
        reduce(DataFrame.union, responses).drop("n_tokens", "n_distinct"),
    )
    batches, responses = (
        df.repartition(n_partitions, "lot").groupBy("lot") for df in cogroup_inputs
    )
    return batches.cogroup(responses).applyInArrow(score_batch, _SCORES_SCHEMA)


def _encode_batch(rows: list[tuple]) -> tuple:
    """Encode tokens as indices into the batch's sorted hashes, with an extra leading end token."""
    doc_ids, held_out, texts = zip(*rows)
    hashes = [
        hash_words([*split_lowercase_words(text), _END_TOKEN]) for text in (b"", *texts)
    ]
    vocabulary, labels = factorize_hashes(np.concatenate(hashes))
    compressed_labels = zstandard.compress(labels.tobytes(), level=1)
    return (
        doc_ids,
        held_out,
        list(map(len, hashes[1:])),
        vocabulary.tobytes(),
        compressed_labels,
    )


class _TokenBatch:
    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["lot"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
        self.n_tokens = row["n_tokens"][0].values.to_numpy()
        self.vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        self.labels = np.frombuffer(
            zstandard.decompress(row["labels"][0].as_py()), np.int32
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position in ``labels`` and the hash of each n-gram."""
        ends = np.flatnonzero(concat_ranges(2, self.n_tokens) >= order) + 1
        return ends, hash_windows(self.vocabulary[self.labels], order)[ends - order + 1]

    def longer_ngrams(self, counts_by_order: Sequence[np.ndarray]) -> Iterator[NGrams]:
        """Yield the n-grams of order 2 and above with their counts, linked to the order below."""
        lower_order_ids = self.labels
        for order, counts in enumerate(counts_by_order, 2):
            ends, hashes = self.ngrams(order)
            ngram_ids = factorize_hashes(hashes)[1]
            end_by_id = np.empty(len(counts), np.int64)
            end_by_id[ngram_ids] = ends
            yield NGrams(
                counts,
                lower_order_ids[end_by_id - 1],
                lower_order_ids[end_by_id],
                self.labels[end_by_id],
            )
            lower_order_ids = np.zeros_like(lower_order_ids)
            lower_order_ids[ends] = ngram_ids


def _build_count_requests(
    record_batches: Iterator[pa.RecordBatch], order: int, shards: range, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each token batch's distinct n-grams and training counts, one row per shard.

    Shards are hash ranges, so their responses line up with the batch's sorted n-grams.
    """

    def assign_shards(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * n_shards >> 32).astype(np.int32)

    for batch in (
        _TokenBatch(records.slice(i, 1))
        for records in record_batches
        for i in range(len(records))
    ):
        is_training = np.repeat(~batch.held_out, batch.n_tokens)
        keys = batch.vocabulary
        ngram_ids = batch.labels[1:]
        if order > 1:
            ends, hashes = batch.ngrams(order)
            ngram_shards = assign_shards(hashes)
            round_indices = np.flatnonzero(
                (ngram_shards >= shards.start) & (ngram_shards < shards.stop)
            )
            (keys, ngram_ids), is_training = (
                factorize_hashes(hashes[round_indices]),
                is_training[ends[round_indices] - 1],
            )
        counts = np.bincount(ngram_ids[is_training], minlength=len(keys)).astype(
            np.int32
        )
        key_shards = assign_shards(keys)
        starts = np.flatnonzero(np.diff(key_shards, prepend=-1))
        bounds = np.append(starts, len(keys))
        yield pa.record_batch(
            {
                "lot": np.full(len(starts), batch.number),
                "shard": key_shards[starts],
                "keys": _split_to_binary(keys, bounds),
                "counts": _split_to_binary(counts, bounds),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return the total counts for each batch's keys. The first row also holds shard-wide sums."""
    keys = _concat_from_binary(requests["keys"], np.uint64)
    ngram_ids = factorize_hashes(keys)[1]
    totals = np.bincount(
        ngram_ids, _concat_from_binary(requests["counts"], np.int32)
    ).astype(np.int64)
    bounds = (
        np.append(0, np.cumsum(pc.binary_length(requests["keys"]))) // keys.itemsize
    )
    is_first = np.arange(len(requests)) == 0
    capped_counts = np.minimum(totals, _LARGE_COUNT_THRESHOLD).astype(np.uint8)[
        ngram_ids
    ]
    overflow_indices = np.flatnonzero(capped_counts == _LARGE_COUNT_THRESHOLD)
    return pa.table(
        {
            "lot": requests["lot"],
            "shard": requests["shard"],
            "small": _split_to_binary(capped_counts, bounds),
            "large": _split_to_binary(
                totals[ngram_ids[overflow_indices]],
                np.searchsorted(overflow_indices, bounds),
            ),
            "n_tokens": is_first * totals.sum(),
            "n_distinct": is_first * np.count_nonzero(totals),
        }
    )


def _decode_counts(responses: pa.Table, order: int) -> np.ndarray:
    responses = responses.filter(pc.field("order") == order).sort_by("shard")
    totals = _concat_from_binary(responses["small"], np.uint8).astype(np.int64)
    totals[totals == _LARGE_COUNT_THRESHOLD] = _concat_from_binary(
        responses["large"], np.int64
    )
    return totals


def _score(
    batch: _TokenBatch,
    responses: pa.Table,
    weights: Sequence[float],
    n_tokens: int,
    n_distinct: int,
) -> pa.Table:
    unigram_counts, *higher_order_counts = (
        _decode_counts(responses, order) for order in range(1, len(weights) + 2)
    )
    unigram_probs = (unigram_counts + 1) / (n_tokens + n_distinct + 1)
    automaton = BackoffAutomaton(
        unigram_counts,
        unigram_probs,
        batch.longer_ngrams(higher_order_counts),
        weights,
        batch.labels[0],
    )
    tokens = batch.labels[1:]
    sum_per_document = partial(
        np.add.reduceat, indices=np.cumsum(batch.n_tokens) - batch.n_tokens
    )
    return pa.table(
        {
            "doc_id": batch.doc_ids,
            "held_out": batch.held_out,
            "n_tokens": batch.n_tokens,
            "n_known": sum_per_document((unigram_counts > 0)[tokens], dtype=np.int64),
            "train_tokens": np.full(len(batch.n_tokens), n_tokens),
            "base_score": sum_per_document(np.log10(unigram_probs)[tokens]),
            "score": sum_per_document(automaton.traverse(tokens)),
        }
    )


def _split_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``values`` into a binary array with one element per pair of consecutive bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _concat_from_binary(parts: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_numpy()), dtype)

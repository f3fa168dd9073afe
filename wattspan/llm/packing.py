"""Pack tokenised documents into training sequences using Sum-of-Squares bin packing.

Each document first fills as many whole sequences as possible. The remainder is assigned online to
the fill level that minimises the sum of squared open-sequence counts per level (Csirik et al.,
2006). This keeps gaps of all sizes available, so later documents can fill them exactly. Partitions
are packed independently, so neither texts nor token ids are shuffled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from wattspan.llm import columns
from wattspan.llm.encoder import ID_BYTES, load_encoder, pack_ids
from wattspan.llm.steps import stream_rows

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_MAX_OPEN_TOKENS = 1 << 24


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, offset: int, length: int) -> Piece:
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = 4096,
    max_padding: float = 0.005,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece.

    Each row holds the piece's position in its document and sequence, and its token ``ids`` as
    little-endian 32-bit integers. Every document ends with ``eos_id``, so null or empty text yields
    only that token. Duplicate rows are packed separately. At the end of a partition, the least full
    sequences are redistributed across the others until padding is at most the fraction
    ``max_padding`` of its tokens, or less than one sequence. Rows are sorted within each partition
    so that task retries are deterministic.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder there caches it.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = load_encoder(broadcast.value["definition"])
        encode = broadcast.value["encoder"]
        eos_bytes = pack_ids([eos_id])
        encoded = ((doc_id, encode(text) + eos_bytes) for doc_id, text in rows)
        documents = (
            Piece(doc_id, len(ids) // ID_BYTES, 0, ids) for doc_id, ids in encoded
        )
        sequences = pack_pieces(documents, sequence_length, max_padding)
        for sequence_id, pieces in enumerate(
            sequences, TaskContext.get().partitionId() << 32
        ):
            offset = 0
            for p in pieces:
                yield p.doc_id, p.start, p.length, p.doc_tokens, sequence_id, offset, p.ids
                offset += p.length

    rows = docs.select(col("doc_id").cast("long"), columns.text_bytes().alias("text"))
    return stream_rows(
        rows.sortWithinPartitions("doc_id", "text"), pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded unless ``n_tokens`` is a power of two."""
    parts = col("parts")
    n_tokens = col("n_tokens")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    n_padding = when(bit_count(n_tokens) == 1, 0).otherwise(sequence_length - n_tokens)
    padding = unhex(repeat(lit(pack_ids([pad_id]).hex()), n_padding.cast("int")))
    ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        n_tokens,
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


def pack_pieces(
    documents: Iterable[Piece], size: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Yield sequences as they fill, flushing open ones at the memory limit and at end of input."""
    packer = _OpenSequences(size)
    for document in documents:
        for offset in range(0, document.length, size):
            if full_sequence := packer.place(document.part(offset, size)):
                yield full_sequence
        if packer.n_open * size >= _MAX_OPEN_TOKENS:
            yield from packer.close(max_padding)
            packer = _OpenSequences(size)
    yield from packer.close(max_padding)


class _OpenSequences:
    """Partially filled sequences indexed by fill level. Empty and full ones are not tracked."""

    def __init__(self, size: int):
        self.size, self.n_open, self.n_tokens = size, 0, 0
        self._counts = np.zeros(size + 1, np.int32)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a sequence, and return that sequence if it is now full."""
        self.n_tokens += piece.length
        level = self._best_level(piece.length)
        sequence = []
        if level:
            sequence = self._at_level[level].pop()
            self._count(level, -1)
        sequence.append(piece)
        level += piece.length
        if level == self.size:
            return sequence
        self._at_level[level].append(sequence)
        self._count(level, 1)
        return None

    def close(self, max_padding: float) -> Iterator[list[Piece]]:
        """Flush all open sequences, redistributing the least full ones to reduce padding.

        The largest gaps are filled first, which requires the fewest splits.
        """
        pending = deque(
            seq for level in sorted(self._at_level) for seq in self._at_level[level]
        )
        padding = sum(map(self._room, pending))
        while padding >= self.size and padding > max_padding * self.n_tokens:
            unassigned = pending.popleft()
            padding = padding - self.size
            while unassigned:
                piece = unassigned.pop()
                free_space = self._room(pending[0])
                pending[0].append(piece.part(0, free_space))
                if piece.length > free_space:
                    unassigned.append(piece.part(free_space, piece.length))
                if piece.length >= free_space:
                    yield pending.popleft()
        yield from pending

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squares, or 0 for a new sequence.

        Ties go to the highest level.
        """
        max_level = self.size - length
        source_counts = self._counts[: max_level + 1]
        target_counts = self._counts[length:]
        delta = 2 * (target_counts - source_counts) + 2
        delta[0] -= 1
        delta[max_level] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return max_level - int(delta[::-1].argmin())

    def _count(self, level: int, delta: int) -> None:
        self._counts[level] += delta
        self.n_open += delta

    def _room(self, sequence: list[Piece]) -> int:
        return self.size - sum(piece.length for piece in sequence)

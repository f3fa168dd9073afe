"""Column expressions for documents, and conventions shared by all corpus operators.

Null text is treated as an empty string. Words are delimited by ASCII whitespace. A null id is
valid and sorts last. Operators read only the columns they reference, and those that return whole
documents pack the row into a single struct, so other column names cannot collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
ROW_KEY_COLUMNS = ["doc", "text_key"]
_NULL_ID_SENTINEL = 2**63 - 1


def text() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def split_words(text_col: Column) -> Column:
    return regexp_extract_all(text_col, lit(WORD_PATTERN), 0)


def split_lines(text_col: Column) -> Column:
    return split(text_col, "\n")


def count_symbols(text_col: Column) -> Column:
    return regexp_count(text_col, lit(SYMBOL_PATTERN)).cast("long")


def row_keys() -> list[Column]:
    """Return ``doc``, a null-safe join and sort key, and ``text_key`` to break ties between ids."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc"), xxhash64(text()).alias("text_key")]


def restore_doc_id(doc_key: Column) -> Column:
    """Recover the nullable ``doc_id`` from the ``doc`` key produced by ``row_keys``."""
    return when(doc_key != _NULL_ID_SENTINEL, doc_key)


def row_struct() -> Column:
    return struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]

"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "text_key",
    "node",
    "size",
    "key",
    "host",
    "kept",
    "dropped",
    "a.b",
)


def prose(seed: int | str, n_words: int) -> str:
    """Generate deterministic pseudorandom words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopéü", k=7)) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, source])`` tuples.

    Adds ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    df = create_df(spark, [(*row, "web")[:3] for row in rows], SCHEMA).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_records(df)}


def brute_force_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component using pairwise comparison."""
    labels = {}
    for start in sorted(set(nodes)):
        queue = [] if start in labels else [start]
        labels.setdefault(start, start)
        for node in queue:
            neighbors = {
                other
                for other in nodes
                if other not in labels and has_edge(node, other)
            }
            labels |= dict.fromkeys(neighbors, start)
            queue += neighbors
    return labels

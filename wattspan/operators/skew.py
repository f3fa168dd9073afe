"""Skew-aware joins between raw rows and per-key lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from wattspan.session import get_shuffle_partitions
from wattspan.sources.scratch import materialize

MAX_BROADCAST_KEYS = 250_000
MAX_HOT_KEYS = 1000


def skew_aware_join(
    rows: DataFrame, facts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``facts``, a narrow lookup table with one row per key, mitigating skew.

    ``facts`` is broadcast if small enough. Otherwise a frequent-items pass finds at most
    ``MAX_HOT_KEYS`` hot keys. Their rows are salted by input partition ID, which is stable across
    task retries, and their lookup rows are replicated for every salt. Rows with a null join key
    never match, and are also salted.
    """
    facts = materialize(facts, "facts")
    if facts.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(facts), key, how)

    n_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = has_hot_key(rows, key)
    needs_salt = is_hot | col(key).isNull()
    salt = when(needs_salt, pmod(spark_partition_id(), lit(n_salts))).otherwise(0)
    salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    replicated = facts.withColumn("_salt", explode(salts)).hint("shuffle_hash")
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching up to ``MAX_HOT_KEYS`` keys, including any that would overload a task."""
    min_support = 1 / min(2 * get_shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
    hot_keys = rows.stat.freqItems([key], min_support).first()[0]
    return col(key).isin([value for value in hot_keys if value is not None])

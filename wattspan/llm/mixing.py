"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many complete epochs as fit in its target. For the remainder, its
documents are ordered by an exponential key divided by their quality (Efraimidis and Spirakis, 2006)
and selected until their cumulative size reaches the target. Sizes are aggregated by key range, so
only the range containing the cutoff has to be sorted, and sampling never shuffles the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from wattspan.llm import columns
from wattspan.operators.blocks import assign_range_blocks, with_running_count
from wattspan.operators.skew import skew_aware_join
from wattspan.session import get_shuffle_partitions
from wattspan.sources.scratch import materialize

_LEAST_QUALITY, _MOST_QUALITY = 1e-30, 1e30


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    A budget of ``volume`` times the corpus word count is split among sources by weight. Each source
    is capped at ``max_epochs`` times its own size, and any shortfall is redistributed to the rest.

    ``weights`` maps source names to weights; omitted sources contribute nothing. A sequence is
    instead assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def default_quality_score() -> Column:
    """Return the default quality: 1 for prose, 0.5 when one byte in fifty is a markup symbol."""
    text = columns.text()
    return 1 / (
        1 + 50 * columns.count_symbols(text) / greatest(octet_length(text), lit(1))
    )


def count_copies(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the number of ``copies`` of each row in the mix.

    Also returns the row's ``size`` in words, its source's size and ``target``, and the number of
    words sampled (``taken``).

    Documents are sampled whole, so a source misses its target by at most half a document. Null is
    treated as a separate source. Null texts have size 0, and a source without words contributes
    nothing. Duplicate rows each count and are sampled together. Rows with null or non-positive
    quality are sampled last. The result depends on the rows and the seed, not on partitioning.
    """
    keyed = materialize(
        _with_sampling_key(docs, col("doc_id"), config, quality), "sizes"
    )
    return _with_copies(keyed, _build_sampling_plan(keyed, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "source",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return each row unchanged, repeated the number of times given by ``count_copies``."""
    plan = _build_sampling_plan(
        materialize(_with_sampling_key(docs, col("doc_id"), config, quality), "sizes"),
        config,
    )
    rows_with_copies = _with_copies(
        _with_sampling_key(docs, columns.row_struct(), config, quality), plan
    )
    return rows_with_copies.select(
        "row", explode(array_repeat(lit(0), "copies"))
    ).select("row.*")


def _with_sampling_key(
    docs: DataFrame, passthrough_col: Column, config: MixConfig, quality: Column | None
) -> DataFrame:
    """Return the rows with the logarithm of their sampling key.

    The log key's density is below 1/e for any qualities, which bounds the rows per ``range``.
    """
    text, source = columns.text(), col("source")
    random_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", text), 12)
    quality = nanvl(
        (default_quality_score() if quality is None else quality).cast("double"),
        lit(0.0),
    )
    quality = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY))
    keyed = docs.select(
        passthrough_col,
        source,
        coalesce(concat(lit("0"), source), lit("1")).alias("source_key"),
        F.size(columns.split_words(text)).cast("long").alias("size"),
        log(-log((random_bits + 0.5) / 2.0**52) / quality).alias("key"),
    )
    return keyed.withColumn(
        "range", floor(col("key") * get_shuffle_partitions(docs.sparkSession))
    )


def _with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    sampled_in_last_range = (col("range") == col("last_range")) & (
        col("key") < col("cutoff")
    )
    is_sampled = (col("range") < col("last_range")) | sampled_in_last_range
    copies = col("epochs") + when(is_sampled, 1).otherwise(0)
    return skew_aware_join(keyed, plan, "source_key").withColumn(
        "copies", copies.cast("int")
    )


def _build_sampling_plan(keyed: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's complete ``epochs`` and the range and key at which sampling stops."""
    total_size = F.sum("size").alias("size")
    remaining = col("spare")
    ranges = materialize(
        keyed.groupBy("source_key", "source", "range").agg(total_size), "key-ranges"
    )
    targets = _targets(ranges, config)

    ranges = ranges.withColumn("before", _cumulative_size_before("range")).join(
        targets, "source_key"
    )
    ranges = ranges.withColumn("spare", remaining - col("before"))
    last_ranges = ranges.filter((remaining >= 0) & (remaining < col("size")))
    last_ranges = last_ranges.select(
        "source_key", col("range").alias("last_range"), "spare"
    )

    last_range_keys = skew_aware_join(keyed, last_ranges, "source_key").filter(
        col("range") == col("last_range")
    )
    last_range_keys = (
        last_range_keys.groupBy(*last_ranges.columns, "key")
        .agg(total_size)
        .withColumn("before", _cumulative_size_before("key"))
    )
    exceeds_target = col("before") + col("size") / 2 > remaining
    cutoff = F.min(when(exceeds_target, col("key")).otherwise(float("inf"))).alias(
        "cutoff"
    )
    cutoffs = last_range_keys.groupBy("source_key", "last_range").agg(cutoff)
    return targets.drop("spare").join(cutoffs, "source_key", "left")


def _cumulative_size_before(order: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source_key").orderBy(order)) - col(
        "size"
    )


def _targets(ranges: DataFrame, config: MixConfig) -> DataFrame:
    sources = ranges.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(_with_weights(sources, config.weights), "sources")
    size = col("source_size")
    weight = col("weight")
    limit = size * config.max_epochs

    # Water-filling: raise the words per unit of weight until no further source reaches its limit.
    words_per_weight = 0.0
    while True:
        is_capped = limit <= words_per_weight * weight
        budget = F.sum(size) * config.volume - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            break
        words_per_weight = next_words_per_weight

    target = least(limit.cast("double"), words_per_weight * weight)
    epochs = floor(target / greatest(size, lit(1)))
    remaining = (target - epochs * size).alias("spare")
    return sources.select(
        "source_key", size, target.alias("target"), epochs.alias("epochs"), remaining
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source = col("source")
        weight_cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    blocks = assign_range_blocks(materialize(sources, "sources"), None, ["source_key"])
    ranked = with_running_count(blocks, [], ["source_key"], "place")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(value) for value in weights]), weight_index)
    )

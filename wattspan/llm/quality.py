"""Apply document quality rules and reject hosts with high failure rates.

Each host's failure rate is shrunk towards the corpus mean using a beta prior fitted to all hosts
(empirical Bayes). This prevents a small host from being rejected for one or two bad pages, while
a large host's estimate is dominated by its own data. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wattspan.llm import columns
from wattspan.llm.columns import let
from wattspan.operators.skew import skew_aware_join
from wattspan.sources.scratch import materialize

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``min_words`` and ``max_repeat_percent`` define the base rules.

    Percentages are relative to the word count, or to the line count for duplicate lines. A stutter
    is a consecutive duplicate word.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    max_symbol_percent: int = 25
    max_stutter_percent: int = 30
    max_dup_line_percent: int = 50
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        n_words = col("n_words")
        n_lines = col("n_lines")
        min_length, max_length = self.mean_word_length
        return self.base_failures() | {
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "stutter": 100 * col("n_stutters") > self.max_stutter_percent * n_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


class BetaPrior(NamedTuple):
    """A beta prior on the failure rate. ``strength`` is its effective sample size in documents."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Return ``doc_id``, quality metrics, failed rules, host status and ``kept`` for each row.

    A document is kept if it passes every rule and its host isn't rejected. Null or empty text has
    no words and fails as too short. Documents with a null host skip the host check. Duplicate rows
    are evaluated and counted separately, and a value exactly at a threshold passes.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules, host).select(
        "doc_id",
        *_METRIC_COLUMNS,
        arrays_overlap("failed_rules", lit(list(rules.base_failures()))).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return (
        _apply_quality_rules(docs, columns.row_struct(), rules, host)
        .filter("kept")
        .select("row.*")
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host ``n_docs`` and ``n_failed`` counts.

    Uses the beta-binomial method of moments (Kleinman, 1973). If there is no overdispersion across
    hosts, the prior strength is the total document count.
    """
    n = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    sums = (
        count("*"),
        F.sum(n),
        F.sum(failed),
        F.sum(n * n),
        F.sum(failed * failed / n),
    )
    n_hosts, total, total_failed, squared_sizes, squared_rates = host_stats.agg(
        *sums
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 1.0)
    mean = total_failed / total
    variance = mean * (1 - mean)
    excess_variance = squared_rates - total * mean**2 - variance * (n_hosts - 1)
    max_excess_variance = variance * (total - squared_sizes / total - (n_hosts - 1))
    if excess_variance <= 0 or max_excess_variance <= 0:
        return BetaPrior(mean, total)
    return BetaPrior(
        mean, min(max(max_excess_variance / excess_variance - 1, 1.0), total)
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules, host: Column | str
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    metrics = docs.select(
        passthrough, host.alias("host"), _quality_metrics(rules.repeat_window)
    )
    failed = array(
        *(when(condition, rule) for rule, condition in rules.failures().items())
    )
    metrics = materialize(
        metrics.withColumn("failed_rules", array_compact(failed)), "measures"
    )
    has_failures = size("failed_rules") > 0

    hosts = metrics.filter(col("host").isNotNull()).groupBy("host")
    hosts = hosts.agg(
        count("*").alias("n_docs"), count_if(has_failures).alias("n_failed")
    )
    hosts = materialize(hosts, "hosts")
    smoothed_rate = fit_prior(hosts).shrink(col("n_failed"), col("n_docs"))
    host_rates = hosts.select("host", smoothed_rate.alias("host_failure_rate"))

    is_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    joined = skew_aware_join(metrics, host_rates, "host", "left")
    return joined.withColumns(
        {"host_rejected": is_rejected, "kept": ~has_failures & ~is_rejected}
    )


def _quality_metrics(ngram_size: int) -> Column:
    """Compute all metric columns, splitting the text only once into words and once into lines."""
    text = columns.text()
    nonblank_lines = F.filter(
        columns.split_lines(text), lambda line: line.rlike(columns.WORD_PATTERN)
    )
    text_parts = struct(
        columns.split_words(text).alias("words"), nonblank_lines.alias("lines")
    )

    def compute_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": columns.count_symbols(text),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return inline(transform(array(text_parts), compute_metrics))


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting their hashes."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(n))
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = let(
            let(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_covered
        )

    first_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
    hashes = transform(first_words, lambda _, i: xxhash64(F.slice(words, i + 1, n)))
    return let(hashes, count_from_hashes)

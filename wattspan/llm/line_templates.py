"""Remove boilerplate lines by mining their templates, as a fixed-depth log parser does.

Each line is assigned to a parse tree leaf by its token count and leading tokens (He et al., 2017).
Obviously variable tokens, such as numbers and addresses, are masked first. Within a leaf, a line's
remaining tokens are ranked by document frequency at their position: those with the highest support
are constants and the rest become wildcards. Unlike a sequential log parser, the result doesn't
depend on line order. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wattspan.llm import columns
from wattspan.llm.columns import let
from wattspan.llm.steps import frees_shuffles
from wattspan.operators.skew import skew_aware_join
from wattspan.sources.scratch import materialize

MASK, WILDCARD = "<#>", "<*>"
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings.

    Lines of a template share ``depth`` leading tokens and a ``similarity`` fraction of the rest.
    A template is boilerplate if it appears in at least ``min_documents`` documents. With
    ``keep_first``, the document with the smallest id keeps its lines, so heavily duplicated text
    isn't removed entirely.
    """

    depth: int = 2
    similarity: float = 0.5
    min_documents: int = 5
    keep_first: bool = True


@frees_shuffles
def dedup_lines(docs: DataFrame, config: TemplateTree = TemplateTree()) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text`` and ``dropped`` lines with template ids.

    Lines without words are always kept, and null text stays null. A line whose constants contain no
    letters, such as a row of numbers, only matches identical lines. Rows that share an id count as
    one document, but each produces an output row.
    """
    return _with_dropped_lines(docs.select("doc_id", "text"), config).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        size("dropped").cast("long").alias("n_dropped"),
        "dropped",
    )


@frees_shuffles
def drop_template_lines(
    docs: DataFrame, config: TemplateTree = TemplateTree()
) -> DataFrame:
    """Clean each row's text as ``dedup_lines`` does, and drop rows that lose all their words."""
    cleaned = _with_dropped_lines(docs, config).select(
        col("row").withField("text", _remaining_text()).alias("row"), "dropped"
    )
    is_emptied = (size("dropped") > 0) & ~col("row.text").rlike(columns.WORD_PATTERN)
    return cleaned.filter(~is_emptied).select("row.*")


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), col("dropped.line_no")
        )
        return array_join(
            transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )

    text = col("row.text")
    return when(
        size("dropped") > 0, let(columns.split_lines(text), join_remaining_lines)
    ).otherwise(text)


def _with_dropped_lines(docs: DataFrame, config: TemplateTree) -> DataFrame:
    numbered_lines = posexplode(columns.split_lines(columns.text())).alias(
        "line_no", "line"
    )
    lines = docs.select(*columns.row_keys(), "text").select(
        "doc", "text_key", numbered_lines
    )
    lines = lines.filter(col("line").rlike(columns.WORD_PATTERN)).withColumn(
        "variant", xxhash64("line")
    )
    leaf = let(
        columns.split_words(col("line")), lambda tokens: _leaf_key(tokens, config.depth)
    )
    occurrences = materialize(lines.withColumn("leaf", leaf).drop("line"), "lines")

    templates = materialize(
        _extract_templates(_find_candidate_lines(lines, occurrences, config), config),
        "templates",
    )
    template_ids = templates.select("variant", xxhash64("template").alias("template"))
    matched = materialize(
        skew_aware_join(occurrences.drop("leaf"), template_ids, "variant"),
        "matched-lines",
    )
    template_stats = matched.groupBy("template").agg(
        count_distinct("doc").alias("n_docs"), F.min("doc").alias("first_doc")
    )
    dropped = skew_aware_join(
        matched,
        template_stats.filter(col("n_docs") >= config.min_documents),
        "template",
    )
    if config.keep_first:
        dropped = dropped.filter(col("doc") != col("first_doc"))
    entry = struct("line_no", col("template").alias("template_id"), "n_docs")
    dropped = dropped.groupBy("doc", "text_key").agg(
        sort_array(collect_set(entry)).alias("dropped")
    )
    rows = docs.select(*columns.row_keys(), columns.row_struct())
    rows = rows.join(dropped.hint("shuffle_hash"), ["doc", "text_key"], "left")
    return rows.select("row", coalesce("dropped", array()).alias("dropped"))


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_TOKEN_PATTERN), MASK).otherwise(token),
    )


def _leaf_key(tokens: Column, depth: int) -> Column:
    return xxhash64(size(tokens), _mask_variable_tokens(F.slice(tokens, 1, depth)))


def _find_candidate_lines(
    lines: DataFrame, occurrences: DataFrame, config: TemplateTree
) -> DataFrame:
    """Return the text of each distinct line in leaves with at least ``min_documents`` support."""
    variants = occurrences.groupBy("leaf", "variant").agg(
        count_distinct("doc").alias("n_docs"), F.min("doc").alias("doc")
    )
    variants = materialize(variants, "distinct-lines")
    leaves = variants.groupBy("leaf").agg(F.sum("n_docs").alias("n_docs"))
    frequent_leaves = leaves.filter(col("n_docs") >= config.min_documents).select(
        "leaf"
    )
    candidates = skew_aware_join(variants, frequent_leaves, "leaf").hint("shuffle_hash")
    texts = lines.select("doc", "variant", "line").join(candidates, ["doc", "variant"])
    return materialize(texts.drop("doc").dropDuplicates(["variant"]), "candidate-lines")


def _extract_templates(candidates: DataFrame, config: TemplateTree) -> DataFrame:
    """Return the ``template`` of each ``variant`` with enough frequent tokens to be boilerplate."""
    tokenized = candidates.withColumn(
        "tokens", _mask_variable_tokens(columns.split_words(col("line")))
    )
    fields = tokenized.select("*", posexplode_outer("tokens").alias("at", "token"))
    fields = fields.filter(col("at") >= config.depth).select(
        "variant", "at", "n_docs", xxhash64("leaf", "at", "token").alias("field")
    )
    fields = materialize(fields, "fields")
    field_support = fields.groupBy("field").agg(F.sum("n_docs").alias("support"))
    field_support = field_support.filter(col("support") >= config.min_documents)
    ranking = sort_array(collect_list(struct("support", "at")), asc=False).alias(
        "ranking"
    )
    ranked = (
        skew_aware_join(fields, field_support, "field").groupBy("variant").agg(ranking)
    )

    tokens, ranking = col("tokens"), coalesce("ranking", array())
    min_constants = ceil(
        config.similarity * greatest(size(tokens) - config.depth, lit(0))
    )

    def build_template(min_support: Column) -> Column:
        constant_positions = F.filter(
            ranking, lambda field: field["support"] >= min_support
        )["at"]
        return _with_wildcards(
            tokens, array_except(_positions(tokens, config.depth), constant_positions)
        )

    wildcard_template = let(
        get(ranking, (min_constants - 1).cast("int"))["support"], build_template
    )
    literal_template = array_join(columns.split_words(col("line")), " ")
    template = let(
        wildcard_template,
        lambda text: when(text.rlike(r"\p{L}"), text).otherwise(literal_template),
    )
    supported = tokenized.join(ranked, "variant", "left").filter(
        size(ranking) >= min_constants
    )
    return supported.select("variant", template.alias("template"))


def _positions(tokens: Column, start: int = 0) -> Column:
    return F.slice(sequence(lit(0), size(tokens) - 1), start + 1, size(tokens))


def _with_wildcards(tokens: Column, variable_positions: Column) -> Column:
    """Join the tokens with spaces, replacing those at ``variable_positions`` with wildcards."""

    def render_template(wildcard_positions: Column) -> Column:
        def with_position(pos: Column, token: Column) -> Column:
            return struct(pos.alias("at"), token.alias("token"))

        constant_positions = array_except(_positions(tokens), wildcard_positions)
        parts = concat(
            transform(
                constant_positions, lambda pos: with_position(pos, get(tokens, pos))
            ),
            transform(
                wildcard_positions, lambda pos: with_position(pos, lit(WILDCARD))
            ),
        )
        return array_join(sort_array(parts)["token"], " ")

    return let(variable_positions, render_template)

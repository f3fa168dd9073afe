"""Extract the main text of web pages, choosing containers by per-host consensus.

Each page scores its containers and votes for the tag and class path of the best one. Votes are
aggregated by host, and every page is then extracted using its host's winning content paths. A page
with a short article and a long comment thread therefore uses the host's layout rather than its own
top-scoring container. The same pass detects boilerplate: small containers inside the article whose
text repeats across pages, such as an advert with no identifying name.
"""

from __future__ import annotations

from collections import defaultdict

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattspan.llm.page_outline import Outline
from wattspan.llm.steps import frees_shuffles, stream_rows
from wattspan.operators.skew import skew_aware_join
from wattspan.sources.scratch import materialize

_VOTES_SCHEMA = (
    "host long, paths array<long>, article long, n_chars long, "
    "inserts array<struct<path: long, content: long, insert_chars: long>>"
)
_TEXTS_SCHEMA = "page_id long, url string, text string, n_chars long, path string, by_consensus boolean"
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_MIN_VOTES = 2
_MIN_BOILERPLATE_PAGES = 3
_MAX_BOILERPLATE_SHARE = 0.25
_MAX_INLINE_BOILERPLATE_PATHS = 32


@frees_shuffles
def extract_main_text(pages: DataFrame, min_vote_share: float = 0.1) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``text`` (one line per block) and the ``path`` used.

    A content path needs ``min_vote_share`` of its host's votes, so a host may have several layouts.
    A page that matches none of them, or has no host, falls back to its own best container. Null
    HTML and boilerplate-only pages give empty text. Duplicate rows each vote and each produce an
    output row.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    host = when(host.isNotNull(), xxhash64(host)).alias("host")
    html = coalesce("html", lit("")).cast("binary").alias("html")
    pages = pages.select("page_id", "url", host, html)

    page_votes = stream_rows(
        pages.filter(col("host").isNotNull()).select("host", "html"),
        lambda rows: filter(None, (_compute_page_vote(*row) for row in rows)),
        _VOTES_SCHEMA,
    )
    page_votes = materialize(page_votes, "ballots")
    pages_with_layouts = _with_layouts(
        pages,
        _select_content_paths(page_votes, min_vote_share),
        _find_boilerplate_paths(page_votes),
    )
    pages_with_layouts = pages_with_layouts.select(
        "page_id", "url", "html", "winners", "fixtures"
    )
    return stream_rows(
        pages_with_layouts,
        lambda rows: (_extract_page_text(*row) for row in rows),
        _TEXTS_SCHEMA,
    )


def _with_layouts(
    pages: DataFrame, content_paths: DataFrame, boilerplate_paths: DataFrame
) -> DataFrame:
    """Add the host's content paths (``winners``) and boilerplate paths (``fixtures``) to each page.

    If a host has too many boilerplate paths to inline, each page gets only those it contains.
    """
    boilerplate_paths = materialize(boilerplate_paths, "fixtures")
    oversized_hosts = boilerplate_paths.groupBy("host").agg(
        count("*").alias("n_fixtures")
    )
    oversized_hosts = materialize(
        oversized_hosts.filter(col("n_fixtures") > _MAX_INLINE_BOILERPLATE_PATHS),
        "hosts",
    )
    path_set = collect_set("path").alias("fixtures")

    def join_host_layouts(pages: DataFrame, inline_paths: DataFrame) -> DataFrame:
        layouts = content_paths.join(
            inline_paths.groupBy("host").agg(path_set), "host", "full"
        )
        return skew_aware_join(pages, layouts, "host", "left")

    if oversized_hosts.isEmpty():
        return join_host_layouts(pages, boilerplate_paths)

    pages = pages.withColumn("page", xxhash64("page_id", "host", "html"))
    oversized_host_pages = skew_aware_join(pages, oversized_hosts, "host", "left_semi")
    slots = stream_rows(
        oversized_host_pages.select("page", "host", "html"),
        lambda rows: (
            (page, host, slot)
            for page, host, html in rows
            for slot in _extract_slots(html)
        ),
        "page long, host long, path long",
    )
    join_key = xxhash64("host", "path").alias("key")
    matched_paths = skew_aware_join(
        slots.select("page", "path", join_key),
        boilerplate_paths.select(join_key),
        "key",
    )
    oversized_host_pages = oversized_host_pages.join(
        matched_paths.groupBy("page").agg(path_set), "page", "left"
    )
    inline_inputs = (
        skew_aware_join(df, oversized_hosts, "host", "left_anti")
        for df in (pages, boilerplate_paths)
    )
    return join_host_layouts(*inline_inputs).unionByName(
        skew_aware_join(oversized_host_pages, content_paths, "host", "left")
    )


def _select_content_paths(page_votes: DataFrame, min_vote_share: float) -> DataFrame:
    """Rank each host's winning general paths by votes, each preceded by its winning exact paths."""
    votes = page_votes.select(
        "host", col("paths")[1].alias("family"), posexplode("paths")
    )
    votes = votes.toDF("host", "family", "generality", "path")
    votes = votes.groupBy(*votes.columns).agg(count("*").alias("votes"))
    host_totals = page_votes.groupBy("host").agg(count("*").alias("turnout"))
    votes = skew_aware_join(
        votes.filter(col("votes") >= _MIN_VOTES), host_totals, "host"
    )
    content_paths = votes.filter(col("votes") >= min_vote_share * col("turnout"))
    content_paths = content_paths.withColumn(
        "lead", F.max("votes").over(Window.partitionBy("host", "family"))
    )
    sort_key = struct(-col("lead"), "family", "generality", -col("votes"), "path")
    return content_paths.groupBy("host").agg(
        sort_array(collect_list(sort_key)).path.alias("winners")
    )


def _find_boilerplate_paths(page_votes: DataFrame) -> DataFrame:
    """Return each host's paths of small nested containers that mostly repeat across articles."""

    def sum_as(column: Column | str, alias: str) -> Column:
        return F.sum(column).alias(alias)

    size_aggs = [sum_as("insert_chars", "insert_chars"), sum_as("n_chars", "n_chars")]
    nested_containers = page_votes.select(
        "host", "article", "n_chars", inline("inserts")
    )
    content_stats = nested_containers.groupBy("host", "path", "content").agg(
        count("*").alias("n_pages"),
        (F.min("article") < F.max("article")).alias("recurs"),
        *size_aggs,
    )
    n_recurring = sum_as(when(col("recurs"), col("n_pages")), "n_recurring")
    path_stats = content_stats.groupBy("host", "path").agg(
        sum_as("n_pages", "n_pages"), n_recurring, *size_aggs
    )
    return path_stats.filter(
        (col("n_recurring") >= _MIN_BOILERPLATE_PAGES)
        & (2 * col("n_recurring") > col("n_pages"))
        & (col("insert_chars") <= _MAX_BOILERPLATE_SHARE * col("n_chars"))
    ).select("host", "path")


def _compute_page_vote(host: int, html: bytes) -> tuple | None:
    outline = Outline(html.decode(errors="replace"))
    best_container = outline.best_container()
    if not best_container:
        return None
    blocks = outline.article_blocks(best_container)
    texts_by_path = defaultdict(list)
    for element, text in blocks:
        if (
            element.container.kind != best_container.kind
            and element.container.tag != "td"
        ):
            texts_by_path[element.container.slot].append(text)
    summaries = [
        (path, *_hash_and_length(texts)) for path, texts in texts_by_path.items()
    ]
    return (
        host,
        best_container.paths,
        *_hash_and_length([text for _, text in blocks]),
        summaries,
    )


def _extract_slots(html: bytes) -> set[int]:
    return {
        element.container.slot
        for element, *_ in Outline(html.decode(errors="replace")).blocks
    }


def _hash_and_length(texts: list[str]) -> tuple[int, int]:
    joined = "\n".join(texts)
    return xxhash.xxh3_64_intdigest(joined.encode()) >> 1, len(joined)


def _extract_page_text(
    page_id: int | None,
    url: str | None,
    html: bytes,
    content_paths: list[int] | None,
    boilerplate_paths: list[int] | None,
) -> tuple:
    outline = Outline(html.decode(errors="replace"))
    consensus_container = outline.container_on(content_paths or [])
    container = consensus_container or outline.best_container()
    if not container:
        return page_id, url, "", 0, None, False
    boilerplate_paths = set(boilerplate_paths or ()) - {container.slot}
    blocks = outline.article_blocks(container)
    text = "\n".join(
        text
        for element, text in blocks
        if element.container.slot not in boilerplate_paths
    )
    path = ">".join(reversed([element.general_step for element in container.lineage()]))
    return page_id, url, text, len(text), path, consensus_container is not None

"""Run the corpus operators with production settings on full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, transform, when

from wattspan.llm.language_model import score_documents
from wattspan.llm.line_templates import dedup_lines
from wattspan.llm.main_text import extract_main_text
from wattspan.llm.mixing import MixConfig, count_copies
from wattspan.llm.packing import pack_documents
from wattspan.llm.passages import dedup_passages
from wattspan.llm.quality import evaluate_quality
from wattspan.llm.simhash import near_duplicate_groups
from wattspan.llm.top_k import top_k_products
from wattspan.llm.warc import read_archives, write_archives
from wattspan.sources.dataset import table_path
from wattspan.sources.scratch import new_scratch_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read back metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, linking at Hamming distance <= 4."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also appear in an earlier document."""
    return dedup_passages(read_corpus_table(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by dot product for every twentieth embedding.

    Components are quantised in steps of 1/64 before scoring.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(64 * value))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return top_k_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return count_copies(read_corpus_table(spark, data_dir), TRAINING_MIX)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return training_pieces(read_corpus_table(spark, data_dir)).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 6/7 of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_corpus_table(spark, data_dir), held_out)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with their token ids and a CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory, and its
result is materialized. All stages except the last preserve the ``documents`` table schema.
See the operators' docstrings for edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattspan.llm.line_templates import drop_template_lines
from wattspan.llm.mixing import mix_documents
from wattspan.llm.quality import filter_by_quality
from wattspan.llm.queries import TRAINING_MIX, read_corpus_table, training_pieces
from wattspan.llm.simhash import drop_near_duplicates
from wattspan.sources.scratch import new_scratch_path, materialize_at, temporary_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a quality rule or come from a rejected source."""
    return filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents and recompute ``n_chars``."""
    return drop_template_lines(docs).withColumn("n_chars", length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated rows keep their IDs."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, and return packed sequence segments with their IDs."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_scratch():
            docs = materialize_at(stage(spark, docs, sf_dir), output_path)
    return docs

"""Tests for the predefined corpus queries and the pipeline, using the sample tables."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import create_documents_df, replace_words, prose, collect_records
from tests.support import assert_results_equal, get_sample_data_dir, collect_sorted
from wattspan.llm import queries, queries_sql
from wattspan.sources.dataset import table_path
from wattspan.sources.scratch import materialize


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP, "pages"),
        (queries.top_products, queries_sql.TOP_PRODUCTS, "embeddings"),
    ],
    ids=["warc", "top_products"],
)
def test_query_matches_reference_sql(spark, query, sql, table):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, table)).create_view(table)
        assert_results_equal(query(spark, data_dir), conn.sql(sql).to_arrow_table())


def test_excludes_embeddings_with_null_or_non_finite_values(spark, tmp_path):
    vectors = [
        [1.0, -0.01],
        [0.5, 0.5],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [None, 1.0],
        None,
    ]
    table = pa.table(
        {"vec_id": range(6), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert collect_sorted(queries.top_products(spark, str(tmp_path))) == [
        (0, 1, 1, 64 * 32 - 32)
    ]


def test_trigram_model_outperforms_unigram_on_held_out_documents(spark):
    scores = queries.language_model_scores(spark, get_sample_data_dir("sf0.01")).filter(
        "held_out"
    )
    unigram_score, trigram_score = scores.groupBy().sum("base_score", "score").first()
    assert trigram_score > unigram_score


def test_each_pipeline_stage_produces_expected_output(spark):
    rows = [
        (n, f"{prose(n, 40)}\nSeen {n} times so far", "abc"[n % 3])
        for n in range(1, 31)
    ]
    rows += [
        (40, prose(40, 3000), "c"),
        (41, replace_words(prose(40, 3000), 7), "c"),
        rows[9],
    ]
    rows += [
        (42, None, "a"),
        (43, "", "b"),
        (44, "spam " * 40, "a"),
        (None, prose(45, 30), None),
    ]
    docs = create_documents_df(spark, rows).selectExpr("*", "0L AS n_chars")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        results.append(collect_records(docs))
    filtered, stripped, deduped, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )

    assert filtered == stripped == Counter([*range(1, 31), 10, 40, 41, None])
    assert [row["doc_id"] for row in results[1] if "Seen" in row["text"]] == [1]
    assert all(row["n_chars"] == len(row["text"]) for row in results[1])
    assert deduped == Counter([*range(1, 31), 40, None])
    assert set(mixed) <= set(deduped) and set(mixed.values()) == {1, 2}
    assert (
        Counter(segment["doc_id"] for segment in results[-1] if segment["start"] == 0)
        == mixed
    )


def test_pipeline_handles_empty_input_and_cleans_up_intermediate_tables(
    spark, tmp_path, scratch_dir
):
    create_documents_df(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    remaining_tables = [path.name.split("-")[1] for path in scratch_dir.iterdir()]
    assert sorted(remaining_tables) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )

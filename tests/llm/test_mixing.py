from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, get, lit

from tests.llm.corpus import create_documents_df, prose, collect_records, split_words
from tests.support import collect_sorted
from wattspan.llm import mixing
from wattspan.llm.mixing import MixConfig, count_copies, mix_documents

MIX = MixConfig((5, 2, 1), volume=1.5, max_epochs=2)
SOURCES = {"B": 20, "a": 60, "z": 300, "é": 20, None: 100}
ROWS = [
    (1000 * source_idx + n, prose(f"{source}{n}", 5 + n % 2 * 10), source)
    for source_idx, (source, n_docs) in enumerate(SOURCES.items())
    for n in range(n_docs)
]
EDGE_CASE_ROWS = [
    (9001, None, "😀"),
    (9002, "", "a"),
    (None, " ", "z"),
    (9002, "", "a"),
]


@pytest.fixture(scope="module")
def counted(spark):
    return collect_records(
        count_copies(create_documents_df(spark, ROWS + EDGE_CASE_ROWS), MIX)
    )


def test_redistributes_excess_until_no_source_exceeds_max_epochs(counted):
    # Weights are 5, 2, 1, 5, 2, 1. With a 7,500-word budget, every source except "z" hits its cap.
    targets = {row["source"]: row["target"] for row in counted}
    assert targets == pytest.approx(
        {"B": 400, "a": 1200, "z": 3500, "é": 400, "😀": 0, None: 2000}
    )
    sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS + EDGE_CASE_ROWS
    )
    assert Counter((row["doc_id"], row["size"]) for row in counted) == sizes


def test_samples_full_epochs_then_smallest_sampling_keys(spark, counted):
    keyed_docs = mixing._with_sampling_key(
        create_documents_df(spark, ROWS), col("doc_id"), MIX, None
    )
    keys = dict(collect_sorted(keyed_docs, "doc_id", "key"))
    rows = [row for row in counted if row["source"] == "z" and row["size"]]
    copies = [
        row["copies"] for row in sorted(rows, key=lambda row: keys[row["doc_id"]])
    ]
    assert copies == sorted(copies, reverse=True) and set(copies) == {1, 2}
    assert abs(sum(row["taken"] for row in rows) - 3500) <= 15 / 2


def test_output_matches_copy_counts_regardless_of_partitioning(spark, counted):
    docs = create_documents_df(spark, (ROWS + EDGE_CASE_ROWS)[::-1]).repartition(5)
    mixed = mix_documents(docs, MIX)
    expected = Counter()
    for row in counted:
        expected[row["doc_id"]] += row["copies"]
    assert mixed.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_records(mixed)) == +expected


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [(n, "word", "web" if n < 9000 else "unlisted") for n in range(9100)]
    rows.append((9100, "word " * 50_000, "unlisted"))
    quality = get(array(lit(4.0), lit(1.0), lit(None)), (col("doc_id") % 3).cast("int"))
    sampled_words = defaultdict(int)
    config = MixConfig({"web": 1}, volume=600 / 59_100)
    for row in collect_records(
        count_copies(create_documents_df(spark, rows), config, quality)
    ):
        sampled_words[row["source"], row["doc_id"] % 3] += row["taken"]
    assert (
        sampled_words["web", 0] + sampled_words["web", 1]
        == sum(sampled_words.values())
        == 600
    )
    assert 3 < sampled_words["web", 0] / sampled_words["web", 1] < 5


def test_empty_input_returns_no_rows(spark):
    assert count_copies(create_documents_df(spark, []), MIX).isEmpty()

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, create_documents_df, prose, split_words
from tests.support import create_df, collect_sorted
from wattspan.llm.quality import fit_prior, evaluate_quality, filter_by_quality

COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    parts = ["a ", "b ", "A ", "\n", "a b\n", "\r\n", "#\t", "😀 ", " ", " \n"]
    texts = ["".join(random.Random(n).choices(parts, k=3 * n)) for n in range(60)]
    boundary_text = f"{prose(1, 5)} {prose(2, 40)} {prose(1, 5)}"
    texts += [None, "x " * 7, boundary_text, prose(3, 30_000) + " " + prose(3, 20_000)]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[9], None)]
    results = evaluate_quality(create_documents_df(spark, rows))
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text, *_ in rows)
    assert Counter(collect_sorted(results, "doc_id", *COLUMNS)) == expected
    assert reference_metrics(boundary_text)[-2:] == (10, False)
    assert results.filter("base_failed and kept").isEmpty()


@pytest.fixture(scope="module")
def crawl(spark):
    host_counts = {f"site{n}": (n % 5, 20) for n in range(30)}
    host_counts |= {"spam": (36, 40), "tiny": (2, 3), None: (9, 10)}
    rows = [
        (
            100 * host_idx + n,
            "too short" if n < n_failed else prose(f"{host}{n}", 20),
            host,
        )
        for host_idx, (host, (n_failed, n_docs)) in enumerate(host_counts.items())
        for n in range(n_docs)
    ]
    repeated_text = " ".join(f"{word} {word}" for word in prose(2, 20).split())
    low_quality_rows = [
        (9998, repeated_text, "site0"),
        (9999, prose(1, 20).replace(" ", " | "), "site0"),
    ]
    return create_documents_df(spark, rows + low_quality_rows)


def test_rejects_low_quality_host_and_smooths_small_host_failure_rate(crawl):
    results = collect_by_id(evaluate_quality(crawl))
    n_passed = Counter(row["host"] for row in results.values() if row["kept"])
    assert (n_passed["spam"], n_passed["tiny"], n_passed[None], n_passed["site4"]) == (
        0,
        1,
        1,
        16,
    )
    failure_rates = {row["host"]: row["host_failure_rate"] for row in results.values()}
    assert 0.15 < failure_rates["tiny"] < 0.5 < failure_rates["spam"] < 0.9
    assert (results[9999]["base_failed"], results[9999]["failed_rules"]) == (
        False,
        "symbols",
    )
    assert (results[9998]["kept"], results[9998]["failed_rules"]) == (False, "stutter")

    filtered = filter_by_quality(crawl)
    assert filtered.columns == crawl.columns
    assert set(collect_by_id(filtered)) == {
        doc_id for doc_id, row in results.items() if row["kept"]
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 4000)
    n_failed = rng.binomial(n_docs, rng.beta(2, 8, 4000))
    prior = fit_prior(
        create_df(spark, list(zip(n_docs, n_failed)), "n_docs long, n_failed long")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()

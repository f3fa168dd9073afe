import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    ascii_lower,
    split_words,
)
from tests.support import collect_sorted
from wattspan.llm.language_model import score_documents
from wattspan.llm.shingles import factorize_hashes


def held_out():
    return col("doc_id") % 4 == 0


def generate_markov_text(seed, n_words):
    """Generate Markov chain text in which each word is largely determined by the previous one."""
    rng, words = random.Random(seed), [seed % 30]
    for _ in range(n_words - 1):
        words.append((7 * words[-1] + rng.choice([1, 1, 1, 2, rng.randrange(30)])) % 30)
    return " ".join(f"w{word}" for word in words)


ROWS = [(n, generate_markov_text(n, 1 + n % 40)) for n in range(1, 200)]
ROWS += [(200, None), (201, ""), (204, "W1 unseen É w8 w27"), (205, "É é x"), ROWS[4]]
ROWS += [
    (206, generate_markov_text(206, 20_000)),
    (208, generate_markov_text(208, 900)),
    (None, "w1 w8"),
]


class ReferenceModel:
    def __init__(self, rows, weights):
        self.trust = weights
        self.counts = Counter()
        self.histories = Counter()
        for doc_id, text in rows:
            for history, token in (
                self.events(text) if doc_id is None or doc_id % 4 else ()
            ):
                for i in range(len(history) + 1):
                    self.counts[history[i:], token] += 1
                    self.histories[history[i:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def events(self, text):
        tokens = ("<start>", *split_words(ascii_lower(text)), "<end>")
        history_size = len(self.trust)
        return [
            (tokens[max(i - history_size, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.counts[(), token] + 1) / (
                self.histories[()] + len(self.vocabulary) + 1
            )
        backoff_prob = self.probability(history[1:], token)
        weight = self.trust[len(history) - 1]
        if not self.histories[history]:
            return backoff_prob
        return (
            weight * self.counts[history, token] / self.histories[history]
            + (1 - weight) * backoff_prob
        )

    def row(self, doc_id, text):
        ngrams = self.events(text)
        return (
            doc_id,
            doc_id is not None and doc_id % 4 == 0,
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.histories[()],
            pytest.approx(
                sum(log10(self.probability((), token)) for _, token in ngrams)
            ),
            pytest.approx(sum(log10(self.probability(*ngram)) for ngram in ngrams)),
        )


@pytest.mark.parametrize("trust", [(), (0.3, 0.2), (0.6, 0.5, 0.4)])
def test_scores_match_reference_model(spark, trust):
    model = ReferenceModel(ROWS, trust)
    scores = score_documents(
        create_documents_df(spark, ROWS), held_out(), trust, lot_bytes=3000
    )
    assert collect_sorted(scores) == [
        model.row(*row) for row in sorted(ROWS, key=lambda doc: doc[0] or 0)
    ]
    for history, _ in model.events("w1 w8 unseen"):
        outcomes = [*model.vocabulary, "<unknown>"]
        assert sum(
            model.probability(history, token) for token in outcomes
        ) == pytest.approx(1)


def test_word_order_affects_held_out_scores(spark):
    text = generate_markov_text(999, 300)
    shuffled = " ".join(random.Random(0).sample(text.split(), 300))
    docs = create_documents_df(spark, [*ROWS, (400, text), (404, shuffled)])
    scores = collect_by_id(score_documents(docs, held_out()))
    assert scores[400]["base_score"] == pytest.approx(scores[404]["base_score"])
    assert scores[400]["score"] > 0.7 * scores[400]["base_score"] > scores[404]["score"]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = score_documents(
        create_documents_df(spark, [(4, "a b"), (8, None)]), held_out()
    )
    assert collect_sorted(untrained) == [
        (4, True, 3, 0, 0, 0.0, 0.0),
        (8, True, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_documents(create_documents_df(spark, []), held_out()).isEmpty()


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_distinguishes_low_order_bits(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values

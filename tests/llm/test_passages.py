import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    replace_words,
    prose,
    collect_records,
    brute_force_components,
    split_words,
)
from wattspan.llm import passages
from wattspan.llm.passages import PassageRules, dedup_passages

STORY = prose("story", 100)
QUOTE = prose("quote", 51)
LONG = prose("long", 40_000)
VERSE = "\n".join(prose(f"verse{n}", 12) for n in range(5))
ROWS = [
    (1, f"{prose(1, 20)}\n{STORY}"),
    (2, f"Before.\n{replace_words(STORY, 10, 30)}\nAfter."),
    (3, replace_words(STORY, 10, 30, 50, 70)),
    (4, replace_words(STORY, *range(2, 100, 12), word="other")),
    (5, f"{prose(5, 200)} {QUOTE} {prose(-5, 90)}"),
    (6, f"{prose(6, 77)} {QUOTE} {prose('tail', 300)}"),
    (7, f"{VERSE}\n{prose(7, 9)}"),
    (8, f"Title\n{VERSE.replace('a', 'A')}"),
    (8, f"Title\n{VERSE.replace('a', 'A')}"),
    (9, f"{prose(9, 60)} {prose('short', 49)}"),
    (10, f"{prose(10, 60)} {prose('short', 49)}"),
    (11, f"{prose(11, 60)}\n{prose(11, 60)}"),
    (12, None),
    (13, ""),
    (14, LONG),
    (15, replace_words(LONG, *range(0, 40_000, 100)) + "\nEnd."),
    (None, f"Nameless\n{STORY}"),
]


@pytest.fixture(scope="module")
def result(spark):
    rows = collect_records(dedup_passages(create_documents_df(spark, ROWS)))
    assert len(rows) == len(ROWS)
    return {row["doc_id"]: row for row in rows}


def test_preserves_first_occurrences_and_unique_documents(result):
    for doc_id in (1, 4, 5, 7, 9, 10, 11, 12, 13, 14):
        assert (result[doc_id]["text"], result[doc_id]["removed"]) == (
            dict(ROWS)[doc_id],
            [],
        )


def test_removes_near_duplicate_paragraphs_transitively(result):
    texts = [result[n]["text"] for n in (2, 3, 15, None)]
    assert texts == ["Before.\nAfter.", "", "End.", "Nameless"]
    assert result[3]["removed"] == [{"start": 0, "end": 100, "kept_in": 1}]


def test_removes_duplicate_passages_within_and_across_paragraphs(result):
    assert result[6]["removed"] == [{"start": 77, "end": 128, "kept_in": 5}]
    assert result[6]["text"] == f"{prose(6, 77)} {prose('tail', 300)}"
    assert (result[8]["text"], result[8]["n_removed_words"]) == ("Title", 60)


def test_near_duplicate_clusters_match_brute_force_components(spark):
    rng = random.Random(2)
    variants = [prose("crowd", 60)]
    while len(variants) < 80:
        positions = rng.sample(range(60), rng.choice([1, 1, 1, 3]))
        variants.append(
            replace_words(rng.choice(variants), *positions, word=f"w{len(variants)}")
        )
    shingles = [set(zip(*(text.split()[i:] for i in range(5)))) for text in variants]

    def is_similar(a, b):
        return 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])

    expected = brute_force_components(list(range(80)), is_similar)
    assert 1 < len(set(expected.values())) < 40
    # Each exact-match window spans a whole paragraph here, so only similarity causes removals.
    rules = PassageRules(min_words=60, stride=1, tile_rows=4)
    deduped = collect_by_id(
        dedup_passages(create_documents_df(spark, list(enumerate(variants))), rules)
    )
    canonical_ids = {
        n: row["removed"][0]["kept_in"] if row["removed"] else n
        for n, row in deduped.items()
    }
    assert canonical_ids == expected


@pytest.mark.parametrize(
    "rules", [PassageRules(), PassageRules(min_words=20, stride=3)]
)
def test_removes_only_ngrams_seen_in_earlier_documents(spark, rules):
    rng, width = random.Random(4), rules.min_words
    shared_words = split_words(prose("stock", 12 * width))

    def generate_text(seed):
        """Concatenate slices of the shared words, each roughly one window long.

        Lines are kept too short to get a similarity signature.
        """
        words = []
        for slice_idx in range(rng.randrange(4)):
            start = rng.randrange(len(shared_words))
            words += shared_words[
                start : start + width + rng.choice([-9, -1, 0, 1, 7, width])
            ]
            words += split_words(prose(f"{seed}/{slice_idx}", rng.randrange(3)))
        return "\n".join(
            " ".join(words[start : start + 9]) for start in range(0, len(words), 9)
        )

    def iter_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    rows = [(n // 2, generate_text(n)) for n in range(80)]
    rows += [*rows[10:14], (90, rows[20][1])]
    first_doc = {
        ngram: n
        for n, text in sorted(rows)[::-1]
        for _, ngram in iter_ngrams(split_words(text))
    }
    expected = Counter()
    for n, text in rows:
        words = split_words(text)
        removed = {
            i + k
            for i, ngram in iter_ngrams(words)
            if first_doc[ngram] < n
            for k in range(width)
        }
        expected[
            n, len(removed), *(word for i, word in enumerate(words) if i not in removed)
        ] += 1
    assert 10 < sum(n_removed > 0 for _, n_removed, *_ in expected) < 70

    deduped = collect_records(dedup_passages(create_documents_df(spark, rows), rules))
    actual = (
        (row["doc_id"], row["n_removed_words"], *split_words(row["text"]))
        for row in deduped
    )
    assert Counter(actual) == expected


def test_fifty_word_duplicates_share_a_core():
    for n in range(200):
        texts = [
            f"{prose(f'{n}{side}', n % 17 + 3)} {prose(n, 50)} {side}" for side in "ab"
        ]
        batch = pa.record_batch(
            [[0, 1], [0, 0], [text.encode() for text in texts]], names=list("abc")
        )
        (units,) = passages._extract_units([batch], PassageRules())
        cores = units["core"].to_pylist()
        assert len(set(cores)) < len(cores)


def test_lsh_banding_meets_target_recall_at_threshold():
    bands, rows = PassageRules().banding()
    assert bands * rows <= 64 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_empty_input_returns_no_rows(spark):
    assert dedup_passages(create_documents_df(spark, [])).isEmpty()


def test_batch_without_words_yields_no_units():
    batch = pa.record_batch([[0, 1], [0, 0], [b"", b" \n"]], names=list("abc"))
    assert sum(map(len, passages._extract_units([batch], PassageRules()))) == 0

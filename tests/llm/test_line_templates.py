import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import collect_by_id, create_documents_df, prose, split_words
from tests.support import collect_sorted
from wattspan.llm.line_templates import TemplateTree, dedup_lines, drop_template_lines

# The names and email addresses are fictitious.
NAMES = ["ann", "bo", "cy", "di", "ed", "flo"]
PAGES = [
    (
        n,
        f"{n * 7} people viewed this page\n{prose(n, 30)}\n\n"
        f"Posted by {name} in the {prose(name, 1)} forum\n{n} {n + 1}\nWrite to {name}@example.org",
    )
    for n, name in enumerate(NAMES, 1)
]
ROWS = [
    *PAGES,
    *(
        (10 + n, f"Only four documents say this\nIt was {prose(n + 50, 4)}")
        for n in range(4)
    ),
    (13, f"Only four documents say this\nIt was {prose(53, 4)}"),
    (14, f"It was {prose(54, 4)}"),
    (20, "Said often by one\n" * 9),
    (21, None),
    (22, ""),
    (23, "9 people  viewed this page\r\n"),
    (24, f"{prose(24, 50_000)}\n" + "1 people viewed this page\n" * 5000 + "end"),
    (None, "5 people viewed this page\nnameless"),
]


def test_removes_templates_with_variable_fields_and_preserves_other_lines(spark):
    result = dedup_lines(create_documents_df(spark, ROWS))
    changed_texts = {n: f"{prose(n, 30)}\n\n{n} {n + 1}" for n in range(2, 7)}
    changed_texts |= {23: "", 24: f"{prose(24, 50_000)}\nend", None: "nameless"}
    expected = Counter(
        (doc_id, changed_texts.get(doc_id, text)) for doc_id, text in ROWS
    )
    assert Counter(collect_sorted(result, "doc_id", "text")) == expected
    dropped = [
        (line["line_no"], line["n_docs"])
        for line in collect_by_id(result)[2]["dropped"]
    ]
    assert dropped == [(0, 9), (3, 6), (5, 6)]


def test_drops_boilerplate_only_documents_and_respects_keep_first_false(spark):
    docs = create_documents_df(spark, ROWS)
    cleaned = drop_template_lines(docs, TemplateTree(keep_first=False))
    texts = {doc_id: row["text"] for doc_id, row in collect_by_id(cleaned).items()}
    assert cleaned.columns == docs.columns
    assert set(texts) == {doc_id for doc_id, _ in ROWS} - {23}
    assert texts[1] == f"{prose(1, 30)}\n\n1 2"


def reference_dedup(rows, tree):
    def mask_tokens(line):
        return [
            "<#>" if re.search(r"[0-9@]|://", word) else word
            for word in split_words(line)
        ]

    def get_fields(line):
        tokens = mask_tokens(line)
        return [
            (len(tokens), *tokens[: tree.depth], i, token)
            for i, token in enumerate(tokens)
        ]

    doc_lines = {
        (doc_id, line)
        for doc_id, text in rows
        for line in text.split("\n")
        if line.strip()
    }
    support = Counter(field for _, line in doc_lines for field in get_fields(line))

    def get_template(line):
        counts = sorted(
            (support[field] for field in get_fields(line)[tree.depth :]), reverse=True
        )
        threshold = (
            counts[math.ceil(tree.similarity * len(counts)) - 1] if counts else 0
        )
        template = " ".join(
            field[-1] if support[field] >= threshold else "<*>"
            for field in get_fields(line)
        )
        return template if re.search("[a-z]", template) else line

    doc_ids_by_template = defaultdict(set)
    for doc_id, line in doc_lines:
        doc_ids_by_template[get_template(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_template[get_template(line)]
        return len(doc_ids) < tree.min_documents or doc_id == min(doc_ids)

    return [
        (n, "\n".join(line for line in text.split("\n") if should_keep(n, line)))
        for n, text in rows
    ]


@pytest.mark.parametrize("tree", [TemplateTree(), TemplateTree(1, 0.75, 3)])
def test_dedup_matches_reference_on_random_lines(spark, tree):
    rng = random.Random(3)
    tokens = ["a", "a", "a", "b", "b", "c", "d", "e", "7", "42"]
    rows = [
        (
            n,
            "\n".join(
                " ".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(8)
            ),
        )
        for n in range(150)
    ]
    expected = reference_dedup(rows, tree)
    assert expected != rows
    assert (
        collect_sorted(
            dedup_lines(create_documents_df(spark, rows), tree), "doc_id", "text"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()

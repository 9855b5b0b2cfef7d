"""Tests for detecting benchmark contamination in documents."""

import hashlib
import random

import pytest

from linkloom.llm import queries
from linkloom.llm.decontamination import MatchConfig, mark_contamination
from tests.llm import brute_force
from tests.support.compare import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def marks(docs, items, matching=MatchConfig()):
    return mark_contamination(docs, items, matching).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )


def test_report_matches_brute_force(spark, corpus, stored):
    docs = stored("documents", "doc_id", "text")
    items = stored("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force.contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, corpus), expected)


def test_handles_edge_cases_in_documents_and_benchmark(documents, table, words):
    passage = words(14)
    filler = " ".join(words(80_000))
    full_text = " ".join(passage)
    items = [
        (10, full_text),
        (10, full_text),
        (9, " ".join(passage[4:])),
        (None, "Two Words"),
        (3, "solo"),
    ]
    items += [(4, None), (5, ""), (6, "?!")]
    docs = [
        (1, ", ".join(passage[:10]).replace("a", "A")),
        (2, " ".join(passage[:9])),
        (3, " ".join(passage[9:])),
        (4, f"{filler} {full_text}"),
        *[(5, "two-words, solo")] * 2,
        (5, "two solos and words"),
        (None, "SOLO"),
        (None, None),
        (6, ""),
    ]
    assert_rows(
        marks(documents(docs), table(items, ITEMS_SCHEMA)),
        brute_force.contamination(docs, items),
    )


def test_small_vocabulary_with_benchmark_too_large_to_broadcast(
    documents, table, split_everything
):
    rng = random.Random(3)

    def generate_texts(count, max_words):
        sizes = (rng.randint(2, max_words) for _ in range(count))
        return list(enumerate(" ".join(rng.choices("abc", k=size)) for size in sizes))

    docs = generate_texts(60, 50)
    items = generate_texts(30, 12)
    result = marks(
        documents(docs), table(items, ITEMS_SCHEMA), MatchConfig(window_words=6)
    )
    assert_rows(result, brute_force.contamination(docs, items, window=6))


def test_partial_containment_tolerates_one_changed_word(documents, table, words):
    passage = words(10)

    def replace_words(*positions):
        return " ".join(
            "x" if i in positions else word for i, word in enumerate(passage)
        )

    docs = documents(
        [(1, replace_words(4)), (2, replace_words(0)), (3, replace_words(2, 7))]
    )
    result = marks(
        docs, table([(7, replace_words())], ITEMS_SCHEMA), MatchConfig(containment=0.6)
    )
    assert_rows(result, [(1, 10, 10, ["7"]), (2, 10, 10, ["7"]), (3, 10, 0, [])])


def test_empty_benchmark_flags_no_documents(documents, table):
    assert_rows(
        marks(documents([(1, "a b")]), table([], ITEMS_SCHEMA)), [(1, 2, 0, [])]
    )


def test_rejects_window_shorter_than_shingle():
    with pytest.raises(ValueError, match="fit a window"):
        MatchConfig(window_words=2)

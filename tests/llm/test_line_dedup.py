"""Tests for deduplicating lines within an edit distance of one."""

import random

import pytest

from linkloom.llm import queries
from linkloom.llm.line_dedup import dedup_lines
from tests.llm import brute_force
from tests.support.compare import assert_rows, rows


def test_report_matches_brute_force(spark, corpus, stored):
    deduped = brute_force.line_dedup(stored("documents", "doc_id", "text"))
    expected = [(doc_id, text, len(removed)) for doc_id, text, removed in deduped]
    assert_rows(queries.line_dedup(spark, corpus), expected)


def test_matches_any_single_edit_but_not_two_edits(documents, words):
    docs = []
    for length in (20, 21, 36):
        for pos in range(length + 1):
            for n_del, inserted in ((0, "😀"), (1, "#"), (1, ""), (1, "##")):
                line = " ".join(words(9))[:length]
                docs += [line, f"{line[:pos]}{inserted}{line[pos + n_del :]}"]
    docs = list(enumerate(docs))
    assert_rows(dedup_lines(documents(docs)), brute_force.line_dedup(docs))


def test_edit_distance_limit_holds_across_line_lengths(documents):
    rng, docs = random.Random(7), []
    for length in range(1, 26):
        for pos in range(length + 1):
            for n_del, n_ins in ((0, 1), (1, 1), (1, 0), (1, 2)):
                line = "".join(
                    chr(0x4E00 + rng.randrange(20_000)) for _ in range(length + n_ins)
                )
                docs += [
                    line[n_ins:],
                    line[n_ins : n_ins + pos]
                    + line[:n_ins]
                    + line[n_ins + pos + n_del :],
                ]
    docs = [*enumerate(docs), (-1, "Share this page now"), (-2, "Share this page now!")]
    assert_rows(dedup_lines(documents(docs)), brute_force.line_dedup(docs))


@pytest.mark.parametrize("max_edits, min_near_chars", [(0, 4), (1, 4), (1, 0)])
def test_dense_near_duplicates_with_hot_key(
    documents, split_everything, max_edits, min_near_chars
):
    rng = random.Random(5)

    def random_line():
        return rng.choice(
            ["hot line", "".join(rng.choices("aß ", k=rng.randint(0, 9)))]
        )

    docs = [
        (doc_id, "\n".join(random_line() for _ in range(8))) for doc_id in range(60)
    ]
    result_df = dedup_lines(documents(docs), max_edits, min_near_chars)
    assert_rows(result_df, brute_force.line_dedup(docs, max_edits, min_near_chars))


def test_edge_case_rows(documents, words):
    long_line = " ".join(words(30_000))
    docs = [
        (1, None),
        (2, ""),
        (3, "\n \n \n"),
        (4, f"{long_line}\nsame"),
        (5, f"{long_line[:9]}{long_line[10:]}\nown"),
    ]
    docs += [
        (6, "twice\ntwice"),
        (6, "twice\ntwice"),
        (None, "same\nlast"),
        (7, "tie\nabc"),
        (7, "tie\nxyz"),
    ]
    actual = rows(dedup_lines(documents(docs)))
    assert sorted(len(removed) for doc_id, _, removed in actual if doc_id == 7) == [
        0,
        1,
    ]
    assert sorted((row for row in actual if row[0] != 7), key=str) == [
        *((*row, []) for row in docs[:4]),
        (5, "own", [0]),
        *[(6, "twice", [1])] * 2,
        (None, "last", [0]),
    ]


def test_duplicate_rows_with_single_character_line(documents):
    result_df = dedup_lines(documents([(1, "a"), (1, "a"), (2, "b"), (3, "cd")]))
    assert_rows(result_df, [(1, "a", []), (1, "a", []), (2, "", [0]), (3, "cd", [])])


def test_rejects_max_edits_above_one(documents):
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(documents([]), max_edits=2)

"""Tests for clustering near-duplicate documents by shingle similarity."""

import random

from linkloom.llm import bloom, queries
from linkloom.llm.bridges import find_cross_label_candidates
from linkloom.llm.near_dedup import (
    LSHForestConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from linkloom.llm.shingle_sets import SimilarityConfig
from tests.llm import brute_force
from tests.support.compare import assert_rows, rows

LABELLED_SCHEMA = "node bigint, label bigint, text string"


def replace_words(tokens, positions, words):
    return [
        words(1)[0] if pos in positions else word for pos, word in enumerate(tokens)
    ]


def to_doc_rows(texts):
    random.Random(0).shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_report_matches_brute_force(spark, corpus, stored):
    expected = brute_force.near_duplicates(stored("documents", "doc_id", "text"))
    assert_rows(queries.minhash_dedup(spark, corpus), expected)


def test_chains_stars_boilerplate_and_pairs_at_threshold(
    documents, words, split_everything
):
    rng = random.Random(2)
    chain_words = words(300)
    center = words(100)
    boilerplate = words(64)
    texts = [chain_words[start : start + 100] for start in range(0, 200, 10)]
    texts += [
        center,
        *(replace_words(center, rng.sample(range(100), 2), words) for _ in range(60)),
    ]
    texts += [boilerplate + words(n_unique) for n_unique in range(2, 80)]
    for n_shared in [34, 33] * 15:
        full_text = words(44)
        texts += [full_text, full_text[:n_shared]]
    docs = to_doc_rows(texts)
    assert_rows(
        mark_near_duplicates(documents(docs)).drop("text"),
        brute_force.near_duplicates(docs),
    )


def test_small_leaf_size_preserves_clusters_near_threshold(documents, words):
    rng, center = random.Random(4), words(130)
    docs = to_doc_rows(
        [replace_words(center, rng.sample(range(130), 3), words) for _ in range(150)]
    )
    expected = list(brute_force.near_duplicates(docs))
    assert 20 < sum(is_kept for *_, is_kept in expected) < 140
    result_df = mark_near_duplicates(
        documents(docs), forest=LSHForestConfig(leaf_size=2)
    )
    assert_rows(result_df.drop("text"), expected)


def test_candidates_exclude_same_cluster_and_boilerplate_only_pairs(table, words):
    boilerplate = words(100)
    cluster = [(node, 0, " ".join(boilerplate + words(3))) for node in range(100)]
    singletons = [
        (node, node, " ".join(boilerplate + words(31))) for node in range(100, 200)
    ]
    near_dup = (200, 200, f"{singletons[0][2]} more")
    extra_cols = "100 AS n_shingles", "node % 3 AS region", "9000 AS region_size"
    docs_df = table([*cluster, *singletons, near_dup], LABELLED_SCHEMA).selectExpr(
        "*", *extra_cols
    )
    assert rows(find_cross_label_candidates(docs_df, SimilarityConfig())) == [
        (200, 100)
    ]


def test_matches_duplicates_on_current_or_earlier_text(documents, words, monkeypatch):
    # Force false positives: a single-cell Bloom filter accepts nearly all earlier texts.
    monkeypatch.setattr(bloom, "MAX_SIEVE_CELLS", 1)
    chain_words = words(120)
    shared = " ".join(words(50))
    left, middle, right = (
        " ".join(chain_words[start : start + 100]) for start in (0, 10, 20)
    )
    earlier = [
        (1, shared),
        (2, shared),
        (3, "was different"),
        (4, shared),
        (4, "id of two texts"),
    ]
    earlier += [(None, shared), (5, left), (6, middle), (7, right), (0, shared)]
    docs = [
        (1, "first"),
        (2, "now equal"),
        (3, "now equal"),
        (4, "four"),
        (None, "no id"),
    ]
    docs += [
        (5, "five"),
        (7, right),
        *((doc_id, f"now {doc_id}") for doc_id in range(10, 35)),
    ]
    earlier += [(doc_id, f"then {doc_id}") for doc_id in range(10, 35)]
    result_df = drop_near_duplicates(documents(docs), earlier=documents(earlier))
    assert_rows(result_df, [doc for doc in docs if doc[0] not in (2, 3)])


def test_edge_case_rows(documents, words):
    long_doc = words(70_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (None, "two words"),
    ]
    docs += [
        (6, "words two"),
        (7, "again"),
        (7, "again"),
        (7, "other"),
        (None, "alone"),
    ]
    docs += [
        (9, " ".join(long_doc)),
        (8, " ".join(long_doc[15_000:])),
        (10, " ".join(long_doc[:50_000])),
    ]
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    expected += [
        (None, 1, 4, False),
        (6, 1, 6, True),
        *[(7, 1, 7, True)] * 3,
        (None, 1, None, True),
    ]
    expected += [(9, 69_996, 8, False), (8, 54_996, 8, True), (10, 49_996, 10, True)]
    assert_rows(mark_near_duplicates(documents(docs)).drop("text"), expected)

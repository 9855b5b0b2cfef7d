"""Tests for deduplicating long repeated byte substrings."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.substring_dedup import BUCKET_BYTES, dedup_substrings
from linkloom.llm.suffix_buckets import bucket_pointers
from tests.llm import brute_force
from tests.support.compare import assert_rows


@given(st.text("ab\0", max_size=120), st.integers(1, 30))
def test_buckets_sort_suffixes_by_prefix(text, depth):
    data = text.encode()
    pointers = bucket_pointers(data, depth).tolist()
    buckets = sorted(
        {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    )
    assert len({window for window, _ in buckets}) == len(buckets)
    assert [pointer for _, pointer in buckets] == sorted(
        {pointer for _, pointer in buckets}
    )


def test_report_matches_brute_force(spark, corpus, stored):
    expected = []
    docs = stored("documents", "doc_id", "text")
    reference = zip(
        brute_force.substring_dedup(docs, 400), brute_force.repeated_passages(docs, 51)
    )
    for (_, text), ((doc_id, spans, deduped), passages) in zip(docs, reference):
        n_removed = sum(span["end"] - span["start"] for span in spans)
        byte_stats = (
            len(deduped) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        cleaned = brute_force.remove_spans(text, spans + passages)
        expected.append(
            (doc_id, *byte_stats, len(passages), bool(spans or passages), cleaned)
        )
    assert_rows(queries.substring_dedup(spark, corpus), expected)


def test_min_words_detects_passages_below_byte_threshold(documents, words):
    short_words = [word[:3] for word in words(101)]
    passage = " ".join(short_words[:51])
    too_short = " ".join(short_words[51:])
    long_text = " ".join(words(20_000))
    reformatted = passage.replace(" ", " \n").replace("a", "A")
    docs = [(1, f"été {passage} one"), (None, f"{reformatted} two"), (3, None), (4, "")]
    docs += [
        (5, f"x {too_short} y"),
        (6, f"z {too_short}"),
        *[(7, f" {long_text} ")] * 2,
    ]
    result_df = dedup_substrings(documents(docs), min_words=51)
    cleaned = ["été  one", " two", "", "", docs[4][1], docs[5][1], "", ""]
    expected = zip(brute_force.repeated_passages(docs, 51), cleaned)
    assert_rows(result_df.select("passage_spans", "clean_text"), expected)
    assert result_df.filter("size(removed_spans) > 0").count() == 2


def test_edge_case_rows(documents, words):
    ascii_text = "".join(words(200)).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    too_short = ascii_text[400:799]
    long_text = " ".join(words(15_000))
    docs = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, f"é{at_threshold}é"),
        (None, f"©{at_threshold}è"),
    ]
    docs += [
        (5, f"<{too_short}>"),
        (6, f"({too_short})"),
        (7, "a" * 400),
        (8, "b" * 401),
        (9, "xyz" * 30_000),
    ]
    docs += [
        (10, long_text),
        (10, long_text[29_000:33_000]),
        *[(11, ascii_text[800:1250])] * 2,
    ]
    result_df = dedup_substrings(documents(docs)).drop("text")
    assert_rows(result_df, brute_force.substring_dedup(docs, 400))


@pytest.mark.parametrize("window, bucket_bytes", [(12, BUCKET_BYTES), (48, 300)])
def test_frequent_passage_among_random_repeats(
    documents, split_everything, window, bucket_bytes
):
    rng = random.Random(window)

    def noise(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    passage = "".join(rng.choices("cdefgh", k=window - 3))
    docs = [
        (doc_id, noise(60) + passage * rng.randint(0, 2) + noise(60))
        for doc_id in range(90)
    ]
    result_df = dedup_substrings(documents(docs), window, bucket_bytes).drop("text")
    assert_rows(result_df, brute_force.substring_dedup(docs, window))

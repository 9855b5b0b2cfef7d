"""Tests for token alignment between two tokenizers."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sha2, size, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkloom.llm import queries, token_alignment, vocabularies
from linkloom.llm.token_alignment import TokenAligner, coalesce
from linkloom.llm.vocabularies import MultiVocabularyEncoder, Vocabulary
from linkloom.scratch import materialize
from tests.support.compare import assert_rows, rows

A_FILE, B_FILE = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in (queries.BYTE_LEVEL_FILE, queries.PIECE_FILE)
)
SPACES = [*" \n\t\r\x85\xa0\u2003\u2028\u3000", " ", "  "]
FRAGMENTS = [*SPACES, *"\0'a1.é漢😀▁ﬁ", "'s", " the", "<s>", "<0x41>"]
TEXTS = (
    st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join) | st.text()
)


class ReferenceAligner:
    """Brute-force aligner that encodes each full text with one call per tokenizer."""

    def __init__(self):
        self.a = Tokenizer.from_file(A_FILE)
        self.b = SentencePieceProcessor(model_file=B_FILE)
        self.a.encode_special_tokens = True
        remapped = [
            byte
            for byte in range(256)
            if byte <= 32 or 127 <= byte <= 160 or byte == 173
        ]
        self.bytes = {chr(256 + index): byte for index, byte in enumerate(remapped)}

    def a_bytes(self, token):
        return bytes(
            self.bytes.get(char, ord(char)) for char in self.a.id_to_token(token)
        )

    def b_bytes(self, token):
        piece = self.b.id_to_piece(token)
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def ids(self, text):
        prefixed = f" {text or ''}"
        a = self.a.encode(prefixed, add_special_tokens=False).ids
        b = self.b.encode(text or "")
        decoded = {b"".join(map(self.a_bytes, a)), b"".join(map(self.b_bytes, b))}
        return (a, b) if decoded == {prefixed.encode()} else ([], [])

    def align(self, text):
        """Return both token ID lists, the serialized groups, and the ID pair of each link."""
        a, b = self.ids(text)
        sides = [
            list(zip(ids, pairwise(accumulate(map(len, map(decode, ids)), initial=0))))
            for ids, decode in ((a, self.a_bytes), (b, self.b_bytes))
        ]
        boundaries = sorted(
            set.intersection(*({end for _, (_, end) in side} for side in sides))
        )
        groups = [([], []) for _ in boundaries]
        for side_idx, side in enumerate(sides):
            for token, group_idx in zip(
                side, np.searchsorted(boundaries, [end for _, (_, end) in side])
            ):
                groups[group_idx][side_idx].append(token)
        serialized = ";".join(
            "|".join(",".join(str(token) for token, _ in side) for side in group)
            for group in groups
        )
        links = [
            (a_id, b_id)
            for a_side, b_side in groups
            for a_id, (a_start, a_end) in a_side
            for b_id, (b_start, b_end) in b_side
            if a_start < b_end and b_start < a_end
        ]
        return a, b, serialized, links

    def report(self, docs):
        aligned = [(doc_id, *self.align(text)) for doc_id, text in docs]
        counts = Counter(link for *_, links in aligned for link in links)
        max_counts = defaultdict(int)
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        for doc_id, a, b, serialized, links in aligned:
            yield (
                *(doc_id, len(a), len(b), serialized.count("|"), len(links)),
                sum(counts[link] == max_counts[link[1]] for link in links),
                sum(counts[link] for link in links),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner(
        Vocabulary.byte_level(A_FILE), Vocabulary.sentence_piece(B_FILE)
    )


@pytest.fixture(scope="module")
def encoder(aligner):
    return MultiVocabularyEncoder([aligner.a, aligner.b])


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_coalesce_finds_all_shared_boundaries_and_overlaps(a_offsets, b_offsets):
    a, b = (np.array([0, *sorted(offsets), 30]) for offsets in (a_offsets, b_offsets))
    starts, links = coalesce(a, b)
    assert (
        a[starts[0]].tolist()
        == b[starts[1]].tolist()
        == [0, *sorted(a_offsets & b_offsets)]
    )
    overlapping = (a[:-1, None] < b[1:]) & (b[:-1] < a[1:, None])
    assert np.column_stack(links).tolist() == np.argwhere(overlapping).tolist()


@given(st.lists(TEXTS | st.none(), max_size=20))
def test_per_word_encoding_matches_full_text_encoding(plain, encoder, texts):
    a, b = encoder.encode(pa.array(texts, pa.string()))
    assert list(zip(a.tolist(), b.tolist())) == [plain.ids(text) for text in texts]


def test_word_cache_eviction_does_not_change_tokens(plain, encoder, monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", 2)
    for text in ("one two three", "three four", "one"):
        a, b = encoder.encode(pa.array([text]))
        assert (a[0].as_py(), b[0].as_py()) == plain.ids(text)


def test_vocabulary_with_multiword_tokens_encodes_full_texts(aligner):
    phrase_vocab = replace(
        aligner.a,
        load=lambda _: lambda texts: [
            [0] if text == " of the" else [1] for text in texts
        ],
        spellings=pa.array([b" of the", b"?"], pa.large_binary()),
    )
    assert phrase_vocab.spans_words and not (
        aligner.a.spans_words or aligner.b.spans_words
    )
    assert MultiVocabularyEncoder([phrase_vocab]).encode(pa.array(["of the"]))[
        0
    ].tolist() == [[0]]


def test_report_matches_brute_force(spark, corpus, stored, plain):
    expected = plain.report(stored("documents", "doc_id", "text"))
    assert_rows(queries.token_alignment(spark, corpus), expected)


@pytest.mark.parametrize(
    "max_broadcast_pairs", [0, 40, token_alignment.MAX_BROADCAST_PAIRS]
)
def test_edge_case_rows_across_broadcast_limits(
    documents, words, plain, aligner, max_broadcast_pairs
):
    docs = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "has a ▁ in it"),
        (None, "<|endoftext|> </s> <unk>"),
    ]
    docs += [
        *[(5, "naïve 漢字 😀 twice")] * 2,
        (5, "same id"),
        (6, " ".join(words(30_000))),
    ]
    docs += [(7, "x" * 5000), (8, "")]
    aligned_df = materialize(aligner.align(documents(docs)))
    scored_df = aligner.score_links(
        aligned_df, aligner.count_links(aligned_df), max_broadcast_pairs
    )
    digest = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    sizes = map(size, ("a_ids", "b_ids", "b_sizes"))
    result_df = scored_df.select(
        "doc_id", *sizes, "n_links", "n_best", "count_sum", digest
    )
    assert_rows(result_df, plain.report(docs))


def test_group_sizes_and_pair_counts(documents, plain, aligner):
    text = "Tokenization unbelievably differs: 12345 naïve"
    _, _, serialized, links = plain.align(text)
    aligned_df = aligner.align(documents([(1, text)]))
    sizes = [
        [side.count(",") + 1 for side in group.split("|")]
        for group in serialized.split(";")
    ]
    assert rows(aligned_df.select("a_sizes", "b_sizes")) == [
        tuple(np.transpose(sizes).tolist())
    ]
    expected_counts = [(*pair, count) for pair, count in Counter(links).items()]
    assert_rows(aligner.count_links(aligned_df).drop("is_best"), expected_counts)


def test_invalid_utf8_produces_no_tokens(spark, aligner):
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert aligner.align(invalid_df).select("a_ids", "groups", "n_links").collect() == [
        ([], "", 0)
    ]


def test_preserves_extra_columns_and_overwrites_stale_output(documents, aligner):
    extra_cols = {
        name: lit(name) for name in ("doc", "digest", "pair", "rare", "_added", "a.b")
    }
    docs_df = (
        documents([(1, "one")])
        .withColumns(extra_cols)
        .withColumn("n_best", lit("stale"))
    )
    aligned_df = aligner.align(docs_df)
    (row,) = aligner.score_links(
        aligned_df, aligner.count_links(aligned_df), 0
    ).collect()
    assert [row[name] for name in extra_cols] == list(extra_cols) and row.n_best == 1


def test_empty_input_returns_no_rows(documents, aligner):
    assert queries.alignment_report(documents([]), aligner).collect() == []

"""Vectorized extraction of dense toxicity features from batches of full texts."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import GOLDEN_RATIO_64, as_bytes, offsets_of, run_start_mask
from linkloom.llm.words import BYTE_MASKS, WordBatch, build_translation_table

# Common English insults and profanity. Other words and languages are learned from the labels.
INSULTS = (
    "asshole bastard bitch cretin crap damn dumb dumbass fool fuck fucking idiot idiots imbecile "
    "jerk loser losers moron morons scum scumbag shit slut stupid whore"
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch "
    "tu toi vous votre tú usted ustedes vosotros"
)

# Homoglyphs (leetspeak) used to obfuscate words, and the letters they map to.
LOOK_ALIKES = b"013457@$!"
LETTERS_MEANT = b"oieastasi"

# A lexicon term is a whole word or a stem: a word prefix with one of these byte lengths.
STEM_BYTES = (3, 4, 5, 6, 7, 8)

# Lexicon hits are counted separately for each of these minimum weights.
WEIGHT_TIERS = (0.3, 0.5, 0.7, 0.9)

# An insult within this many words of a second-person pronoun counts as targeting the reader.
MAX_PRONOUN_DISTANCE = 5

FEATURE_NAMES = (
    "log_words",
    "top_weight",
    "second_weight",
    "third_weight",
    *(f"{kind}_from_{tier}" for tier in WEIGHT_TIERS for kind in ("hits", "density")),
    "insults",
    "insult_density",
    "second_person_density",
    "second_person_closeness",
    "aimed_hits",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "look_alike_rate",
    "stretched_rate",
    "spaced_out_rate",
)

_WORD_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_FILTER_BITS = 20


def _byte_membership_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _byte_membership_mask(
    string.ascii_letters.encode() + bytes(range(128, 256))
)
_IS_HOMOGLYPH = _byte_membership_mask(LOOK_ALIKES).tobytes()
_HOMOGLYPH_TO_LETTER = np.frombuffer(
    bytes.maketrans(LOOK_ALIKES, LETTERS_MEANT), np.uint8
)
_COUNTED_BYTES = (string.ascii_uppercase.encode(), b"!?", string.punctuation.encode())


def _encode_stems(prefixes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Pack each word's first ``size`` bytes, storing the length in the last byte if under eight."""
    return prefixes & BYTE_MASKS[size] | np.uint64(size % 8) << np.uint64(56)


def shorten_stems(terms: np.ndarray) -> np.ndarray:
    """Drop the last byte of each stem. Whole-word hashes map to values that match no term."""
    last_bytes = terms >> np.uint64(56)
    return _encode_stems(
        terms, np.where(np.isin(last_bytes, STEM_BYTES), last_bytes, 8) - 1
    )


class NormalizedTexts:
    """Lowercased texts with homoglyphs replaced by letters, tokenized into words."""

    def __init__(self, texts: pa.Array):
        self._original = as_bytes(texts)
        lowered = as_bytes(pc.utf8_lower(texts))
        self._starts = offsets_of([len(text) + 1 for text in lowered]) + 1
        joined = b" ".join([b"", *lowered, b""])
        self._bytes = np.frombuffer(joined, np.uint8).copy()
        candidates = np.flatnonzero(
            np.frombuffer(joined.translate(_IS_HOMOGLYPH), bool)
        )
        # At the end of a word a symbol is punctuation, but a digit may still be a homoglyph.
        is_digit = _byte_membership_mask(string.digits.encode())[
            self._bytes[candidates]
        ]
        letter_before, letter_after = (
            _IS_LETTER[self._bytes[candidates + offset]] for offset in (-1, 1)
        )
        self._disguises = candidates[letter_after | (letter_before & is_digit)]
        self._bytes[self._disguises] = _HOMOGLYPH_TO_LETTER[
            self._bytes[self._disguises]
        ]
        normalized = self._bytes.tobytes()
        spans = zip(self._starts.tolist(), map(len, lowered))
        self.words = WordBatch(
            [normalized[start : start + size] for start, size in spans],
            _WORD_TRANSLATION_TABLE,
        )

    def terms(self) -> list[np.ndarray]:
        """Return the word hashes, followed by one array of stems per stem length."""
        return [
            self.words.hashes,
            *(_encode_stems(self.words.heads, size) for size in STEM_BYTES),
        ]

    def per_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Count the given words per text. ``word_indices`` must be in ascending order."""
        return np.diff(np.searchsorted(word_indices, self.words.first))

    def spelling_rates(self) -> list[np.ndarray]:
        """Return per-byte uppercase, ``!?`` and punctuation rates, then per-word obfuscation rates.

        The three kinds of obfuscation are homoglyphs, repeated letters and spaced-out letters.
        """
        sizes = np.array([len(text) for text in self._original])
        byte_counts = (
            sizes - [len(text.translate(None, members)) for text in self._original]
            for members in _COUNTED_BYTES
        )
        repeats = self._bytes[1:] == self._bytes[:-1]
        triples = np.flatnonzero(repeats[1:] & repeats[:-1])
        is_single_char = self.words.lengths == 1
        spaced_out = np.flatnonzero(
            is_single_char[2:] & is_single_char[1:-1] & is_single_char[:-2]
        )
        same_text = self.words.text_of(spaced_out) == self.words.text_of(spaced_out + 2)
        obfuscation_counts = (
            np.diff(np.searchsorted(self._disguises, self._starts)),
            np.diff(
                np.searchsorted(triples[_IS_LETTER[self._bytes[triples]]], self._starts)
            ),
            self.per_text(spaced_out[same_text]),
        )
        return [
            *(count / np.maximum(sizes, 1) for count in byte_counts),
            *(count / np.maximum(self.words.counts, 1) for count in obfuscation_counts),
        ]


@dataclass(frozen=True)
class Lexicon:
    """Sorted terms, each with a weight of at most 1 for how strongly it indicates toxicity."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_words(cls, words: str) -> "Lexicon":
        """Build a lexicon of the given whole words, each with weight 1."""
        terms = np.unique(WordBatch([words.encode()], _WORD_TRANSLATION_TABLE).hashes)
        return cls(terms, np.ones(len(terms)))

    @cached_property
    def _is_taken(self) -> np.ndarray:
        return np.bincount(self._slots(self.terms), minlength=1 << _FILTER_BITS) > 0

    @staticmethod
    def _slots(terms: np.ndarray) -> np.ndarray:
        return (terms * GOLDEN_RATIO_64 >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``terms`` and their indices in the lexicon."""
        positions = np.flatnonzero(self._is_taken[self._slots(terms)])
        entries = np.searchsorted(self.terms, terms[positions]).clip(
            max=len(self.terms) - 1
        )
        is_hit = self.terms[entries] == terms[positions]
        return positions[is_hit], entries[is_hit]


def _top_weights(
    words: WordBatch, hits: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the top ``k`` weights of each text's distinct words, descending and zero-padded."""
    hits = hits[np.lexsort((words.hashes[hits], -weights[hits], words.text_of(hits)))]
    hits = hits[
        run_start_mask(words.hashes[hits]) | run_start_mask(words.text_of(hits))
    ]
    text_ids = words.text_of(hits)
    rank = np.arange(len(hits)) - np.searchsorted(text_ids, text_ids)
    top_k = np.zeros((k, len(words.counts)))
    in_top_k = rank < k
    top_k[rank[in_top_k], text_ids[in_top_k]] = weights[hits[in_top_k]]
    return top_k


def _pronoun_proximity(
    words: WordBatch, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance to the nearest pronoun in its text, or 0 if none."""
    proximity = np.zeros(len(hits))
    next_indices = np.searchsorted(pronouns, hits)
    for neighbor in (next_indices - 1, next_indices) if len(pronouns) else ():
        pronoun = pronouns[neighbor % len(pronouns)]
        same_text = words.text_of(pronoun) == words.text_of(hits)
        proximity = np.maximum(
            proximity, same_text / np.maximum(abs(pronoun - hits), 1)
        )
    return proximity


_INSULTS = Lexicon.of_words(INSULTS)
_SECOND_PERSON = Lexicon.of_words(SECOND_PERSON)


def features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per text in ``FEATURE_NAMES`` order; empty texts get all zeros."""
    texts = NormalizedTexts(column)
    words = texts.words
    weights = np.zeros(words.first[-1])
    for terms in texts.terms():
        positions, entries = lexicon.find(terms)
        weights[positions] = np.maximum(weights[positions], lexicon.weights[entries])
    hits = np.flatnonzero(weights)
    insults, pronouns = (
        wordlist.find(words.hashes)[0] for wordlist in (_INSULTS, _SECOND_PERSON)
    )
    hits_by_tier = [hits[weights[hits] >= tier] for tier in WEIGHT_TIERS]
    counts = [texts.per_text(matches) for matches in (*hits_by_tier, insults)]
    offensive = np.union1d(hits_by_tier[1], insults)
    proximity = _pronoun_proximity(words, offensive, pronouns)
    max_proximity = np.zeros(len(column))
    np.maximum.at(max_proximity, words.text_of(offensive), proximity)
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            np.log(n_words),
            *_top_weights(words, hits, weights, 3),
            *(value for count in counts for value in (count, count / n_words)),
            texts.per_text(pronouns) / n_words,
            max_proximity,
            texts.per_text(offensive[proximity >= 1 / MAX_PRONOUN_DISTANCE]),
            *texts.spelling_rates(),
        ]
    )

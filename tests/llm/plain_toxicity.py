"""Non-vectorized reference implementation of toxicity features and scoring for a single text."""

import math
import re
import string
from functools import cache

import numpy as np

from linkloom.llm import toxicity_features as names
from linkloom.llm.words import WordBatch, build_translation_table

LETTER = rb"[a-z\x80-\xff]"
LEETSPEAK_PATTERN = re.compile(rb"[013457@$!](?=%s)|(?<=%s)[013457]" % (LETTER, LETTER))


@cache
def _lexicon_keys(word):
    """Return a word's lexicon lookup keys: its hash and its integer-encoded stems."""
    stems = (
        int.from_bytes(word[:size], "little") | size % 8 << 56
        for size in names.STEM_BYTES
    )
    return [int(WordBatch([word], build_translation_table(b" ")).hashes[0]), *stems]


def features(text, lexicon):
    """Return the feature values in ``FEATURE_NAMES`` order."""
    leet_table = bytes.maketrans(names.LOOK_ALIKES, names.LETTERS_MEANT)
    normalized, n_substitutions = LEETSPEAK_PATTERN.subn(
        lambda match: match[0].translate(leet_table), text.lower().encode()
    )
    words = re.findall(rb"[a-z0-9\x80-\xff]+", normalized)
    term_weights = dict(zip(lexicon.terms.tolist(), lexicon.weights.tolist()))
    word_weights = {
        word: max(term_weights.get(term, 0) for term in _lexicon_keys(word))
        for word in words
    }
    insult_positions, pronoun_positions = (
        [i for i, word in enumerate(words) if word.decode() in vocabulary.split()]
        for vocabulary in (names.INSULTS, names.SECOND_PERSON)
    )
    tier_positions = [
        [i for i, word in enumerate(words) if word_weights[word] >= tier]
        for tier in names.WEIGHT_TIERS
    ]
    distances = [
        min((max(abs(i - j), 1) for j in pronoun_positions), default=math.inf)
        for i in {*tier_positions[1], *insult_positions}
    ]
    char_classes = string.ascii_uppercase, "!?", string.punctuation
    n_elongations = len(re.findall(rb"(?=(%s)\1\1)" % LETTER, normalized))
    n_spaced_out = sum(
        len(b"".join(trigram)) == 3 for trigram in zip(words, words[1:], words[2:])
    )
    n_words = max(len(words), 1)
    n_bytes = max(len(text.encode()), 1)
    return [
        math.log(n_words),
        *sorted([*word_weights.values(), 0, 0, 0], reverse=True)[:3],
        *(
            value
            for hits in (*tier_positions, insult_positions)
            for value in (len(hits), len(hits) / n_words)
        ),
        len(pronoun_positions) / n_words,
        1 / min(distances, default=math.inf),
        sum(distance <= names.MAX_PRONOUN_DISTANCE for distance in distances),
        *(
            sum(char in char_class for char in text) / n_bytes
            for char_class in char_classes
        ),
        *(count / n_words for count in (n_substitutions, n_elongations, n_spaced_out)),
    ]


def score(row, model):
    """Sum the prior and each tree's leaf value, then apply the calibration curve to that margin."""
    margin = model.trees.prior
    for tree in model.trees.trees:
        node, n_leaves = 1, len(tree.leaf_values)
        while node < n_leaves:
            node = 2 * node + int(row[tree.features[node]] > tree.thresholds[node])
        margin += tree.leaf_values[node - n_leaves]
    return float(np.interp(margin, model.calibration.margins, model.calibration.shares))

"""Serializable pretrained tokenizers for batch-encoding text on executors."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import as_bytes, list_array, offsets_of
from linkloom.llm.words import SPACE

# Maps a batch of strings, each with a leading space, to their token IDs.
Encode = Callable[[list[str]], list[list[int]]]

# Maximum number of words whose token IDs are cached per task.
_REMEMBERED_WORDS = 600_000

# Maximum number of words per tokenizer call.
_CALL_WORDS = 4_096

# Bytes that byte-level vocabularies map to themselves; the rest map to U+0100 and up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes of non-ASCII whitespace and of SentencePiece's U+2581.
_MAY_START_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark single spaces between two other characters, in a mask of length ``len(data) + 1``."""
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    before, after = data[spaces - 1], data[spaces + 1]
    is_start[spaces] = (
        (before > SPACE) & (after > SPACE) & ~np.isin(after, _MAY_START_SPACE)
    )
    return is_start


def _byte_level_tokenizer(model: bytes):
    # Import lazily so that each tokenizer library is required only when its format is used.
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_level_encoder(model: bytes) -> Encode:
    # Disable parallelism because each task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = _byte_level_tokenizer(model).encode_batch_fast
    return lambda texts: [
        encoding.ids for encoding in encode(texts, add_special_tokens=False)
    ]


def _sentencepiece_processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _sentencepiece_encoder(model: bytes) -> Encode:
    processor = _sentencepiece_processor(model)
    return lambda texts: processor.encode([text[1:] for text in texts], num_threads=1)


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer. Its file is read on the driver, so executors need no copy.

    Attributes:
        model: the contents of the model file.
        load: builds the encoding function from ``model``.
        spellings: the decoded bytes of each token ID.
    """

    model: bytes
    load: Callable[[bytes], Encode]
    spellings: pa.LargeBinaryArray

    @classmethod
    def byte_level(cls, path: str | Path) -> Self:
        """Load a byte-level vocabulary in the JSON format of the ``tokenizers`` library."""
        model = Path(path).read_bytes()
        code_points = count(0x100)
        byte_decoder = {
            next(code_points): byte for byte in range(256) if byte not in _PRINTABLE
        }
        tokenizer = _byte_level_tokenizer(model)
        added_tokens = tokenizer.get_added_tokens_decoder()

        def decode_token(token_id: int) -> bytes:
            token = tokenizer.id_to_token(token_id) or ""
            return (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )

        token_bytes = map(decode_token, range(tokenizer.get_vocab_size()))
        return cls(model, _byte_level_encoder, pa.array(token_bytes, pa.large_binary()))

    @classmethod
    def sentence_piece(cls, path: str | Path) -> Self:
        """Load a SentencePiece model that prepends a space to every text."""
        model = Path(path).read_bytes()
        processor = _sentencepiece_processor(model)

        def decode_token(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace("▁", " ").encode()

        token_bytes = map(decode_token, range(processor.get_piece_size()))
        return cls(
            model, _sentencepiece_encoder, pa.array(token_bytes, pa.large_binary())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The decoded length in bytes of each token."""
        return pc.binary_length(self.spellings).to_numpy().astype(np.int32)

    @property
    def spans_words(self) -> bool:
        """Whether any token can span a word boundary."""
        padded_tokens = b"x\0".join([*self.spellings.to_pylist(), b""])
        return bool(_word_start_mask(np.frombuffer(padded_tokens, np.uint8)).any())


class MultiVocabularyEncoder:
    """Encodes texts with multiple vocabularies, prepending a space to each text.

    If no token spans a word boundary, a text's tokens are the concatenation of its words' tokens.
    Results are then cached per word to avoid tokenizing a word twice, however long the texts are.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._vocabularies = vocabularies
        self._encoders = [
            vocabulary.load(vocabulary.model) for vocabulary in vocabularies
        ]
        self._by_word = not any(vocabulary.spans_words for vocabulary in vocabularies)
        self._forget()

    def _forget(self) -> None:
        self._words, self._is_lossless = pa.array([], pa.large_binary()), np.zeros(
            0, bool
        )
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self._vocabularies]

    def _learn(self, words: pa.LargeBinaryArray) -> None:
        texts = words.cast(pa.large_string())
        is_lossless = np.ones(len(words), bool)
        batches = [
            texts.slice(i, _CALL_WORDS).tolist()
            for i in range(0, len(texts), _CALL_WORDS)
        ]
        for vocab_index, (vocabulary, encode) in enumerate(
            zip(self._vocabularies, self._encoders)
        ):
            cached_ids = self._ids[vocab_index]
            encoded = (pa.array(encode(batch), cached_ids.type) for batch in batches)
            self._ids[vocab_index] = pa.concat_arrays([cached_ids, *encoded])
            new_ids = self._ids[vocab_index][len(cached_ids) :]
            token_counts = pc.list_value_length(new_ids).to_numpy()
            token_bytes = list_array(
                vocabulary.spellings.take(new_ids.flatten()), token_counts
            )
            decoded = pc.binary_join(token_bytes, pa.scalar(b"", pa.large_binary()))
            is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
        self._is_lossless = np.concatenate([self._is_lossless, is_lossless])

    def _numbers(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any new words."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 64 * _REMEMBERED_WORDS
        ):
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._learn(self._words[num_cached:])
        return dict_encoded.indices.to_numpy()[num_cached:]

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the token IDs of each text, as one array per vocabulary.

        A text that is null, empty, or fails to round-trip through one of the vocabularies gets an
        empty list in all of them.
        """
        prefixed = [b" " + text if text else b"" for text in as_bytes(texts)]
        data = b"".join(prefixed)
        text_offsets = offsets_of([len(text) for text in prefixed])
        is_boundary = _word_start_mask(np.frombuffer(data, np.uint8)) & self._by_word
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        cache_indices = self._numbers(
            pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        )
        first_words = np.searchsorted(word_offsets, text_offsets)
        is_lossless = (
            np.diff(offsets_of(~self._is_lossless[cache_indices])[first_words]) == 0
        )
        cache_indices = cache_indices[np.repeat(is_lossless, np.diff(first_words))]
        first_words = offsets_of(np.diff(first_words) * is_lossless)
        ids_by_word = (ids.take(cache_indices) for ids in self._ids)
        return [
            pa.ListArray.from_arrays(ids.offsets.take(first_words), ids.values)
            for ids in ids_by_word
        ]

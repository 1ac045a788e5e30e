"""Encode batches of texts with a ``tokenizers`` tokenizer, caching the token ids of previously seen words."""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumecast.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from plumecast.llm.words import pack_texts

# A 64 MB direct-mapped cache: a collision evicts the older word. It is cleared when it exceeds MAX_KNOWN_IDS token ids.
SLOT_BITS, MAX_KNOWN_IDS = 21, 8_000_000
# Slots store the full word as their key, so hash collisions cannot cause false hits. Longer words are never cached.
_KEY_BYTES = 24
_CACHE_SLOT_DTYPE = np.dtype(
    [("key", np.uint64, _KEY_BYTES // 8), ("start", np.int32), ("size", np.int32)]
)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words are also split where one of these follows a letter, so trailing punctuation does not cause a cache miss.
_PUNCTUATION = ".,;:!?"
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else (
            _LETTER
            if byte.isalpha()
            else _MARK if byte in _PUNCTUATION.encode() else _OTHER
        )
    )
    for byte in (bytes([value]) for value in range(256))
)
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 200, 64
# Words in varied contexts, used to check that a tokenizer encodes each word independently of its context.
_VALIDATION_TEXT = "It's 10 o'clock,\tsaid  Ünal.\n\nA b; c: d!\r\n(e?) 4 5 -- x.y ?! ́e \x0b\x0c the end... "


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word the same way in any context, so it
    runs word by word with caching (``by_word``). Any other tokenizer encodes full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        validation_texts = [
            _VALIDATION_TEXT,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        expected = self._whole(validation_texts).to_arrow()
        self.by_word = (
            bool(suffix)
            and self._word_by_word(pa.array(validation_texts)).to_arrow() == expected
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, treating nulls as empty strings."""
        return (
            self._word_by_word(texts)
            if self.by_word
            else self._whole(texts.fill_null("").to_pylist())
        )

    def _forget(self) -> None:
        self._slots, self._ids = np.zeros(1 << SLOT_BITS, _CACHE_SLOT_DTYPE), np.empty(
            0, np.int32
        )

    def _whole(self, texts: list[str]) -> RaggedArray:
        sizes, ids = [], [np.empty(0, np.int32)]
        for i in range(0, len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[i : i + _TEXTS_PER_CALL], add_special_tokens=False
            )
            sizes.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
        return RaggedArray(sizes_to_offsets(sizes), np.concatenate(ids))

    def _word_by_word(self, texts: pa.Array) -> RaggedArray:
        if len(self._ids) > MAX_KNOWN_IDS:
            self._forget()
        data, offsets = pack_texts(texts)
        starts, ends = _find_word_spans(data)
        keys = _build_cache_keys(data, starts, ends - starts)
        slots = _hash_to_slots(keys)
        entries = self._slots.take(slots)
        is_cacheable = ends - starts <= _KEY_BYTES
        is_hit = np.logical_and.reduce(
            [
                is_cacheable,
                *(entries["key"][:, part] == key for part, key in enumerate(keys)),
            ]
        )

        misses = np.flatnonzero(~is_hit)
        word_to_index = {}
        spans = zip(starts[misses].tolist(), ends[misses].tolist(), strict=True)
        word_indices = np.array(
            [
                word_to_index.setdefault(data[start:end], len(word_to_index))
                for start, end in spans
            ],
            np.int64,
        )
        new_ids = self._each([word.decode(errors="replace") for word in word_to_index])
        entries["key"][misses] = np.stack([key[misses] for key in keys], axis=1)
        entries["start"][misses], entries["size"][misses] = (
            len(self._ids) + new_ids.offsets[word_indices],
            new_ids.sizes[word_indices],
        )
        self._ids, cacheable_misses = (
            np.concatenate([self._ids, new_ids.values]),
            misses[is_cacheable[misses]],
        )
        self._slots[slots[cacheable_misses]] = entries[cacheable_misses]

        sizes = entries["size"].astype(np.int64)
        return RaggedArray(
            sizes_to_offsets(sizes)[np.searchsorted(starts, offsets)],
            self._ids[concat_ranges(entries["start"], sizes)],
        )

    def _each(self, words: list[str]) -> RaggedArray:
        """Return each word's token ids. Alphabetic words are joined for encoding, then split at end-of-word tokens."""
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        alpha_words = list(compress(words, is_alpha))
        texts = [
            " ".join(alpha_words[i : i + _WORDS_PER_TEXT])
            for i in range(0, len(alpha_words), _WORDS_PER_TEXT)
        ]
        alpha_ids = self._whole(texts).values
        alpha_offsets = np.concatenate(
            [[0], np.flatnonzero(self._ends_word[alpha_ids]) + 1]
        )
        if len(alpha_offsets) != len(alpha_words) + 1:
            return self._whole(words)
        non_alpha_ids = self._whole(list(compress(words, ~is_alpha)))
        aligned_non_alpha_ids = RaggedArray(
            non_alpha_ids.offsets[sizes_to_offsets(~is_alpha)], non_alpha_ids.values
        )
        return RaggedArray(
            alpha_offsets[sizes_to_offsets(is_alpha)], alpha_ids
        ).extended(aligned_non_alpha_ids)


def _find_word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_classes = np.frombuffer((b" " + data).translate(_BYTE_CLASSES), np.uint8)
    in_word = byte_classes != _SPACE
    is_split = (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    return np.flatnonzero((in_word[1:] > in_word[:-1]) | is_split), np.flatnonzero(
        (in_word[1:] < in_word[:-1]) | is_split
    )


def _build_cache_keys(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Pack each word's bytes into 64-bit key parts. Bytes are XORed with a space so that only padding is zero."""
    padded = np.frombuffer(data + b" " * _KEY_BYTES, np.uint8) ^ ord(" ")
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return [
        windows[offset:][starts] & _PREFIX_MASKS.take(lengths - offset, mode="clip")
        for offset in range(0, _KEY_BYTES, 8)
    ]


def _hash_to_slots(keys: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros_like(keys[0])
    for key in keys:
        hashes = (hashes ^ hashes >> np.uint64(32) ^ key) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)

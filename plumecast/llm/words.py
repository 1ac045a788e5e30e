"""Tokenize texts into 64-bit word and shingle hashes, vectorised over Arrow buffers with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumecast.llm.ragged import (
    RaggedArray,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
)

SPACE = 0x20
# Intermediate arrays are many times larger than the input text, so batches are processed in slices of this many bytes.
SLICE_BYTES = 1 << 20
# Per-row overhead on top of the text. This bounds the number of rows in a slice even if all texts are empty.
_ROW_BYTES = 256


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    return bytes(
        SPACE if is_separator(bytes([byte])) else byte for byte in range(256)
    ).lower()


# Tokenization modes: translation tables that lower-case A-Z and map separators to spaces. Separators are ASCII only.
SPLIT_ON_WHITESPACE = _build_translation_table(bytes.isspace)
SPLIT_ON_PUNCTUATION = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)
SPLIT_ON_NON_LETTERS = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalpha()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = _ROW_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive texts of about ``max_bytes`` bytes each, without splitting any text."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes, max_bytes
    )


def map_slices(
    kernel: Callable[[pa.Array], pa.Array], texts: pa.Array, row_bytes: int = _ROW_BYTES
) -> pa.Array:
    """Apply ``kernel``, which returns one value per text, to each slice and concatenate the results."""
    return pa.concat_arrays(
        [kernel(texts[rows]) for rows in text_slices(texts, row_bytes=row_bytes)]
    )


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return one UTF-8 buffer of space-terminated texts and their start offsets. Nulls are treated as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``hashes`` has one list per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    def stems(self, length: int) -> RaggedArray:
        """For each text, hash the first ``length`` bytes of every word longer than ``length``."""
        long_indices = np.flatnonzero(self.ends - self.starts > length)
        stems = _hash_spans(
            self.data, self.starts[long_indices], np.full(len(long_indices), length)
        )
        return RaggedArray(np.searchsorted(long_indices, self.hashes.offsets), stems)


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize ``texts`` into words using one of the ``SPLIT_ON_*`` translation tables."""
    data, offsets = pack_texts(texts)
    data = data.translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data,
        starts,
        ends,
        RaggedArray(
            np.searchsorted(starts, offsets), _hash_spans(data, starts, ends - starts)
        ),
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return mix64(
            mix64(blocks[positions] << excess_bits) + remaining.astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_indices] - 1) // 8
    span_indices = np.repeat(long_indices, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    hashes[long_indices] += np.add.reduceat(
        hash_blocks(
            starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
        ),
        sizes_to_offsets(extra_blocks)[:-1],
    )
    return hashes


def hash_word_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash every n-gram of ``ngram_size`` consecutive words in each text, in order."""
    counts = np.maximum(words.sizes - ngram_size + 1, 0)
    num_windows = max(len(words.values) - ngram_size + 1, 0)
    rolling_hashes = words.values[:num_windows].copy()
    for step in range(1, ngram_size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += words.values[step : step + num_windows]
    return RaggedArray(
        sizes_to_offsets(counts),
        mix64(rolling_hashes[concat_ranges(words.offsets[:-1], counts)]),
    )


def hash_shingles(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Like ``hash_word_ngrams``, but a non-empty text with fewer than ``shingle_size`` words yields one shingle."""
    sizes = words.sizes
    offsets, values = hash_word_ngrams(words, shingle_size)
    for size in np.unique(sizes[(sizes > 0) & (sizes < shingle_size)]).tolist():
        short_indices = np.flatnonzero(sizes == size)
        values = np.insert(
            values,
            offsets[short_indices],
            hash_word_ngrams(words.take(short_indices), size).values,
        )
        offsets = offsets + sizes_to_offsets(sizes == size)
    return RaggedArray(offsets, values)

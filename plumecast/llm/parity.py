"""Parity sketches of shingle sets, and the similarity join keys derived from them.

Each shingle is XOR-ed into one bucket of a sketch, so shingles shared by two sets cancel out, and every bucket in
which two sketches differ implies at least one shingle in their symmetric difference. Two bucket widths are used:

* One bit. The Hamming distance between two such sketches is a cheap lower bound on the symmetric difference.
* A 64-bit block, wide enough to make collisions negligible. Sets that differ in ``d`` shingles differ in at most ``d``
  blocks, so by the pigeonhole principle they match on one of the first ``d + 1``, however the blocks are ranked.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from plumecast.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from plumecast.llm.sieve import HashPrefilter
from plumecast.llm.words import SPLIT_ON_WHITESPACE, mix64, hash_shingles, split_words

SKETCH_WORDS = 16


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    return hash_shingles(
        split_words(texts, SPLIT_ON_WHITESPACE).hashes, shingle_size
    ).as_sets()


def _segmented_xor(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_xor = np.concatenate(
        [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(values)]
    )[offsets]
    return prefix_xor[1:] ^ prefix_xor[:-1]


def _matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def compute_fingerprints(sets: RaggedArray) -> RaggedArray:
    """Return a 128-bit fingerprint per set, used to detect identical sets."""
    return _matrix_to_ragged(
        np.stack(
            [
                _segmented_xor(values, sets.offsets)
                for values in (sets.values, mix64(sets.values))
            ],
            1,
        )
    )


def compute_bit_sketches(sets: RaggedArray) -> RaggedArray:
    """Return a sketch of ``SKETCH_WORDS`` 64-bit words per set, in which each shingle flips one bit."""
    n_sets = len(sets.sizes)
    n_bits = 64 * SKETCH_WORDS
    flip_counts = np.bincount(
        sets.owners * n_bits + (sets.values.view(np.int64) & (n_bits - 1)),
        minlength=n_sets * n_bits,
    )
    return _matrix_to_ragged(
        np.packbits((flip_counts & 1).astype(bool))
        .view(np.uint64)
        .reshape(n_sets, SKETCH_WORDS)
    )


def generate_join_keys(
    sets: RaggedArray, threshold: Fraction, common_shingles: HashPrefilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and join keys such that any two sets with Jaccard similarity >= ``threshold`` share a key.

    Size band ``b`` covers set sizes from ``2 ** (b - 1)`` to ``2 ** b - 1`` and determines the number of blocks. A pair
    is joined in the band of its smaller set, so each set also emits keys for the lower bands that could hold a match.
    """
    sizes = sets.sizes
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    rows = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for band in range(1, int(sizes.max(initial=0)).bit_length() + 1):
        band_rows = np.flatnonzero(
            (sizes >= 1 << (band - 1)) & (min_match_sizes < 1 << band)
        )
        if len(band_rows):
            band_keys = _generate_band_keys(
                sets.take(band_rows), band, threshold, common_shingles
            )
            rows.append(band_rows[band_keys.owners])
            keys.append(band_keys.values)
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def _max_symmetric_difference(
    smaller_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def _generate_band_keys(
    sets: RaggedArray, band: int, threshold: Fraction, common_shingles: HashPrefilter
) -> RaggedArray:
    """Build sketches with twice the required blocks, and use the blocks with the most rare shingles as join keys.

    Blocks that are empty or contain only a widely shared passage would otherwise make unrelated texts collide.
    """
    max_size = (1 << band) - 1
    n_sets = len(sets.sizes)
    n_blocks = 2 * _max_symmetric_difference(max_size, threshold) + 16
    # Blocks are hash ranges, so the shingles of a sorted set are already grouped by block.
    block_ids = sets.owners * n_blocks + (
        ((sets.values >> np.uint64(33)).astype(np.int64) * n_blocks) >> 31
    )
    block_sizes = np.bincount(block_ids, minlength=n_sets * n_blocks)
    rare_counts = np.bincount(
        block_ids[~common_shingles.passes(sets.values)], minlength=n_sets * n_blocks
    )
    parities = _segmented_xor(sets.values, sizes_to_offsets(block_sizes))

    block_scores = (
        np.minimum(rare_counts, 15) * 16 + np.minimum(block_sizes, 15)
    ).astype(np.uint8)
    ranked_blocks = np.argsort(
        ~block_scores.reshape(n_sets, n_blocks), axis=1, kind="stable"
    )
    n_keys = _max_symmetric_difference(np.minimum(sets.sizes, max_size), threshold) + 1
    key_blocks = RaggedArray(
        sizes_to_offsets(n_keys),
        ranked_blocks.ravel()[concat_ranges(np.arange(n_sets) * n_blocks, n_keys)],
    )
    keys = parities[key_blocks.owners * n_blocks + key_blocks.values] ^ mix64(
        key_blocks.values * 64 + band
    )
    return RaggedArray(key_blocks.offsets, keys)

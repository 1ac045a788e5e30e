"""A size-bounded, single-hash Bloom filter that lets tasks test hashes for membership in an arbitrarily large set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

# 32 MB of 64-bit words. The false positive rate is about 1% for up to this many members, and rises beyond that.
MAX_WORDS = 1 << 22
_MIN_WORDS = 1 << 16


@dataclass(frozen=True)
class HashPrefilter:
    """A broadcast bitset for approximate membership tests, with no false negatives and few false positives."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, column: str) -> HashPrefilter:
        """Build a filter from the 64-bit hashes in ``column``. ``df`` is read twice, so it should be materialized."""
        num_words = min(max(1 << df.count().bit_length(), _MIN_WORDS), MAX_WORDS)
        word_index = (
            shiftrightunsigned(column, 6).bitwiseAND(num_words - 1).alias("place")
        )
        nonzero_words = (
            df.groupBy(word_index)
            .agg(expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words.value
        signed_hashes = hashes.view(np.int64)
        return (
            words[(signed_hashes >> 6) & (len(words) - 1)] >> (signed_hashes & 63) & 1
        ).astype(bool)

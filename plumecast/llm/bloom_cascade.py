"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first level contains the member keys. The second contains the first level's false positives within the universe,
the third contains the member keys that pass the second, and so on until a level has no false positives. The cascade's
size is proportional to the number of members and only logarithmic in the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    xxhash64,
)

from plumecast.llm.frames import stored

# Each level after the first has a false positive rate of 1 in 2 ** LATER_LEVEL_NUM_HASHES.
LATER_LEVEL_NUM_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter with ``probes`` hashes over the bitset ``words``. Each ``seed`` gives different false positives."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, num_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, sized so that ``num_keys`` keys set about half of its bits."""
        words = [0] * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        bits = transform(
            _hash_indices(num_hashes),
            lambda i: _bit_position(col("key"), seed, i, len(words)),
        )
        bits_by_word = keys_df.select(explode(bits).alias("bit")).groupBy(
            shiftright("bit", 6)
        )
        for word_index, word in bits_by_word.agg(
            expr("bit_or(shiftleft(1L, int(bit & 63)))")
        ).collect():
            words[word_index] = word
        return cls(seed, num_hashes, tuple(words))

    def might_contain(self, key: Column) -> Column:
        # The optimizer constant-folds this into one array; a list of literals would add a plan node per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_position(key, self.seed, hash_index, len(self.words))
            return (
                bit_get(
                    get(words, shiftright(bit, 6).cast("int")),
                    bit.bitwiseAND(63).cast("int"),
                )
                == 1
            )

        return forall(_hash_indices(self.probes), is_bit_set)


def _hash_indices(num_hashes: int) -> Column:
    return sequence(lit(1), lit(num_hashes))


def _bit_position(key: Column, seed: int, hash_index: Column, num_words: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(64 * num_words))


@dataclass(frozen=True)
class BloomCascade:
    """Membership test that is exact only for member keys and keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build from each input's ``key`` column, ignoring duplicates. With no members, the cascade is empty."""
        members_df = members_df.select("key").distinct()
        if not (num_keys := members_df.count()):
            return cls(())
        # Size the first level to produce about as many false positives as there are members.
        universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.of(
                members_df,
                num_keys,
                max(1, (universe_size // num_keys).bit_length()),
                seed=0,
            )
        ]
        positives_df = universe_df.filter(
            levels[0].might_contain(col("key"))
        ).selectExpr("key", "false AS listed")
        labeled_df = positives_df.unionByName(
            members_df.withColumn("listed", lit(True))
        )
        candidates_df = stored(
            labeled_df.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        while True:
            false_positives_df = candidates_df.filter(
                col("listed") == (len(levels) % 2 == 0)
            )
            if not (num_keys := false_positives_df.count()):
                return cls(tuple(levels))
            levels.append(
                BloomFilter.of(
                    false_positives_df,
                    num_keys,
                    LATER_LEVEL_NUM_HASHES,
                    seed=len(levels),
                )
            )
            candidates_df = candidates_df.filter(levels[-1].might_contain(col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member, i.e. it passes an odd number of levels before any level rejects it."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member

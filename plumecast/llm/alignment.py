"""Align the tokens of two vocabularies over a corpus, for cross-tokenizer distillation or transfer.

Both encodings of a text cover the same bytes, so each token is a byte interval. Merging overlapping intervals gives
the *groups*: minimal runs of A tokens and B tokens that span the same bytes. A *link* is an overlapping pair of an A
token and a B token. The document frequency of each linked id pair gives a mapping between the two vocabularies.

Texts are tokenized once and their ids materialized. Only id pair counts are shuffled, after map-side aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    monotonically_increasing_id,
)

from plumecast.llm.frames import LARGE_ROW_CONF, stored
from plumecast.llm.ragged import RaggedArray, bounded_slices, sizes_to_offsets
from plumecast.llm.tokenizer_pair import TokenizerPair

# Only the most frequent pairs are broadcast, up to this limit. The rest are not hot keys, so they go through a join.
MAX_BROADCAST_PAIRS = 2_000_000

_SLICE_TOKENS = 1 << 17
# A token id and a row's index in its slice each fit in this many bits, so an id pair and a row pack into one long.
_TOKEN_ID_BITS = 21
_PAIR_KEY_EXPR = f"shiftleft(bigint(a_id), {_TOKEN_ID_BITS}) + b_id"
# Separator after a serialized id, by what follows it: a same-side token, the B side, the next group, or nothing.
_SEPARATORS = (",", "|", ";", "")


class AlignedBatch(NamedTuple):
    """Token alignment for a batch of documents. Positions index one side's tokens, flattened across the batch."""

    a: RaggedArray
    b: RaggedArray
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(
        cls,
        a: RaggedArray,
        b: RaggedArray,
        a_lengths: np.ndarray,
        b_lengths: np.ndarray,
    ) -> AlignedBatch:
        """Compute group start and link positions from the documents' token ids and the byte length of every id."""
        a_bounds = sizes_to_offsets(a_lengths[a.values])
        b_bounds = sizes_to_offsets(b_lengths[b.values])
        starts = np.append(a_bounds[:-1], b_bounds[:-1])
        ends = np.append(a_bounds[1:], b_bounds[1:])
        is_b = np.arange(len(starts)) >= len(a.values)
        order = np.lexsort((is_b, starts))
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(
            ends[order[:-1]]
        )
        # Each token after a group's first starts inside the other side's latest token and overlaps no earlier one.
        latest_b = np.cumsum(is_b[order]) - 1
        group_idx = np.flatnonzero(is_group_start)
        link_idx = np.flatnonzero(~is_group_start)
        group_b = latest_b[group_idx] + 1
        link_b = latest_b[link_idx]
        return cls(a, b, group_idx - group_b, group_b, link_idx - link_b - 1, link_b)

    def by_document(self, a_positions: np.ndarray) -> np.ndarray:
        """Return the start offset of each document's groups or links."""
        return np.searchsorted(a_positions, self.a.offsets)

    def pairs(self) -> RaggedArray:
        """Return each document's links, with the two token ids packed into one int64 key."""
        keys = (
            self.a.values[self.link_a].astype(np.int64) << _TOKEN_ID_BITS
            | self.b.values[self.link_b]
        )
        return RaggedArray(self.by_document(self.link_a), keys)

    def places(self, a_positions: np.ndarray, b_positions: np.ndarray) -> pa.Array:
        """Return each document's groups or links as document-relative positions."""
        offsets = self.by_document(a_positions)
        sides = ((self.a, a_positions), (self.b, b_positions))
        relative_pos = [
            (pos - np.repeat(ids.offsets[:-1], np.diff(offsets))).astype(np.int32)
            for ids, pos in sides
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            pa.StructArray.from_arrays(relative_pos, ["a", "b"]),
        )

    def notation(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each document's groups. ``id_strings`` is a lookup table of every id with each separator."""
        a_sizes = np.diff(self.group_a, append=len(self.a.values))
        b_sizes = np.diff(self.group_b, append=len(self.b.values))
        codes = np.empty(len(self.a.values) + len(self.b.values), np.int32)
        a_stops = self.group_a + a_sizes
        codes[np.arange(len(self.a.values)) + np.repeat(self.group_b, a_sizes)] = (
            self.a.values
        )
        codes[np.arange(len(self.b.values)) + np.repeat(a_stops, b_sizes)] = (
            self.b.values
        )
        codes *= len(_SEPARATORS)
        doc_offsets = self.a.offsets + self.b.offsets
        codes[a_stops + self.group_b - 1] += 1
        codes[a_stops + self.group_b + b_sizes - 1] += 2
        codes[np.unique(doc_offsets[doc_offsets > 0]) - 1] += 1
        return pc.binary_join(
            pa.ListArray.from_arrays(
                doc_offsets.astype(np.int32), id_strings.take(codes)
            ),
            "",
        )


@dataclass(frozen=True)
class Alignment:
    """A corpus tokenized with two vocabularies. ``tokens`` has ``doc_id``, ``a_ids`` and ``b_ids`` for every row.

    Texts are encoded without truncation or special tokens; special token strings within a text are treated as plain
    text. A text that is null or empty, or that does not round-trip through both tokenizers, has no tokens, groups or
    links. Each row is a separate document, even if its id is null or duplicated. An empty input gives empty results.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    tokens: DataFrame
    lengths: Broadcast

    @classmethod
    def of(
        cls, docs: DataFrame, byte_level_file: str, sentencepiece_file: str
    ) -> Alignment:
        """Tokenize ``docs``. A is a ``tokenizers`` JSON file and B a SentencePiece model, both local to the driver."""
        file_contents = (
            Path(byte_level_file).read_text("utf-8"),
            Path(sentencepiece_file).read_bytes(),
        )
        sc = docs.sparkSession.sparkContext
        tokenizers = TokenizerPair(*file_contents)
        if max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)) > 1 << _TOKEN_ID_BITS:
            raise ValueError(
                f"expected vocabularies of at most {1 << _TOKEN_ID_BITS} ids"
            )
        tokenizers_bc = sc.broadcast({"files": file_contents})

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Disable tokenizer threading because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            # Workers cache broadcast values across tasks, so each worker loads the tokenizers only once.
            if "pair" not in tokenizers_bc.value:
                tokenizers_bc.value["pair"] = TokenizerPair(
                    *tokenizers_bc.value["files"]
                )
            for batch in filter(len, batches):
                ids = batch["doc_id"]
                for a, b in tokenizers_bc.value["pair"].encode(batch["text"]):
                    yield pa.record_batch(
                        {
                            "doc_id": ids[: len(a.sizes)],
                            "a_ids": a.to_arrow(),
                            "b_ids": b.to_arrow(),
                        }
                    )
                    ids = ids[len(a.sizes) :]
                pa.default_memory_pool().release_unused()

        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        tokens = stored(
            texts.mapInArrow(
                encode, "doc_id bigint, a_ids array<int>, b_ids array<int>"
            ),
            LARGE_ROW_CONF,
        )
        lengths = [
            pc.binary_length(vocab).to_numpy()
            for vocab in (tokenizers.a_bytes, tokenizers.b_bytes)
        ]
        return cls(tokens, sc.broadcast(lengths))

    def documents(self) -> DataFrame:
        """Return ``tokens`` with zero-based ``a`` and ``b`` positions for the starts of ``groups`` and ``links``."""

        def build_columns(aligned: AlignedBatch) -> dict[str, pa.Array]:
            groups = aligned.places(aligned.group_a, aligned.group_b)
            links = aligned.places(aligned.link_a, aligned.link_b)
            return {
                "a_ids": aligned.a.to_arrow(),
                "b_ids": aligned.b.to_arrow(),
                "groups": groups,
                "links": links,
            }

        dtype = "array<struct<a int, b int>>"
        return self._by_document(
            build_columns,
            f"a_ids array<int>, b_ids array<int>, groups {dtype}, links {dtype}",
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Count ``documents`` per linked ``a_id`` and ``b_id``. ``is_best`` flags the top count for each ``a_id``."""

        def count_pairs(_: pa.Array, aligned: AlignedBatch) -> pa.RecordBatch:
            links = aligned.pairs()
            packed = np.sort(links.values << _TOKEN_ID_BITS | links.owners)
            keys, doc_counts = np.unique(
                packed[np.diff(packed, prepend=-1) > 0] >> _TOKEN_ID_BITS,
                return_counts=True,
            )
            a_ids, b_ids = (
                ids.astype(np.int32) for ids in np.divmod(keys, 1 << _TOKEN_ID_BITS)
            )
            return pa.record_batch(
                {"a_id": a_ids, "b_id": b_ids, "documents": doc_counts}
            )

        counts = self._map(count_pairs, "a_id int, b_id int, documents bigint").groupBy(
            "a_id", "b_id"
        )
        is_best = expr("documents = max(documents) OVER (PARTITION BY a_id)")
        return stored(
            counts.agg(F.sum("documents").alias("documents")).withColumn(
                "is_best", is_best
            ),
            LARGE_ROW_CONF,
        )

    def agreement(
        self, format_groups: Callable[[Column], Column] = lambda text: text
    ) -> DataFrame:
        """Score each row's links against corpus-wide pair frequencies.

        The result has ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``. In addition, ``n_best`` counts the
        links whose pair ``is_best``, including ties, and ``count_sum`` sums ``documents`` over all links. ``groups`` is
        the result of applying ``format_groups`` to the groups' token ids, serialized as ``a1,a2|b1;a3|b2,b3``.
        """
        pairs_df = self.pairs.selectExpr(
            f"{_PAIR_KEY_EXPR} AS pair", "documents", "int(is_best) AS is_best"
        )
        min_count = _get_broadcast_min_count(pairs_df)
        frequent = pairs_df.where(col("documents") >= min_count).toArrow()
        # A lookup miss returns index -1, so append a zero sentinel that leaves the sums unchanged.
        columns = [
            np.append(frequent[name].to_numpy(), 0) for name in ("is_best", "documents")
        ]
        token_ids = range(max(map(len, self.lengths.value)))
        id_strings = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in _SEPARATORS
            ]
        )
        lookup_bc = pairs_df.sparkSession.sparkContext.broadcast(
            (pd.Index(frequent["pair"].to_numpy()), columns, id_strings)
        )

        def compute_stats(aligned: AlignedBatch) -> dict[str, pa.Array]:
            (pair_index, pair_stats, id_lookup), (offsets, keys) = (
                lookup_bc.value,
                aligned.pairs(),
            )
            indices = pair_index.get_indexer(keys)
            n_best, count_sum = (
                np.diff(sizes_to_offsets(column[indices])[offsets])
                for column in pair_stats
            )
            missing = np.flatnonzero(indices < 0)
            return {
                "n_a": aligned.a.sizes,
                "n_b": aligned.b.sizes,
                "n_groups": np.diff(aligned.by_document(aligned.group_a)),
                "n_links": np.diff(offsets),
                "n_best": n_best,
                "count_sum": count_sum,
                "groups": aligned.notation(id_lookup),
                "rare": RaggedArray(
                    np.searchsorted(missing, offsets), keys[missing]
                ).to_arrow(),
            }

        stats_ddl = ", ".join(
            f"{name} bigint"
            for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        )
        stats_df = self._by_document(
            compute_stats, f"{stats_ddl}, groups string, rare array<bigint>"
        )
        derived_columns = {
            "groups": format_groups(col("groups")),
            "row": monotonically_increasing_id(),
        }
        indexed_df = stored(stats_df.withColumns(derived_columns), LARGE_ROW_CONF)
        return (
            _add_rare_links(indexed_df, pairs_df) if min_count > 1 else indexed_df
        ).drop("rare", "row")

    def _map(
        self, func: Callable[[pa.Array, AlignedBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        lengths_bc = self.lengths

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for rows in bounded_slices(
                    batch["a_ids"].value_lengths().to_numpy() + 1, _SLICE_TOKENS
                ):
                    a = RaggedArray.from_arrow(batch["a_ids"][rows])
                    b = RaggedArray.from_arrow(batch["b_ids"][rows])
                    yield func(
                        batch["doc_id"][rows], AlignedBatch.of(a, b, *lengths_bc.value)
                    )

        return self.tokens.mapInArrow(map_batches, schema)

    def _by_document(
        self, build_columns: Callable[[AlignedBatch], dict[str, pa.Array]], columns: str
    ) -> DataFrame:
        def to_record_batch(doc_ids: pa.Array, aligned: AlignedBatch) -> pa.RecordBatch:
            return pa.record_batch({"doc_id": doc_ids} | build_columns(aligned))

        return self._map(to_record_batch, f"doc_id bigint, {columns}")


def _get_broadcast_min_count(pairs_df: DataFrame) -> int:
    """Return the smallest power-of-two ``documents`` threshold that selects at most ``MAX_BROADCAST_PAIRS`` pairs."""
    histogram = (
        pairs_df.groupBy(length(F.bin("documents")).alias("digits")).count().collect()
    )
    total = 0
    for bit_length, count in sorted(histogram, reverse=True):
        if (total := total + count) > MAX_BROADCAST_PAIRS:
            return 1 << bit_length
    return 1


def _add_rare_links(indexed_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add the links in ``rare``, whose pairs were not broadcast, to ``n_best`` and ``count_sum`` using a join."""
    links_df = indexed_df.select("row", explode("rare").alias("pair")).join(
        pairs_df, "pair"
    )
    sums_df = links_df.groupBy("row").agg(
        F.sum("is_best").alias("best"), F.sum("documents").alias("counted")
    )
    totals = {
        "n_best": expr("n_best + coalesce(best, 0)"),
        "count_sum": expr("count_sum + coalesce(counted, 0)"),
    }
    return (
        indexed_df.join(sums_df, "row", "left")
        .withColumns(totals)
        .select(indexed_df.columns)
    )

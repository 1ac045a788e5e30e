"""Reduce a weighted edge list to the k shortest edges per node.

Edges are shuffled in batches, one row of arrays per node shard, so Spark never sorts or counts individual edges.
They are also pruned to each node's shortest on the map side, so a hub node receives only a few from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from plumecast.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges

EDGE_BATCH_SCHEMA = (
    "shard bigint, ids array<bigint>, others array<bigint>, distances array<float>"
)
_ADJACENCY_SCHEMA = "id bigint, others array<bigint>, distances array<float>"
# The modulus and multiplier of a Lehmer generator whose products do not overflow a long.
_MODULUS, _MULTIPLIER = 2**31 - 1, 950_706_376


def get_shard_id(ids: Column | np.ndarray, shards: int) -> Column | np.ndarray:
    """Hash ``ids`` to shard ids, with identical results in Spark and NumPy, including for negative ids."""
    return (ids % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % shards


class Edges(NamedTuple):
    """A columnar edge list: edge ``i`` goes from ``ids[i]`` to ``others[i]``. Duplicates must have equal distances."""

    ids: np.ndarray
    others: np.ndarray
    distances: np.ndarray

    def take(self, indices: np.ndarray) -> Edges:
        return Edges(*(column[indices] for column in self))

    def shortest(self, degree: int) -> Edges:
        """Return each node's ``degree`` shortest distinct edges, sorted by source, distance and destination."""
        sorted_edges = self.take(np.lexsort((self.others, self.distances, self.ids)))
        is_first = np.ones(len(self.ids), bool)
        is_first[1:] = (sorted_edges.ids[1:] != sorted_edges.ids[:-1]) | (
            sorted_edges.others[1:] != sorted_edges.others[:-1]
        )
        distinct = sorted_edges.take(is_first)
        return distinct.take(
            concat_ranges(0, np.unique(distinct.ids, return_counts=True)[1]) < degree
        )

    def parcels(self, shards: int) -> pa.RecordBatch:
        """Batch the edges by the shard of their source node, with one row per non-empty shard."""
        shard_ids = get_shard_id(self.ids, shards)
        unique_shards, sizes = np.unique(shard_ids, return_counts=True)
        list_columns = [
            RaggedArray(sizes_to_offsets(sizes), column).to_arrow()
            for column in self.take(np.argsort(shard_ids, kind="stable"))
        ]
        return pa.record_batch([unique_shards, *list_columns], ["shard", *self._fields])


def to_edge_batches(
    adjacency_lists: DataFrame, degree: int, shards: int, reverse: bool = False
) -> DataFrame:
    """Convert the output of ``build_adjacency_lists`` back to edge batches, reversing the edges if ``reverse``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours = RaggedArray.from_arrow(batch["others"])
            distances = RaggedArray.from_arrow(batch["distances"]).values
            edges = Edges(
                batch["id"].to_numpy()[neighbours.owners], neighbours.values, distances
            )
            yield (
                Edges(edges.others, edges.ids, distances).shortest(degree)
                if reverse
                else edges
            ).parcels(shards)

    return adjacency_lists.mapInArrow(pack, EDGE_BATCH_SCHEMA)


def build_adjacency_lists(edge_batches: DataFrame, degree: int) -> DataFrame:
    """Return the ``others`` and ``distances`` of each source ``id``'s ``degree`` shortest edges, nearest first."""

    def unpack(shard: pa.Table) -> pa.Table:
        edges = Edges(
            *(RaggedArray.from_arrow(shard[name]).values for name in Edges._fields)
        ).shortest(degree)
        ids, sizes = np.unique(edges.ids, return_counts=True)
        neighbours, distances = (
            RaggedArray(sizes_to_offsets(sizes), column).to_arrow()
            for column in (edges.others, edges.distances)
        )
        return pa.table({"id": ids, "others": neighbours, "distances": distances})

    return edge_batches.groupBy("shard").applyInArrow(unpack, _ADJACENCY_SCHEMA)

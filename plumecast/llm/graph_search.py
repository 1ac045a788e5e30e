"""Greedy beam search over a distributed nearest-neighbour graph that is too large for a single task.

A search evaluates thousands of nodes per iteration, so its query vector is sent to the *shards* that hold the node
vectors. Only ids and distances are returned, and a node's neighbours are fetched only once it enters the beam. Each
search tracks its *visited* nodes and never evaluates one twice. All searches advance in lockstep, and every iteration
is materialized to shared storage.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from plumecast.llm.edges import get_shard_id
from plumecast.llm.frames import MAX_BROADCAST_ROWS, stored
from plumecast.llm.ragged import RaggedArray, sizes_to_offsets

# Approximate per-task memory limit, applied separately to a shard's vectors and to the requests for that shard.
TILE_BYTES = 64 << 20

# A node is ``fresh`` (unexpanded) from the time it enters a beam until its neighbours have been evaluated.
_BEAM_TYPE = "array<struct<distance double, id bigint, fresh boolean>>"
_REQUEST_SCHEMA = "query_id bigint, vector array<double>, radius double, shard bigint, wanted array<bigint>"
_RESPONSE_SCHEMA = "query_id bigint, distances array<double>, ids array<bigint>"


def euclidean_distance(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise distances to ``others`` (a matrix or a single vector) in double precision."""
    with np.errstate(over="ignore"):
        differences = np.subtract(vectors, others, dtype=np.float64)
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def beam_search(nodes: DataFrame, queries: DataFrame, beam: int) -> DataFrame:
    """Return the ``distance`` and ``id`` of the ``beam`` nearest visited nodes for each ``query_id``, as ``nearest``.

    ``nodes`` is a materialized table of ``id``, ``vector`` and ``neighbours``. ``queries`` has one row per
    ``query_id``, with its ``vector`` and its entry node ids in ``wanted``. A search ends once every node in its beam
    has been expanded, and reports the number of nodes evaluated as ``measured``. Ties are broken by the smaller id, so
    the result does not depend on the sharding.
    """
    graph = _ShardedGraph.of(nodes)
    output_columns = ["query_id", "nearest", "measured"]
    initial_state = {
        "nearest": array().cast(_BEAM_TYPE),
        "visited": lit(zlib.compress(b"")),
        "measured": lit(0),
    }
    active = stored(
        _filter_unvisited(
            queries.withColumns(
                initial_state | {"vector": col("vector").cast("array<double>")}
            )
        )
    )
    finished = active.select(output_columns).limit(0)
    while (responses := graph.measure(active, beam)) is not None:
        updated = stored(_update_beams(active, responses, beam))
        has_unexpanded = exists("nearest", lambda node: node["fresh"])
        finished = finished.union(
            updated.filter(~has_unexpanded).select(output_columns)
        )
        active = stored(
            _filter_unvisited(graph.with_neighbours(updated.filter(has_unexpanded)))
        )
    return finished.union(active.select(output_columns))


def _filter_unvisited(searches: DataFrame) -> DataFrame:
    """Filter ``wanted`` to the unvisited node ids, sorted ascending, and add them to ``visited``.

    Visited ids are delta-encoded and compressed, which takes one or two bytes per id.
    """

    @arrow_udf("wanted array<bigint>, visited binary")
    def mark_visited(candidates: pa.Array, visited: pa.Array) -> pa.Array:
        unvisited_ids, updated_visited = [], []
        for ids, compressed in zip(
            RaggedArray.from_arrow(candidates).as_sets().lists(), visited, strict=True
        ):
            visited_ids = np.cumsum(
                np.frombuffer(zlib.decompress(compressed.as_py()), np.int64)
            )
            unvisited_ids.append(
                ids[
                    np.searchsorted(visited_ids, ids, "left")
                    == np.searchsorted(visited_ids, ids, "right")
                ]
            )
            updated_visited.append(
                zlib.compress(
                    np.diff(
                        np.sort(np.append(visited_ids, unvisited_ids[-1])), prepend=0
                    ),
                    1,
                )
            )
        columns = [
            pa.array(unvisited_ids, pa.list_(pa.int64())),
            pa.array(updated_visited, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["wanted", "visited"])

    updated = searches.select(
        "query_id",
        "vector",
        "nearest",
        "measured",
        mark_visited("wanted", "visited").alias("step"),
    )
    return updated.selectExpr(
        "query_id",
        "vector",
        "nearest",
        "measured + size(step.wanted) AS measured",
        "step.*",
    )


@dataclass(frozen=True)
class _ShardedGraph:
    """A graph of ``count`` ``nodes``, split into enough ``shards`` that each fits in a single task."""

    nodes: DataFrame
    count: int
    shards: int

    @classmethod
    def of(cls, nodes: DataFrame) -> _ShardedGraph:
        count, dimensions = nodes.agg(
            F.count("*"), nvl(F.max(size("vector")), lit(0))
        ).first()
        shards = max(
            math.ceil(8 * count * dimensions / TILE_BYTES),
            nodes.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(nodes, count, shards)

    def with_neighbours(self, searches: DataFrame) -> DataFrame:
        """Add the neighbours of each search's unexpanded nodes as ``wanted``."""
        frontier = searches.select("query_id", inline("nearest")).filter("fresh")
        neighbours_by_query = frontier.join(
            self.nodes.select("id", "neighbours"), "id"
        ).groupBy("query_id")
        return searches.join(
            neighbours_by_query.agg(
                flatten(collect_list("neighbours")).alias("wanted")
            ),
            "query_id",
        )

    def measure(self, searches: DataFrame, beam: int) -> DataFrame | None:
        """Return, per shard, the ``ids`` and ``distances`` of the requested nodes that could enter each search's beam.

        Searches are salted (the ``team`` column) and each shard is replicated per salt, so popular nodes do not cause
        skew. If fewer nodes are requested than the graph has, only those are shuffled. Returns ``None`` if no nodes
        are requested.
        """
        request_size = size("wanted")
        payload_size = request_size + least(request_size, lit(self.shards)).cast(
            "bigint"
        ) * size("vector")
        n_requested, n_values = searches.agg(
            F.sum(request_size), F.sum(payload_size)
        ).first()
        if not n_requested:
            return None
        nodes = self.nodes
        n_salts = math.ceil(8 * n_values / self.shards / TILE_BYTES)
        if n_requested <= min(self.count, MAX_BROADCAST_ROWS):
            nodes = nodes.join(
                broadcast(searches.select(explode("wanted").alias("id"))),
                "id",
                "left_semi",
            )
        radius = nvl(get("nearest", beam - 1)["distance"], lit(math.inf)).alias(
            "radius"
        )
        pending = searches.select("query_id", "vector", radius, "wanted").filter(
            request_size > 0
        )
        requests = pending.mapInArrow(
            partial(_split_by_shard, shards=self.shards), _REQUEST_SCHEMA
        )
        salted_requests = requests.withColumn(
            "team", pmod(xxhash64("query_id"), lit(n_salts)).cast("int")
        )
        replicated_nodes = nodes.select(
            "id",
            "vector",
            get_shard_id(col("id"), self.shards).alias("shard"),
            explode(sequence(lit(0), lit(n_salts - 1))).alias("team"),
        )
        tiles = salted_requests.groupBy("shard", "team").cogroup(
            replicated_nodes.groupBy("shard", "team")
        )
        return tiles.applyInArrow(
            lambda tile_requests, tile_nodes: _process_requests(
                tile_requests, tile_nodes.sort_by("id"), beam
            ),
            _RESPONSE_SCHEMA,
        )


def _split_by_shard(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Split each search's ``wanted`` node ids into one request per shard."""
    for batch in batches:
        searches = batch.select(["query_id", "vector", "radius"])
        for row, ids in enumerate(RaggedArray.from_arrow(batch["wanted"]).lists()):
            shard_ids = get_shard_id(ids, shards)
            unique_shards, sizes = np.unique(shard_ids, return_counts=True)
            ids_by_shard = RaggedArray(
                sizes_to_offsets(sizes), ids[np.argsort(shard_ids, kind="stable")]
            )
            requests = searches.take(np.full(len(unique_shards), row))
            yield requests.append_column(
                "shard", pa.array(unique_shards)
            ).append_column("wanted", ids_by_shard.to_arrow())


def _process_requests(requests: pa.Table, nodes: pa.Table, beam: int) -> pa.Table:
    """For each request, return up to ``beam`` of the nearest requested nodes within its radius."""
    ids = nodes["id"].to_numpy()
    requested = RaggedArray.from_arrow(requests["wanted"])
    vectors = RaggedArray.from_arrow(nodes["vector"])
    queries = RaggedArray.from_arrow(requests["vector"])
    dimensions = max(vectors.sizes.max(), queries.sizes.max(initial=0))
    matrix = vectors.padded(dimensions)
    nearest_distances = []
    nearest_ids = []
    for query, radius, candidate_ids in zip(
        queries.padded(dimensions),
        requests["radius"].to_numpy(),
        requested.lists(),
        strict=True,
    ):
        distances = euclidean_distance(
            matrix[np.searchsorted(ids, candidate_ids)], query
        )
        within_radius = np.flatnonzero(distances <= radius)
        top_indices = within_radius[
            np.argsort(distances[within_radius], kind="stable")[:beam]
        ]
        nearest_distances.append(distances[top_indices])
        nearest_ids.append(candidate_ids[top_indices])
    return pa.table(
        {
            "query_id": requests["query_id"],
            "distances": pa.array(nearest_distances, pa.list_(pa.float64())),
            "ids": pa.array(nearest_ids, pa.list_(pa.int64())),
        }
    )


def _update_beams(searches: DataFrame, responses: DataFrame, beam: int) -> DataFrame:
    """Merge the newly evaluated nodes into each search's beam, marking only those as ``fresh``."""
    responses_by_query = responses.groupBy("query_id").agg(
        collect_list(struct("distances", "ids")).alias("answers")
    )
    current_beam = expr(
        "transform(nearest, node -> struct(node.distance AS distance, node.id AS id, false AS fresh))"
    )
    candidates = expr(
        "transform(answers, each -> zip_with(each.distances, each.ids,"
        " (distance, id) -> named_struct('distance', distance, 'id', id, 'fresh', true)))"
    )
    merged = sort_array(
        concat(current_beam, nvl(flatten(candidates), array().cast(_BEAM_TYPE)))
    )
    nearest = F.slice(merged, 1, beam).alias("nearest")
    return searches.join(responses_by_query, "query_id", "left").select(
        "query_id", "vector", nearest, "measured", "visited"
    )

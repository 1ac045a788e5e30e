"""Approximate nearest neighbours by Euclidean distance: NN-descent (Dong et al., 2011) and greedy graph search.

A single graph indexes all vectors. It is built iteratively with one join per pass: neighbourhoods are hash-partitioned
into blocks of bounded size, and each block fetches the vectors of its distinct members once. Every pass is materialised
to shared storage, so losing an executor only requires recomputing part of one pass.

Rows are skipped if the id is null or the vector is null, zero or has a null or non-finite component. Shorter vectors
are zero-padded. If an id has several vectors, the smallest is used. Identical vectors are deduplicated into one node,
so a large group of duplicates cannot dominate the graph. Empty input produces empty results. Other columns are ignored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    nvl,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from plumecast.llm.edges import (
    EDGE_BATCH_SCHEMA,
    Edges,
    to_edge_batches,
    build_adjacency_lists,
)
from plumecast.llm.frames import stored
from plumecast.llm.graph_search import beam_search, euclidean_distance
from plumecast.llm.ragged import RaggedArray, concat_ranges

log = logging.getLogger(__name__)

# Upper bound on the size of the nodes fetched by one block, reached when its neighbourhoods do not overlap.
BLOCK_BYTES = 256 << 20
# Extra edge shards balance the load across tasks and, unlike extra blocks, do not replicate data.
SHARDS_PER_BLOCK = 4
# Number of candidate neighbours that each node selects from each neighbourhood it belongs to.
CANDIDATES_PER_NODE = 3
# Number of random partitionings of the nodes into neighbourhoods used to initialise the graph.
NUM_RANDOM_PARTITIONINGS = 6
# Stop building when a pass reduces the mean edge length by less than this fraction.
MIN_UPDATE_RATE = 0.005


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for the valid rows of ``df`` (``vec_id``, ``embedding``), deduplicated by id."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. ``nodes`` has ``id``, ``vector`` and ``neighbours``; ``members`` maps each ``id`` to a ``node``."""

    nodes: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, degree: int = 24, max_passes: int = 12
    ) -> NeighbourGraph:
        """Index all rows of ``embeddings`` (``vec_id``, ``embedding``).

        A node's *neighbourhood* is its ``degree`` nearest known neighbours plus up to as many reverse neighbours. Each
        pass compares the members of every neighbourhood with one another (the local join), and each node keeps its
        nearest. Pairs that were already in the same neighbourhood in the previous pass are not compared there again.
        """
        vectors = stored(filter_valid_vectors(embeddings))
        points = stored(vectors.groupBy("vector").agg(F.min("id").alias("id")))
        members = vectors.join(points.withColumnRenamed("id", "node"), "vector").select(
            "id", "node"
        )
        n_points, dimensions = points.agg(
            count("*"), nvl(F.max(F.size("vector")), lit(1))
        ).first()
        estimated_bytes = n_points * 2 * degree * 8 * max(dimensions, degree)
        n_blocks = max(
            math.ceil(estimated_bytes / BLOCK_BYTES),
            embeddings.sparkSession.sparkContext.defaultParallelism,
        )
        nn_descent = _NNDescent(points, degree, dimensions, n_blocks)

        initial_lists = nn_descent.first_lists(n_points)
        knn_lists = initial_lists
        mean_distance = math.inf
        neighbourhoods = initial_lists.selectExpr("id", "others AS wanted").limit(0)
        for _ in range(max_passes):
            prev_distance = mean_distance
            mean_distance = (
                knn_lists.select(explode("distances")).agg(avg("col")).first()[0]
            )
            if (
                not mean_distance
                or mean_distance > (1 - MIN_UPDATE_RATE) * prev_distance
            ):
                break
            prev_neighbourhoods = neighbourhoods
            neighbourhoods = stored(nn_descent.circles(knn_lists))
            knn_lists = nn_descent.improved(
                knn_lists, _order_new_members_first(neighbourhoods, prev_neighbourhoods)
            )

        # Edges from the first pass are long-range, and keep distant clusters reachable from each other.
        long_range_edges = initial_lists.select(
            "id", F.slice("others", -1, 1).alias("wanted")
        )
        edges_by_node = (
            nn_descent.circles(knn_lists).unionByName(long_range_edges).groupBy("id")
        )
        adjacency = edges_by_node.agg(
            array_distinct(flatten(collect_list("wanted"))).alias("neighbours")
        )
        return cls(stored(points.join(adjacency, "id", "left")), stored(members))

    def search(
        self, queries: DataFrame, k: int = 10, beam_width: int = 256
    ) -> DataFrame:
        """Find the approximate top ``k`` for each row of ``queries`` (``vec_id``, ``embedding``), excluding its own id.

        The result has ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and a double-precision
        ``distance``. Each search tracks the ``beam_width`` nearest nodes so far, expands the newly added ones, and
        stops when there are none. Its entry points are random nodes and the node with the query's id, if any.
        """
        beam_width = max(beam_width, k + 1)
        entry_points = [
            node
            for (node,) in self.nodes.select("id")
            .orderBy(xxhash64("id"))
            .limit(beam_width)
            .collect()
        ]
        frontier = array_compact(
            array_append(lit(entry_points).cast("array<bigint>"), col("node"))
        ).alias("wanted")
        query_nodes = filter_valid_vectors(queries).join(self.members, "id", "left")
        results = beam_search(
            self.nodes,
            query_nodes.select(col("id").alias("query_id"), "vector", frontier),
            beam_width,
        )
        nearest_nodes = results.select(
            "query_id", inline(F.slice("nearest", 1, k + 1))
        ).withColumnRenamed("id", "node")
        node_members = _top_n_per_group(self.members, "node", ["id"], k + 1).select(
            "node", col("id").alias("vec_id")
        )
        return _rank_top_k(nearest_nodes.join(node_members, "node"), k)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.93,
    beam_width: int = 256,
    sample_size: int = 200,
) -> DataFrame:
    """Index ``embeddings`` and search for all ``queries``, doubling ``beam_width`` until recall reaches ``min_recall``.

    Recall is measured against brute force on a random sample of at most ``sample_size`` queries. The required beam
    width grows with the graph's size and the vectors' intrinsic dimension, so no fixed value suits every table.
    """
    graph = NeighbourGraph.build(embeddings)
    ground_truth = stored(find_exact_neighbours(embeddings, queries, k, sample_size))
    while True:
        results = stored(graph.search(queries, k, beam_width))
        recall = compute_recall(results, ground_truth)
        log.info("a beam of %d has a recall of %s", beam_width, recall)
        if recall is None or recall >= min_recall or beam_width >= graph.nodes.count():
            return results
        beam_width *= 2


def find_exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10, max_queries: int = 1000
) -> DataFrame:
    """Run a brute-force search for a random sample of at most ``max_queries`` queries, as ground truth for recall."""
    sample = (
        filter_valid_vectors(queries)
        .orderBy(xxhash64("id"))
        .limit(max_queries)
        .toArrow()
    )
    query_ids = sample["id"].to_numpy()
    query_vectors = RaggedArray.from_arrow(sample["vector"])

    def find_nearest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = RaggedArray.from_arrow(batch["vector"])
            dimensions = max(vectors.sizes.max(), query_vectors.sizes.max(initial=0))
            matrix = vectors.padded(dimensions)
            for query_id, query in zip(
                query_ids, query_vectors.padded(dimensions), strict=True
            ):
                distances = euclidean_distance(matrix, query)
                kth = min(k, len(ids) - 1)
                candidate_idx = np.flatnonzero(
                    distances <= np.partition(distances, kth)[kth]
                )
                top_idx = candidate_idx[
                    np.lexsort((ids[candidate_idx], distances[candidate_idx]))[: k + 1]
                ]
                yield pa.record_batch(
                    {
                        "query_id": np.full(len(top_idx), query_id),
                        "vec_id": ids[top_idx],
                        "distance": distances[top_idx],
                    }
                )

    schema = "query_id bigint, vec_id bigint, distance double"
    return _rank_top_k(
        filter_valid_vectors(embeddings).mapInArrow(find_nearest_per_batch, schema), k
    )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or ``None`` if there are none."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(avg(nvl("hit", lit(0)))).first()[0]


def _top_n_per_group(
    df: DataFrame, group_col: str, order_cols: list[str], n: int
) -> DataFrame:
    """Keep the top ``n`` rows per group. Spark also applies the limit before the shuffle, which limits hot-key skew."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    non_self_matches = candidates.filter("vec_id != query_id")
    return _top_n_per_group(
        non_self_matches, "query_id", ["distance", "vec_id"], k
    ).select("query_id", "rank", "vec_id", "distance")


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent over the materialised ``points``, with the local join split into ``blocks`` partitions."""

    points: DataFrame
    degree: int
    dimensions: int
    blocks: int

    @property
    def shards(self) -> int:
        return SHARDS_PER_BLOCK * self.blocks

    def first_lists(self, n_points: int) -> DataFrame:
        """Initialise each node's neighbour list with the nearest members of its random neighbourhoods."""
        neighbourhoods = _init_random_neighbourhoods(
            self.points, n_points, 2 * self.degree
        ).withColumn("n_new", F.size("wanted"))
        candidate_edges = self._proposals(
            neighbourhoods, self.points.withColumn("radius", lit(math.inf))
        )
        return stored(build_adjacency_lists(candidate_edges, self.degree))

    def improved(self, knn_lists: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
        """Update each node's list to the nearest of its current neighbours and candidates from ``neighbourhoods``."""
        radii = knn_lists.select(
            "id", nvl(get("distances", self.degree - 1), lit(math.inf)).alias("radius")
        )
        candidate_edges = self._proposals(neighbourhoods, self.points.join(radii, "id"))
        return stored(
            build_adjacency_lists(
                to_edge_batches(knn_lists, self.degree, self.shards).union(
                    candidate_edges
                ),
                self.degree,
            )
        )

    def circles(self, knn_lists: DataFrame) -> DataFrame:
        """Return each ``id``'s neighbourhood as ``wanted``: its neighbours and its nearest reverse neighbours."""
        reverse_lists = build_adjacency_lists(
            to_edge_batches(knn_lists, self.degree, self.shards, reverse=True),
            self.degree,
        )
        joined = knn_lists.join(
            reverse_lists.selectExpr("id", "others AS followers"), "id", "left"
        )
        return joined.selectExpr(
            "id", "array_union(others, coalesce(followers, array())) AS wanted"
        )

    def _proposals(self, neighbourhoods: DataFrame, nodes: DataFrame) -> DataFrame:
        """Cogroup each block of ``neighbourhoods`` with its member ``nodes`` and return batches of candidate edges."""
        degree = self.degree
        dimensions = self.dimensions
        shards = self.shards

        def join_block(block: pa.Table, members: pa.Table) -> pa.Table:
            return pa.table(
                _run_local_join(
                    block, members.sort_by("id"), degree, dimensions
                ).parcels(shards)
            )

        partitioned = neighbourhoods.withColumn(
            "block", pmod(xxhash64("id"), lit(self.blocks))
        )
        block_members = partitioned.selectExpr(
            "block AS for_block", "explode(wanted) AS id"
        ).distinct()
        cogrouped = partitioned.groupBy("block").cogroup(
            block_members.join(nodes, "id").groupBy("for_block")
        )
        return cogrouped.applyInArrow(join_block, EDGE_BATCH_SCHEMA)


def _init_random_neighbourhoods(
    points: DataFrame, n_points: int, target_size: int
) -> DataFrame:
    replicated = points.selectExpr(
        "id AS member",
        f"explode(sequence(0, {NUM_RANDOM_PARTITIONINGS - 1})) AS division",
    )
    neighbourhood_id = pmod(
        xxhash64("member", "division"), lit(n_points // target_size + 1)
    ) * NUM_RANDOM_PARTITIONINGS + col("division")
    return replicated.groupBy(neighbourhood_id.alias("id")).agg(
        sort_array(collect_list("member")).alias("wanted")
    )


def _order_new_members_first(
    neighbourhoods: DataFrame, prev_neighbourhoods: DataFrame
) -> DataFrame:
    """Keep the neighbourhoods that gained members, moving those ``n_new`` members to the front of ``wanted``."""
    joined = neighbourhoods.join(
        prev_neighbourhoods.withColumnRenamed("wanted", "met"), "id", "left"
    )
    changed = joined.withColumn(
        "new", expr("array_except(wanted, coalesce(met, array()))")
    ).filter("size(new) > 0")
    return changed.selectExpr(
        "id", "array_union(new, wanted) AS wanted", "size(new) AS n_new"
    )


def _run_local_join(
    neighbourhoods: pa.Table, nodes: pa.Table, degree: int, dimensions: int
) -> Edges:
    """Return the shortest edges within the neighbourhoods that would improve a node's current neighbour list."""
    ids = nodes["id"].to_numpy()
    radii = nodes["radius"].to_numpy()
    vectors = RaggedArray.from_arrow(nodes["vector"]).padded(dimensions)
    member_ids = RaggedArray.from_arrow(neighbourhoods["wanted"])
    member_idx = RaggedArray(
        member_ids.offsets, np.searchsorted(ids, member_ids.values)
    )
    sizes = member_ids.sizes
    new_counts = neighbourhoods["n_new"].to_numpy()
    pairs = [np.empty(0, np.int64)]
    for size, n_new in np.unique(
        np.column_stack([sizes, new_counts])[sizes > 1], axis=0
    ).tolist():
        same_shape = member_idx.take(
            np.flatnonzero((sizes == size) & (new_counts == n_new))
        ).values.reshape(-1, size)
        for members in np.array_split(
            same_shape, same_shape.size * dimensions // 200_000 + 1
        ):
            new_sq_distances = _squared_distances(vectors[members], n_new)
            old_sq_distances = new_sq_distances[:, :, n_new:].transpose(0, 2, 1).copy()
            for sq_distances, source_nodes in (
                (new_sq_distances, members[:, :n_new]),
                (old_sq_distances, members[:, n_new:]),
            ):
                sources, targets = _select_nearest_candidates(
                    sq_distances, source_nodes, members, radii
                )
                pairs.append(sources * len(ids) + targets)
    pairs = np.sort(np.concatenate(pairs))
    sources, targets = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(ids))
    distances = np.empty(len(sources), np.float32)
    for chunk in np.array_split(
        np.arange(len(sources)), len(sources) * dimensions // 200_000 + 1
    ):
        distances[chunk] = euclidean_distance(
            vectors[sources[chunk]], vectors[targets[chunk]]
        )
    order = np.argsort(sources << 32 | distances.view(np.int32), kind="stable")
    top_idx = order[concat_ranges(0, np.bincount(sources)) < degree]
    return Edges(ids[sources[top_idx]], ids[targets[top_idx]], distances[top_idx])


def _squared_distances(vectors: np.ndarray, n_new: int) -> np.ndarray:
    """Compute squared distances from the first ``n_new`` vectors to all vectors in each equal-sized neighbourhood.

    Self-distances are set to infinity.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        centred = vectors - vectors[:, :1]
        sq_distances = (centred[:, :n_new] @ centred.transpose(0, 2, 1)) * -2.0
        sq_norms = np.einsum("cij,cij->ci", centred, centred)
        sq_distances += sq_norms[:, :n_new, None]
        sq_distances += sq_norms[:, None, :]
    np.einsum("cii->ci", sq_distances[:, :, :n_new])[:] = np.inf
    return sq_distances


def _select_nearest_candidates(
    sq_distances: np.ndarray,
    source_nodes: np.ndarray,
    members: np.ndarray,
    radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of ``source_nodes`` with the nearest few ``members`` of its neighbourhood within its radius."""
    sq_distances = sq_distances.reshape(-1, sq_distances.shape[2])
    flat_sources = source_nodes.ravel()
    rows = np.arange(len(flat_sources))
    sq_radii = np.square(radii[flat_sources])
    sources = []
    targets = []
    for _ in range(CANDIDATES_PER_NODE):
        nearest_idx = sq_distances[rows].argmin(axis=1)
        within_radius = sq_distances[rows, nearest_idx] < sq_radii[rows]
        rows = rows[within_radius]
        nearest_idx = nearest_idx[within_radius]
        sq_distances[rows, nearest_idx] = np.inf
        sources.append(flat_sources[rows])
        targets.append(members[rows // source_nodes.shape[1], nearest_idx])
    return np.concatenate(sources), np.concatenate(targets)

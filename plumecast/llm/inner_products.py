"""Exact top-k maximum inner product search over integer vectors (Teflioudi et al., 2015; Li et al., 2017).

Vectors are range-partitioned into *bands* by descending norm. A query's *threshold* (the ``floor`` column) is its k-th
best score so far. By the Cauchy-Schwarz inequality, vectors whose norm is too small to reach it can be skipped. Bands
are therefore searched in growing batches, and each batch's thresholds prune the later bands for each query.

Within a band, vectors are projected onto the singular vectors of the whole table, which concentrate most of their norm
in a *head* of leading components. The inner product of the heads plus the product of the residual norms is an upper
bound on the score. Exact integer scores are computed only for pairs whose bound reaches the threshold.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    nvl,
    size,
    spark_partition_id,
    transform,
    when,
)

from plumecast.llm.frames import stored
from plumecast.llm.ragged import RaggedArray, bounded_slices, concat_ranges

log = logging.getLogger(__name__)

# Approximate per-task memory budget, applied separately to a band and to its query group (the ``team`` column).
TILE_BYTES = 32 << 20
BATCH_GROWTH_FACTOR = 8
# Rotation memory is quadratic in the number of components. Components beyond this limit count toward the residual norm.
ROTATED_COMPONENTS = 2048

# Block sizes: queries and maximum vectors per upper-bound step, and components per exact multiplication step.
_STEP_QUERIES = 512
_STEP_VECTORS = 2048
_STEP_COMPONENTS = 1 << 20
# Upper bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the long range.

    Returns null if any component is null or not finite.
    """
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, head_share: float = 0.85
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and an integer ``vector``. The result has ``query_id``, ``rank`` (1-based, ties broken
    by smaller id), ``vec_id`` and ``score``. ``head_share`` is the fraction of the total squared norm captured by the
    head components; it affects performance only.

    Rows with a null id, vector or component are dropped. Zero and empty vectors are kept. Shorter vectors are
    zero-padded, and high-dimensional ones are never truncated. Duplicate ids resolve to the smallest vector. Scores
    are clamped to the long range. Empty inputs produce an empty result. Other columns are ignored.
    """
    if k < 1 or not 0 < head_share <= 1:
        raise ValueError("expected k >= 1 and 0 < head_share <= 1")
    index = _BandedVectors.of(vectors, k, head_share)
    prepared_queries = stored(_prepare_vectors(queries))
    top_k = _rank_top_k(
        prepared_queries.selectExpr(
            "id AS query_id", "id AS vec_id", "0L AS score"
        ).limit(0),
        k,
    )
    band_range = range(1)
    while band_range.start < len(index.longest):
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor", "vec_id AS floor_id"
        )
        queries_with_thresholds = prepared_queries.join(
            thresholds, "id", "left"
        ).withColumns(
            {
                "floor": nvl("floor", lit(_LOWEST)),
                "floor_id": nvl("floor_id", lit(_HIGHEST)),
            }
        )
        if (matches := index.search(queries_with_thresholds, band_range, k)) is None:
            break
        top_k = stored(_rank_top_k(top_k.drop("rank").unionByName(matches), k))
        band_range = range(
            band_range.stop, band_range.stop + BATCH_GROWTH_FACTOR * len(band_range)
        )
    return top_k


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated = valid.groupBy(expr("bigint(vec_id) AS id")).agg(
        expr("min(vector::array<bigint>) AS vector")
    )
    return deduplicated.withColumn(
        "length", expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _BandedVectors:
    """Search index of vectors partitioned into bands by descending norm.

    ``rows`` holds the materialized vectors with their ``band``, ``longest[i]`` is the maximum norm in band ``i`` or
    any later band, and ``axes`` holds the principal axes that define the head components.
    """

    rows: DataFrame
    longest: np.ndarray
    axes: np.ndarray
    dimensions: int

    @classmethod
    def of(cls, vectors: DataFrame, k: int, head_share: float) -> _BandedVectors:
        # Among duplicate vectors only the k + 1 smallest ids matter, as one may be the query's own. Spark also
        # applies this limit before the shuffle, so a large group of duplicates never lands in a single task.
        numbered = _prepare_vectors(vectors).withColumn(
            "copy", expr("row_number() OVER (PARTITION BY vector ORDER BY id)")
        )
        candidates = stored(numbered.filter(col("copy") <= k + 1).drop("copy"))
        count, dimensions = candidates.agg(
            F.count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_bands = max(math.ceil(8 * count * dimensions / TILE_BYTES), parallelism)
        partitioned = candidates.repartitionByRange(num_bands, desc("length"), "id")
        banded = stored(partitioned.withColumn("band", spark_partition_id()))
        max_norm_by_band = dict(banded.groupBy("band").agg(F.max("length")).collect())
        max_norms = [
            max_norm_by_band.get(band, 0.0)
            for band in range(max(max_norm_by_band, default=-1), -1, -1)
        ]
        axes = compute_principal_axes(
            _gram_matrix(banded, min(dimensions, ROTATED_COMPONENTS)), head_share
        )
        return cls(banded, np.maximum.accumulate(max_norms)[::-1], axes, dimensions)

    def search(self, queries: DataFrame, band_range: range, k: int) -> DataFrame | None:
        """Return the matches in ``band_range`` that beat each query's threshold.

        Returns ``None`` if these and all later bands are pruned for every query.
        """
        index_broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.longest[: band_range.stop], self.axes, self.dimensions)
        )

        @arrow_udf("int")
        def count_candidate_bands(norms: pa.Array, thresholds: pa.Array) -> pa.Array:
            min_norms = min_required_norm(norms.to_numpy(), thresholds.to_numpy())
            return pa.array(
                np.searchsorted(-index_broadcast.value[0], -min_norms, side="right"),
                pa.int32(),
            )

        def search_tile(query_group: pa.Table, band: pa.Table) -> pa.Table:
            threshold_args = [
                query_group[name].to_numpy() for name in ("floor", "floor_id")
            ]
            rotation_args = index_broadcast.value[1:]
            sorted_band = band.sort_by([("length", "descending"), ("id", "ascending")])
            return search_band(
                RotatedVectors.of(query_group, *rotation_args),
                RotatedVectors.of(sorted_band, *rotation_args),
                *threshold_args,
                k,
            )[0]

        with_band_counts = queries.withColumn(
            "reach", count_candidate_bands("length", "floor")
        )
        active_queries = stored(
            with_band_counts.filter(col("reach") > band_range.start)
        )
        count, stop = active_queries.agg(F.count("*"), F.max("reach")).first()
        log.info("%d queries go on to the bands from %d", count, band_range.start)
        if not count:
            return None
        num_groups = math.ceil(8 * count * (len(self.axes) + 2 * k) / TILE_BYTES)
        band_expr = f"explode(sequence({band_range.start}, reach - 1)) AS band"
        group_expr = f"int(pmod(xxhash64(id), {num_groups})) AS team"
        candidates = self.rows.filter(col("band").between(band_range.start, stop - 1))
        replicated = candidates.selectExpr(
            "*", f"explode(sequence(0, {num_groups - 1})) AS team"
        )
        tiles = (
            active_queries.selectExpr("*", band_expr, group_expr)
            .groupBy("band", "team")
            .cogroup(replicated.groupBy("band", "team"))
        )
        return tiles.applyInArrow(search_tile, _MATCH_SCHEMA)


def _gram_matrix(df: DataFrame, dimensions: int) -> np.ndarray:
    """Sum the outer products of all vectors, using their first ``dimensions`` components.

    Each task computes a partial sum and emits only the nonzero entries of its upper triangle.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in filter(len, batches):
            width = min(dimensions, pc.max(batch["vector"].value_lengths()).as_py())
            for chunk in bounded_slices(np.full(len(batch), width), _STEP_COMPONENTS):
                matrix = _to_matrix(batch["vector"][chunk], width).astype(np.float64)
                total[:width, :width] += matrix.T @ matrix
        nonzero_idx = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": nonzero_idx, "value": total.flat[nonzero_idx]})

    cells = (
        df.select("vector")
        .mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
    )
    sums = cells.agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((dimensions, dimensions))
    gram.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return gram + np.triu(gram, 1).T


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return RaggedArray.from_arrow(pc.list_slice(vectors, 0, max(width, 1))).padded(
        width
    )


def compute_principal_axes(gram: np.ndarray, head_share: float) -> np.ndarray:
    """Return, as columns, the leading right singular vectors that capture ``head_share`` of the total squared norm."""
    axes, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    return axes[
        :, : np.searchsorted(np.cumsum(eigenvalues), head_share * eigenvalues.sum()) + 1
    ]


def min_required_norm(query_norms: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the minimum norm a vector needs to reach each query's threshold. Query norms must be 0 or at least 1."""
    return thresholds / (np.maximum(query_norms, 1) * (1 + _BOUND_TOLERANCE))


class RotatedVectors(NamedTuple):
    """Task-local vectors. The inner product of two ``bounding`` rows is an upper bound for their ``exact`` rows."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, axes: np.ndarray, dimensions: int | None = None
    ) -> RotatedVectors:
        """Project the vectors in ``table`` onto ``axes``.

        Query components beyond the index's ``dimensions`` (default ``len(axes)``) affect no score and are dropped.
        """
        exact = _to_matrix(table["vector"], dimensions or len(axes))
        values = exact.astype(np.float64)
        heads = values[:, : len(axes)] @ axes
        norms = np.linalg.norm(values, axis=1)
        values[:, : len(axes)] -= heads @ axes.T
        residual_norms = np.linalg.norm(values, axis=1)
        bounding = np.column_stack(
            [heads, residual_norms, math.sqrt(_BOUND_TOLERANCE) * norms]
        )
        return cls(table["id"].to_numpy(), exact, norms, bounding)


def search_band(
    queries: RotatedVectors,
    band: RotatedVectors,
    thresholds: np.ndarray,
    threshold_ids: np.ndarray,
    k: int,
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` matches in ``band`` that beat its threshold, and the number of pairs scored.

    ``band`` must be sorted by descending norm. A match beats the threshold if it has a higher score, or an equal score
    and a smaller id than the one in ``threshold_ids``.
    """
    scores = np.tile(thresholds[:, None], k)
    ids = np.tile(threshold_ids[:, None], k)
    num_scored = 0
    for query_start in range(0, len(thresholds), _STEP_QUERIES):
        active = np.arange(
            query_start, min(query_start + _STEP_QUERIES, len(thresholds))
        )
        start = 0
        while start < len(band.ids):
            active = active[
                band.lengths[start]
                >= min_required_norm(queries.lengths[active], scores[active, -1])
            ]
            if not len(active):
                break
            # Start with small blocks, since there may be no threshold to prune with yet.
            stop = start + min(start + k + 1, _STEP_VECTORS)
            bounds = queries.bounding[active] @ band.bounding[start:stop].T
            rows, columns = np.nonzero(bounds >= _to_score_bounds(scores[active, -1:]))
            pair_bounds = bounds[rows, columns]
            query_idx = active[rows]
            vector_idx = start + columns
            is_candidate = (band.ids[vector_idx] < ids[query_idx, -1]) | (
                pair_bounds >= _to_score_bounds(scores[query_idx, -1]) + 1
            )
            is_candidate &= band.ids[vector_idx] != queries.ids[query_idx]
            query_idx = query_idx[is_candidate]
            vector_idx = vector_idx[is_candidate]
            _merge_top_k(
                scores,
                ids,
                query_idx,
                _compute_exact_scores(queries, query_idx, band, vector_idx),
                band.ids[vector_idx],
            )
            start = stop
            num_scored = num_scored + len(query_idx)
    rows, ranks = np.nonzero(
        (scores != thresholds[:, None]) | (ids != threshold_ids[:, None])
    )
    matches = {
        "query_id": queries.ids[rows],
        "vec_id": ids[rows, ranks],
        "score": scores[rows, ranks],
    }
    return pa.table(matches), num_scored


def _to_score_bounds(scores: np.ndarray) -> np.ndarray:
    """Map the minimum long to ``-inf``, since all lower scores are clamped to it."""
    return np.where(scores == _LOWEST, -np.inf, scores)


def _compute_exact_scores(
    queries: RotatedVectors,
    query_idx: np.ndarray,
    band: RotatedVectors,
    vector_idx: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_idx), np.int64)
    for chunk in np.array_split(
        np.arange(len(query_idx)),
        len(query_idx) * band.exact.shape[1] // _STEP_COMPONENTS + 1,
    ):
        scores[chunk] = np.einsum(
            "ij,ij->i", queries.exact[query_idx[chunk]], band.exact[vector_idx[chunk]]
        )
    for i in np.flatnonzero(
        queries.lengths[query_idx] * band.lengths[vector_idx] > _HIGHEST / 2
    ):
        unclamped = queries.exact[query_idx[i]].astype(object) @ band.exact[
            vector_idx[i]
        ].astype(object)
        scores[i] = min(max(unclamped, _LOWEST), _HIGHEST)
    return scores


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new matches in place into the given ``rows`` of the sorted top-k arrays ``scores`` and ``ids``."""
    k, (updated_rows, new_counts) = scores.shape[1], np.unique(rows, return_counts=True)
    all_scores = np.append(scores[updated_rows], new_scores)
    all_ids = np.append(ids[updated_rows], new_ids)
    top_idx = np.lexsort(
        (all_ids, ~all_scores, np.append(np.repeat(updated_rows, k), rows))
    )[concat_ranges(0, new_counts + k) < k]
    scores[updated_rows], ids[updated_rows] = all_scores[top_idx].reshape(
        -1, k
    ), all_ids[top_idx].reshape(-1, k)

import logging
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumecast.llm import inner_products
from plumecast.llm.definitions import BEST_MATCHES
from plumecast.llm.inner_products import (
    RotatedVectors,
    compute_principal_axes,
    quantize,
    search_band,
    top_inner_products,
)
from plumecast.llm.queries import best_matches
from plumecast.session import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import with_conflicting_columns

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def brute_force_top_k(vectors, queries, k):
    def clamped_dot_product(left, right):
        return min(
            max(sum(x * y for x, y in zip(left, right, strict=False)), LOWEST), HIGHEST
        )

    matches = []
    for query_id, query in queries.items():
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(matches)


def collect_top_inner_products(spark, vectors, queries, k):
    def create_vectors_df(rows):
        df = with_conflicting_columns(
            create_local_df(
                spark, rows, "vec_id bigint, own array<bigint>"
            ).repartition(3)
        )
        return df.withColumn("vector", df["own"])

    return sorted(
        map(
            tuple,
            top_inner_products(
                create_vectors_df(vectors), create_vectors_df(queries), k
            ).collect(),
        )
    )


def search_one_band(vectors, queries, k, head_share=0.85):
    def rotate(rows):
        vector_array = pa.array([vector for _, vector in rows], pa.list_(pa.int64()))
        return RotatedVectors.of(
            pa.table({"id": [vec_id for vec_id, _ in rows], "vector": vector_array}),
            axes,
        )

    sorted_by_norm = sorted(vectors.items(), key=lambda row: -math.hypot(*row[1]))
    matrix = np.array(list(vectors.values()), float)
    axes = compute_principal_axes(matrix.T @ matrix, head_share)
    initial_thresholds = np.full(len(queries), LOWEST), np.full(len(queries), HIGHEST)
    matches, n_scored = search_band(
        rotate(list(queries.items())), rotate(sorted_by_norm), *initial_thresholds, k
    )
    return sorted(zip(*matches.to_pydict().values(), strict=True)), n_scored


def drop_ranks(matches):
    return sorted((query_id, *rest) for query_id, _, *rest in matches)


def make_synthetic_embeddings(count, length_spread):
    """Generate vectors with most of their variance in a few non-axis-aligned directions, like learned embeddings."""
    rng = np.random.default_rng(0)
    rotated = (
        rng.normal(size=(count, 32))
        * 0.7 ** np.arange(32)
        @ np.linalg.qr(rng.normal(size=(32, 32)))[0]
    )
    norms = rng.lognormal(6, length_spread, (count, 1))
    return dict(
        enumerate(
            (rotated / np.linalg.norm(rotated, axis=1, keepdims=True) * norms)
            .astype(int)
            .tolist()
        )
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(best_matches(spark, sample_dir), run_sql(sample_dir, BEST_MATCHES))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1),
    st.integers(1, 4),
    st.floats(0.1, 1),
)
def test_pruning_preserves_matches_and_ties(rows, k, head_share):
    vectors = dict(enumerate(rows))
    assert search_one_band(vectors, vectors, k, head_share)[0] == drop_ranks(
        brute_force_top_k(vectors, vectors, k)
    )


def test_leading_principal_components_prune_equal_norm_vectors():
    vectors = make_synthetic_embeddings(5000, length_spread=0)
    queries = {vec_id: vectors[vec_id] for vec_id in range(40)}
    actual, n_scored = search_one_band(vectors, queries, 5)
    assert actual == drop_ranks(brute_force_top_k(vectors, queries, 5))
    assert n_scored < 0.1 * len(vectors) * len(queries)


def test_queries_terminate_before_low_norm_bands(spark, monkeypatch, caplog):
    monkeypatch.setattr(inner_products, "TILE_BYTES", 8000)
    vectors = make_synthetic_embeddings(3000, length_spread=1)
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 3000, 40)}
    with caplog.at_level(logging.INFO, inner_products.log.name):
        assert collect_top_inner_products(
            spark, vectors.items(), queries.items(), 5
        ) == brute_force_top_k(vectors, queries, 5)
    active_query_counts = [
        record.args[0]
        for record in caplog.records
        if record.name == inner_products.log.name
    ]
    assert (
        active_query_counts[0] == len(queries)
        and active_query_counts[2] < len(queries) / 4
    )


def test_handles_many_duplicate_vectors(spark):
    vectors = {
        vec_id: [900] * 32 if vec_id % 3 == 0 else vector
        for vec_id, vector in make_synthetic_embeddings(900, length_spread=0.2).items()
    }
    queries = {vec_id: vectors[vec_id] for vec_id in (0, 1, 3, 15, 18, 600, 601)}
    assert collect_top_inner_products(
        spark, vectors.items(), queries.items(), 5
    ) == brute_force_top_k(vectors, queries, 5)


def test_scores_include_unrotated_components(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "ROTATED_COMPONENTS", 5)
    vectors = make_synthetic_embeddings(400, length_spread=0.2)
    assert collect_top_inner_products(
        spark, vectors.items(), vectors.items(), 3
    ) == brute_force_top_k(vectors, vectors, 3)


def test_handles_high_dimensional_outliers(spark):
    vectors = make_synthetic_embeddings(30, length_spread=0.2) | {
        50: [1] * 99_999 + [900],
        51: [0] * 99_999 + [800],
    }
    assert collect_top_inner_products(
        spark, vectors.items(), vectors.items(), 2
    ) == brute_force_top_k(vectors, vectors, 2)


def test_gram_matrix_is_aggregated_across_partitions(spark):
    df = create_local_df(
        spark, [([1, -2, 3, 9],), ([],), ([4],), ([0, 5, 6],)], "vector array<bigint>"
    ).repartition(4)
    matrix = np.array([[1, -2, 3], [4, 0, 0], [0, 5, 6]])
    np.testing.assert_array_equal(inner_products._gram_matrix(df, 3), matrix.T @ matrix)


def test_quantize_rounds_down(spark):
    rows = [
        [0.5, -0.001, 0.003],
        [],
        [1e30, -1e30],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    actual = create_local_df(
        spark, [(row,) for row in rows], "embedding array<float>"
    ).select(quantize("embedding"))
    assert [row[0] for row in actual.collect()] == [
        [128, -1, 0],
        [],
        [HIGHEST, LOWEST],
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_rows(spark, k):
    valid_vectors = {
        -4: [0, 0],
        1: [],
        2: [1, 2, 3],
        3: [1, 2, 3],
        4: [-5],
        5: [2**40, 1],
        6: [2**40, -(2**62)],
        7: [LOWEST],
    }
    rows = [
        *valid_vectors.items(),
        (None, [9]),
        (8, None),
        (9, [1, None]),
        (2, [1, 2, 3]),
        (4, [7, 7]),
    ]
    assert collect_top_inner_products(
        spark, rows, [*rows, (99, [1] * 9)], k
    ) == brute_force_top_k(valid_vectors, valid_vectors | {99: [1] * 9}, k)


def test_empty_tables_and_single_vector_return_no_matches(spark):
    rows = [(1, [1, 2])]
    assert (
        collect_top_inner_products(spark, [], rows, 5)
        == collect_top_inner_products(spark, rows, [], 5)
        == collect_top_inner_products(spark, rows, rows, 5)
        == []
    )

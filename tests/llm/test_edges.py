"""Tests for selecting each node's shortest edges, using a full sort as the reference."""

import random

from plumecast.llm.edges import to_edge_batches, build_adjacency_lists
from plumecast.session import create_local_df


def test_handles_duplicate_edges_ties_and_hub_node(spark):
    rng, hub = random.Random(0), -7
    adjacency = [
        (rng.randrange(-20, 20), [hub, *rng.sample(range(-20, 20), rng.randrange(6))])
        for _ in range(150)
    ]
    rows = [
        (node, neighbours, [float(abs(node - dst) // 3) for dst in neighbours])
        for node, neighbours in adjacency
    ]
    adjacency_df = create_local_df(
        spark, rows, "id bigint, others array<bigint>, distances array<float>"
    ).repartition(3)
    forward_edges = {
        (node, distance, dst)
        for node, *columns in rows
        for dst, distance in zip(*columns, strict=True)
    }

    for reverse, edges in [
        (False, forward_edges),
        (True, {edge[::-1] for edge in forward_edges}),
    ]:
        expected = {
            node: [dst for src, _, dst in sorted(edges) if src == node][:4]
            for node, _, _ in edges
        }
        actual = build_adjacency_lists(
            to_edge_batches(adjacency_df, degree=4, shards=5, reverse=reverse), degree=4
        )
        assert sorted(actual["id", "others"].collect()) == sorted(expected.items())

    batched_ids = to_edge_batches(
        adjacency_df, degree=4, shards=5, reverse=True
    ).selectExpr("explode(ids) AS id")
    assert batched_ids.filter(f"id = {hub}").count() == 3 * 4

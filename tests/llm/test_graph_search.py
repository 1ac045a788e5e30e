"""Tests for sharded beam search against an in-memory reference."""

import math
import random

import pytest

from plumecast.llm import graph_search
from plumecast.llm.frames import stored
from plumecast.llm.graph_search import beam_search
from plumecast.session import create_local_df

NODES_SCHEMA = "id bigint, vector array<float>, neighbours array<bigint>"
SEARCH_STARTS_SCHEMA = "query_id bigint, vector array<float>, wanted array<bigint>"


def search_in_memory(graph, query, candidates, beam):
    nearest, expanded, visited = [], set(), set()
    while candidates:
        visited.update(candidates)
        nearest = sorted(
            {
                *nearest,
                *((math.dist(query, graph[node][0]), node) for node in candidates),
            }
        )[:beam]
        frontier = {node for _, node in nearest} - expanded
        expanded |= frontier
        candidates = [
            neighbour for node in frontier for neighbour in graph[node][1] or ()
        ]
    return [node for _, node in nearest], len(visited)


@pytest.mark.parametrize("tile_bytes", [graph_search.TILE_BYTES, 200])
def test_matches_in_memory_search_and_scores_each_node_once(
    spark, monkeypatch, tile_bytes
):
    """Cover distance ties (common in 1-D), extreme int64 IDs, a shared entry node and nodes with no outgoing edges."""
    monkeypatch.setattr(graph_search, "TILE_BYTES", tile_bytes)
    rng = random.Random(0)
    ids = [-(2**63), 2**63 - 1, *range(-100, 100)]
    graph = {node: ([float(rng.randint(0, 60))], rng.sample(ids, 6)) for node in ids}
    graph |= {1: ([30.0], None), 2: ([31.0], [])}
    starts = [
        (query_id, [float(rng.randint(0, 60))], [ids[0], rng.choice(ids)])
        for query_id in range(40)
    ]
    starts += [(40, [30.0], [1]), (41, [30.0], [2, 2])]

    nodes = stored(
        create_local_df(
            spark, [(node, *entry) for node, entry in graph.items()], NODES_SCHEMA
        )
    )
    actual = beam_search(
        nodes, create_local_df(spark, starts, SEARCH_STARTS_SCHEMA), beam=8
    ).select("query_id", "nearest.id", "measured")
    assert sorted(actual.collect()) == [
        (query_id, *search_in_memory(graph, *start, beam=8))
        for query_id, *start in starts
    ]

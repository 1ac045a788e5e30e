"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from sys import intern
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumecast.llm import near_duplicates
from plumecast.llm.definitions import NEAR_DUPLICATE_GROUPS
from plumecast.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from plumecast.llm.parity import compute_bit_sketches, generate_join_keys
from plumecast.llm.queries import near_duplicate_groups
from plumecast.llm.ragged import RaggedArray, sizes_to_offsets
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import documents, prose, words


def brute_force_similar_pairs(texts, width, threshold):
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {
            intern(" ".join(tokens[i : i + width]))
            for i in range(max(len(tokens) - width + 1, 1))
        }
        for tokens in tokenized
    ]
    indexed_pairs = combinations(enumerate(shingle_sets), 2)
    overlaps = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in indexed_pairs
    )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return {
        (a, b): n / (size_sum - n)
        for a, b, n, size_sum in overlaps
        if denominator * n >= numerator * (size_sum - n)
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Generate texts by successive edits, so many pairs fall on either side of the threshold and span size bands."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([1, 2, 4, 11, 18, 35, 66, 70, 130, 260]):
        tokens = words(length, seed)
        for step in range(25):
            texts.append(" ".join(tokens))
            position = rng.choice([len(tokens), rng.randrange(len(tokens))])
            tokens[position : position + rng.randint(0, 1)] = words(
                1, 1000 * seed + step + 50
            )
    rng.shuffle(texts)
    return [*texts, texts[0].upper(), texts[1]]


@given(
    st.integers(1, 600),
    st.sampled_from(["1", "9/10", "4/5", "1/2", "1/5"]),
    st.floats(0, 1),
    st.integers(0, 10**6),
)
@settings(deadline=None, max_examples=400)
def test_sets_at_threshold_share_a_join_key(n_shared, threshold, left_fraction, seed):
    threshold = Fraction(threshold)
    n_differing = int(n_shared / threshold) - n_shared
    n_left_only = int(n_differing * left_fraction)
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_differing, np.uint64
    )
    pair = [hashes[: n_left_only + n_shared], hashes[n_left_only:]]
    sets = RaggedArray(
        sizes_to_offsets([len(side) for side in pair]), np.concatenate(pair)
    ).as_sets()
    # Worst-case ranking: prefer exactly the blocks in which the two sets differ.
    frequency_filter = SimpleNamespace(
        passes=lambda values: np.isin(
            values, hashes[n_left_only : n_left_only + n_shared]
        )
    )
    rows, keys = generate_join_keys(sets, threshold, frequency_filter)
    assert set(keys[rows == 0]) & set(keys[rows == 1])
    assert (
        np.unpackbits(
            np.bitwise_xor(*compute_bit_sketches(sets).lists()).view(np.uint8)
        ).sum()
        <= n_differing
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(near_duplicates, "FIRST_PROBES", 1)
    monkeypatch.setattr(near_duplicates, "PIECE_MEMBERS", 3)
    texts = make_near_duplicate_texts()
    actual = (
        find_duplicate_groups(documents(spark, enumerate(texts)), width, threshold)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == label_connected_components(
        len(texts), brute_force_similar_pairs(texts, width, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicate_texts()
    expected = brute_force_similar_pairs(texts, 2, 0.6)
    canonical_ids = label_connected_components(
        len(texts), [pair for pair, jaccard in expected.items() if jaccard == 1]
    )
    edges, membership = find_similar_pairs(documents(spark, enumerate(texts)), 2, 0.6)
    assert sorted(membership.collect()) == list(enumerate(canonical_ids))
    expected_edges = [
        (a, b, jaccard)
        for (a, b), jaccard in expected.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(edges.collect()) == expected_edges


def test_large_groups_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    original_screened_pairs = near_duplicates._screened_pairs
    pair_counts = []

    def spy_screened_pairs(*args):
        pair_counts.append((pairs := original_screened_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_screened_pairs", spy_screened_pairs)
    texts = [prose(100, 1)] * 1000 + [f"{prose(100, 2)} end{i}" for i in range(1000)]
    texts += [f"{prose(60, 3)} {prose(40, 10 + i)}" for i in range(1000)]
    actual = (
        find_duplicate_groups(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0] * 1000 + [1000] * 1000 + list(
        range(2000, 3000)
    )
    assert sum(pair_counts) < 15_000


def test_templated_documents_are_paired_once_across_shared_buckets(spark, monkeypatch):
    def make_templated_text(doc_id):
        tokens = words(300, 0)
        for position in random.Random(doc_id).sample(range(300), 4):
            tokens[position] = f"field{doc_id}"
        return " ".join(tokens)

    def spy_candidate_pairs(members):
        pair_counts.append((pairs := original_candidate_pairs(members)).count())
        return pairs

    texts = list(map(make_templated_text, range(1000)))
    original_candidate_pairs = near_duplicates._meetings
    pair_counts = []
    monkeypatch.setattr(near_duplicates, "_meetings", spy_candidate_pairs)
    actual = (
        find_duplicate_groups(documents(spark, enumerate(texts)), 3, 0.9)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == label_connected_components(
        1000, edges := brute_force_similar_pairs(texts, 3, 0.9)
    )
    assert edges and sum(pair_counts) <= 1000 * 999 / 2


def test_handles_edge_case_rows(spark):
    long_text = prose(150_000, 1)
    short_text = prose(30, 2)
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (5, long_text),
        (None, short_text),
        (7, short_text),
        (8, "a"),
        (11, "A\xa0b"),
    ]
    duplicate_rows = [
        (6, f"start {long_text}"),
        (7, short_text),
        (8, "b c"),
        (9, "B\nC"),
        (1, None),
        (12, "a\xa0B"),
    ]
    docs = documents(spark, expected_rows + duplicate_rows)
    assert Counter(
        find_duplicate_groups(docs)
        .filter("doc_id IS NULL OR doc_id NOT IN (5, 6)")
        .collect()
    ) == Counter(
        [
            (1, 0, 1),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (None, 26, None),
            (7, 26, 7),
            (7, 26, 7),
        ]
        + [(8, 1, 8), (8, 1, 8), (9, 1, 8), (11, 1, 11), (12, 1, 11)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and Counter(
        deduplicated["doc_id", "text"].collect()
    ) == Counter(expected_rows)
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir),
        run_sql(sample_dir, NEAR_DUPLICATE_GROUPS),
    )

"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from plumecast.llm import decontamination, frames
from plumecast.llm.decontamination import drop_contaminated, find_leaks
from plumecast.llm.definitions import BENCHMARK_LEAKS
from plumecast.llm.queries import benchmark_leaks
from plumecast.session import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import extract_alphanumeric_words, documents, prose, words

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, containment):
    doc_words = extract_alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, extract_alphanumeric_words(item_text)) for item_id, item_text in items
    ):
        for window in (
            item_words[start : start + 10]
            for start in range(max(len(item_words) - 9, 1))
            if item_words
        ):
            width = min(3, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(doc_words) - len(window) + 1):
                n_matches = sum(
                    doc_words[start + i : start + i + width] == window[i : i + width]
                    for i in offsets
                )
                if n_matches / len(offsets) >= containment:
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_matches_brute_force_on_small_vocabulary(spark, containment):
    rng = random.Random(1)

    def make_text(length):
        return "".join(
            rng.choice(["a", "A", "b", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = list(
        enumerate([*map(make_text, [4, 6, 9, 10, 11, 25, 40, 40]), "É", "É b"])
    )
    texts = [make_text(rng.randint(0, 90)) for _ in range(60)] + [
        item for _, item in items
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    leaks = find_leaks(docs, benchmark, min_containment=containment)
    expected = [
        (doc_id, *brute_force_contamination(text, items, containment))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(leaks.by_document().collect()) == expected


def test_prefix_filter_selects_rarest_shingles(spark):
    rows = [(["w"], 4, offset, offset) for offset in range(4)]
    shingles = create_local_df(
        spark, rows, "window array<string>, n_shingles int, offset int, shingle bigint"
    )
    counts = create_local_df(
        spark, enumerate([900, 2, 50, 7]), "shingle bigint, n bigint"
    )
    prefix_dfs = [
        decontamination._select_prefix_shingles(shingles, counts, containment)
        for containment in (1, 0.5)
    ]
    prefix_offsets = [{row.offset for row in df.collect()} for df in prefix_dfs]
    assert prefix_offsets == [{1}, {1, 2, 3}]


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    item_words = words(12, 1)
    passage = " ".join(item_words).upper()
    too_short = " ".join(item_words[:9])
    items = create_local_df(
        spark,
        [(7, passage), (7, passage), (8, None), (9, "?!"), (None, "no id")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, too_short),
        (3, passage),
        (None, passage),
        (None, "clean"),
        (4, "has no id"),
    ]
    docs = documents(spark, [*rows, *[(5, f"{prose(200_000, 2)} {passage}")] * 2])
    leaks = find_leaks(docs, items)
    assert Counter(
        (*row[:3], *row.item_ids) for row in leaks.by_document().collect()
    ) == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 9, 0),
            (3, 12, 12, 7),
            (None, 12, 12, 7),
            (None, 1, 0),
            (4, 3, 2),
        ]
        + [(5, 200_012, 12, 7)] * 2
    )
    spans = sorted(leaks.spans().filter("doc_id = 5").collect())
    assert spans == [
        (5, 7, 200_000 + offset, 200_009 + offset, 1) for offset in range(3)
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert Counter(clean_docs["doc_id", "text"].collect()) == Counter(
        [*rows[:3], (None, "clean")]
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    items = create_local_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert find_leaks(docs, items.limit(0)).by_document().collect() == [(1, 2, 0, [])]
    assert find_leaks(docs.limit(0), items).by_document().isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        benchmark_leaks(spark, sample_dir), run_sql(sample_dir, BENCHMARK_LEAKS)
    )

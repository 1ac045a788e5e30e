"""Tests for ordinal regression and document quality grading."""

import math
import os
import string
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from plumecast.llm import ordinal
from plumecast.llm.ordinal import fit_ordinal, penalised_loss
from plumecast.llm.quality import QualityModel, labels_to_grades, extract_text_features
from plumecast.llm.queries import read_corpus_table, quality_grades
from plumecast.llm.ragged import RaggedArray, sizes_to_offsets
from plumecast.session import create_local_df
from tests.llm.corpus import (
    extract_alphanumeric_words,
    documents,
    get_physical_plan,
    prose,
    words,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(grade, seed, length=80):
    """Generate synthetic text: junk for grade 0, prose with an insult for grade 1, otherwise clean prose."""
    if grade == 0:
        return (
            "### ".join(words(length, seed))
            if seed % 2
            else " ".join(words(1, seed) * length)
        )
    return f"{prose(length, seed)} {'blockhead' if grade == 1 else ''} {prose(9, seed + 5000)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(seed, make_graded_text(seed % 3, seed)) for seed in range(300)]
        + [(300, None), (None, "x")],
    )
    ratings = [(seed, seed % 3) for seed in range(310)] + [(0, 2), (1, None), (None, 0)]
    return QualityModel.fit(
        docs.union(docs), create_local_df(spark, ratings, RATINGS_SCHEMA), max_rows=250
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 3))
    levels = rng.integers(0, 4, 50)
    params = rng.normal(size=6)
    steps = np.eye(6) * 1e-6
    losses = [
        [
            penalised_loss(params + sign * step, features, levels, 0.5)[0]
            for sign in (-1, 1)
        ]
        for step in steps
    ]
    assert penalised_loss(params, features, levels, 0.5)[1] == pytest.approx(
        np.diff(losses)[:, 0] / 2e-6, rel=1e-5
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(30_000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-2.0, 0.0, 0.5, 3.0]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=30_000))
    assert np.concatenate(fit_ordinal(features, levels, 0.1)) == pytest.approx(
        weights + thresholds, abs=0.06
    )


def test_sparse_products_match_dense_products(monkeypatch):
    monkeypatch.setattr(ordinal, "_CELLS_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    dense = rng.random((40, 9)) < 0.3
    dense[[0, 17, 39]], dense[:, 8] = False, False
    sparse = ordinal.SparseBinaryMatrix(
        RaggedArray(sizes_to_offsets(dense.sum(axis=1)), np.nonzero(dense)[1]), 9
    )
    row_weights = rng.normal(size=40)
    column_weights = rng.normal(size=9)
    assert sparse @ column_weights == pytest.approx(dense @ column_weights)
    assert row_weights @ sparse == pytest.approx(row_weights @ dense)


def test_all_predictive_words_affect_score_with_large_vocabulary(spark):
    # The insults are synthetic.
    insults = [
        f"x{a}{b}{c}" for a in "bcdfghjk" for b in "aeiouylmnr" for c in "bcdfghjkpq"
    ]
    rows = [
        (i, f"what a {insults[i % 800] if i < 8000 else 'view'} that is")
        for i in range(20_000)
    ]
    rows = [
        (i, f"{text} {insults[(i + 1 + i // 800) % 800] if i < 8000 else 'here'}")
        for i, text in rows
    ]
    ratings = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 8000, 1, 2) AS grade"
    )
    model = QualityModel.fit(documents(spark, rows), ratings)
    unseen_df = documents(
        spark, enumerate(f"what a {word}" for word in ["tree", *insults])
    )
    neutral_score, *scores = (
        row.score for row in model.grade(unseen_df).orderBy("doc_id").collect()
    )
    assert sum(score < neutral_score - 1e-6 for score in scores) == len(insults)


def test_grades_unseen_texts_regardless_of_length(spark, model):
    rows = [
        (seed, make_graded_text(seed % 3, seed, 50_000 if seed < 1006 else 60))
        for seed in range(1000, 1060)
    ]
    for row in model.grade(documents(spark, rows)).collect():
        assert row.expected_grade == pytest.approx(
            row.doc_id % 3, abs=0.3
        ) and row.keep == (row.doc_id % 3 == 2)
    assert {
        row.doc_id % 3
        for row in model.select(documents(spark, rows), min_grade=1).collect()
    } == {1, 2}


def test_handles_null_blank_and_duplicate_rows(spark, model):
    clean_text = make_graded_text(2, 5)
    blank_rows = [(1, None), (2, ""), (3, " \n")]
    docs = documents(
        spark,
        [
            *blank_rows,
            (None, clean_text),
            (4, clean_text),
            (4, clean_text),
            (4, make_graded_text(0, 5)),
        ],
    )
    graded_df = model.grade(docs)
    selected_df = model.select(docs)
    assert (
        graded_df.filter(
            "tail_probability BETWEEN 0 AND 1 AND keep IS NOT NULL"
        ).count()
        == 7
    )
    assert selected_df.columns == docs.columns and Counter(
        selected_df["doc_id", "text"].collect()
    ) == {(None, clean_text): 1, (4, clean_text): 2}
    assert model.grade(docs.limit(0)).isEmpty()
    assert (
        get_physical_plan(graded_df).count("ArrowEvalPython")
        == get_physical_plan(selected_df).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(("ratings", "expected_grade"), [([], None), ([(1, 4)], 4)])
def test_rejects_nothing_with_fewer_than_two_grades(spark, ratings, expected_grade):
    docs = documents(spark, [(1, "some text")])
    model = QualityModel.fit(docs, create_local_df(spark, ratings, RATINGS_SCHEMA))
    assert model.grade(docs).collect() == [(1, 0, expected_grade, 1, True)]


def test_converts_label_flags_to_grades(spark):
    flags = [(0, 0), (0, 1), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    labels = create_local_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(flags)],
        "doc_id bigint, quality int, toxic int",
    )
    assert [row.grade for row in labels_to_grades(labels).collect()] == [
        0,
        0,
        0,
        1,
        2,
        None,
        None,
    ]


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    graded_df = QualityModel.fit(docs, ratings.filter("doc_id % 3 > 0")).grade(docs)
    holdout_df = graded_df.join(ratings.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        holdout_df.groupBy("grade").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[2] >= 0.99 and keep_rates[1] <= 0.2 and keep_rates[0] <= 0.03


def reference_features(text):
    """Return the unhashed features of a text, computed in pure Python."""
    text_bytes = f"{text or ''} ".encode()
    tokens = [word.encode() for word in extract_alphanumeric_words(text)]
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\r\n",
        string.punctuation,
        *string.punctuation,
    ]
    ratios = [
        sum(map(text_bytes.count, chars.encode())) / len(text_bytes)
        for chars in char_classes
    ]
    ratios.append(
        sum(left == right for left, right in pairwise(tokens)) / max(len(tokens), 1)
    )
    bigrams = [(i // 100, *pair) for i, pair in enumerate(pairwise(tokens))]
    for ngrams in (bigrams, [tuple(tokens[i : i + 6]) for i in range(len(tokens) - 5)]):
        ratios.append((len(ngrams) - len(set(ngrams))) / max(len(ngrams), 1))
    thresholds = (
        0.01,
        0.02,
        0.04,
        0.08,
        0.12,
        0.16,
        0.2,
        0.25,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
    )
    ratio_features = {
        (i, threshold)
        for i, ratio in enumerate(ratios)
        for threshold in thresholds
        if ratio >= threshold
    }
    return ratio_features | {
        word[:length] for word in tokens for length in (4, 6, None)
    }


def build_inverted_index(features):
    """Map each feature to the indices of the documents that contain it."""
    inverted_index = defaultdict(list)
    for doc_index, doc_features in enumerate(features):
        for feature in doc_features:
            inverted_index[feature].append(doc_index)
    return inverted_index


def test_sample_features_and_grades_match_reference(spark, sample_dir):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    features = {row["doc_id"]: reference_features(row["text"]) for row in docs}
    hashed_index = build_inverted_index(
        extract_text_features(pa.array([row["text"] for row in docs]))
        .to_arrow()
        .to_pylist()
    )
    reference_index = build_inverted_index(features.values())
    assert sorted(hashed_index.values()) == sorted(reference_index.values())

    grades = np.array([row["quality"] * (2 - row["toxic"]) for row in labels])
    selected_postings = []
    for feature, doc_indices in build_inverted_index(
        features[row["doc_id"]] for row in labels
    ).items():
        if 3 <= len(doc_indices) < len(labels):
            observed = np.array(
                [
                    feature_counts := np.bincount(grades[doc_indices], minlength=3),
                    np.bincount(grades) - feature_counts,
                ]
            )
            expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
                labels
            )
            if ((observed - expected) ** 2 / expected).sum() >= 16:
                selected_postings.append(reference_index[feature])
    ratings = labels_to_grades(read_corpus_table(spark, sample_dir, "labels"))
    fitted_model = QualityModel.fit(
        read_corpus_table(spark, sample_dir, "documents"), ratings
    )
    assert sorted(hashed_index[feature] for feature in fitted_model.features) == sorted(
        selected_postings
    )

    scores = np.zeros(len(docs))
    graded_by_id = {
        row.doc_id: row for row in quality_grades(spark, sample_dir).collect()
    }
    for feature, weight in zip(
        fitted_model.features, fitted_model.weights, strict=True
    ):
        scores[hashed_index[feature]] += weight
    assert graded_by_id.keys() == features.keys()
    for doc_id, score in zip(features, scores, strict=True):
        tail_probs = [
            1 / (1 + math.exp(threshold - score))
            for threshold in fitted_model.thresholds
        ]
        assert graded_by_id[doc_id][1:] == pytest.approx(
            (score, sum(tail_probs), tail_probs[-1], tail_probs[-1] >= 0.5)
        )

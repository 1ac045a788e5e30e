"""Score document quality with an ordinal regression model trained on graded ratings.

A single weight vector over hashed text features produces a score, and ordered thresholds convert it to a probability
for each grade. All features are binary: words, word stems, and binned ratios of symbols, uppercase letters and repeated
words. A predictive word therefore contributes its full weight regardless of document length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    nvl,
    try_divide,
    xxhash64,
)

from plumecast.llm.frames import stored, get_unique_column_name
from plumecast.llm.ordinal import SparseBinaryMatrix, fit_ordinal, tail_probabilities
from plumecast.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from plumecast.llm.words import (
    SPLIT_ON_PUNCTUATION,
    map_slices,
    mix64,
    split_words,
    pack_texts,
    hash_word_ngrams,
)
from plumecast.session import ensure_min_parallelism

_STEM_BYTES = (4, 6)
_REPEAT_WINDOW_WORDS = 100
# Character classes that get a ratio feature, in addition to each individual punctuation mark.
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    string.punctuation,
]
_RATIO_BIN_EDGES = np.array(
    [0.01, 0.02, 0.04, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)
# Feature selection thresholds: minimum document frequency among rated texts, and minimum chi-square against the grade.
MIN_TEXTS, MIN_CHI_SQUARE = 3, 16.0


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to a ``grade``: 0 low quality, 1 good but toxic, 2 good; null if unknown."""
    grade_expr = "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 AND toxic IN (0, 1) THEN 2 - toxic END AS grade"
    return labels.selectExpr("doc_id", grade_expr)


def extract_text_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct feature hashes of each text."""
    words = split_words(texts, SPLIT_ON_PUNCTUATION)
    ratios = np.stack(
        [*_compute_byte_ratios(texts), *_compute_repetition_ratios(words.hashes)],
        axis=1,
    )
    rows, ratio_ids, bins = np.nonzero(ratios[:, :, None] >= _RATIO_BIN_EDGES)
    features = RaggedArray(
        sizes_to_offsets(np.bincount(rows, minlength=len(texts))),
        mix64(ratio_ids * len(_RATIO_BIN_EDGES) + bins),
    )
    for term_hashes in (words.hashes, *map(words.stems, _STEM_BYTES)):
        features = features.extended(term_hashes)
    return RaggedArray(features.offsets, features.values.view(np.int64)).as_sets()


def _compute_byte_ratios(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = pack_texts(texts)
    text_bytes = RaggedArray(offsets, np.frombuffer(data, np.uint8))
    counts = np.bincount(
        text_bytes.owners * 256 + text_bytes.values, minlength=256 * len(texts)
    ).reshape(-1, 256)
    for char_class in [*_CHAR_CLASSES, *string.punctuation]:
        yield counts[:, list(char_class.encode())].sum(axis=1) / text_bytes.sizes


def _compute_repetition_ratios(words: RaggedArray) -> Iterator[np.ndarray]:
    """Yield the per-text ratios of consecutive duplicate words, duplicate bigrams and duplicate 6-grams.

    Any long text repeats most of its bigrams somewhere, so duplicate bigrams are only counted within a fixed window.
    """
    rows, sizes = words.owners, words.sizes
    is_repeat = (words.values[1:] == words.values[:-1]) & (rows[1:] == rows[:-1])
    yield np.bincount(rows[1:][is_repeat], minlength=len(sizes)) / np.maximum(sizes, 1)
    bigrams = hash_word_ngrams(words, 2)
    window_ids = (concat_ranges(0, bigrams.sizes) // _REPEAT_WINDOW_WORDS).astype(
        np.uint64
    )
    for ngrams in (
        RaggedArray(bigrams.offsets, bigrams.values + window_ids),
        hash_word_ngrams(words, 6),
    ):
        yield (ngrams.sizes - ngrams.as_sets().sizes) / np.maximum(ngrams.sizes, 1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ``weights`` for the sorted ``features`` hashes, and ``thresholds`` between sorted ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_rows: int = 20_000,
        penalty: float = 0.3,
    ) -> QualityModel:
        """Train on ``docs`` (``doc_id``, ``text``) and their ``ratings`` (``doc_id``, integer ``grade``).

        Training uses a random sample of at most ``max_rows`` rated documents and the features that pass chi-square
        selection. Only the resulting sparse matrix is collected to the driver.

        Ratings with a null id, a null grade or no matching text are ignored. Duplicate ids resolve to the lowest grade
        and the first text in sort order. Empty inputs produce a model with no grades.
        """

        @arrow_udf("array<bigint>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda chunk: extract_text_features(chunk).to_arrow(), texts
            )

        min_grades = (
            ratings.groupBy("doc_id")
            .agg(F.min("grade").cast("int").alias("grade"))
            .filter("grade IS NOT NULL")
        )
        matched_grades = min_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_grades = broadcast(
            matched_grades.orderBy(xxhash64("doc_id")).limit(max_rows)
        )
        labeled_docs = (
            docs.select("doc_id", "text")
            .join(sampled_grades, "doc_id")
            .filter("text IS NOT NULL")
        )
        deduplicated = stored(
            labeled_docs.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
        )
        sample = stored(
            ensure_min_parallelism(deduplicated).select(
                "doc_id", "grade", extract_features("text").alias("features")
            )
        )
        selected_features = _select_features(sample)
        matrix, grades = _build_feature_matrix(sample, selected_features)
        grades, levels = np.unique(grades, return_inverse=True)
        weights, thresholds = fit_ordinal(matrix, levels, penalty)
        return cls(selected_features, weights, grades, thresholds)

    def judge(
        self, text: Column, min_grade: int | None = None, min_probability: float = 0.5
    ) -> Column:
        """Return a struct column of ``score``, ``expected_grade``, ``tail_probability`` and ``keep``.

        ``tail_probability`` is the probability of a grade of at least ``min_grade``, which defaults to the highest
        grade seen in training. ``keep`` is true if it is at least ``min_probability`` and the text is not null or
        blank. A model trained on a single grade predicts that grade for every text. A model trained on no ratings
        returns a null expected grade and rejects only null or blank texts.
        """

        def predict_slice(texts: pa.Array) -> pa.Array:
            rows, columns = _lookup_feature_indices(
                extract_text_features(texts), self.features
            )
            scores = np.bincount(rows, self.weights[columns], len(texts)).astype(
                np.float64
            )
            tail_probs = tail_probabilities(scores, self.thresholds)
            level = (
                len(self.thresholds)
                if min_grade is None
                else np.searchsorted(self.grades, min_grade)
            )
            expected = (
                -np.diff(tail_probs) @ self.grades
                if len(self.grades)
                else pa.nulls(len(texts), pa.float64())
            )
            field_names = ["score", "expected_grade", "tail_probability"]
            return pa.StructArray.from_arrays(
                [scores, expected, tail_probs[:, level]], field_names
            )

        @arrow_udf("score double, expected_grade double, tail_probability double")
        def predict(texts: pa.Array) -> pa.Array:
            return map_slices(predict_slice, texts)

        prediction = predict(text)
        has_content = nvl(text.rlike(r"\S"), lit(False))
        return prediction.withField(
            "keep", has_content & (prediction["tail_probability"] >= min_probability)
        )

    def grade(self, docs: DataFrame, **judge_kwargs: float) -> DataFrame:
        """Return ``doc_id`` and the ``judge`` fields for every input row, including duplicates.

        Texts are never truncated. Empty input gives an empty result. Other columns are ignored.
        """
        prediction = self.judge(col("text"), **judge_kwargs)
        return docs.select("doc_id", prediction.alias("judged")).select(
            "doc_id", "judged.*"
        )

    def select(self, docs: DataFrame, **judge_kwargs: float) -> DataFrame:
        """Filter ``docs`` to the rows that ``judge`` marks as ``keep``, preserving all columns."""
        temp_col = get_unique_column_name(docs, "judged")
        return (
            docs.withColumn(temp_col, self.judge(col("text"), **judge_kwargs))
            .filter(f"{temp_col}.keep")
            .drop(temp_col)
        )


def _lookup_feature_indices(
    features: RaggedArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each feature found in the sorted ``vocabulary``."""
    if not len(vocabulary):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    indices = np.minimum(
        np.searchsorted(vocabulary, features.values), len(vocabulary) - 1
    )
    matches = np.flatnonzero(vocabulary[indices] == features.values)
    return features.owners[matches], indices[matches]


def _select_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted features whose presence depends on the grade, according to Pearson's chi-square test."""
    grade_counts = dict(sample.groupBy("grade").count().collect())
    total = sum(grade_counts.values())
    deviation = lit(0.0)
    for grade, count in sorted(grade_counts.items()):
        expected = F.count("*") * count / total
        deviation += (count_if(col("grade") == grade) - expected) ** 2 / expected
    chi_square = try_divide(deviation * total, total - F.count("*")).alias("chi_square")
    by_feature = sample.select("grade", explode("features").alias("feature")).groupBy(
        "feature"
    )
    frequent = by_feature.agg(chi_square, F.count("*").alias("n")).filter(
        col("n") >= MIN_TEXTS
    )
    significant = frequent.filter(col("chi_square") >= MIN_CHI_SQUARE)
    return np.sort(significant.select("feature").toArrow()["feature"].to_numpy())


def _build_feature_matrix(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    """Collect the sample's binary feature matrix over ``vocabulary`` and its grades, both ordered by ``doc_id``."""

    @arrow_udf("array<int>")
    def lookup_indices(features: pa.Array) -> pa.Array:
        rows, columns = _lookup_feature_indices(
            RaggedArray.from_arrow(features), vocabulary
        )
        return RaggedArray(
            sizes_to_offsets(np.bincount(rows, minlength=len(features))),
            columns.astype(np.int32),
        ).to_arrow()

    table = (
        sample.select("doc_id", "grade", lookup_indices("features").alias("places"))
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        SparseBinaryMatrix(RaggedArray.from_arrow(table["places"]), len(vocabulary)),
        table["grade"].to_numpy(),
    )

"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM for two similar
languages is trained on only those two, so all its weights go toward distinguishing them. Each SVM is trained in its
own task, and prediction is a scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    expr,
    row_number,
    when,
    xxhash64,
)

from plumecast.llm.frames import broadcast_if_small, stored, uniform
from plumecast.llm.ordinal import logistic
from plumecast.llm.ragged import RaggedArray, sizes_to_offsets
from plumecast.llm.words import SPLIT_ON_NON_LETTERS, SPACE, map_slices, pack_texts
from plumecast.session import create_local_df, ensure_min_parallelism

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

FEATURE_BITS = 13
# SVM weights are serialized with the tasks, at 32 kB per SVM. This limit allows for about 90 families.
MAX_CLASSIFIERS = 4096

_NUM_FEATURES = 1 << FEATURE_BITS
_LETTER_PATTERN = r"\p{L}"


def vectorize_ngrams(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text of square-rooted, hashed byte n-gram counts (n = 2 to 4) of lowercased letters."""
    data, offsets = pack_texts(pc.utf8_lower(texts))
    normalized = np.frombuffer(data.translate(SPLIT_ON_NON_LETTERS), np.uint8)
    keep_mask = np.ones(len(normalized), bool)
    keep_mask[:-1] = (normalized[:-1] != SPACE) | (normalized[1:] != SPACE)
    keep_mask[offsets[1:] - 1] = True
    keep_idx = np.flatnonzero(keep_mask)
    row_offsets = np.repeat(
        np.arange(len(texts)) * _NUM_FEATURES,
        np.diff(np.searchsorted(keep_idx, offsets)),
    )
    letters = ngrams = normalized[keep_idx].astype(np.uint32)
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    for shift in (1, 2, 3):
        ngrams = ngrams[:-1] << np.uint32(8) | letters[shift:]
        flat_idx = row_offsets[:-shift] + (
            ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
        )
        counts += np.bincount(
            flat_idx[row_offsets[:-shift] == row_offsets[shift:]], minlength=len(counts)
        )
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _to_sparse_vectors(texts: pa.Array) -> pa.Array:
    """Return each text's nonzero feature indices (``places``) and ``values``, with a trailing bias feature of 1."""
    vectors = np.pad(vectorize_ngrams(texts), [(0, 0), (0, 1)], constant_values=1)
    rows, indices = np.nonzero(vectors)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    list_arrays = [
        RaggedArray(offsets, values).to_arrow()
        for values in (indices.astype(np.int32), vectors[rows, indices])
    ]
    return pa.StructArray.from_arrays(list_arrays, ["places", "values"])


def train_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    max_epochs: int = 50,
) -> np.ndarray:
    """Train a hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights, bias last."""
    # Penalize errors on the minority class more, so that both classes have equal total weight.
    upper_bounds = cost * len(labels) / (len(labels) + labels * labels.sum())
    weights = np.zeros(_NUM_FEATURES + 1)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        prev_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            indices, values = examples[row]
            slack = 1 - labels[row] * (weights[indices] @ values)
            if (
                delta := min(
                    max(duals[row] + slack / (values @ values), 0), upper_bounds[row]
                )
                - duals[row]
            ):
                duals[row] += delta
                weights[indices] += delta * labels[row] * values
        if np.abs(duals - prev_duals).max() < 0.01:
            break
    return weights.astype(np.float32)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one row of SVM weights in ``machines`` per pair of the sorted class ``names``.

    A positive margin is a vote for the first class in the pair.
    """

    names: tuple[str, ...]
    machines: np.ndarray

    def play(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict the class with the most votes for each vector, with a confidence based on its minimum margin.

        Ties are broken by the largest minimum margin, then by class order.
        """
        margins = np.full((len(vectors), len(self.names), len(self.names)), np.inf)
        first, second = np.triu_indices(len(self.names), 1)
        margins[:, first, second] = (
            vectors @ self.machines[:, :-1].T + self.machines[:, -1]
        )
        margins[:, second, first] = -margins[:, first, second]
        confidence = logistic(4 * margins.min(axis=2))
        predicted_idx = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return (
            np.array(self.names, object)[predicted_idx],
            confidence[np.arange(len(vectors)), predicted_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage model with a family classifier (``families``) and a language classifier per family (``languages``)."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        rows_per_class: int = 1000,
        cost: float = 4.0,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns of ``docs``, ignoring rows with a null ``lang`` or no letters.

        Each SVM is trained on a random sample of at most ``rows_per_class`` full texts from each of its two classes.
        Duplicate texts count once.
        """
        sample = stored(_sample_training_vectors(docs, rows_per_class))
        family_by_language = {
            language: family
            for family, languages in families.items()
            for language in languages
        }
        languages_by_family: dict[str, list[str]] = {}
        for (language,) in (
            sample.select("lang")
            .distinct()
            .orderBy("lang")
            .limit(MAX_CLASSIFIERS + 2)
            .collect()
        ):
            languages_by_family.setdefault(
                family_by_language.get(language, language), []
            ).append(language)
        # One mapping per classifier, from class name to the languages in that class. The family classifier comes first.
        class_maps = [
            dict(sorted(languages_by_family.items())),
            *(
                {name: [name] for name in names}
                for names in languages_by_family.values()
            ),
        ]
        if (
            num_svms := sum(
                len(classes) * (len(classes) - 1) // 2 for classes in class_maps
            )
        ) > MAX_CLASSIFIERS:
            raise ValueError(
                f"the labels need {num_svms} machines or more; group them into fewer families"
            )
        class_pairs = [
            pair for classes in class_maps for pair in combinations(classes.values(), 2)
        ]
        svm_weights = iter(
            _train_pairwise_svms(sample, class_pairs, rows_per_class, cost)
        )
        classifiers = [
            OneVsOneClassifier(
                tuple(classes),
                np.reshape(
                    [next(svm_weights) for _ in combinations(classes, 2)],
                    (-1, _NUM_FEATURES + 1),
                ),
            )
            for classes in class_maps
        ]
        return cls(
            classifiers[0], dict(zip(languages_by_family, classifiers[1:], strict=True))
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``family``, ``lang_pred`` and a ``score`` in [0, 1] per row, based only on ``text``.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if there was no training data.
        Duplicate rows and null ids are kept. Empty input produces an empty result. Other columns are ignored.
        """

        @arrow_udf("family string, lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return map_slices(self._identify, texts, row_bytes=_NUM_FEATURES // 2)

        prediction = expr(
            f"named_struct('family', '{UNDETERMINED}', 'lang_pred', '{UNDETERMINED}', 'score', 0d)"
        )
        if self.languages:
            prediction = when(
                col("text").rlike(_LETTER_PATTERN), identify("text")
            ).otherwise(prediction)
        return docs.select("doc_id", prediction.alias("found")).select(
            "doc_id", "found.*"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        vectors = vectorize_ngrams(texts)
        families, scores = self.families.play(vectors)
        languages = families.copy()
        for family in set(families):
            rows = np.flatnonzero(families == family)
            languages[rows], confidence = self.languages[family].play(vectors[rows])
            scores[rows] *= confidence
        columns = [
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            scores,
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang_pred", "score"])


def _sample_training_vectors(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Randomly sample distinct texts per language and return their feature vectors, numbered by ``draw``.

    Each task pre-samples at a rate that keeps about 1.5 times the requested rows, so only those are shuffled, even for
    very common languages. Vector size is bounded regardless of text length.
    """

    @arrow_udf("places array<int>, values array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return map_slices(_to_sparse_vectors, texts, row_bytes=_NUM_FEATURES // 2)

    valid = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    distinct_counts = stored(
        valid.groupBy("lang").agg(approx_count_distinct(xxhash64("text")).alias("size"))
    )
    with_sample_key = valid.withColumn("lot", uniform("text")).join(
        broadcast_if_small(distinct_counts), "lang"
    )
    presampled = ensure_min_parallelism(
        stored(
            with_sample_key.filter(
                expr("lot * size") < 1.5 * rows_per_language + 20
            ).distinct()
        )
    )
    vectors = presampled.select("lang", "lot", vectorize("text").alias("vector"))
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return vectors.select("lang", sample_rank.alias("draw"), "vector.*").filter(
        col("draw") <= rows_per_language
    )


def _train_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    rows_per_class: int,
    cost: float,
) -> list[np.ndarray]:
    """Train one SVM per class pair, splitting each class's row quota evenly among its languages."""

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
        vectors = zip(
            *[
                RaggedArray.from_arrow(examples[column]).lists()
                for column in ("places", "values")
            ],
            strict=True,
        )
        weights = train_svm(list(vectors), examples["sign"].to_numpy(), cost)
        return pa.table({"machine": examples["machine"][:1], "weights": [weights]})

    assignment_rows = [
        (svm_id, language, label, max(rows_per_class // len(class_languages), 1))
        for svm_id, pair in enumerate(class_pairs)
        for label, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    assignments = create_local_df(
        sample.sparkSession,
        assignment_rows,
        "machine int, lang string, sign int, quota int",
    )
    examples = (
        sample.join(broadcast(assignments), "lang")
        .filter("draw <= quota")
        .repartition(len(class_pairs) + 1, "machine")
    )
    trained = (
        examples.groupBy("machine")
        .applyInArrow(train, "machine int, weights array<float>")
        .toArrow()
    )
    return list(trained.sort_by("machine")["weights"].to_numpy())

"""Topic clustering for unlabelled documents: spherical k-means on hashed TF-IDF vectors (Dhillon and Modha, 2001).

Every step is a built-in function or an MLlib stage on DataFrames and uses all documents and words, without sampling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    struct,
)

from plumecast.llm.frames import LARGE_ROW_CONF, stored
from plumecast.session import configured

FEATURES, ITERATIONS = 1 << 13, 8

# Keeps the weight of a word found in every document above zero, since cosine distance is undefined for zero vectors.
_MIN_WEIGHT = 0.01


@dataclass(frozen=True)
class TopicModel:
    """A fitted text clustering model. Deterministic for a given table, but repartitioning may change the clusters."""

    model: PipelineModel | None

    @classmethod
    def fit(
        cls, docs: DataFrame, num_topics: int = 16, seed: int = 0
    ) -> tuple[TopicModel, DataFrame]:
        """Fit at most ``num_topics`` topics, and return the model and ``docs`` with ``text`` replaced by ``topic``.

        The text is read once. Request about three times as many topics as you expect; with fewer, a small topic can
        be merged into a large one. Null texts and texts without letters all share one topic. An empty table yields
        the single topic 0.
        """
        term_counts = stored(
            _count_terms(docs, docs.drop("text").columns), LARGE_ROW_CONF
        )
        if term_counts.isEmpty():
            return cls(None), cls(None)._assign(term_counts)
        k_means = KMeans(
            k=num_topics,
            distanceMeasure="cosine",
            maxIter=ITERATIONS,
            seed=seed,
            predictionCol="topic",
        )
        with configured(docs.sparkSession, LARGE_ROW_CONF):
            idf_weights = (
                IDF(inputCol="counts", outputCol="features").fit(term_counts).idf
                + _MIN_WEIGHT
            )
            idf_scaler = ElementwiseProduct(
                scalingVec=idf_weights, inputCol="counts", outputCol="features"
            )
            topic_model = cls(
                PipelineModel(
                    [idf_scaler, k_means.fit(idf_scaler.transform(term_counts))]
                )
            )
        return topic_model, topic_model._assign(term_counts)

    def label(self, docs: DataFrame) -> DataFrame:
        """Add a ``topic`` column with the predicted topic of each ``text``."""
        return self._assign(_count_terms(docs, docs.columns))

    def _assign(self, term_counts: DataFrame) -> DataFrame:
        assigned = (
            self.model.transform(term_counts)
            if self.model
            else term_counts.withColumn("topic", lit(0))
        )
        return assigned.select("row.*", "topic")


def _count_terms(docs: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return ``keep_cols`` as a ``row`` struct, with the hashed ``counts`` of the text's words plus an empty token."""
    words = array_append(
        regexp_extract_all(lower(nvl("text", lit(""))), lit(r"\p{L}++"), 0), ""
    )
    row = struct(*[col(f"`{name.replace('`', '``')}`") for name in keep_cols])
    hashing_tf = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts")
    return hashing_tf.transform(
        docs.select(row.alias("row"), words.alias("words"))
    ).drop("words")

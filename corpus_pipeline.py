"""Corpus pipeline from raw documents to token files: quality filtering, deduplication, decontamination and mixing.

Each stage consumes the full output of the previous one. All but the last preserve the input schema, and handle nulls,
duplicates and empty tables as documented by their operator. Stages that run Python first reduce the session's Arrow
batch size, because workers retain the memory of their largest batch while later stages fill the heap.
Mixing uses the most heap and needs no Python, so the Python workers are released before it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumecast.llm.decontamination import drop_contaminated
from plumecast.llm.frames import SMALL_BATCH_CONF, release_python_workers, stored
from plumecast.llm.mixing import rake
from plumecast.llm.near_duplicates import drop_near_duplicates
from plumecast.llm.quality import QualityModel, labels_to_grades
from plumecast.llm.queries import read_corpus_table, export_tokens


def _configure_small_batches(spark: SparkSession) -> None:
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts, and documents that a model trained on ``labels`` classifies as junk or toxic."""
    _configure_small_batches(spark)
    return QualityModel.fit(
        docs, labels_to_grades(read_corpus_table(spark, sf_dir, "labels"))
    ).select(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id and five-word shingle similarity (threshold 0.8), keeping each cluster's smallest id once."""
    _configure_small_batches(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    _configure_small_batches(spark)
    decontaminated_df = drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    release_python_workers(spark)
    return decontaminated_df


def balance_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources, languages and topics. A null source or language is its own category."""
    return rake(docs).sample(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files in the shared directory and return each row's location, length and checksum."""
    _configure_small_batches(spark)
    return export_tokens(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

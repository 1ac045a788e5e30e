"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    expr,
    lit,
    nvl,
    sha2,
    size,
    sort_array,
    when,
)

from plumecast.errors import MissingInputError
from plumecast.llm.alignment import Alignment
from plumecast.llm.decontamination import find_leaks
from plumecast.llm.divergence import audit_sources
from plumecast.llm.frames import create_literal_df
from plumecast.llm.inner_products import quantize, top_inner_products
from plumecast.llm.languages import LanguageModel
from plumecast.llm.license_templates import BASE_PHRASES
from plumecast.llm.licenses import scan_licenses
from plumecast.llm.mixing import rake
from plumecast.llm.near_duplicates import find_duplicate_groups
from plumecast.llm.neighbours import find_nearest_neighbours
from plumecast.llm.page_templates import extract_articles
from plumecast.llm.quality import QualityModel, labels_to_grades
from plumecast.llm.token_files import ids_crc32, read_token_files, write_token_files
from plumecast.llm.url_rules import apply_url_rules
from plumecast.session import resolve_output_dir

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKENIZER_NAME, END_ID = "word_bpe_49k.json", 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` env variable)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _format_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "templated"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks.by_document().select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_format_distinct_values(col("item_ids")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling probabilities and decisions for a more even mix of sources, languages and topics."""
    return rake(read_corpus_table(spark, data_dir, "documents")).decisions()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and best match score."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: match["name"].isin([phrase.name for phrase in BASE_PHRASES]),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _format_distinct_values(col("base.label")).alias("base_labels"),
        _format_distinct_values(col("matches.label")).alias("labels"),
        nvl(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each vector whose id is divisible by 100. ``score`` is the distance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    )
    return neighbours.withColumnRenamed("distance", "score")


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files to ``<output_dir>/tokens``, then read them back to build a per-document manifest.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = f"{resolve_output_dir(docs.sparkSession, output_dir)}/tokens"
    write_token_files(
        docs, path, resolve_tokenizer_path(TOKENIZER_NAME, tokenizer_dir), END_ID
    )
    exported = read_token_files(docs.sparkSession, path)
    return exported.select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def token_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token ids, and return each document's offset, token count and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"), output_dir)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labeled documents, and return every document's expected grade and ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityModel.fit(
        docs, labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    ).grade(docs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary divergence between sources in each language, and each one's ten most distinctive terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for each vector whose id is divisible by 50, quantizing in steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document, and score how common its alignment links are across the corpus."""
    tokenizer_paths = [
        resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS
    ]
    alignment = Alignment.of(
        read_corpus_table(spark, data_dir, "documents"), *tokenizer_paths
    )
    agreement = alignment.agreement(
        lambda groups: when(groups == "", "").otherwise(sha2(groups, 256))
    )
    return agreement.withColumnRenamed("groups", "groups_sha256")

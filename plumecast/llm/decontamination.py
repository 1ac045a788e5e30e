"""Detect benchmark contamination in documents with a prefix-filtered set similarity join (Chaudhuri et al., 2006).

A *window* of a benchmark item is a set of word shingles with their offsets. Any document span that reaches the
containment threshold must contain one of the window's rarest shingles, its *prefix*. Only prefix shingles are joined
with the corpus, so common phrases never become join keys, and the scan emits only the context around each match.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_first,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from plumecast.llm.frames import broadcast_if_small, document_key, stored
from plumecast.llm.ragged import sizes_to_offsets
from plumecast.llm.sieve import HashPrefilter
from plumecast.llm.words import (
    SPLIT_ON_PUNCTUATION,
    TokenizedTexts,
    map_slices,
    hash_shingles,
    split_words,
    text_slices,
    hash_word_ngrams,
)


@dataclass(frozen=True)
class LeakResult:
    """The result of ``find_leaks``.

    ``documents`` has ``document`` (id and text hash) and ``n_words`` for every input row. ``occurrences`` has
    ``document``, ``window``, ``first_word``, ``last_word`` (zero-based) and ``containment``. ``item_windows`` maps
    each ``item_id`` to its ``window`` values.
    """

    documents: DataFrame
    occurrences: DataFrame
    item_windows: DataFrame

    def spans(self) -> DataFrame:
        """Return every document span that matches a window of a benchmark item."""
        matches = self.occurrences.join(self.item_windows, "window")
        return matches.select(
            "document.doc_id", "item_id", "first_word", "last_word", "containment"
        )

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (words in any span) and sorted ``item_ids`` for each input row."""
        hit_counts = self.occurrences.groupBy("document").agg(
            _count_covered_words(
                sort_array(collect_set(struct("first_word", "last_word")))
            ).alias("n_hit")
        )
        item_matches = (
            self.occurrences.select("document", "window")
            .distinct()
            .join(self.item_windows, "window")
        )
        items = item_matches.groupBy("document").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        return self.documents.join(
            hit_counts.join(items, "document"), "document", "left"
        ).selectExpr(
            "document.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    min_containment: float = 1.0,
) -> LeakResult:
    """Search ``docs`` (``doc_id``, ``text``) for runs of ``window`` words from ``benchmark`` (``item_id``, ``text``).

    A shorter item forms a single window. A span of the window's length is an occurrence if at least the fraction
    ``min_containment`` of the window's shingles appear in it at the same offsets; 1 requires an exact word match.

    Null and empty texts have no words and match nothing. Each row is evaluated on its own full text, even if its id
    is null or duplicated. Duplicate items count once; an item with a null id counts towards ``n_hit`` but is left out
    of ``item_ids``. If either input is empty, there are no occurrences. Other columns are ignored.
    """
    if not (1 <= shingle <= window and 0 < min_containment <= 1):
        raise ValueError("expected 1 <= shingle <= window and 0 < min_containment <= 1")
    windows = stored(_build_benchmark_windows(benchmark, window, shingle))
    window_shingles = stored(_build_window_shingles(windows))
    widths = [
        width for (width,) in window_shingles.select("width").distinct().collect()
    ] or [shingle]
    counts = _count_corpus_shingles(
        docs, HashPrefilter.of(window_shingles, "shingle"), widths
    )
    prefixes = stored(_select_prefix_shingles(window_shingles, counts, min_containment))
    probe = _find_candidates(HashPrefilter.of(prefixes, "shingle"), widths, window)
    probed = stored(
        docs.select(document_key().alias("document"), probe.alias("found")).select(
            "document", "found.*"
        )
    )
    occurrences = stored(
        _verify_candidates(
            probed.select("document", inline("candidates")), prefixes, min_containment
        )
    )
    return LeakResult(
        probed.select("document", "n_words"),
        occurrences,
        windows.select("item_id", "window"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no match, preserving all columns."""
    contaminated = (
        find_leaks(docs, benchmark, **settings)
        .occurrences.select("document")
        .distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated),
        document_key() == contaminated["document"],
        "left_anti",
    )


def _extract_spans(
    words: TokenizedTexts, first_words: np.ndarray, last_words: np.ndarray
) -> pa.Array:
    """Return the normalized text between each pair of first and last word indices, inclusive."""
    spans = zip(
        words.starts[first_words].tolist(), words.ends[last_words].tolist(), strict=True
    )
    return pa.array(
        [words.data[start:end].decode(errors="replace") for start, end in spans],
        pa.string(),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, shingle: int
) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        indices = np.arange(len(words.starts))
        word_lists = pa.ListArray.from_arrays(
            words.hashes.offsets.astype(np.int32),
            _extract_spans(words, indices, indices),
        )
        return pa.StructArray.from_arrays(
            [word_lists, hash_shingles(words.hashes, shingle).to_arrow()],
            ["words", "shingles"],
        )

    @arrow_udf("words array<string>, shingles array<bigint>")
    def tokenize_items(texts: pa.Array) -> pa.Array:
        return map_slices(tokenize, texts)

    items = benchmark.select("item_id", tokenize_items("text").alias("item")).select(
        "item_id", "item.*"
    )
    windows = transform(
        sequence(lit(1), greatest(size("words") - window + 1, lit(1))),
        lambda start: struct(
            F.slice("words", start, window).alias("window"),
            F.slice("shingles", start, window - shingle + 1).alias("shingles"),
        ),
    )
    return (
        items.select("item_id", inline(windows)).filter(size("window") > 0).distinct()
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Deduplicate windows across items and explode them into one row per shingle."""
    return (
        windows.select("window", "shingles")
        .distinct()
        .selectExpr(
            "window",
            "size(shingles) AS n_shingles",
            "size(window) - size(shingles) + 1 AS width",
            "posexplode(shingles) AS (offset, shingle)",
        )
    )


def _count_corpus_shingles(
    docs: DataFrame, prefilter: HashPrefilter, widths: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across all documents."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                word_hashes = split_words(
                    batch["text"][row_slice], SPLIT_ON_PUNCTUATION
                ).hashes
                ngrams = np.concatenate(
                    [hash_word_ngrams(word_hashes, width).values for width in widths]
                )
                hashes, counts = np.unique(
                    ngrams[prefilter.passes(ngrams)], return_counts=True
                )
                yield pa.record_batch({"shingle": hashes.view(np.int64), "n": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))


def _select_prefix_shingles(
    window_shingles: DataFrame, counts: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles, until the rest are too few to reach ``min_containment`` on their own."""
    rarity_rank = (
        row_number().over(
            Window.partitionBy("window").orderBy(asc_nulls_first("n"), "offset")
        )
        - 1
    )
    ranked = window_shingles.join(counts, "shingle", "left").withColumn(
        "rarer", rarity_rank
    )
    in_prefix = expr("(n_shingles - rarer) / n_shingles") >= min_containment
    return ranked.filter(in_prefix & col("n").isNotNull()).drop("n", "rarer")


def _find_candidates(
    prefilter: HashPrefilter, widths: Sequence[int], window: int
) -> Column:
    """Return a column with each text's word count and candidate prefix matches, including their surrounding words."""

    def probe(texts: pa.Array) -> pa.Array:
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        matches_by_width = []
        for width in widths:
            ngrams = hash_word_ngrams(words.hashes, width)
            indices = np.flatnonzero(prefilter.passes(ngrams.values))
            rows = np.searchsorted(ngrams.offsets, indices, "right") - 1
            matches_by_width.append(
                np.stack(
                    [
                        rows,
                        indices - ngrams.offsets[rows],
                        ngrams.values[indices].view(np.int64),
                    ]
                )
            )
        matches = np.concatenate(matches_by_width, axis=1)
        rows, positions, hashes = matches[:, np.argsort(matches[0], kind="stable")]
        word_counts = words.hashes.sizes
        row_offsets = words.hashes.offsets[rows]
        first_words = np.maximum(positions - window + 1, 0)
        last_words = np.minimum(positions + window, word_counts[rows]) - 1
        candidates = pa.StructArray.from_arrays(
            [
                hashes,
                positions,
                first_words,
                _extract_spans(
                    words, row_offsets + first_words, row_offsets + last_words
                ),
            ],
            ["shingle", "place", "context_start", "context"],
        )
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [word_counts, pa.ListArray.from_arrays(offsets, candidates)],
            ["n_words", "candidates"],
        )

    @arrow_udf(
        "n_words bigint, candidates array<struct<shingle bigint, place bigint, context_start bigint, context string>>"
    )
    def probe_prefixes(texts: pa.Array) -> pa.Array:
        return map_slices(probe, texts)

    return probe_prefixes("text")


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, min_containment: float
) -> DataFrame:
    """Align each window with its prefix shingle's position, and verify the match on words rather than hashes."""
    # Spark may evaluate the slice before the bounds filters, so it must also be valid for the rows that they drop.
    span_expr = "slice(split(context, ' +'), greatest(first_word - context_start, 0) + 1, size(window))"
    aligned = (
        candidates.join(broadcast_if_small(prefixes, size("window")), "shingle")
        .withColumn("first_word", col("place") - col("offset"))
        .withColumn("last_word", col("first_word") + size("window") - 1)
        .filter("first_word >= 0")
        .withColumn("stretch", expr(span_expr))
        .filter("size(stretch) = size(window)")
    )
    n_matched = expr(
        "size(filter(sequence(1, n_shingles), i -> slice(stretch, i, width) = slice(window, i, width)))"
    )
    scored = aligned.withColumn("containment", n_matched / col("n_shingles"))
    verified = scored.filter(col("containment") >= min_containment)
    return verified.select(
        "document", "window", "first_word", "last_word", "containment"
    ).distinct()


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["last_word"] + 1)
        n_added = end - greatest(acc["end"], span["first_word"])
        return struct(end.alias("end"), (acc["words"] + n_added).alias("words"))

    return aggregate(
        sorted_spans, expr("named_struct('end', 0L, 'words', 0L)"), merge_span
    )["words"]

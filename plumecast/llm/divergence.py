"""Measure vocabulary divergence between the sources of each language, and find each source's most distinctive terms.

A distribution assigns each term in the language's vocabulary a smoothed probability in parts per billion. Two
probabilities ``p`` and ``q`` diverge by ``(p - q) ** 2 // (p + q)``, the triangular discrimination (Topsoe, 2000).
All arithmetic is on integers, so the result does not depend on the partitioning.

A merged stripe holds all counts for its term, so its contribution to every divergence needs no join on terms. The
computation runs in *tiles* of bounded size: one chunk of a language's stripes, restricted to two blocks of sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, explode, expr, inline, when

from plumecast.llm.frames import broadcast_if_small, stored
from plumecast.llm.ragged import concat_ranges
from plumecast.llm.stripes import TOTALS_TERM, build_term_stripes
from plumecast.session import get_key_partition_count

SOURCES_PER_BLOCK, CELLS_PER_TILE = 256, 2_000_000
# Split a language into extra chunks for parallelism only while each chunk has far more terms than output rows.
_MIN_CHUNK_TERMS = 5000

_TILE_KEY = ("lang", "chunk", "low", "high")
_BLOCK_PAIR_EXPRS = ("least(block, other) AS low", "greatest(block, other) AS high")
_FINDINGS_SCHEMA = "lang string, source string, part string, item string, value bigint"


def audit_sources(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Return two rankings of ``item`` and ``value`` for each ``lang`` and ``source`` in ``docs``, labeled by ``part``.

    ``pair`` rows give the divergence from every other source of the language, summed over the vocabulary. ``term``
    rows give the ``top_terms`` terms most overrepresented in the source, each with its divergence from the language
    as a whole. ``rank`` starts at 1 and orders by descending value, breaking ties by the item's UTF-8 bytes. A
    language's vocabulary consists of the terms that occur in at least ``min_documents`` of its documents, and
    ``smoothing`` is added to every count.

    A null ``text``, ``lang`` or ``source`` is treated as empty. Texts are never truncated, and rows are not
    deduplicated. A source with no terms has a uniform distribution; in a language with an empty vocabulary, all
    divergences are 0. An empty input gives an empty result. Other columns, including ``doc_id``, are ignored.
    """
    if smoothing < 1:
        raise ValueError("expected smoothing >= 1")
    stripes = stored(build_term_stripes(docs, min_documents))
    is_term = col("term") != TOTALS_TERM
    entries = arrays_zip("sources", "counts")
    counts = stripes.select("lang", "term", inline(entries).alias("source", "count"))
    total = F.sum(when(is_term, col("count")).otherwise(0)).alias("total")
    totals = stored(counts.groupBy("lang", "source").agg(total))
    tile_plan = broadcast_if_small(stored(_plan_tiles(stripes.filter(is_term), totals)))

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        return _compare_tile(terms.sort_by("term"), sources, smoothing, top_terms)

    term_entries = stripes.filter(is_term).select(
        "lang", "term", entries.alias("entries")
    )
    terms = _assign_terms_to_tiles(term_entries.join(tile_plan, "lang"))
    sources = _assign_sources_to_tiles(totals.join(tile_plan, "lang"))
    partial_sums = (
        terms.groupBy(*_TILE_KEY)
        .cogroup(sources.groupBy(*_TILE_KEY))
        .applyInArrow(compare, _FINDINGS_SCHEMA)
    )
    findings = partial_sums.groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value")
    )
    rank = expr(
        "row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)"
    )
    return findings.withColumn("rank", rank).filter(
        f"part = 'pair' OR rank <= {top_terms}"
    )


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Compute ``1 + 10 ** 9 * counts // totals`` by long division, which is exact for totals up to 9 * 10 ** 15."""
    quotient, remainder = 0, counts
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, totals)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _plan_tiles(stripes: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the ``vocabulary`` size, ``lang_total`` and number of ``blocks`` and ``chunks`` for each ``lang``."""
    source_stats = totals.groupBy("lang").agg(
        count("*").alias("sources"), F.sum("total").alias("lang_total")
    )
    lang_stats = source_stats.join(
        stripes.groupBy("lang").agg(count("*").alias("vocabulary")), "lang", "left"
    ).fillna(0)
    min_chunks = (
        f"ceil(vocabulary * least(sources, {2 * SOURCES_PER_BLOCK}) / {CELLS_PER_TILE})"
    )
    parallel_chunks = f"least(vocabulary DIV {_MIN_CHUNK_TERMS}, {get_key_partition_count(stripes.sparkSession)})"
    tiling_exprs = [
        f"ceil(sources / {SOURCES_PER_BLOCK}) AS blocks",
        f"greatest(1, {min_chunks}, {parallel_chunks}) AS chunks",
    ]
    return lang_stats.selectExpr("lang", "vocabulary", "lang_total", *tiling_exprs)


def _assign_terms_to_tiles(stripes: DataFrame) -> DataFrame:
    """Replicate each stripe exactly once to every tile in which at least one source uses its term."""
    block_expr = "pmod(xxhash64(entry.sources), blocks)"
    lang_count = expr("aggregate(entries, 0L, (sum, entry) -> sum + entry.counts)")
    used_blocks = expr(
        f"if(blocks = 1, array(0L), array_distinct(transform(entries, entry -> {block_expr})))"
    )
    with_block = stripes.withColumns(
        {"lang_count": lang_count, "used": used_blocks}
    ).withColumn("block", explode("used"))
    other_blocks = expr(
        "explode(array_except(sequence(0, blocks - 1), filter(used, each -> each < block)))"
    )
    entries_expr = f"if(size(used) = 1, entries, filter(entries, entry -> {block_expr} IN (block, other))) AS entries"
    chunk_expr = "pmod(xxhash64(term), chunks) AS chunk"
    return with_block.withColumn("other", other_blocks).selectExpr(
        "lang", chunk_expr, *_BLOCK_PAIR_EXPRS, "term", "lang_count", entries_expr
    )


def _assign_sources_to_tiles(totals: DataFrame) -> DataFrame:
    with_block = totals.withColumn("block", expr("pmod(xxhash64(source), blocks)"))
    block_pairs = with_block.withColumn(
        "other", expr("explode(sequence(0, blocks - 1))")
    )
    chunk_expr = "explode(sequence(0, chunks - 1)) AS chunk"
    return block_pairs.selectExpr(
        "lang",
        chunk_expr,
        *_BLOCK_PAIR_EXPRS,
        "source",
        "block",
        "total",
        "vocabulary",
        "lang_total",
    )


def _compare_tile(
    terms: pa.Table, sources: pa.Table, smoothing: int, top_terms: int
) -> pa.Table:
    """Compute a tile's partial pairwise divergences and each source's top terms. ``terms`` must be sorted."""
    tile = sources.slice(0, 1).to_pylist()[0]
    source_names = sources["source"].combine_chunks()
    smoothing_total = smoothing * max(tile["vocabulary"], 1)
    entries = terms["entries"].combine_chunks()
    totals = sources["total"].to_numpy() + smoothing_total
    flat_entries = entries.flatten()
    rows = entries.value_parent_indices().to_numpy()
    columns = pc.index_in(flat_entries.field("sources"), source_names).to_numpy()
    zero_count_probs = shares(np.int64(smoothing), totals)
    probs = np.tile(zero_count_probs, (len(terms), 1))
    has_term = np.zeros((len(terms), len(source_names)), bool)
    probs[rows, columns] = shares(
        flat_entries.field("counts").to_numpy() + smoothing, totals[columns]
    )
    has_term[rows, columns] = True

    def build_findings(
        part: str, source_indices: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        langs = pa.repeat(tile["lang"], len(source_indices))
        parts = pa.repeat(part, len(source_indices))
        return pa.table(
            {
                "lang": langs,
                "source": source_names.take(source_indices),
                "part": parts,
                "item": items,
                "value": values,
            }
        )

    is_diagonal = tile["low"] == tile["high"]
    group_ids = (
        np.arange(len(source_names)) if is_diagonal else sources["block"].to_numpy()
    )
    # The first chunk emits a baseline for every pair, as if all counts were zero. Every chunk adds its terms' delta.
    baseline = _triangular_discrimination(zero_count_probs[:, None], zero_count_probs)
    is_first_chunk = tile["chunk"] == 0
    sums = (
        _sum_excess_divergence(probs, has_term, baseline)
        + is_first_chunk * tile["vocabulary"] * baseline
    )
    left, right = np.nonzero(
        (group_ids[:, None] != group_ids) & (is_first_chunk | (sums != 0))
    )
    findings = [
        build_findings("pair", left, source_names.take(right), sums[left, right])
    ]
    if is_diagonal:
        lang_probs = shares(
            terms["lang_count"].to_numpy() + smoothing,
            tile["lang_total"] + smoothing_total,
        )
        rows, columns = np.nonzero(has_term & (probs > lang_probs[:, None]))
        values = _triangular_discrimination(probs[rows, columns], lang_probs[rows])
        order = np.lexsort((rows, -values, columns))
        top_indices = order[concat_ranges(0, np.bincount(columns)) < top_terms]
        findings.append(
            build_findings(
                "term",
                columns[top_indices],
                terms["term"].take(rows[top_indices]),
                values[top_indices],
            )
        )
    return pa.concat_tables(findings)


def _sum_excess_divergence(
    probs: np.ndarray, has_term: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """For each pair of sources (columns), sum the divergence in excess of ``baseline`` over the terms either uses."""
    excess = np.zeros_like(baseline)
    for source in range(len(baseline)):
        rows = np.flatnonzero(has_term[:, source])
        deltas = (
            _triangular_discrimination(probs[rows, source, None], probs[rows])
            - baseline[source]
        )
        # Avoid double counting: a term that both sources use was already counted for the earlier one.
        deltas[:, :source][has_term[rows, :source]] = 0
        excess[source] = deltas.sum(axis=0)
    return excess + excess.T

"""Count corpus terms by source using the *stripes* pattern (Lin and Dyer, 2010).

A stripe holds the statistics for one term in one language: its document frequency and its count in each source. Each
task pre-aggregates its documents in a hash table and spills the table as stripes whenever it fills up. The spills are
then merged in key order, one batch at a time. This limits skew: the most frequent term costs one row per spill, and the
largest source one entry per stripe.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumecast.llm.ragged import RaggedArray, sizes_to_offsets
from plumecast.llm.words import SPLIT_ON_NON_LETTERS, SPACE, pack_texts, text_slices

# Sentinel that never occurs as a real term. Its stripe counts documents, so it also lists sources that have no terms.
TOTALS_TERM = ""
# Approximate limit on the counts a task buffers, which take about 150 MB during aggregation.
MAX_CELLS = 1_000_000

_AGGREGATION_SLICE_BYTES = 4 << 20
_STRIPE_KEY = ["term", "lang"]
_STRIPE_SCHEMA = "term string, lang string, documents bigint, sources array<string>, counts array<bigint>"


def build_term_stripes(
    docs: DataFrame, min_documents: int = 1, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Return the document frequency (``documents``) and per-source ``counts`` for each ``term`` and ``lang``.

    ``docs`` must have ``text``, ``lang`` and ``source``; nulls are treated as empty strings. Terms are runs of ASCII
    letters and non-ASCII characters, with A-Z lowercased. Terms in fewer than ``min_documents`` documents of a language
    are dropped. Every language also gets a ``TOTALS_TERM`` stripe.
    """
    coalesced = docs.selectExpr(
        *[
            f"coalesce(string({name}), '') AS {name}"
            for name in ("text", "lang", "source")
        ]
    )
    spills = coalesced.mapInArrow(
        partial(_preaggregate_documents, max_cells=max_cells), _STRIPE_SCHEMA
    )
    sorted_spills = spills.repartition(*_STRIPE_KEY).sortWithinPartitions(*_STRIPE_KEY)
    return sorted_spills.mapInArrow(
        partial(_merge_spills, min_documents=min_documents), _STRIPE_SCHEMA
    )


def _preaggregate_documents(
    batches: Iterator[pa.RecordBatch], max_cells: int
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.Table] = []
    for batch in filter(len, batches):
        for rows in text_slices(batch["text"], _AGGREGATION_SLICE_BYTES):
            buffered.append(_count_terms(batch[rows]))
            if sum(map(len, buffered)) > max_cells:
                buffered = [_merge_cells(buffered)]
                if 2 * len(buffered[0]) > max_cells:
                    yield from _cells_to_stripes(buffered.pop()).to_batches()
    if buffered:
        yield from _cells_to_stripes(_merge_cells(buffered)).to_batches()


def _merge_spills(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted spills. Only a batch's last key can continue in the next batch, so it carries over as one stripe."""
    output_filter = (pc.field("documents") >= min_documents) | (
        pc.field("term") == TOTALS_TERM
    )
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        merged = _cells_to_stripes(
            _merge_cells(
                [_stripes_to_cells(stripes) for stripes in (*carryover, batch)]
            )
        )
        is_last_key = pc.and_(
            *[pc.equal(merged[name], batch[name][-1]) for name in _STRIPE_KEY]
        )
        carryover = merged.filter(is_last_key).to_batches()
        yield from merged.filter(pc.invert(is_last_key)).filter(
            output_filter
        ).to_batches()
    if carryover:
        yield from pa.Table.from_batches(carryover).filter(output_filter).to_batches()


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Aggregate a batch into *cells*: one row of ``documents`` and ``count`` per term, language and source."""
    data, offsets = pack_texts(docs["text"])
    normalized = np.frombuffer(data.translate(SPLIT_ON_NON_LETTERS), np.uint8)
    in_term = normalized != SPACE
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    # Append one TOTALS_TERM per document after all the real terms.
    term_offsets = sizes_to_offsets(
        np.append(ends - starts, np.zeros(len(docs), np.int64))
    ).astype(np.int32)
    doc_indices = np.append(
        RaggedArray(np.searchsorted(starts, offsets), starts).owners,
        np.arange(len(docs)),
    )
    terms = pa.StringArray.from_buffers(
        len(doc_indices), pa.py_buffer(term_offsets), pa.py_buffer(normalized[in_term])
    )

    encoded = {"term": terms.dictionary_encode()} | {
        name: docs[name].dictionary_encode() for name in ("lang", "source")
    }
    term_counts = _aggregate_by(
        pa.table({"term": encoded["term"].indices, "row": doc_indices}),
        ["term", "row"],
        count=("row", "count"),
    )
    for name in ("lang", "source"):
        term_counts = term_counts.append_column(
            name, encoded[name].indices.take(term_counts["row"])
        )
    cells = _aggregate_by(
        term_counts, list(encoded), documents=("row", "count"), count=("count", "sum")
    )
    decoded = {
        name: column.dictionary.take(cells[name]) for name, column in encoded.items()
    }
    return pa.table(
        decoded | {"documents": cells["documents"], "count": cells["count"]}
    )


def _aggregate_by(
    table: pa.Table, keys: Sequence[str], **aggregates: tuple[str, str]
) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(
        list(aggregates.values())
    )
    return grouped.rename_columns([*keys, *aggregates])


def _merge_cells(cells: Sequence[pa.Table]) -> pa.Table:
    return _aggregate_by(
        pa.concat_tables(cells),
        [*_STRIPE_KEY, "source"],
        documents=("documents", "sum"),
        count=("count", "sum"),
    )


def _cells_to_stripes(cells: pa.Table) -> pa.Table:
    return _aggregate_by(
        cells,
        _STRIPE_KEY,
        documents=("documents", "sum"),
        sources=("source", "list"),
        counts=("count", "list"),
    )


def _stripes_to_cells(stripes: pa.RecordBatch) -> pa.Table:
    """Explode stripes into cells. ``documents`` is assigned to each stripe's first source, as only its sum matters."""
    counts = RaggedArray.from_arrow(stripes["counts"])
    doc_counts = np.zeros_like(counts.values)
    doc_counts[counts.offsets[:-1]] = stripes["documents"].to_numpy()
    keys = {name: stripes[name].take(counts.owners) for name in _STRIPE_KEY}
    return pa.table(
        keys
        | {
            "source": stripes["sources"].flatten(),
            "documents": doc_counts,
            "count": counts.values,
        }
    )

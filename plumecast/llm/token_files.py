"""Write documents as token ids to ORC files, and read them back.

Files in the ``ids`` subdirectory are range-partitioned by ``doc_id``, with one row per document. ORC stores token ids
with integer run-length encoding, in stripes that tasks can read in parallel. Each stripe has a row index and Bloom
filters on ``doc_id``, so predicate pushdown skips files, stripes and row groups using metadata alone. The ``shards``
subdirectory stores each file's global token offset. Both are committed together, so an interrupted export can be rerun.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, nvl

from plumecast.llm.ragged import RaggedArray
from plumecast.llm.tokenizing import Encoder
from plumecast.llm.words import text_slices
from plumecast.sources.files import HadoopDirectory
from plumecast.sources.swap import StagedCommit, complete_pending_commit

# ``shard`` is the file's index in sort order, and ``shard_start`` is the document's token offset within that file.
SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, token_ids array<int>"
SHARDS_SCHEMA = "shard int, before bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 8 << 20,
    index_stride: int = 1000,
    compression: str = "zstd",
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id`` to each, and overwrite the export at ``path``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Texts are never truncated. The row index and the
    Bloom filters have one entry per ``index_stride`` documents.

    A null or empty text is encoded as ``end_id`` alone. Every row is written: null ids sort first, and duplicate ids
    are ordered by a hash of their text. Empty input produces an export with no rows. Other columns are ignored.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        tokens_written = 0
        for batch in batches:
            for rows in text_slices(batch["text"]):
                offsets, ids = broadcast_state.value["encoder"].encode(
                    batch["text"][rows]
                )
                sequences = RaggedArray(
                    offsets + np.arange(len(offsets)),
                    np.insert(ids, offsets[1:], end_id),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": np.full(
                            len(offsets) - 1, TaskContext.get().partitionId(), np.int32
                        ),
                        "shard_start": tokens_written + sequences.offsets[:-1],
                        "n_tokens": sequences.sizes,
                        "token_ids": sequences.to_arrow(),
                    }
                )
                tokens_written += len(sequences.values)

    # Tiebreakers let range partitioning split rows that share an id, and even exact duplicates, to avoid skew.
    tiebreakers = ["xxhash64(text) AS tie", "spark_partition_id() AS origin"]
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text", *tiebreakers)
    sorted_docs = keyed_docs.orderBy("doc_id", "tie", "origin").select("doc_id", "text")
    options = {
        "compression": compression,
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    staged_commit = StagedCommit(HadoopDirectory(docs.sparkSession, path))
    sorted_docs.mapInArrow(encode_partition, SCHEMA).write.options(**options).orc(
        staged_commit.staging("ids")
    )
    _compute_shard_offsets(
        docs.sparkSession.read.schema(SCHEMA).orc(staged_commit.staging("ids"))
    ).write.orc(staged_commit.staging("shards"))
    staged_commit.commit(["ids", "shards"])


def _compute_shard_offsets(tokenized_docs: DataFrame) -> DataFrame:
    """Return each file's global token offset. A sorted write has at most one file per shuffle partition."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = tokenized_docs.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    return totals.select(
        "shard", nvl(F.sum("total").over(preceding_shards), lit(0)).alias("before")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` for every document."""
    complete_pending_commit(HadoopDirectory(spark, path))
    shard_offsets = broadcast(spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards"))
    joined = spark.read.schema(SCHEMA).orc(f"{path}/ids").join(shard_offsets, "shard")
    return joined.selectExpr(
        "doc_id", "before + shard_start AS start", "n_tokens", "token_ids"
    )


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of each list of token ids as little-endian 32-bit integers, for verifying copies."""

    @arrow_udf("bigint")
    def compute_checksum(id_lists: pa.Array) -> pa.Array:
        offsets, ids = RaggedArray.from_arrow(id_lists)
        return pa.array(
            map(
                zlib.crc32, RaggedArray(offsets, ids.astype("<i4", copy=False)).lists()
            ),
            pa.int64(),
        )

    return compute_checksum(token_ids)

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from plumecast.session import materialize_table

MAX_BROADCAST_ROWS = 1_000_000

# Spark's default batch sizes assume small rows, and it keeps several off-heap copies of each batch sent to Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
LARGE_ROW_CONF = SMALL_BATCH_CONF | {"spark.sql.parquet.columnarReaderBatchSize": "512"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame, settings: dict[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back, so that they survive executor loss.

    Materialize an aggregate before joining it back to its input, since only then can Spark split a skewed key.
    The write truncates the lineage, so upstream shuffle files are cleaned up immediately. An iterative job then needs
    disk space for one iteration rather than all of them. ``settings`` are Spark conf overrides for this write only.
    """
    conf = rows.sparkSession.conf
    overrides = _SHUFFLE_CLEANUP_CONF | (settings or {})
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize_table(rows)


def release_python_workers(spark: SparkSession) -> None:
    """Terminate the session's idle Python workers to free their memory. Spark starts new ones on demand.

    Spark does not reuse a worker that leaves its input unread, so running a few such tasks per core is enough.
    """
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    spark.sparkContext.parallelize([None] * n_tasks, n_tasks).foreachPartition(
        lambda _: None
    )


def broadcast_if_small(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if small; otherwise leave them to a skew-aware shuffle join.

    For rows with array columns, ``weight`` gives each row's size as an equivalent number of narrow rows.
    """
    size = rows.count() if weight is None else rows.agg(F.sum(weight)).first()[0] or 0
    return broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of configuration values, using SQL literals."""
    records = array(*[struct(*map(lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(records.cast(f"array<struct<{ddl}>>"))
    )


def document_key() -> Column:
    """Return a null-safe join key that distinguishes documents even if ``doc_id`` is null or used for several texts."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name

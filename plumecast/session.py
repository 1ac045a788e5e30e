"""Session setup, the shared working directory and helpers for running Spark jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.errors import MissingInputError
from plumecast.sources.files import HadoopDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6
# This much compressed input holds about a million rows, which take a few hundred megabytes to sort or aggregate.
TASK_BYTES = 8 << 20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session in local mode with ``local_cores`` or, if omitted, on the master set by ``spark-submit``."""
    options = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression takes longer than planning the query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs share many stages, and reusing their generated classes also avoids repeating JIT compilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # On a local disk, listing a store's partitions on the driver is faster than running a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
    return (
        SparkSession.builder.appName("plumecast")
        .config(map=options | (settings or {}))
        .getOrCreate()
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise MissingInputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="plumecast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique run path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(
    rows: DataFrame,
    *partition_by: str,
    task_per_file: bool = False,
    marker_dir: HadoopDirectory | None = None,
) -> DataFrame:
    """Write ``rows`` to the shared directory as an optionally partitioned table and read it back.

    Unlike a checkpoint, the table has accurate size statistics and no output partitioning. Spark therefore broadcasts
    it only if it is small, can otherwise split skewed join keys, and does not compound estimates in iterative joins.

    Spark packs small files into few tasks. If each file is expensive to process, ``task_per_file`` keeps all cores busy
    instead. The table is then read in a separate session, so that no other scan is affected.

    ``marker_dir`` must be specific to these rows. It holds completion markers with the table's name and size. A later
    call with the same directory reuses that table without recomputing it, unless any of its files are missing.
    """
    spark = rows.sparkSession
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    if not (table_name := marker_dir and _find_intact_table(shared_dir, marker_dir)):
        table_name = f"table-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{shared_dir.path}/{table_name}")
        if marker_dir:
            marker_dir.publish(table_name, str(shared_dir.size(table_name)).encode())
    if task_per_file:
        spark = spark.newSession()
        spark.conf.set(
            "spark.sql.files.openCostInBytes",
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        )
    return spark.read.schema(rows.schema).parquet(f"{shared_dir.path}/{table_name}")


def _find_intact_table(
    shared_dir: HadoopDirectory, marker_dir: HadoopDirectory
) -> str | None:
    existing_tables = filter(shared_dir.has, marker_dir.names())
    return next(
        (
            name
            for name in existing_tables
            if shared_dir.size(name) == int(marker_dir.read(name))
        ),
        None,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block so that several actions can reuse them."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, then restore the previous session configuration."""
    with ExitStack() as stack:
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def get_key_partition_count(spark: SparkSession) -> int:
    """Return the number of tasks or buckets to distribute keys across: the session's shuffle partition count.

    In local mode it is capped at the core count, since more partitions would only produce small tasks and files.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if _is_local_mode(spark)
        else num_partitions
    )


@contextmanager
def sized_for(
    spark: SparkSession, input_bytes: int, multiple_of: int = 1
) -> Iterator[None]:
    """Scale the task count with the input size for the duration of the block, keeping task size bounded.

    Spark sizes tasks by compressed bytes, and measurements compress so well that they would not fit into memory. Has
    no effect if the initial shuffle partition count is already set, for example by an enclosing ``sized_for`` block.
    """
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, 32 * input_bytes // TASK_BYTES
    )
    num_tasks = max(1, min_parallelism, math.ceil(input_bytes / TASK_BYTES))
    settings = {
        _INITIAL_PARTITIONS_KEY: math.ceil(num_tasks / multiple_of) * multiple_of,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
    }
    with configured(
        spark, {} if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) else settings
    ):
        yield


def get_task_count(spark: SparkSession) -> int:
    """Return the task count set by ``sized_for``, falling back to ``get_key_partition_count``."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_key_partition_count(spark)
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores before expensive decoding. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as statistics or settings, that needs no Python worker to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )

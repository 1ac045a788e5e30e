"""Shared helpers for streaming jobs: file sources, trigger configuration and query execution."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumecast.session import create_empty_df
from plumecast.sources.files import HadoopDirectory
from plumecast.sources.tables import stream_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a file stream.

    If ``every`` is set to an interval such as ``1 minute``, the stream runs until stopped. Otherwise it processes all
    available files and returns; the next run with the same output directory resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    every: str | None = None


def read_landing_stream(
    spark: SparkSession, data_dir: str, table: str, pace: TriggerConfig
) -> DataFrame:
    """Read an input table's files as a streaming DataFrame."""
    return stream_table(spark, data_dir, table, pace.files_per_batch)


def run_stream(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: TriggerConfig,
) -> None:
    """Call ``apply`` with each micro-batch and its batch ID until the query terminates or fails.

    If no files have ever landed, one empty batch is processed so that the job's tables are created.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not HadoopDirectory(stream.sparkSession, checkpoint_dir).names("commits"):
        apply(create_empty_df(stream.sparkSession, stream.schema), 0)

"""Export full tables to fixed paths as Parquet, CSV or JSON files that any tool can read.

A table is written to a staging location and then swapped in, so a failed job leaves the previous table unchanged.
``Store`` reads an exported table using the schema it was written with.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, to_json

from plumecast.session import run_concurrently
from plumecast.sources.files import HadoopDirectory
from plumecast.sources.store import Store
from plumecast.sources.swap import StagedCommit


class Export(NamedTuple):
    """A DataFrame to export, its file format, and the columns to sort by within and across files."""

    rows: DataFrame
    file_format: str = "parquet"
    order: Sequence[str] = ()


def publish_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, Export]
) -> None:
    """Overwrite the named ``tables`` in ``output_dir`` together. None is committed until all have been staged."""
    staged_commit = StagedCommit(HadoopDirectory(spark, output_dir))

    def stage_table(name: str, export: Export) -> None:
        _open_export_store(export, f"{output_dir}/{name}").stage(
            export.rows, staged_commit
        )

    run_concurrently(spark, *[partial(stage_table, *table) for table in tables.items()])
    staged_commit.commit(tables)


def _open_export_store(export: Export, path: str) -> Store:
    return Store(
        export.rows.sparkSession,
        path,
        order=export.order,
        file_format=export.file_format,
        anew=True,
    )


def build_json_map_export(df: DataFrame, key_column: str, value_column: str) -> Export:
    """Build a text export with one JSON object ``{key: value}`` per line, leaving names unescaped."""
    return Export(
        df.select(to_json(create_map(key_column, value_column)).alias("value")), "text"
    )


def write_export(export: Export, path: str) -> Store:
    """Overwrite the table at ``path`` with ``export``."""
    return _open_export_store(export, path).replace(export.rows)


def write_table(df: DataFrame, path: str, order: Sequence[str] = ()) -> Store:
    """Overwrite a Parquet table."""
    return write_export(Export(df, "parquet", order), path)


def write_csv_table(df: DataFrame, path: str, order: Sequence[str] = ()) -> Store:
    """Overwrite a table of UTF-8 CSV files, each with a header."""
    return write_export(Export(df, "csv", order), path)


def write_json_table(df: DataFrame, path: str, order: Sequence[str] = ()) -> Store:
    """Overwrite a JSON Lines table."""
    return write_export(Export(df, "json", order), path)


def write_json_map(
    df: DataFrame, key_column: str, value_column: str, path: str
) -> Store:
    """Overwrite a JSON Lines table with a separate ``{key: value}`` object per key, regardless of the key count."""
    return write_export(build_json_map_export(df, key_column, value_column), path)

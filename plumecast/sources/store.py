"""Incrementally updated tables stored as plain partitioned directories.

Only current data is visible in a table's directory, so any tool can read it and Spark can apply partition pruning.
An update rewrites the affected partitions and publishes them with a ``StagedCommit``. The hidden ``_table.json``
file records the schema and partition layout.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumecast.errors import MissingInputError
from plumecast.session import cached
from plumecast.sources.files import HadoopDirectory
from plumecast.sources.layouts import PartitionLayout
from plumecast.sources.swap import StagedCommit, complete_pending_commit

# CSV options that round-trip any string: whitespace is not trimmed, and "" is distinct from an empty field.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": "\0",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}

# One partition's column values (dates or integers), as strings.
PartitionValues = tuple[str, ...]

_METADATA_FILE = "_table.json"


class Store:
    """A table stored at ``path``. An existing table keeps its layout and file format unless ``anew`` is set.

    Rows are sorted by ``order`` within each file, or globally if the table is unpartitioned. A DataFrame read from
    the store remains valid until its underlying partitions are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout = PartitionLayout(),
        order: Sequence[str | Column] = (),
        file_format: str = "parquet",
        anew: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        parent_dir, _, self.name = self.path.rpartition("/")
        self._home = HadoopDirectory(spark, parent_dir or ".")
        self._order = order
        self._format = file_format
        self._schema = None
        complete_pending_commit(self._home)
        if self.exists:
            metadata = json.loads(self._home.read(f"{self.name}/{_METADATA_FILE}"))
            self._schema = StructType.fromJson(metadata["schema"])
            if not anew:
                self.layout = PartitionLayout(**metadata["layout"])
                self._format = metadata["format"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one completed write."""
        return self._home.has(f"{self.name}/{_METADATA_FILE}")

    def scan(self) -> DataFrame:
        """Read the table with its partition columns, so filters and joins on them can prune partitions."""
        if not self.exists:
            raise MissingInputError(f"no complete table at {self.path}")
        reader = self.spark.read.format(self._format).options(
            **READ_OPTIONS.get(self._format, {})
        )
        return reader.schema(self._schema).load(self.path)

    def read(self, condition: str | Column = "true") -> DataFrame:
        """Read matching rows without the derived partition columns, which ``condition`` may still reference."""
        return (
            self.scan()
            .filter(condition)
            .select(self._schema.names)
            .drop(*self.layout.derived)
        )

    def parts_of(self, df: DataFrame) -> list[PartitionValues]:
        """Collect the distinct partition values of ``df``. Their count is bounded by the layout, not the row count."""
        partition_exprs = [
            f"string({expr}) AS {name}" for name, expr in self.layout.columns.items()
        ]
        return sorted(map(tuple, df.selectExpr(*partition_exprs).distinct().collect()))

    def within(self, partitions: Iterable[PartitionValues]) -> Column:
        """Build a predicate that matches stored rows in any of ``partitions``."""
        columns_sql = ", ".join(f"string({name})" for name in self.layout.columns)
        values_sql = ", ".join(
            f"({', '.join(map(repr, partition))})" for partition in partitions
        )
        return F.expr(f"({columns_sql}) IN ({values_sql})" if values_sql else "false")

    def stage(
        self, df: DataFrame, staged_commit: StagedCommit
    ) -> list[PartitionValues]:
        """Stage ``df`` for ``staged_commit`` to publish in full or by partition, and return the staged partitions."""
        if self._schema is None and self._home.has(self.name):
            raise FileExistsError(
                f"{self.path} was written by another run or another tool, and is left alone"
            )
        partitioned_df = self._arrange(df)
        staging_dir = HadoopDirectory(self.spark, staged_commit.staging(self.name))
        self._writer(partitioned_df).save(staging_dir.path)
        metadata = {
            "format": self._format,
            "layout": asdict(self.layout),
            "schema": partitioned_df.schema.jsonValue(),
        }
        staging_dir.publish(_METADATA_FILE, json.dumps(metadata).encode())
        self._schema, partitions = partitioned_df.schema, [()]
        for _ in self.layout.columns:
            partitions = [
                (*prefix, name.partition("=")[2])
                for prefix in partitions
                for name in staging_dir.names(self._folder(prefix))
            ]
        return partitions

    def replace(self, df: DataFrame) -> Store:
        """Overwrite the whole table with ``df``."""
        self._write(df, None)
        return self

    def replace_parts(
        self, df: DataFrame, partitions_to_clear: Iterable[PartitionValues] = ()
    ) -> list[PartitionValues]:
        """Overwrite and return the partitions present in ``df``. Clear any others in ``partitions_to_clear``."""
        return self._write(df, partitions_to_clear if self.exists else None)

    def append(self, df: DataFrame) -> None:
        """Append to an existing table. A failed write may leave partial output, so readers must tolerate duplicates."""
        self._writer(self._arrange(df)).mode("append").save(self.path)

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[PartitionValues]:
        """Reduce ``df`` and the stored rows with matching keys using ``merge_fn``; return the affected partitions."""
        if not self.exists:
            return self.replace_parts(merge_fn(df))
        with cached(df):
            if partitions := self.parts_of(df):
                existing_df = self.read(self.within(partitions))
                keys_df = df.select(*key_columns).distinct()
                merged_df = merge_fn(
                    df.unionByName(
                        existing_df.join(keys_df, list(key_columns), "left_semi")
                    )
                )
                self.replace_parts(
                    merged_df.unionByName(
                        existing_df.join(keys_df, list(key_columns), "left_anti")
                    ),
                    partitions,
                )
        return partitions

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], scope: DataFrame | None = None
    ) -> Store:
        """Upsert ``df``, replacing stored rows that match on ``key_columns``.

        If given, ``scope`` lists every key to replace. Keys in ``scope`` that have no row in ``df`` are deleted.
        """
        if not self.exists:
            return self.replace(df)
        with cached(df if scope is None else scope) as scope_df:
            if partitions := self.parts_of(scope_df):
                existing_df = self.read(self.within(partitions))
                keys_df = scope_df.select(*key_columns).distinct()
                self.replace_parts(
                    df.unionByName(
                        existing_df.join(keys_df, list(key_columns), "left_anti")
                    ),
                    partitions,
                )
        return self

    def _write(
        self, df: DataFrame, partitions_to_clear: Iterable[PartitionValues] | None
    ) -> list[PartitionValues]:
        staged_commit = StagedCommit(self._home)
        staged_partitions = self.stage(df, staged_commit)
        partitions_to_replace = (
            [()]
            if partitions_to_clear is None
            else {*staged_partitions, *partitions_to_clear}
        )
        staged_commit.commit(
            f"{self.name}/{self._folder(partition)}".rstrip("/")
            for partition in partitions_to_replace
        )
        return staged_partitions

    def _arrange(self, df: DataFrame) -> DataFrame:
        return self.layout.arrange(df, self._order)

    def _writer(self, partitioned_df: DataFrame) -> DataFrameWriter:
        writer = partitioned_df.write.format(self._format).options(
            **WRITE_OPTIONS.get(self._format, {})
        )
        return writer.partitionBy(*self.layout.columns)

    def _folder(self, partition: PartitionValues) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.layout.columns, partition, strict=False)
        )

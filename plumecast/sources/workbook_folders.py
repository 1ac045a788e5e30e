"""Read and write directories of per-city workbooks. Tasks do their own file I/O, so files are never shuffled."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    url_decode,
)
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from plumecast.errors import MissingInputError
from plumecast.operators.series import repartition_by_city
from plumecast.sources.files import HadoopDirectory
from plumecast.sources.workbooks import (
    DATE_HEADER,
    FILE_PREFIX,
    FILE_SUFFIX,
    SHEET_ROW_SCHEMA,
    VALUE_HEADERS,
    parse_sheet_rows,
    parse_workbook_files,
)
from plumecast.sources.xlsx import serialize_workbook

# Target input size per task, and the estimated cost of opening a file, both in bytes.
BYTES_PER_TASK, _OPENING_BYTES = 32 << 20, 4096

# Matches characters that common file systems forbid in names, and percent signs that would be read as escapes.
_UNSAFE_FILENAME_PATTERN = re.compile(r'[\x00-\x1f\x7f/\\:*?"<>|]|%(?=[0-7][0-9A-F])')
_WRITE_OUTCOME_SCHEMA = "city string, file_name string, outcome string, error string"


class WorkbookDataSource(DataSource):
    """The ``workbooks`` data source, which reads every file in a directory with ``parse_sheet_rows``.

    The path can be any URI that Arrow supports. The ``tasks`` option sets the minimum number of tasks to split the
    files across. Hidden files and subdirectories are skipped. Files not named like a workbook are listed but not opened.
    """

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> StructType:
        return from_arrow_schema(SHEET_ROW_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookReader(self.options["path"], int(self.options.get("tasks", 1)))


class _WorkbookReader(DataSourceReader):
    def __init__(self, uri: str, min_tasks: int) -> None:
        self._uri, self._tasks = uri, min_tasks

    def partitions(self) -> list[InputPartition]:
        """Assign file names to input partitions round-robin, largest file first."""
        file_system, root = FileSystem.from_uri(self._uri)
        files = [
            file
            for file in file_system.get_file_info(FileSelector(root))
            if file.is_file
        ]
        sizes = {
            file.base_name: file.size + _OPENING_BYTES
            for file in files
            if file.base_name[0] not in "_."
        }
        num_tasks = max(
            min(self._tasks, len(sizes)),
            math.ceil(sum(sizes.values()) / BYTES_PER_TASK),
            1,
        )
        names = sorted(sizes, key=lambda name: (-sizes[name], name))
        return [
            InputPartition(names[task_index::num_tasks])
            for task_index in range(num_tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read_workbook_batches(self._uri, partition.value)


def _read_workbook_batches(uri: str, names: Iterable[str]) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for name in names:
        is_workbook = name.startswith(FILE_PREFIX) and name.endswith(FILE_SUFFIX)
        yield parse_sheet_rows(
            name,
            _read_file_bytes(file_system, f"{root}/{name}") if is_workbook else b"",
        )


def _read_file_bytes(file_system: FileSystem, path: str) -> bytes:
    """Read a file, or return empty bytes if it is missing or locked. Other errors may be transient; let Spark retry."""
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return b""


def _require_directory(spark: SparkSession, folder: str) -> HadoopDirectory:
    if not (directory := HadoopDirectory(spark, folder)).has():
        raise MissingInputError(f"there is no folder {folder}")
    return directory


def _arrow_can_open(home: HadoopDirectory) -> bool:
    try:
        FileSystem.from_uri(home.uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _scan_files(spark: SparkSession, home: HadoopDirectory) -> DataFrame:
    """Scan with ``binaryFile``, escaping glob characters in the path. Files are opened only if ``content`` is selected."""
    files_df = spark.read.format("binaryFile").load(
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", home.path)
    )
    return files_df.withColumn("file_name", substring_index("path", "/", -1))


def list_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name``, ``size`` and ``modified_micros`` of visible, non-empty files without opening them."""
    files_df = _scan_files(spark, _require_directory(spark, folder))
    return files_df.selectExpr(
        "file_name",
        "length AS size",
        "unix_micros(modificationTime) AS modified_micros",
    )


def read_workbook_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Read sheet rows from all files in ``folder``, falling back to ``binaryFile`` on Hadoop-only file systems."""
    if not _arrow_can_open(directory := _require_directory(spark, folder)):
        return parse_workbook_files(
            _scan_files(spark, directory).withColumnRenamed("content", "file_bytes")
        )
    spark.dataSource.register(WorkbookDataSource)
    return (
        spark.read.format("workbooks")
        .option("tasks", spark.sparkContext.defaultParallelism)
        .load(directory.uri)
    )


def read_workbook_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Read sheet rows for a stored subset of ``list_workbook_files``. Only names are shuffled; tasks open the files.

    On Hadoop-only file systems, the whole directory is read and then filtered to the requested files.
    """
    spark = files_df.sparkSession
    names_df = files_df.select("file_name")
    if not _arrow_can_open(directory := _require_directory(spark, folder)):
        return read_workbook_dir(spark, folder).join(names_df, "file_name", "left_semi")
    uri, (total_bytes,) = (
        directory.uri,
        files_df.agg(F.sum(col("size") + _OPENING_BYTES)).first(),
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / BYTES_PER_TASK),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_workbook_batches(
            uri, (name for batch in batches for name in batch["file_name"].to_pylist())
        )

    return names_df.repartition(num_tasks).mapInArrow(
        read_partition, from_arrow_schema(SHEET_ROW_SCHEMA)
    )


def city_to_file_name(city: str) -> str:
    """Return the file name for a city's workbook, percent-encoding unsafe characters."""
    return (
        FILE_PREFIX
        + _UNSAFE_FILENAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", city)
        + FILE_SUFFIX
    )


def file_name_to_city(file_name: str) -> Column:
    """Decode the city from a column of workbook file names. This is the inverse of ``city_to_file_name``."""
    encoded_city = substring(
        file_name,
        len(FILE_PREFIX) + 1,
        length(file_name) - len(FILE_PREFIX + FILE_SUFFIX),
    )
    percent_escaped = regexp_replace(encoded_city, "%(?![0-7][0-9A-F])", "%25")
    return url_decode(replace(percent_escaped, lit("+"), lit("%2B")))


def write_workbook_dir(daily_df: DataFrame, folder: str) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes one workbook per city, newest day first. Expects distinct days.

    Each row has a ``city``, its ``file_name`` and an ``outcome``: ``written``, ``skipped`` if the file already exists,
    or ``failed`` with an ``error``. Files are written under a hidden name and then renamed, so none is left partial.
    """
    uri = HadoopDirectory(daily_df.sparkSession, folder).uri
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)

    def write_city_workbook(city_table: pa.Table) -> pa.Table:
        city = city_table["city"][0].as_py()
        try:
            outcome, error = (
                _write_workbook(file_system, root, city_to_file_name(city), city_table),
                None,
            )
        except (OSError, ValueError) as exc:
            outcome, error = "failed", f"{type(exc).__name__}: {exc}"
        row = {
            "city": city,
            "file_name": city_to_file_name(city),
            "outcome": outcome,
            "error": error,
        }
        return pa.table(
            {name: pa.array([value], pa.string()) for name, value in row.items()}
        )

    cells_df = daily_df.selectExpr(
        "city", "obs_date", "string(obs_date) AS date_text", *VALUE_HEADERS
    )
    return (
        repartition_by_city(cells_df)
        .groupBy("city")
        .applyInArrow(write_city_workbook, _WRITE_OUTCOME_SCHEMA)
    )


def _write_workbook(
    file_system: FileSystem, root: str, name: str, city_table: pa.Table
) -> str:
    if file_system.get_file_info(f"{root}/{name}").is_file:
        return "skipped"
    columns = (
        city_table.sort_by([("obs_date", "descending")])
        .select(["date_text", *VALUE_HEADERS])
        .to_pydict()
    )
    content = serialize_workbook(
        [(DATE_HEADER, *VALUE_HEADERS.values()), *zip(*columns.values(), strict=True)]
    )
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{root}/{name}")
    return "written"

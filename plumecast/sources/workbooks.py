"""Bulk parsing of per-city workbooks. Python tasks only extract raw cells; Spark handles casting and validation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, regexp_extract, when
from pyspark.sql.pandas.types import from_arrow_schema

from plumecast.columns import AIR_QUALITY_COLUMNS, DAY_KEY, POLLUTANTS
from plumecast.functions.parsing import normalize_date
from plumecast.sources.exports import write_table
from plumecast.sources.verdicts import first_failed_check, filter_rejected
from plumecast.sources.xlsx import CORRUPT_FILE_ERRORS, read_first_sheet

# A city's file is named <prefix><city><suffix>, and its first row holds these column headers.
FILE_PREFIX = "历史日数据_"
FILE_SUFFIX = ".xlsx"
DATE_HEADER = "日期"
VALUE_HEADERS = {
    "pm25": "PM2.5",
    "pm10": "PM10",
    "o3": "O3",
    "so2": "SO2",
    "no2": "NO2",
    "co": "CO",
    "aqi": "AQI",
}

# Excel serial dates count days from this epoch; the bounds correspond to 0001-01-01 and 9999-12-31.
SERIAL_ORIGIN = "1899-12-30"
FIRST_SERIAL = -693_593
LAST_SERIAL = 2_958_465

SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "readable": pa.bool_(),
        "sheet_row": pa.int32(),
        "date_text": pa.string(),
        "date_serial": pa.float64(),
        **dict.fromkeys(VALUE_HEADERS, pa.float64()),
    }
)


def extract_workbook_city(file_name: Column) -> Column:
    """Extract the city from a workbook file name, or return null if the name does not match the pattern."""
    pattern = rf"(?s)\A{FILE_PREFIX}(.+)\Q{FILE_SUFFIX}\E\z"
    return nullif(regexp_extract(file_name, pattern, 1), lit(""))


def _extract_cells(content: bytes) -> list[dict]:
    try:
        header_row, *rows = read_first_sheet(content) or [{}]
    except CORRUPT_FILE_ERRORS:
        return [{"readable": False}]
    column_by_header = {
        header: column for column, header in reversed(header_row.items())
    }
    if not column_by_header.keys() >= {DATE_HEADER, *VALUE_HEADERS.values()}:
        return [{"readable": True}]
    fields = [("date_text", DATE_HEADER, str), ("date_serial", DATE_HEADER, float)]
    fields += [(name, header, float) for name, header in VALUE_HEADERS.items()]
    return [
        {"readable": True, "sheet_row": row_number}
        | {
            name: cell
            for name, header, dtype in fields
            if isinstance(cell := cells.get(column_by_header[header]), dtype)
        }
        for row_number, cells in enumerate(rows, start=2)
        if cells
    ]


def parse_sheet_rows(file_name: str, content: bytes) -> pa.RecordBatch:
    """Parse the data rows of a file's first sheet. An invalid file produces one row with a null ``sheet_row``."""
    return pa.RecordBatch.from_pylist(
        [row | {"file_name": file_name} for row in _extract_cells(content)],
        SHEET_ROW_SCHEMA,
    )


def parse_workbook_files(files_df: DataFrame) -> DataFrame:
    """Apply ``parse_sheet_rows`` to a DataFrame with ``file_name`` and ``file_bytes`` columns."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"], strict=True
            ):
                yield parse_sheet_rows(name, content.as_py() or b"")

    content = when(
        extract_workbook_city(col("file_name")).isNotNull(), col("file_bytes")
    ).alias("file_bytes")
    return files_df.select("file_name", content).mapInArrow(
        parse_batches, from_arrow_schema(SHEET_ROW_SCHEMA)
    )


def validate_workbooks(cells_df: DataFrame) -> DataFrame:
    """Cast the output of ``parse_sheet_rows`` to typed columns and add a ``verdict`` to each row.

    File-level checks are ``name``, ``format`` and ``columns``. Row-level checks are ``date`` (must be an Excel serial
    date or ``yyyy-MM-dd``) and ``aqi`` (must be an integer). Text in a pollutant cell becomes null.
    """
    serial_sql = f"if(date_serial >= {FIRST_SERIAL} AND date_serial < {LAST_SERIAL + 1}, date_serial, NULL)"
    serial_date = expr(f"date_add(DATE '{SERIAL_ORIGIN}', int(floor({serial_sql})))")
    typed_df = cells_df.select(
        "file_name",
        "readable",
        "sheet_row",
        expr("coalesce(date_text, string(date_serial)) AS date_cell"),
        extract_workbook_city(col("file_name")).alias("city"),
        coalesce(serial_date, normalize_date(col("date_text"))).alias("obs_date"),
        *POLLUTANTS,
        expr("if(aqi = rint(aqi), try_cast(aqi AS int), NULL) AS aqi"),
    )
    verdict = first_failed_check(
        name=expr("city IS NOT NULL"),
        format=col("readable"),
        columns=expr("sheet_row IS NOT NULL"),
        date=expr("obs_date IS NOT NULL"),
        aqi=expr("aqi IS NOT NULL"),
    )
    return typed_df.select(
        "file_name", "sheet_row", verdict, "date_cell", *DAY_KEY, *AIR_QUALITY_COLUMNS
    )


def quarantine_sheet_rows(validated_df: DataFrame, output_dir: str) -> None:
    """Overwrite the quarantine with rejected files and rows and their verdicts, so corrected files are removed."""
    rejected_df = filter_rejected(validated_df).select(
        "file_name", "sheet_row", "verdict", "date_cell", *AIR_QUALITY_COLUMNS
    )
    write_table(rejected_df, f"{output_dir}/quarantine/workbooks")

"""Helpers for building small test inputs."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.sources.responses import AIR_KEYS, WEATHER_KEYS
from plumecast.sources.tables import SCHEMAS


def day(offset: int, origin: date = date(2025, 1, 1)) -> date:
    return origin + timedelta(offset)


def timestamp_at_hour(
    offset: float, origin: datetime = datetime(2025, 12, 1)
) -> datetime:
    return origin + timedelta(hours=offset)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    columns = columns or tuple(df.columns)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def list_parquet_files(directory: Path | str) -> set[Path]:
    """List the Parquet files visible to readers under a directory. Every write produces new file names."""
    relative_paths = (
        file.relative_to(directory) for file in Path(directory).rglob("*.parquet")
    )
    return {
        file
        for file in relative_paths
        if not any(name.startswith("_") for name in file.parts)
    }


def get_partition_dirs(files: Iterable[Path]) -> list[str]:
    return sorted({str(file.parent) for file in files})


def _to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write rows as input tables with the declared schemas, and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_landing_files(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Add a Parquet file to each table's landing directory, and return the parent data directory."""
    for name, rows in tables.items():
        (landing_dir := data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def copy_tables(source_dir: str, target_dir: Path, *table_names: str) -> str:
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in table_names:
        (target_dir / f"{name}.parquet").write_bytes(
            Path(source_dir, f"{name}.parquet").read_bytes()
        )
    return str(target_dir)


def make_city_rows(*names: str, province: str = "甲省") -> list[tuple]:
    """Build rows for the ``cities`` table, using each city's name as its short name."""
    return [
        (name, number, name, province, True, 30.0, 110.0, 30.1, 110.1)
        for number, name in enumerate(names, 1)
    ]


def make_air_body(
    start: datetime, hours: int, value: float | None = 40.0, **overrides: object
) -> str:
    times = [
        f"{timestamp_at_hour(offset, start):%Y-%m-%dT%H:%M}" for offset in range(hours)
    ]
    return json.dumps(
        {
            "hourly": {"time": times}
            | dict.fromkeys(AIR_KEYS.values(), [value] * hours)
            | overrides
        }
    )


def make_weather_body(
    start: date, days: int, value: float | None = 5.0, **overrides: object
) -> str:
    times = [str(day(offset, start)) for offset in range(days)]
    return json.dumps(
        {
            "daily": {"time": times}
            | dict.fromkeys(WEATHER_KEYS.values(), [value] * days)
            | overrides
        }
    )


def make_live_body(pub_time: datetime | str, aqi: object, **overrides: object) -> str:
    pub_time_str = (
        pub_time if isinstance(pub_time, str) else f"{pub_time:%Y-%m-%dT%H:%M}+08:00"
    )
    return json.dumps(
        {"code": "200", "now": {"pubTime": pub_time_str, "aqi": str(aqi)} | overrides},
        ensure_ascii=False,
    )


def make_location_body(*location_ids: str) -> str:
    return json.dumps(
        {
            "code": "200",
            "location": [{"id": location_id} for location_id in location_ids],
        }
    )


def make_workbook(*sheets: Sequence[Sequence], shared: bool = True) -> bytes:
    """Build an XLSX file. Worksheet files are numbered in reverse to simulate reordered sheets."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        return f"<row>{''.join(render_cell(f'{chr(65 + col_index)}{row_number}', value) for col_index, value in enumerate(values))}</row>"

    buffer = io.BytesIO()
    sheet_numbers = range(len(sheets), 0, -1)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for number, rows in zip(sheet_numbers, sheets, strict=True):
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(rows, 1)
            )
            sheet_xml = f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{number}.xml", sheet_xml)
        sheet_refs_xml = "".join(
            f'<sheet r:id="s{number}"/>' for number in sheet_numbers
        )
        workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheet_refs_xml}</sheets></workbook>'
        rels = [
            (f"s{number}", "worksheet", f"worksheets/sheet{number}.xml")
            for number in sheet_numbers
        ]
        rels.append(("t", "sharedStrings", "/xl/sharedStrings.xml"))
        rels_xml = "".join(
            f'<Relationship Id="{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in rels
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
        )
    return buffer.getvalue()

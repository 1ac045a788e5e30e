"""Tests for reading workbook directories without a shuffle and writing one workbook per city."""

import math
import zipfile
from types import SimpleNamespace
from xml.etree import ElementTree

import pytest

from plumecast.plans.workbooks import read_workbooks, write_workbooks
from plumecast.sources import workbook_folders
from plumecast.sources.store import Store
from plumecast.sources.workbook_folders import city_to_file_name, read_workbook_dir
from plumecast.sources.workbooks import validate_workbooks
from plumecast.sources.xlsx import read_first_sheet
from tests.building import day, collect_sorted_tuples, make_workbook, write_tables
from tests.comparing import assert_same_rows, run_sql_definition

HEADER_ROW = ["日期", "PM2.5", "PM10", "O3", "SO2", "NO2", "CO", "AQI"]


def make_air_rows(*cities, aqi=50):
    values = [0.1 + 0.2, None, math.nan, -1e-300, math.inf, 1e22, aqi]
    return [(city, day(offset), *values) for city in cities for offset in (0, 3)]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    workbook_dir = tmp_path_factory.mktemp("many 100%")
    content = make_workbook([HEADER_ROW, ["2025-01-01", *range(7)]])
    for i in range(600):
        (workbook_dir / city_to_file_name(f"城{i}")).write_bytes(content)
    return str(workbook_dir)


def test_large_directory_is_partitioned_evenly_without_shuffle(
    spark, many_files, monkeypatch, capsys
):
    monkeypatch.setattr(workbook_folders, "BYTES_PER_TASK", 200_000)
    validated_df = validate_workbooks(read_workbook_dir(spark, many_files))
    validated_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    file_counts = [
        count
        for (count,) in collect_sorted_tuples(
            validated_df.selectExpr("spark_partition_id() id").groupBy("id").count(),
            "count",
        )
    ]
    assert (
        sum(file_counts) == 600
        and len(file_counts) > 10
        and max(file_counts) - min(file_counts) <= 1
    )


def test_falls_back_to_hadoop_for_filesystem_unsupported_by_arrow(
    spark, many_files, monkeypatch, capsys
):
    def raise_unsupported_filesystem(uri):
        raise OSError("unknown to Arrow, for the test")

    expected = read_workbook_dir(spark, many_files).toArrow()
    monkeypatch.setattr(
        workbook_folders,
        "FileSystem",
        SimpleNamespace(from_uri=raise_unsupported_filesystem),
    )
    cells_df = read_workbook_dir(spark, many_files)
    cells_df.explain()
    plan = capsys.readouterr().out
    assert "binaryFile" in plan and "Exchange" not in plan
    assert_same_rows(cells_df, expected)


def test_writes_complete_xlsx_package_sorted_by_date_descending(spark, tmp_path):
    write_workbooks(
        spark,
        write_tables(tmp_path, daily_air=make_air_rows("武汉市") * 2),
        str(tmp_path),
    )
    (file,) = (tmp_path / "city_workbooks").iterdir()
    values = {2: 0.1 + 0.2, 5: -1e-300, 7: 1e22, 8: 50}
    expected_rows = [
        dict(enumerate(HEADER_ROW, 1)),
        {1: "2025-01-04"} | values,
        {1: "2025-01-01"} | values,
    ]
    assert (
        file.name == "历史日数据_武汉市.xlsx"
        and read_first_sheet(file.read_bytes()) == expected_rows
    )
    with zipfile.ZipFile(file) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {entry.get("PartName") for entry in parts["[Content_Types].xml"]}
    assert declared_parts == {None, "/xl/workbook.xml", "/xl/worksheets/sheet1.xml"}
    assert [relationship.get("Target") for relationship in parts["_rels/.rels"]] == [
        "xl/workbook.xml"
    ]
    round_trip_df = read_workbooks(spark, str(tmp_path), workbook_dir=str(file.parent))
    assert_same_rows(round_trip_df, run_sql_definition(str(tmp_path), "air_days"))


def test_city_names_round_trip_through_file_names(spark, tmp_path):
    names = [
        "",
        " ",
        "../a",
        "a/b",
        "a%2Fb",
        "a%252Fb",
        "100%",
        "%E4",
        "a+b",
        'c:\\*?"<>|',
        "two\nlines\0",
        "{甲}[乙]",
    ]
    data_dir = write_tables(tmp_path, daily_air=make_air_rows(*names))
    assert_same_rows(
        write_workbooks(spark, data_dir, f"{tmp_path}/out"),
        run_sql_definition(data_dir, "write_workbooks"),
    )
    assert city_to_file_name("a/b 100%") == "历史日数据_a%2Fb 100%.xlsx"


def test_restart_skips_completed_cities_and_isolates_failures(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    overlong_name = "长" * 300
    write_workbooks(
        spark, write_tables(tmp_path, daily_air=make_air_rows("甲")), output_dir
    )
    # Simulate a partial temporary file left by an interrupted write.
    (tmp_path / "out/city_workbooks/_draft-cut").write_bytes(b"PK")
    rerun_df = write_workbooks(
        spark,
        write_tables(
            tmp_path, daily_air=make_air_rows("甲", overlong_name, "乙", aqi=7)
        ),
        output_dir,
    )
    assert set(collect_sorted_tuples(rerun_df, "city", "aqi")) == {
        ("甲", 50),
        ("乙", 7),
    }
    outcomes_df = Store(spark, f"{output_dir}/workbook_outcomes").read()
    assert dict(collect_sorted_tuples(outcomes_df, "city", "outcome")) == {
        "甲": "skipped",
        overlong_name: "failed",
        "乙": "written",
    }
    assert "too long" in outcomes_df.filter("outcome = 'failed'").first().error


def test_empty_input_writes_no_workbooks(spark, tmp_path):
    assert write_workbooks(spark, write_tables(tmp_path, daily_air=[])).isEmpty()

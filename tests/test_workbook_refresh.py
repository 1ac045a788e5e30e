"""Tests for incrementally refreshing the history table from a workbook directory."""

import os

import pytest

from plumecast.errors import MissingInputError
from plumecast.plans.workbooks import read_workbooks, refresh_workbooks
from plumecast.sources import workbook_folders
from plumecast.sources.store import Store
from plumecast.sources.workbook_folders import (
    city_to_file_name,
    list_workbook_files,
    read_workbook_files,
)
from tests.building import (
    list_parquet_files,
    day,
    get_partition_dirs,
    collect_sorted_tuples,
    make_workbook,
)
from tests.comparing import assert_same_rows

HEADER_ROW = ["日期", "PM2.5", "PM10", "O3", "SO2", "NO2", "CO", "AQI"]


def write_city_workbook(folder, city, *aqi_values):
    rows = [[str(day(offset)), *range(6), aqi] for offset, aqi in enumerate(aqi_values)]
    (folder / city_to_file_name(city)).write_bytes(make_workbook([HEADER_ROW, *rows]))


@pytest.fixture
def folder(tmp_path):
    (folder := tmp_path / "[all] files 100%").mkdir()
    for city in ("甲", "乙", "丙 100%", "{丁}"):
        write_city_workbook(folder, city, 10, 20)
    return folder


@pytest.fixture
def refresh(spark, tmp_path):
    return lambda folder: refresh_workbooks(
        spark, str(tmp_path), f"{tmp_path}/out", str(folder)
    )


def test_refresh_matches_full_read_for_new_changed_fixed_and_removed_files(
    spark, tmp_path, folder, refresh
):
    write_city_workbook(folder, "乙", 10, "text")
    write_city_workbook(folder, "{丁}", "text", 20)
    refresh(folder)
    write_city_workbook(folder, "乙", 30)
    write_city_workbook(folder, "新", 40, 50)
    (folder / city_to_file_name("甲")).unlink()
    history_df = refresh(folder)
    assert_same_rows(
        history_df.drop("file_row"),
        read_workbooks(spark, str(tmp_path), workbook_dir=str(folder)),
    )
    assert collect_sorted_tuples(
        history_df.filter("city = '新'"), "file_row", "aqi"
    ) == [(1, 50), (2, 40)]
    changes = dict(
        collect_sorted_tuples(
            Store(spark, f"{tmp_path}/out/workbook_changes").read(),
            "change",
            "file_name",
        )
    )
    assert changes == {
        "removed": city_to_file_name("甲"),
        "changed": city_to_file_name("乙"),
        "new": city_to_file_name("新"),
    }
    rejected_df = Store(spark, f"{tmp_path}/out/quarantine/workbook_history").read()
    assert collect_sorted_tuples(rejected_df, "city", "verdict") == [("{丁}", "aqi")]


def test_refresh_skips_unchanged_files_and_does_not_rewrite_their_buckets(
    tmp_path, folder, refresh
):
    expected = refresh(folder).filter("city != '乙'").toArrow()
    store_dir = tmp_path / "out/workbook_history"
    files_before = list_parquet_files(store_dir)
    for file in folder.iterdir():
        # Corrupt the content but preserve size and mtime, so re-reading the file would drop that city's rows.
        file_stat = file.stat()
        file.write_bytes(b"x" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    refresh(folder)
    assert list_parquet_files(store_dir) == files_before
    write_city_workbook(folder, "乙", 30)
    assert_same_rows(refresh(folder).filter("city != '乙'"), expected)
    assert (
        len(get_partition_dirs(files_before - list_parquet_files(store_dir)))
        == 1
        < len(get_partition_dirs(files_before))
    )


def test_interrupted_refresh_is_rolled_back_when_source_files_are_reverted(
    folder, refresh, stop_at_commit
):
    expected = refresh(folder).toArrow()
    file = folder / city_to_file_name("甲")
    content = file.read_bytes()
    file_stat = file.stat()
    write_city_workbook(folder, "新", 40)
    write_city_workbook(folder, "甲", 99)
    stop_at_commit("workbook_files", 2)
    with pytest.raises(InterruptedError):
        refresh(folder)
    (folder / city_to_file_name("新")).unlink()
    file.write_bytes(content)
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert_same_rows(refresh(folder), expected)


def test_missing_directory_raises_and_empty_directory_returns_no_rows(
    tmp_path, refresh
):
    with pytest.raises(MissingInputError):
        refresh(tmp_path / "later")
    (tmp_path / "later").mkdir()
    assert refresh(tmp_path / "later").isEmpty()


def test_shuffles_only_file_names_and_hadoop_fallback_matches_arrow(
    spark, folder, monkeypatch, capsys
):
    selected_files_df = list_workbook_files(spark, str(folder)).filter(
        "contains(file_name, '丙')"
    )
    cells_df = read_workbook_files(selected_files_df, str(folder))
    cells_df.explain()
    assert "content" not in capsys.readouterr().out and collect_sorted_tuples(
        cells_df, "aqi"
    ) == [(10,), (20,)]
    monkeypatch.setattr(workbook_folders, "_arrow_can_open", lambda directory: False)
    assert_same_rows(read_workbook_files(selected_files_df, str(folder)), cells_df)

"""Load per-city workbooks into the daily table and the panel, and export daily data as workbooks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct

from plumecast.columns import AIR_QUALITY_COLUMNS, DAY_KEY, MEASUREMENT_COLUMNS
from plumecast.errors import MissingInputError
from plumecast.operators.panel import build_panel
from plumecast.operators.series import (
    add_series_row_number,
    find_pending_cities,
    join_city_attributes,
)
from plumecast.operators.versions import deduplicate_sheet_rows
from plumecast.plans.inputs import air_days
from plumecast.session import (
    cached,
    materialize_table,
    resolve_output_dir,
    run_concurrently,
    ensure_min_parallelism,
)
from plumecast.sources.daily_stores import open_city_store
from plumecast.sources.exports import write_csv_table, write_table
from plumecast.sources.layouts import hash_bucket_layout
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table
from plumecast.sources.verdicts import filter_accepted, filter_rejected
from plumecast.sources.workbook_folders import (
    file_name_to_city,
    list_workbook_files,
    read_workbook_files,
    read_workbook_dir,
    write_workbook_dir,
)
from plumecast.sources.workbooks import (
    validate_workbooks,
    quarantine_sheet_rows,
    parse_workbook_files,
    extract_workbook_city,
)

log = logging.getLogger(__name__)


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Read per-city workbooks into one typed daily table, quarantining unusable files and rejected rows.

    Files are read from ``workbook_dir`` if given, otherwise from the rows of the ``workbooks`` table.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if workbook_dir:
        raw_df = read_workbook_dir(spark, workbook_dir)
    else:
        raw_df = parse_workbook_files(
            ensure_min_parallelism(read_table(spark, data_dir, "workbooks"))
        )
    with cached(validate_workbooks(raw_df)) as validated_df:
        daily_store, _ = run_concurrently(
            spark,
            lambda: write_table(
                deduplicate_sheet_rows(filter_accepted(validated_df)),
                f"{output_root}/workbook_days",
            ),
            lambda: quarantine_sheet_rows(validated_df, output_root),
        )
    return daily_store.read()


def refresh_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Incrementally sync a per-city history with a workbook directory, reading only new and changed files.

    Files are read from ``workbook_dir``, by default ``<data_dir>/city_workbooks``. Changes are detected by size and
    modification time. The ``workbook_history`` store holds the records that ``read_workbooks`` would return, numbered
    newest first by ``file_row``, so a city's records are deleted if its file is removed or unusable. Only the buckets
    of changed cities are rewritten. The ``workbook_changes`` table lists the file changes detected by the last run,
    and ``quarantine/workbook_history`` holds the validation failures of the current files.
    """
    output_root = resolve_output_dir(spark, output_dir)
    input_dir = workbook_dir or f"{data_dir}/city_workbooks"
    listing_df = materialize_table(list_workbook_files(spark, input_dir))
    manifest_store = Store(spark, f"{output_root}/workbook_files")
    history_store = open_city_store(
        spark, f"{output_root}/workbook_history", newest_first=True
    )
    quarantine_store = Store(
        spark,
        f"{output_root}/quarantine/workbook_history",
        hash_bucket_layout(spark, "file_name"),
    )
    previous_listing_df = (
        manifest_store.read()
        if manifest_store.exists and history_store.exists
        else listing_df.limit(0)
    )
    changes_df = write_table(
        _diff_file_listings(listing_df, previous_listing_df),
        f"{output_root}/workbook_changes",
    ).read()
    if history_store.exists and changes_df.isEmpty():
        return history_store.read()

    # Record pending files with null size and mtime first, so a restart reprocesses them regardless of their state.
    manifest_store.replace(
        listing_df.join(changes_df, "file_name", "left_anti").unionByName(
            changes_df.select("file_name"), True
        )
    )
    with cached(
        validate_workbooks(
            read_workbook_files(changes_df.filter("change != 'removed'"), input_dir)
        )
    ) as validated_df:
        daily_df = add_series_row_number(
            deduplicate_sheet_rows(filter_accepted(validated_df)),
            "file_row",
            newest_first=True,
        )
        changed_cities_df = changes_df.select(
            extract_workbook_city(col("file_name")).alias("city")
        ).dropna()
        history_store.upsert(daily_df, ["city"], scope=changed_cities_df)
        quarantine_store.upsert(
            filter_rejected(validated_df), ["file_name"], scope=changes_df
        )
    manifest_store.replace(listing_df)
    return history_store.read()


def _diff_file_listings(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the files that differ between two listings, with their ``change``: ``new``, ``changed`` or ``removed``."""
    version = struct("size", "modified_micros")
    joined_df = current_df.join(
        previous_df.select("file_name", version.alias("earlier")), "file_name", "full"
    )
    change_expr = "CASE WHEN size IS NULL THEN 'removed' WHEN earlier IS NULL THEN 'new' ELSE 'changed' END AS change"
    return joined_df.filter(
        isnull("size") | ~version.eqNullSafe(col("earlier"))
    ).selectExpr(*current_df.columns, change_expr)


def merge_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the listed cities' workbooks and weather into one gap-filled CSV panel, sorted by ordinal and date.

    Listed cities without a usable workbook are reported in a separate table. With ``strict``, they raise an error.
    """
    output_root = resolve_output_dir(spark, output_dir)
    cities_df = read_table(spark, data_dir, "cities")
    daily_df = read_workbooks(spark, data_dir, output_root, workbook_dir)
    missing_cities_store = write_csv_table(
        find_pending_cities(cities_df, daily_df),
        f"{output_root}/cities_without_workbook",
    )
    if strict and (first_missing := missing_cities_store.read().first()):
        raise MissingInputError(
            f"{first_missing.city} has no usable workbook; {missing_cities_store.path} lists all such cities"
        )
    panel_df = add_series_row_number(
        build_panel(daily_df, read_table(spark, data_dir, "daily_weather")), "row_no"
    )
    output_df = join_city_attributes(panel_df, cities_df, "ordinal").select(
        *DAY_KEY, *MEASUREMENT_COLUMNS, "ordinal", "row_no"
    )
    return write_csv_table(
        output_df, f"{output_root}/workbook_panel", order=["ordinal", "obs_date"]
    ).read()


def write_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each city's daily history as a workbook, newest day first, and return the contents of the files.

    Files are written to ``city_workbooks``. A restart skips cities that already have one. A failure in one city does
    not block the others, and the ``workbook_outcomes`` table records the result for each city.
    """
    output_root = resolve_output_dir(spark, output_dir)
    workbook_dir = f"{output_root}/city_workbooks"
    outcomes_store = write_table(
        write_workbook_dir(air_days(spark, data_dir), workbook_dir),
        f"{output_root}/workbook_outcomes",
    )
    if failure_count := outcomes_store.read("outcome = 'failed'").count():
        log.warning(
            "%d cities got no workbook; %s has the reasons",
            failure_count,
            outcomes_store.path,
        )
    raw_df = read_workbook_dir(spark, workbook_dir).filter("sheet_row IS NOT NULL")
    typed_columns = {
        "city": file_name_to_city("file_name"),
        "obs_date": expr("date(date_text)"),
        "aqi": expr("int(aqi)"),
    }
    return raw_df.withColumns(typed_columns).select(
        *DAY_KEY, *AIR_QUALITY_COLUMNS, "sheet_row"
    )

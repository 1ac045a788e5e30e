"""A point-in-time ledger of nightly forecasts, verified against actuals as they arrive.

Pending runs are not replayed sequentially. Each version of a daily record is valid for a range of runs, so a single
pass scores the entire backlog. Each night's files are parsed once and the parsed lines are persisted. Existing ledger
entries are read only if data has been delivered for their forecast date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    expr,
    get,
    greatest,
    lead,
    lit,
    struct,
    to_date,
    unix_date,
)

from plumecast.columns import (
    DAY_KEY,
    LOOK_BACK_ROWS,
    MEASUREMENT_COLUMNS,
    WEATHER_COLUMNS,
)
from plumecast.model.forecaster import CURRENT, Forecaster, load_model
from plumecast.model.forecasting import forecast_next_day
from plumecast.model.scoring import build_serving_inputs
from plumecast.operators.panel import forward_fill
from plumecast.operators.series import repartition_by_city, distinct_days
from plumecast.operators.versions import (
    DELIVERY_ORDER,
    delivered_lines_to_versions,
    stored_days_to_versions,
    get_latest_records,
)
from plumecast.plans.inputs import air_days
from plumecast.session import resolve_output_dir, ensure_min_parallelism
from plumecast.sources.daily_files import judge_daily_files
from plumecast.sources.layouts import column_layout, daily_layout
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table
from plumecast.sources.verdicts import filter_accepted

_ISSUED_FORECAST_COLUMNS = (
    "run_no",
    "city",
    "run_date",
    "forecast_date",
    "predicted",
    "forecast",
)


def nightly_forecast_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_run_date: date | None = None,
    model: str = CURRENT,
) -> DataFrame:
    """Add each night's point-in-time forecasts to the ledger and update entries with their actuals.

    Run 0 uses ``daily_air`` without any deliveries. Each later file landing date, up to ``last_run_date``, gets a run
    that also uses the files landed by then. Issued forecasts are immutable, but ``actual`` tracks later revisions.
    ``verified_run`` is the first run in which the actual was available. Each call resumes after the ledger's last run
    and updates the ledger in a single commit.
    """
    output_root = resolve_output_dir(spark, output_dir)
    ledger = Store(
        spark,
        f"{output_root}/forecast_ledger",
        column_layout("run_no"),
        order=["forecast_date", "city"],
    )
    first_run, prev_run_date = _get_next_run(ledger)
    prev_run = max(first_run - 1, 0)
    landed_date = to_date("landed_at")
    is_due = landed_date <= (last_run_date or date.max)
    files = read_table(spark, data_dir, "daily_files").filter(is_due)
    run_dates = sorted(
        run_date
        for (run_date,) in files.select(landed_date).distinct().collect()
        if run_date > prev_run_date
    )
    if not (runs := range(first_run, prev_run + len(run_dates) + 1)):
        return ledger.read()

    run_dates_col = lit(run_dates).cast("array<date>")
    # Data available to earlier runs is also available to the first new run.
    known_from = greatest(
        prev_run + array_position(run_dates_col, landed_date).cast("int"),
        lit(first_run),
    )
    lines = (
        _load_delivered_lines(files, output_root, first_run)
        .filter(is_due)
        .withColumn("known_from", known_from)
    )
    delivered_versions = lines.drop("parsed_for")
    stored_versions = stored_days_to_versions(air_days(spark, data_dir)).withColumn(
        "known_from", lit(first_run)
    )
    weather = read_table(spark, data_dir, "daily_weather")
    forecaster = load_model(spark, data_dir, model)
    forecasts = compute_forecasts_by_run(
        stored_versions.unionByName(delivered_versions), weather, forecaster, runs
    )
    dated_forecasts = forecasts.withColumn(
        "run_date", get(run_dates_col, col("run_no") - prev_run - 1)
    )
    entries = dated_forecasts.withColumns(
        dict.fromkeys(["verified_run", "actual"], lit(None).cast("int"))
    )
    if first_run:
        delivered_dates = lines.filter(
            f"parsed_for = {first_run} OR date(landed_at) > '{prev_run_date}'"
        ).select("obs_date")
        affected_dates = [
            obs_date for (obs_date,) in delivered_dates.distinct().collect()
        ]
        entries = entries.unionByName(
            ledger.read(col("forecast_date").isin(affected_dates)).drop("error")
        )
    return ledger.upsert(
        _get_new_or_revised_entries(entries, delivered_versions, first_run),
        ["run_no", "city"],
    ).read()


def _get_next_run(ledger: Store) -> tuple[int, date]:
    """Return the next run number and the date of the previous run."""
    if (
        not ledger.exists
        or (last_run := ledger.scan().agg(F.max("run_no")).first()[0]) is None
    ):
        return 0, date.min
    return (
        last_run + 1,
        ledger.read(f"run_no = {last_run}").first().run_date or date.min,
    )


def _load_delivered_lines(files: DataFrame, output_dir: str, run_no: int) -> DataFrame:
    """Return the accepted lines of all files, each tagged with the run that parsed it (``parsed_for``).

    Only landing dates with new files are parsed, so a date is reparsed if another file has landed on it.
    """
    spark = files.sparkSession
    lines_store = Store(spark, f"{output_dir}/ledger_lines", daily_layout("landed_at"))
    parsed_files_store = Store(spark, f"{output_dir}/ledger_files", lines_store.layout)
    file_listing = files.select("file_id", "landed_at")
    pending_partitions = lines_store.parts_of(
        file_listing.join(parsed_files_store.read(), "file_id", "left_anti")
        if parsed_files_store.exists
        else file_listing
    )
    files_to_parse = lines_store.layout.label(files).filter(
        lines_store.within(pending_partitions)
    )
    if pending_partitions:
        # Unlike the date list, a predicate on landed_at itself can be pushed down to skip the contents of older files.
        files_to_parse = files_to_parse.filter(
            f"landed_at >= TIMESTAMP_NTZ '{pending_partitions[0][0]}'"
        )
    versions = delivered_lines_to_versions(
        filter_accepted(judge_daily_files(ensure_min_parallelism(files_to_parse)))
    )
    lines_store.replace_parts(versions.withColumn("parsed_for", lit(run_no)))
    parsed_files_store.replace_parts(files_to_parse.select(file_listing.columns))
    return lines_store.read()


def compute_forecasts_by_run(
    versions: DataFrame, weather: DataFrame, model: Forecaster, runs: range
) -> DataFrame:
    """Compute a forecast per city and run, using the record ``versions`` available as of that run (``known_from``)."""
    latest_versions = get_latest_records(
        versions, [*DAY_KEY, "known_from"], DELIVERY_ORDER
    )
    with_weather = repartition_by_city(
        latest_versions.join(distinct_days(weather), list(DAY_KEY), "left")
    )
    superseded_at_run = lead("known_from", default=runs.stop).over(
        Window.partitionBy(*DAY_KEY).orderBy("known_from")
    )
    pruned_versions = _prune_versions_to_lookback(
        with_weather, model.steps + LOOK_BACK_ROWS, runs.start
    ).withColumn("replaced", superseded_at_run)
    versions_by_run = pruned_versions.withColumn(
        "run_no", expr("explode(sequence(known_from, replaced - 1))")
    )
    # Treat each (run_no, city) pair as a separate series from here on.
    series = repartition_by_city(
        versions_by_run.select(
            struct("run_no", "city").alias("city"), "obs_date", *MEASUREMENT_COLUMNS
        )
    )
    forecasts = forecast_next_day(
        build_serving_inputs(forward_fill(series, WEATHER_COLUMNS), model), model
    )
    return forecasts.select("city.*", *forecasts.columns[1:])


def _prune_versions_to_lookback(
    versions: DataFrame, lookback_rows: int, first_run: int
) -> DataFrame:
    """Keep versions that may fall in a run's last ``lookback_rows`` rows or supply their forward-filled weather.

    Days are never deleted, so a row that is older than the first run's lookback window is too old for every run.
    """
    date_desc_window = Window.partitionBy("city").orderBy(unix_date("obs_date").desc())
    later_dates_window = date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    in_first_run = col("known_from") == first_run
    flagged_versions = versions.withColumn(
        "is_old", count_if(in_first_run).over(later_dates_window) >= lookback_rows
    )
    is_required = ~col("is_old")
    for name in WEATHER_COLUMNS:
        has_value = col(name).isNotNull()
        is_required |= has_value & (
            count_if(in_first_run & col("is_old") & has_value).over(later_dates_window)
            == 0
        )
    return flagged_versions.withColumn("matters", is_required).filter("matters")


def _get_new_or_revised_entries(
    entries: DataFrame, delivered_versions: DataFrame, first_run: int
) -> DataFrame:
    """Return new entries and existing entries whose actual arrived or changed, with the latest actuals and errors."""
    latest_versions = get_latest_records(
        delivered_versions, DAY_KEY, DELIVERY_ORDER, known_from=F.min("known_from")
    )
    actuals = latest_versions.selectExpr(
        "city", "obs_date AS forecast_date", "known_from", "aqi"
    )
    with_actuals = entries.join(actuals, ["city", "forecast_date"], "left")
    changed_entries = with_actuals.filter(
        f"run_no >= {first_run} OR (aqi IS NOT NULL AND NOT aqi <=> actual)"
    )
    verified_run_expr = "coalesce(verified_run, known_from) AS verified_run"
    return changed_entries.selectExpr(
        *_ISSUED_FORECAST_COLUMNS,
        verified_run_expr,
        "aqi AS actual",
        "predicted - aqi AS error",
    )

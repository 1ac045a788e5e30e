"""Validation helpers. Readers tag each input record with a ``verdict``: ``ok`` or the rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when

from plumecast.sources.layouts import daily_layout
from plumecast.sources.store import Store

OK = "ok"


def first_failed_check(**checks: Column) -> Column:
    """Build the ``verdict`` column: the name of the first check that is false or null, or ``ok`` if all pass."""
    failures = [
        when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    ]
    return coalesce(*failures, lit(OK)).alias("verdict")


def select_without_pushdown(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` through a one-row generator to block predicate pushdown.

    Pushing a filter through a plain projection duplicates the parsing expressions it depends on. Filters cannot be
    pushed through a generator, so the text is parsed only once regardless of downstream filters.
    """
    return df.select(inline(array(struct(*columns))))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(f"verdict = '{OK}'")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(f"verdict != '{OK}'")


def write_quarantine(
    rejected_df: DataFrame,
    output_dir: str,
    table_name: str,
    key_column: str,
    landed_at_column: str,
) -> None:
    """Merge an input table's rejected rows into its quarantine table, deduplicating redelivered rows."""
    store = Store(
        rejected_df.sparkSession,
        f"{output_dir}/quarantine/{table_name}",
        daily_layout(landed_at_column),
    )
    store.merge(rejected_df, [key_column], DataFrame.distinct)

"""Distributed running totals, also used for ranking, over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, spark_partition_id, struct

from plumecast.session import checkpoint_reliably


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` into roughly equal slices, adding the partition ID as ``slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent across downstream uses.
    """
    return checkpoint_reliably(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def with_running_totals(
    sliced: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of each measure within its group, including the current row.

    Each slice computes a local cumulative sum and adds the total of the preceding slices as an offset. Only the
    subtotals, one per slice and group, are sorted across slices.
    """
    slice_keys = [*by, "slice"]
    subtotals = sliced.groupBy(*slice_keys).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        struct(*slice_keys).alias("place"),
        struct(
            *[
                nvl(F.sum(name).over(offset_window), lit(0)).alias(name)
                for name in measures
            ]
        ).alias("carried"),
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(measure).over(slice_window) + col(f"carried.{name}")
        for name, measure in measures.items()
    }
    with_offsets = sliced.withColumn("place", struct(*slice_keys)).join(
        offsets, "place"
    )
    return with_offsets.withColumns(totals).drop("place", "carried")

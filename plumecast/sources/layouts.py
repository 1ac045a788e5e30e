"""Partition layouts for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.session import get_key_partition_count

# Months of history assumed when sizing the monthly bucket layout.
_TYPICAL_MONTH_COUNT = 36


@dataclass(frozen=True)
class PartitionLayout:
    """Partition ``columns`` mapped to their SQL expressions. Hash bucket layouts also set ``key`` and ``buckets``."""

    columns: dict[str, str] = field(default_factory=dict)
    key: str | None = None
    buckets: int | None = None

    @property
    def derived(self) -> list[str]:
        """Names of the partition columns that are computed rather than present in the input."""
        return [name for name, expr in self.columns.items() if name != expr]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns."""
        return (
            df.withColumns({name: F.expr(self.columns[name]) for name in self.derived})
            if self.derived
            else df
        )

    def arrange(self, df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
        """Add partition columns, repartition and sort by ``order``. Large days or months are split across tasks."""
        if not self.columns:
            return df.orderBy(*order) if order else df
        if self.key:
            # Buckets use Spark's shuffle hash, so the output of a window over the key needs no further shuffle.
            partitioned_df = self.label(df).repartition(self.buckets, self.key)
        else:
            partitioned_df = self.label(df).hint("rebalance", *self.columns)
        return partitioned_df.sortWithinPartitions(*self.columns, *order)


def hash_bucket_layout(spark: SparkSession, key: str = "city") -> PartitionLayout:
    """Partition by a hash ``bucket`` of ``key``. One directory per key would create millions of small files."""
    num_buckets = get_key_partition_count(spark)
    return PartitionLayout(
        {"bucket": f"pmod(hash({key}), {num_buckets})"}, key, num_buckets
    )


def daily_layout(time_column: str) -> PartitionLayout:
    """Partition by calendar day (``part_day``), for feeds that arrive roughly in time order."""
    return PartitionLayout({"part_day": f"date({time_column})"})


def get_buckets_per_month(spark: SparkSession) -> int:
    """Return the number of hash buckets per month."""
    return max(1, get_key_partition_count(spark) // _TYPICAL_MONTH_COUNT)


def monthly_bucket_layout(
    spark: SparkSession, time_column: str, key: str = "city"
) -> PartitionLayout:
    """Partition by month start (``part_month``) and a ``bucket`` of ``key``. Only large sessions use several buckets."""
    num_buckets = get_buckets_per_month(spark)
    return PartitionLayout(
        {
            "part_month": f"trunc(date({time_column}), 'month')",
            "bucket": f"pmod(hash({key}), {num_buckets})",
        }
    )


def column_layout(*columns: str) -> PartitionLayout:
    """Partition by existing columns."""
    return PartitionLayout({name: name for name in columns})

"""Stores of daily rows partitioned by city or by month, and readers that use partition pruning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit

from plumecast.operators.series import repartition_by_city
from plumecast.session import cached
from plumecast.sources.layouts import hash_bucket_layout, monthly_bucket_layout
from plumecast.sources.store import PartitionValues, Store


def open_city_store(
    spark: SparkSession, path: str, newest_first: bool = False
) -> Store:
    """Open a store of daily rows bucketed by city and sorted by city and date."""
    return Store(
        spark,
        path,
        hash_bucket_layout(spark),
        ["city", desc("obs_date") if newest_first else "obs_date"],
    )


def read_city_rows(store: Store, cities_df: DataFrame) -> DataFrame:
    """Read the given cities from a city store. Dynamic partition pruning skips buckets that contain none of them."""
    city_keys_df = cities_df.select("city")
    # Dynamic partition pruning requires a filter on this side of the join. There is at most one row per bucket.
    buckets_df = broadcast(
        store.layout.label(city_keys_df).groupBy("bucket").count().filter("count > 0")
    )
    return (
        store.scan()
        .join(buckets_df, "bucket", "left_semi")
        .join(city_keys_df, "city", "left_semi")
        .drop("bucket")
    )


def open_month_store(spark: SparkSession, path: str) -> Store:
    """Open a store of daily rows partitioned by month, so that adding new days does not rewrite earlier months."""
    return Store(
        spark, path, monthly_bucket_layout(spark, "obs_date"), ["city", "obs_date"]
    )


class SeriesStore(Store):
    """A month-partitioned store for updates that may affect every month. Keys must include the city.

    Each row is shuffled at most once, by city. Each task then resolves conflicts and writes its own file per month.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, monthly_bucket_layout(spark, "obs_date"), ["city", "obs_date"]
        )

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        resolve_conflicts: Callable[[DataFrame], DataFrame],
    ) -> list[PartitionValues]:
        """Merge rows as in ``Store.merge``. ``resolve_conflicts`` must be idempotent."""
        with cached(df):
            return self._rewrite(
                df,
                lambda existing_df: resolve_conflicts(
                    repartition_by_city(resolve_conflicts(df).unionByName(existing_df))
                ),
            )

    def upsert(
        self, df: DataFrame, key: Sequence[str], scope: DataFrame | None = None
    ) -> Store:
        """Upsert rows as in ``Store.upsert``."""
        if scope is not None:
            return super().upsert(df, key, scope)

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            combined_df = df.withColumn("_is_new", lit(True)).unionByName(
                existing_df.withColumn("_is_new", lit(False))
            )
            flagged_df = repartition_by_city(combined_df).withColumn(
                "_has_new", F.max("_is_new").over(Window.partitionBy(*key))
            )
            return flagged_df.filter("_is_new = _has_new").select(df.columns)

        self._rewrite(df, apply_upsert)
        return self

    def _rewrite(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> list[PartitionValues]:
        if not self.exists:
            return self.replace_parts(transform(df.limit(0)))
        if partitions := self.parts_of(df):
            self.replace_parts(
                transform(self.read(self.within(partitions))), partitions
            )
        return partitions

    def _arrange(self, df: DataFrame) -> DataFrame:
        return repartition_by_city(self.layout.label(df)).sortWithinPartitions(
            *self.layout.columns, *self._order
        )


def month_partition_filter(
    store: Store, start_dates_df: DataFrame, earlier: bool = False
) -> Column:
    """Build a partition filter for each city's months from its ``since`` date onward, or up to it if ``earlier``."""
    partition_values_df = store.layout.label(
        start_dates_df.withColumnRenamed("since", "obs_date")
    )
    agg_func, comparison_op = ("max", "<=") if earlier else ("min", ">=")
    month_bounds = (
        partition_values_df.groupBy("bucket")
        .agg(expr(f"string({agg_func}(part_month))"))
        .collect()
    )
    return expr(
        " OR ".join(
            f"bucket = {bucket} AND part_month {comparison_op} '{month}'"
            for bucket, month in month_bounds
        )
        or "false"
    )


def read_days_since(store: Store, start_dates_df: DataFrame) -> DataFrame:
    """Read each city's rows on or after its ``since`` date from a month-partitioned store."""
    return (
        store.read(month_partition_filter(store, start_dates_df))
        .join(start_dates_df, "city")
        .filter("obs_date >= since")
        .drop("since")
    )

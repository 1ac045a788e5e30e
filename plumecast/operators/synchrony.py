"""How closely the cities of a province move together.

Days are never joined pair by pair. A province is cut into blocks of cities, and each tile of two blocks is compared
in one task by matrix products. A large province thus becomes many tiles of the same size as a small one's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from plumecast.operators.components import connected_components
from plumecast.session import materialize_table

CITIES_PER_BLOCK = 256
MIN_COMMON_DAYS = 30


def _group_into_tiles(
    days: DataFrame, cities: DataFrame, block_cities: int
) -> GroupedData:
    """One group per province and two of its blocks, with one row for the series of each of their cities."""
    blocks = cities.groupBy("province").agg(
        expr(f"ceil(count(*) / {block_cities}) AS blocks")
    )
    members = cities.join(materialize_table(blocks), "province").withColumn(
        "block", expr("pmod(xxhash64(city), blocks)")
    )
    points = days.groupBy("city").agg(
        expr("collect_list(struct(unix_date(obs_date) AS day, aqi)) AS points")
    )
    series = points.selectExpr("city", "points.day AS days", "points.aqi AS values")
    copies = series.join(members, "city").selectExpr(
        "province",
        "city",
        "ordinal",
        "days",
        "values",
        "block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    placed = copies.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return placed.groupBy("province", "low", "high")


@dataclass(frozen=True)
class _TileCorrelation:
    """The cities at the rows ``left`` of a tile against those at ``right``; matrices have that shape."""

    left: np.ndarray
    right: np.ndarray
    values: np.ndarray
    common_days: np.ndarray
    r: np.ndarray
    eligible: np.ndarray


def _pivot_to_matrix(days: pa.ListArray, values: pa.ListArray) -> np.ndarray:
    """The index by city and date, NaN where there is none. A date that only one city has gets no column."""
    _, date, holders = np.unique(
        days.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    shared = holders > 1
    grid = np.full((len(days), shared.sum()), np.nan)
    kept = shared[date]
    city = pc.list_parent_indices(days).to_numpy()
    column = np.cumsum(shared)[date] - 1
    grid[city[kept], column[kept]] = values.flatten().to_numpy()[kept]
    return grid


def _correlate_tile(tile: pa.Table, min_common_days: int) -> _TileCorrelation:
    values = _pivot_to_matrix(
        tile["days"].combine_chunks(), tile["values"].combine_chunks()
    )
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    # Small whole numbers add up exactly, so a constant series has a variation of exactly zero.
    level = np.nan_to_num(
        values - np.fmin.reduce(values, axis=1, keepdims=True, initial=np.inf)
    )
    present = np.isfinite(values).astype(np.float64)
    x = level[left]
    y = level[right].T
    has_x = present[left]
    has_y = present[right].T
    count = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    variation = (count * (x**2 @ has_y) - sum_x**2) * (
        count * (has_x @ y**2) - sum_y**2
    )
    r = (count * (x @ y) - sum_x * sum_y) / np.sqrt(
        np.where(variation > 0, variation, np.nan)
    )
    eligible = count >= min_common_days
    return _TileCorrelation(
        left,
        right,
        values,
        count,
        r.clip(-1, 1),
        np.triu(eligible, 1) if low == high else eligible,
    )


def city_synchrony(
    days: DataFrame,
    cities: DataFrame,
    min_common_days: int = MIN_COMMON_DAYS,
    block_cities: int = CITIES_PER_BLOCK,
) -> DataFrame:
    """Correlation and mean absolute gap of the index for two cities of a province, over the dates that both have.

    The result itself grows with the square of a province's size. ``closest_cities`` and ``airshed_groups`` do not.
    """

    def measure(tile: pa.Table) -> pa.Table:
        compared = _correlate_tile(tile, min_common_days)
        others = compared.values[compared.right]
        gaps = np.array(
            [
                np.nansum(np.abs(others - compared.values[row]), axis=1)
                for row in compared.left
            ]
        )
        cell = np.nonzero(compared.eligible)
        one = compared.left[cell[0]]
        other = compared.right[cell[1]]
        ordinal = tile["ordinal"].to_numpy()
        in_order = ordinal[one] < ordinal[other]
        return pa.table(
            {
                "city_a": tile["city"].take(np.where(in_order, one, other)),
                "city_b": tile["city"].take(np.where(in_order, other, one)),
                "province": tile["province"].take(one),
                "common_days": compared.common_days[cell].astype(np.int64),
                "r": pa.array(compared.r[cell], from_pandas=True),
                "mean_abs_gap": gaps.reshape(compared.r.shape)[cell]
                / compared.common_days[cell],
            }
        )

    return _group_into_tiles(days, cities, block_cities).applyInArrow(
        measure,
        "city_a string, city_b string, province string, common_days bigint, r double, mean_abs_gap double",
    )


def closest_cities(
    days: DataFrame,
    cities: DataFrame,
    partners: int = 3,
    min_common_days: int = MIN_COMMON_DAYS,
    block_cities: int = CITIES_PER_BLOCK,
) -> DataFrame:
    """For each city, the ``partners`` cities of its province with whose index its own correlates most, by ``rank``.

    Correlations that agree in nine decimals tie, and then the earlier listed city wins. A pair without a correlation,
    because it has too few common days or a constant series, does not count. A tile reports only each city's best
    partners within it, so the result is exact although most pairs never leave their task.
    """
    if partners < 1:
        raise ValueError("expected at least one partner")

    def shortlist(tile: pa.Table) -> pa.Table:
        compared = _correlate_tile(tile, min_common_days)
        cell = np.nonzero(compared.eligible & np.isfinite(compared.r))
        ends = compared.left[cell[0]], compared.right[cell[1]]
        one = np.concatenate(ends)
        other = np.concatenate(ends[::-1])
        r = np.tile(compared.r[cell], 2)
        closeness = r.round(9)
        ordinal = tile["ordinal"].to_numpy()[other]
        order = np.lexsort((ordinal, -closeness, one))
        best = order[
            np.arange(len(order)) - np.searchsorted(one[order], one[order]) < partners
        ]
        return pa.table(
            {
                "city": tile["city"].take(one[best]),
                "partner": tile["city"].take(other[best]),
                "common_days": np.tile(compared.common_days[cell], 2)[best].astype(
                    np.int64
                ),
                "r": r[best],
                "closeness": closeness[best],
                "ordinal": ordinal[best],
            }
        )

    shortlists = _group_into_tiles(days, cities, block_cities).applyInArrow(
        shortlist,
        "city string, partner string, common_days bigint, r double, closeness double, ordinal bigint",
    )
    rank = (
        "row_number() OVER (PARTITION BY city ORDER BY closeness DESC, ordinal) AS rank"
    )
    return shortlists.selectExpr("city", rank, "partner", "common_days", "r").where(
        col("rank") <= partners
    )


def _propagate_min_labels(
    labels: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Spread the smaller label along the edges ``one``-``other`` until both ends of every edge agree."""
    labels = labels.copy()
    while (labels[one] != labels[other]).any():
        np.minimum.at(labels, one, labels[other])
        np.minimum.at(labels, other, labels[one])
    return labels


def airshed_groups(
    days: DataFrame,
    cities: DataFrame,
    min_r: float = 0.75,
    min_common_days: int = MIN_COMMON_DAYS,
    block_cities: int = CITIES_PER_BLOCK,
) -> DataFrame:
    """Group the cities of each province that chains of correlations of ``min_r`` or more connect.

    A tile reports one row per city, with its number of links and the first city that it reaches within the tile,
    so pairs never leave the task. Joining those partial groups gives the whole ones.
    """

    def link(tile: pa.Table) -> pa.Table:
        compared = _correlate_tile(tile, min_common_days)
        cell = np.nonzero(compared.eligible & (compared.r >= min_r))
        one = compared.left[cell[0]]
        other = compared.right[cell[1]]
        ordinal = tile["ordinal"].to_numpy()
        links = np.bincount(np.concatenate([one, other]), minlength=len(tile))
        reached = _propagate_min_labels(ordinal, one, other)
        return pa.table({"a": ordinal, "b": reached, "links": links}).filter(links > 0)

    linked = materialize_table(
        _group_into_tiles(days, cities, block_cities).applyInArrow(
            link, "a bigint, b bigint, links bigint"
        )
    )
    degrees = linked.groupBy(col("a").alias("ordinal")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(linked).withColumnRenamed("node", "ordinal")
    members = cities.join(roots, "ordinal", "left").selectExpr(
        "city", "ordinal", "coalesce(root, ordinal) AS root"
    )
    groups = members.groupBy("root").agg(
        expr("min_by(city, ordinal) AS group_city"), expr("count(*) AS size")
    )
    grouped = members.join(degrees, "ordinal", "left").join(
        materialize_table(groups), "root"
    )
    return grouped.selectExpr(
        "city", "group_city", "size AS group_size", "coalesce(links, 0) AS links"
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from plumecast.session import materialize_table

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to its ``root``, the smallest node in its component. Roots are omitted.

    Long chains shrink geometrically with each iteration. Neighbours are only aggregated, never collected, and both
    sides of every join are materialized so that Spark can split the skewed partition of a high-degree node across tasks.
    """
    links = materialize_table(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    # The edge count never grows, so one partition count suits every iteration and avoids writing small files.
    num_partitions = links.count() // EDGES_PER_TASK + 1
    while not _is_star_forest(links):
        for star_step in (_large_star, _small_star):
            lowest = materialize_table(
                links.groupBy("node")
                .agg(F.min("root").alias("lowest"))
                .coalesce(num_partitions)
            )
            links = materialize_table(
                star_step(links, lowest).distinct().coalesce(num_partitions)
            )
    return links


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, given by ``lowest``."""
    joined_df = links.join(lowest.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood, given by ``lowest``."""
    return links.join(lowest, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no root has any."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        expr("count_if(points) AS outgoing"), expr("count(*) AS degree")
    )
    return degrees_df.filter("outgoing > 0 AND degree > 1").isEmpty()

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step adds edges, both pre-aggregate with ``min`` before the shuffle, and adaptive query execution splits
the skewed joins on high-degree nodes. Each iteration is materialized, so executor loss costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import lookup
from ledgerloom.workspace import materialize, materialize_and_count


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, return each connected ``node`` with its component's minimum as ``root``."""
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (node, lesser)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("lesser").alias("lowest"), F.count("*").alias("degree")
        )
        nodes, unconverged_count = materialize_and_count(
            nodes, "lowest IS NOT NULL AND degree > 1"
        )
        if not unconverged_count:
            return nodes.selectExpr("node", "coalesce(lowest, node) AS root")
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges,
        nodes.selectExpr("node AS parent", "lowest").filter("lowest IS NOT NULL"),
        ["parent"],
    )
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    return lookup(edges, min_parents, ["child"]).selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    )

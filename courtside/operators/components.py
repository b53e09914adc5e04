"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink geometrically and
the number of edges never grows. Each node's minimum neighbour is aggregated and joined back, so no neighbourhood
is collected in a single task, even for the root of a giant component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import lookup
from courtside.scratch import LoopState


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` must have two id columns. Roots, including isolated nodes, get no row of their own.
    """
    state = LoopState(edges.sparkSession, "components")
    directed_edges = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    links, _ = state.replace(directed_edges.distinct())
    unchanged_steps = 0
    while unchanged_steps < 2:
        for step in (_large_star, _small_star):
            merged = (
                step(links)
                .groupBy("node", "root")
                .agg(F.bool_or("moved").alias("moved"))
            )
            links, metrics = state.replace(merged, moved=F.count_if("moved"))
            unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
            if unchanged_steps == 2:
                break
    return links.select("node", "root")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    return lookup(links, _min_neighbours(links), {"root": "node"}, "left").selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    return lookup(links, _min_neighbours(links), ["node"], "left").selectExpr(
        "if(root = smallest, node, root) AS node",
        "smallest AS root",
        "root <> smallest AS moved",
    )

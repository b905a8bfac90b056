"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least

from driftload.operators.skew import join_lookup
from driftload.sources.scratch import IterationStager


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the component's smallest node. Roots and isolated nodes have no output row.

    Each iteration makes a node's smallest neighbour its parent, shortcuts it to its grandparent
    and moves its other edges to the parents (Liu and Tarjan, "Simple concurrent connected
    components algorithms", 2022). Path lengths halve each iteration, the edge list never grows,
    and no task collects a node's neighbours, so it scales to giant components and high-degree nodes.
    """
    stager = IterationStager()
    edges = stager.stage(_orient_edges(edge_list, *edge_list.columns).distinct())
    while True:
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        joined = join_lookup(edges, parents.toDF("target", "above"), ["target"], "left")
        joined = join_lookup(joined, parents, ["node"])
        updated_edges = joined.selectExpr(
            "if(target = parent, node, parent) AS one",
            "nvl(above, target) AS other",
            "target != parent OR above IS NOT NULL AS moved",
        )
        progress = Observation()
        edges = stager.stage(
            _orient_edges(updated_edges, "one", "other", "moved")
            .groupBy("node", "target")
            .agg(bool_or("moved").alias("moved"))
            .observe(progress, bool_or("moved").alias("moved"))
            .drop("moved")
        )
        if not progress.get.get("moved"):
            return edges.withColumnRenamed("target", "root")


def _orient_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Drop self-loops and direct each edge from the larger ``node`` to the smaller ``target``."""
    return edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("target"),
        *extra_cols
    )

"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from modelkeel.operators.joins import null_safe_join
from modelkeel.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for the nodes of a two-column edge list.

    The smallest id in each component has no output row. Edges point from the larger id to the smaller. Each iteration
    links a node's other targets to its smallest one, then applies pointer jumping, until every component is a star.
    Long chains halve in each iteration. To tolerate skew, a node's neighbours are never collected in one place: minima
    are partially aggregated before the shuffle, and both sides of each join are plain shuffles, which adaptive query
    execution can split on a hot key.
    """
    src, dst = map(col, edge_list.columns)
    edges = edge_list.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("target")
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        relinked = null_safe_join(edges, parents, ["node"], "inner").selectExpr(
            "if(target = parent, node, target) AS child",
            "parent AS node",
            "target != parent AS moved",
        )
        compressed = null_safe_join(relinked, parents, ["node"]).selectExpr(
            "child AS node",
            "coalesce(parent, node) AS target",
            "moved OR parent IS NOT NULL AS moved",
        )
        next_edges = materialize(
            compressed.groupBy("node", "target").agg(F.max("moved").alias("moved")),
            "edges",
        )
        edges = next_edges.drop("moved")
        if not next_edges.where("moved").count():
            return edges.toDF("doc_id", "component_id")

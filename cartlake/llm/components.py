"""Connected components labelled by minimum node ID, using hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cartlake.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, root)`` with ``root < node``.

    A node's parent is its smallest neighbour. Each iteration shortcuts the parent edge to the grandparent and
    reattaches the node's other edges to the parent. Near-star graphs converge in two or three iterations, and chains
    in O(log n). Component roots get no output row. No aggregation reuses the joins' partitioning, so Spark can split
    the skewed partition of a high-degree root.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        new_dst = coalesce("above", "root")
        updated_edges = joined.filter(new_src != new_dst).select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
            ((new_src != col("node")) | (new_dst != col("root"))).alias("moved"),
        )
        edges = materialize(
            updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")

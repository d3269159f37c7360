"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import new_work_path


def _to_smallest(edges: DataFrame, node: str, neighbours: DataFrame) -> DataFrame:
    """Each row of ``edges`` with ``near``, the smallest of its ``node`` and that one's ``neighbours``."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("near")).withColumnRenamed("a", "node")
    return edges.join(smallest, edges[node] == smallest["node"]).withColumn("near", F.least(node, "near"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each round moves edges in two steps.  First every node ties its larger neighbours to the
    smallest node that it touches, then it ties its smaller ones and itself to that node.
    This shortens long chains quickly; rounds end when every component is a star around its
    smallest node.  Both steps are written to the shared folder, so a lost executor costs
    one step at most.  An edge from a node to itself ties nothing and is left out.
    """
    spark = edges.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = new_work_path(spark, "components")
        df.filter("a <> b").write.parquet(path)
        return spark.read.parquet(path)

    # Of each edge, ``a`` is the larger node.
    tied = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = tied.union(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tied = written(_to_smallest(tied, "b", both).select("a", F.col("near").alias("b")))
        tied = written(_to_smallest(tied, "a", tied)
                       .select(F.explode(F.array("a", "b")).alias("a"), F.col("near").alias("b")).distinct())
        labels = (tied.union(tied.select("b", "b"))
                  .groupBy(F.col("a").alias("node"))
                  .agg(F.min("b").alias("component"), F.max("b").alias("other")))
        if labels.filter("component <> other").isEmpty():
            return labels.select("node", "component")

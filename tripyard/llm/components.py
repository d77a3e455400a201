"""Connected components of a graph given as pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.lineage import written


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs`` (a, b); the component is its smallest node.

    Each round links every node's larger neighbours, and then its smaller ones,
    to its smallest neighbour. That keeps components intact and turns each into a
    star around its smallest node; long chains halve in every round. Rows with
    a = b are ignored.
    """
    edges = pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("first")).select("high", F.least("high", "first").alias("first"))
        up = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("first").alias("low")).distinct()
        first = up.groupBy("high").agg(F.min("low").alias("first"))
        down = up.join(first, "high").where("low <> first").select(F.col("low").alias("high"), F.col("first").alias("low"))
        edges = written(down.unionByName(first.select("high", F.col("first").alias("low"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())

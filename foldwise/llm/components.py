"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.storage import stored


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Smallest node reachable from each node that has an edge: ``node, component``.

    Alternates two joins that hang every node's neighbours on its smallest neighbour
    until each component is a star around its smallest node. The number of steps grows
    with the logarithm of the longest path. Minima are taken before rows are shuffled,
    and the joins have one row per node on one side, so a node with very many edges is
    split between tasks. Edges with a null end and loops are ignored; repeated edges
    count once.
    """
    a, b = F.col(left), F.col(right)
    pairs = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    before = None
    while True:
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not after[0] or after == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before = after
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select("v", "m").union(least)
        pairs = stored(small.distinct().toDF("u", "v"), "edges")

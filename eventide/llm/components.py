"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_root


def components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node, component`` for every linked node; the component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, over to the smallest node it knows.  Every component turns into a star in about
    log(n) steps.  Each step is one grouped minimum and one join, and is written to the shared
    checkpoint folder.
    """
    work_root(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component")) \
        .where("node != component").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy("node").agg(F.min("component").alias("m")).select("node", F.least("node", "m").alias("m"))
        edges = both.where("component > node").join(smallest, "node").select(F.col("component").alias("node"), F.col("m").alias("component")).distinct()
        smallest = edges.groupBy("node").agg(F.min("component").alias("m"))
        joined = edges.join(smallest, "node")
        edges = joined.select(F.explode(F.array(F.struct("node", F.col("m").alias("component")),
                                                F.struct(F.col("component").alias("node"), F.col("m").alias("component")))).alias("e")) \
            .select("e.*").where("node != component").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now

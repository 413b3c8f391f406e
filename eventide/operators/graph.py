"""Connected components of an undirected graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts with its own id, takes the
smallest label among its neighbours, then the label of its label.  Each round is a pair of
joins and a grouped minimum; rounds stop when no label changes.  Every round's labels are
written as a reliable checkpoint in the shared work folder, which cuts the lineage (a lost
executor recomputes one round, not all of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """(node, component, size) for every node on at least one edge; ``component`` is the
    smallest node id of the component."""
    work_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter(
        F.col("a") != F.col("b")).distinct().checkpoint(eager=True)
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).select(
        F.col("a").alias("node"), "label").checkpoint(eager=True)
    for _ in range(max_rounds):
        nbr = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b").groupBy("a").agg(
            F.min("nl").alias("nl"))
        step = labels.join(nbr.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jump = step.alias("s").join(step.select(F.col("node").alias("l"), F.col("label").alias("ll")).alias("j"),
                                    F.col("s.label") == F.col("j.l"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("j.ll"), F.col("s.label"))).alias("label"))
        new = jump.checkpoint(eager=True)
        changed = new.alias("n").join(labels.alias("o"), "node").filter(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def weighted_page_rank(edges: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 0.005,
                       max_rounds: int = 500) -> DataFrame:
    """(node, rank) for every node on an edge of ``src, dst, weight``; ranks add up to 1.

    A node passes its rank on in proportion to the weights of the edges that leave it; nodes that none
    leaves pass theirs to all nodes alike.  Each round is written below ``folder``.  Rounds end when no
    rank moves by more than ``tolerance`` of the rank that every node has by itself, ``(1 - damping) / nodes``.
    All later moves together then add up to no more than that share of any rank, so every single rank, not
    just their sum, is within ``tolerance`` of the exact solution.
    """
    spark = edges.sparkSession
    edges.write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    leaving = weights.groupBy("src").agg(F.sum("weight").alias("total"))
    weights.join(leaving, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")).write.parquet(f"{folder}/shares")
    nodes = weights.select(F.col("src").alias("node")).union(weights.select("dst")).distinct()
    nodes.join(leaving.select(F.col("src").alias("node"), F.lit(True).alias("passes")), "node", "left").write.parquet(f"{folder}/nodes")
    shares, nodes = spark.read.parquet(f"{folder}/shares"), spark.read.parquet(f"{folder}/nodes")
    count, ending = nodes.agg(F.count("*"), F.count_if(F.col("passes").isNull())).first()
    if not count:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    own, held = (1 - damping) / count, ending / count
    ranks = nodes.withColumn("rank", F.lit(1 / count))
    for number in range(max_rounds):
        passed = (shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("rank")).alias("passed")))
        new = own + damping * (F.coalesce("passed", F.lit(0.0)) + held / count)
        ranks.join(passed, "node", "left").select("node", "passes", new.alias("rank"), F.abs(new - F.col("rank")).alias("move")).write.parquet(
            f"{folder}/round_{number}")
        ranks = spark.read.parquet(f"{folder}/round_{number}")
        move, held = ranks.agg(F.max("move"), F.coalesce(F.sum(F.when(F.col("passes").isNull(), F.col("rank"))), F.lit(0.0))).first()
        if move <= tolerance * own:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")

"""PageRank and core numbers of a graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, checkpoint_every: int = 10) -> DataFrame:
    """(node, rank) for the graph of distinct (src, dst) edges without self-loops.

    Uniform teleport; the mass of nodes without out-edges is spread uniformly
    over all nodes, so ranks sum to 1. Power iteration runs until the L1 change
    falls below `tol`; an error is raised if `max_iter` rounds do not get there.

    Edges, plus one zero-weight row per node that carries its previous rank
    and whether it has out-edges, are hash-partitioned by source once and
    reused. Each iteration joins them with the ranks and sums per target (Spark
    combines the sums map-side, so a much-mentioned node costs one row per
    task); it is one Spark job, which also returns the change and the dangling
    mass for the next round. Every `checkpoint_every` iterations the ranks are
    checkpointed to the session's checkpoint folder to cut the lineage, so the
    session needs one (`spark.checkpoint.dir`, see `postlytics.session`).
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
             .distinct()
             .join(outdeg.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                   "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    weighted = e.join(outdeg, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"),
        F.lit(False).alias("is_self"), F.lit(None).cast("boolean").alias("has_out"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                          F.lit(0.0).alias("w"), F.lit(True).alias("is_self"), "has_out")
    plan = (weighted.unionByName(selves).repartition("src")
            .persist(StorageLevel.MEMORY_AND_DISK))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    dangling = nodes.where(~F.col("has_out")).count() / n
    base = (1.0 - damping) / n
    previous = None
    for i in range(1, max_iter + 1):
        joined = plan.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        new = joined.groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("w")).alias("c"),
            F.max(F.when(F.col("is_self"), F.col("rank"))).alias("old"),
            F.max(F.when(F.col("is_self"), F.col("has_out"))).alias("has_out"))
        new = new.select("node", "old", "has_out",
                         (F.lit(base) + F.lit(damping) * (F.col("c") + F.lit(dangling / n)))
                         .alias("rank"))
        new = new.checkpoint() if i % checkpoint_every == 0 else new.persist(
            StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.select("node", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {stats['delta']} after {max_iter} rounds")
    plan.unpersist()
    return ranks


def core_numbers(edges: DataFrame) -> DataFrame:
    """(node, core) of the graph that links src and dst of every edge, in either direction.

    A node's core is the largest k for which it belongs to a set of nodes that each have
    at least k links within the set. Every node starts with its number of links and then,
    round by round, takes the largest k for which k of its neighbours have k or more. No
    number ever rises, so the rounds end when their sum stays the same. A node's
    neighbours are counted by number first, so a node with very many links is no burden.
    Each round is checkpointed to the session's checkpoint folder.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    links = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    cores = links.groupBy(F.col("src").alias("node")).agg(F.count("*").cast("int").alias("core")).checkpoint()
    total, before = cores.agg(F.sum("core")).first()[0], None
    at_least = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("core")))
    while total != before:
        around = links.join(cores.withColumnRenamed("node", "dst"), "dst") \
            .groupBy(F.col("src").alias("node"), "core").agg(F.count("*").alias("n"))
        cores = around.withColumn("core", F.least("core", at_least)).groupBy("node") \
            .agg(F.max("core").cast("int").alias("core")).checkpoint()
        total, before = cores.agg(F.sum("core")).first()[0], total
    return cores

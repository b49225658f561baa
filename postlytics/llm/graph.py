"""Connected components, and groups split into pieces that fit one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable vertex for each vertex that has links.

    `links` has the long columns `a` and `b`; the result has `vertex` and
    `component`. Each round points every larger neighbour of a vertex, then every
    smaller one, at the smallest neighbour, until all vertices point at the
    smallest of their component. The minimum is combined before each shuffle, so a
    vertex with very many links costs one row per task.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state.n:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")) \
                .union(edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("low")) \
            .select("v", F.least("v", "low").alias("low"))
        larger = both.filter("b > a").join(low, F.col("a") == F.col("v")) \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("low"))
        smaller = larger.join(low, F.col("a") == F.col("v")).select("a", "b", "low")
        edges = stored(smaller.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct(), "links")


def pair_of_parts(key: Column, parts: Column) -> Column:
    """Array of structs (i, j, side): the tasks that compare a row with its whole group.

    A group too large for one task is dealt into `parts` parts by a hash of `key`,
    and each pair of parts i <= j becomes one task. Side 0 rows belong to part i and
    side 1 rows to part j; a task with i = j compares its rows with each other.
    """
    own = F.pmod(F.xxhash64(key, F.lit(3)), parts.cast("long")).cast("int")
    other = F.sequence(F.lit(0), parts.cast("int") - 1)
    return F.transform(other, lambda o: F.struct(
        F.least(own, o).alias("i"), F.greatest(own, o).alias("j"),
        F.when(own <= o, 0).otherwise(1).alias("side")))

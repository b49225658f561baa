"""Sources mixed to target weights with hash thresholds instead of a sort.

Each source has a budget of words. A histogram of words by ranges of the
documents' hash values shows in which range the budget ends; only that range is
split further. The threshold found decides about every document by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
_BITS, _LEVELS = 12, 3  # each level splits a range of hash values into 4096


def word_count(text: Column) -> Column:
    """Words between blanks in the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   most: int = 3) -> DataFrame:
    """Words wanted from each source: columns source, source_size, target.

    `sizes` has source and source_size. Sources in code-point order, null last, have
    the weights in turn and share the total. A target stops at `most` times the
    source's size and the excess is shared again. This works on one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(most))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)),
        (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double"))
    # If all sources with less room per unit of weight are full, this level is left for the rest.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(by_room), F.lit(0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0)))
    return ranked.withColumn("room", limit / F.col("weight")).withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level")))
                    .over(everything)) \
        .select("source", "source_size",
                F.least(limit, F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", carried: tuple[str, ...] = ()) -> DataFrame:
    """How many words to take from each document so that the sources reach their targets.

    Returns the id, `size`, `source_size`, `target` and `taken`. Every document of a
    source is taken the same whole number of times, and those below the source's hash
    threshold once more; documents at the threshold itself give a part. Equal ids have
    equal hashes, so reruns agree. Documents without words give none. Columns named in
    `carried` are added as the struct `row`.
    """
    sized = stored(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col), 64 - _BITS * _LEVELS).alias("place"),
        *([F.struct(*carried).alias("row")] if carried else [])), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, most)
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    state = stored(targets.withColumn("rounds", rounds).withColumn(
        "left", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("edge", F.lit(0).cast("long")).withColumn("part", F.lit(0.0)), "targets")
    for level in range(_LEVELS):
        shift = _BITS * (_LEVELS - 1 - level)
        # `edge` is the range in which the budget ends, so far; only its documents are counted.
        inside = sized.alias("d").join(state.alias("s"), (
            F.col("d.source").eqNullSafe(F.col("s.source"))
            & (F.shiftright("place", shift + _BITS) == F.col("edge"))))
        histogram = inside.groupBy(F.col("s.source").alias("source"),
                                   F.shiftright("place", shift).alias("range")) \
            .agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
        ends = histogram.withColumn("before", before).alias("h").join(
            state.alias("s"), F.col("h.source").eqNullSafe(F.col("s.source"))) \
            .filter("before <= left and left < before + words") \
            .select("s.source", "s.source_size", "s.target", "s.rounds",
                    (F.col("left") - F.col("before")).alias("left"), F.col("range").alias("edge"),
                    ((F.col("left") - F.col("before")) / F.col("words")).alias("part"))
        state = stored(ends, "thresholds")
    chosen = targets.alias("t").join(state.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")),
                                     "left") \
        .select("t.source", "t.source_size", "t.target", rounds_of("t").alias("rounds"),
                F.coalesce("s.edge", F.lit(0)).alias("edge"),
                F.coalesce("s.part", F.lit(0.0)).alias("part"))
    more = F.when(F.col("place") < F.col("edge"), F.col("size")) \
        .when(F.col("place") == F.col("edge"), F.floor(F.col("size") * F.col("part"))).otherwise(0)
    return sized.alias("d").join(chosen.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))) \
        .select(F.col("id").alias(id_col), "size", "source_size", "target",
                (F.col("size") * F.col("rounds") + more).cast("long").alias("taken"),
                *(["row"] if carried else []))


def rounds_of(table: str) -> Column:
    """How often a source's target holds all of its words."""
    return F.floor(F.col(f"{table}.target") / F.greatest(f"{table}.source_size", F.lit(1)))

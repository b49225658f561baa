"""Keep a post's frame only if no other frame of the same post came shortly before it.

Time is divided into slots as long as the window. Of the frames of one post id in
one slot only the earliest can stay, and of all earlier slots only the latest
frame matters. So each task first reduces its frames to one row per post id and
slot, and a post id with very many frames stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_slot(posts: DataFrame, window_us: int) -> DataFrame:
    us = F.unix_micros("msg_ts")
    slot = F.call_function("div", us - F.pmod(us, F.lit(window_us)), F.lit(window_us))
    return posts.select(F.col("id_str"), slot.alias("slot"), F.struct(*posts.columns).alias("post"),
                        us.alias("us"))


def seen_times(posts: DataFrame, window_us: int) -> DataFrame:
    """First and last broker time, in microseconds, of each post id in each slot."""
    return _with_slot(posts, window_us).groupBy("id_str", "slot") \
        .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))


def first_frames(posts: DataFrame, seen: DataFrame, window_us: int) -> DataFrame:
    """The posts without another frame of the same id at most `window_us` before them.

    `posts` has id_str and the broker time msg_ts, which is never null. `seen` holds the
    `seen_times` of frames handled earlier; they drop frames but are not returned. Of
    frames with equal id and time one stays.
    """
    new = _with_slot(posts, window_us).select(
        "id_str", "slot", "post", F.col("us").alias("new_us"), F.col("us").alias("last_us"))
    old = seen.select("id_str", "slot", F.col("first_us").alias("old_us"), "last_us")
    slots = new.unionByName(old, allowMissingColumns=True).groupBy("id_str", "slot").agg(
        F.min_by("post", "new_us").alias("post"), F.min("new_us").alias("new_us"),
        F.min("old_us").alias("old_us"), F.max("last_us").alias("last_us"))
    before = F.lag("last_us").over(Window.partitionBy("id_str").orderBy("slot"))
    return slots.withColumn("before_us", before).where(
        F.col("new_us").isNotNull()
        & (F.col("old_us").isNull() | (F.col("old_us") > F.col("new_us")))
        & (F.col("before_us").isNull() | (F.col("new_us") - F.col("before_us") > window_us))) \
        .select("post.*")


def overtaken(first: DataFrame, new: DataFrame, window_us: int) -> DataFrame:
    """Frames found to be first that a frame of `new` precedes by at most `window_us`.

    `first` has id_str and first_seen, `new` holds the `seen_times` of frames that have
    arrived since. Only frames of the same or the next slot can be overtaken.
    """
    us = F.unix_micros("first_seen")
    slot = F.call_function("div", us - F.pmod(us, F.lit(window_us)), F.lit(window_us))
    stored = first.withColumn("us", us).withColumn("own_slot", slot).alias("f")
    reach = new.select("id_str", "slot", "first_us", "last_us", F.explode(F.array(
        F.col("slot"), F.col("slot") + 1)).alias("own_slot")).alias("n")
    before = F.when(F.col("n.slot") == F.col("f.own_slot"), F.col("first_us") < F.col("us")) \
        .otherwise(F.col("last_us") >= F.col("us") - window_us)
    return stored.join(reach, (F.col("f.id_str") == F.col("n.id_str"))
                       & (F.col("f.own_slot") == F.col("n.own_slot")) & before, "left_semi") \
        .select(first.columns)

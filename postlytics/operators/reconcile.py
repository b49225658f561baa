"""Compare the frames of a source with what an ingest stored of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.schemas import FRAME_KEY

# Neighbouring offsets are compared within blocks of this many, so that a topic
# partition of any length is spread over many tasks.
OFFSETS_PER_BLOCK = 1_000_000


def skipped_offsets(frames: DataFrame) -> DataFrame:
    """Add `skipped`: how many offsets are missing just before each distinct frame."""
    partition = ["topic", "kafka_partition"]
    blocked = frames.withColumn("block", F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK))
    before = (blocked.groupBy(*partition, "block").agg(F.max("msg_offset").alias("end"))
              .withColumn("before", F.lag("end").over(Window.partitionBy(*partition).orderBy("block")))
              .drop("end"))
    in_block = Window.partitionBy(*partition, "block").orderBy("msg_offset")
    return (blocked.withColumn("previous", F.lag("msg_offset").over(in_block))
            .join(before, [*partition, "block"])
            .withColumn("skipped", F.coalesce(
                F.col("msg_offset") - F.coalesce("previous", "before") - 1, F.lit(0)))
            .drop("block", "previous", "before"))


def reconcile(source: DataFrame, posts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Frames per topic partition and UTC day: how many exist, are stored, lost or doubled."""
    def counted(df: DataFrame, name: str, ts=F.lit(None).cast("timestamp")) -> DataFrame:
        ones = [F.lit(int(n == name)).alias(n) for n in ("rows", "posts", "rejects")]
        return df.select(*FRAME_KEY, ts.alias("msg_ts"), *ones)

    every = (counted(source, "rows", F.col("msg_ts")).unionByName(counted(posts, "posts"))
             .unionByName(counted(quarantine, "rejects")))
    per_frame = (every.groupBy(*FRAME_KEY)
                 .agg(F.min("msg_ts").alias("msg_ts"), *[F.sum(n).alias(n) for n in
                                                         ("rows", "posts", "rejects")])
                 .where("rows > 0"))
    kept = F.col("posts") + F.col("rejects")
    return (skipped_offsets(per_frame)
            .groupBy("topic", "kafka_partition", F.to_date("msg_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("frames"), F.sum(F.col("rows") - 1).alias("copies"),
                 F.count_if(F.col("posts") > 0).alias("stored"),
                 F.count_if(F.col("rejects") > 0).alias("quarantined"),
                 F.count_if(kept == 0).alias("lost"),
                 F.sum(F.greatest(kept - 1, F.lit(0))).alias("surplus"),
                 F.sum("skipped").alias("skipped_offsets")))

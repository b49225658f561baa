"""Distinct users of any range of hours, from small stored summaries instead of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.accounts import UNKNOWN_USER

# 2^14 registers: a standard error of 0.8%, in at most 16 KB an hour.
REGISTERS_LOG2 = 14


def hourly_users(posts: DataFrame) -> DataFrame:
    """One row per UTC hour with posts of known users: `hour` and `users`, a sketch of their ids.

    Summaries of further posts can simply be appended; several rows of one hour add up.
    """
    return (posts.where(F.col("created_ts").isNotNull() & (F.col("user_id") != UNKNOWN_USER))
            .groupBy(F.date_trunc("hour", "created_ts").alias("hour"))
            .agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("users")))


def calendar_ranges(summaries: DataFrame) -> DataFrame:
    """Every day and week (from Monday) that has posts, and the time from the first to the last hour."""
    hours = summaries.select("hour").distinct()
    spans = [hours.select(F.date_trunc(unit, "hour").alias("range_start"))
             .withColumn("range_end", F.col("range_start") + F.expr(f"INTERVAL 1 {unit}")) for unit in ("day", "week")]
    whole = hours.agg(F.min("hour").alias("range_start"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("range_end")) \
        .where("range_start IS NOT NULL")
    return spans[0].union(spans[1]).union(whole).distinct()


def users_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """About how many users posted in each range (range_start, range_end) of whole hours.

    Each user counts once per range. Ranges without posts are left out, equal ones given once.
    """
    last = F.col("range_end") - F.expr("INTERVAL 1 HOUR")
    hours = ranges.where("range_start < range_end").distinct() \
        .select("range_start", "range_end", F.explode(F.sequence("range_start", last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (hours.join(summaries, "hour").groupBy("range_start", "range_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))

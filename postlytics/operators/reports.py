"""Reports over the posts relation. Every report is one aggregation that Spark
combines map-side before the shuffle, so a hot key (one account posts a tenth
of everything) is pre-aggregated in each task and never gathered as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.text import text_length, word_count, words
from postlytics.functions.time import parse_created_at, time_slot


def count_rows(df: DataFrame, name: str = "posts") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key value; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def posts_per_hour(posts: DataFrame) -> DataFrame:
    """Posts per UTC hour slot 'yyyyMMdd:HH'; posts without a time form the NULL slot."""
    return count_by_key(posts.select(time_slot(F.col("created_at")).alias("time")), "time")


def avg_length_by_location(posts: DataFrame) -> DataFrame:
    """Mean text length in code points per exact location string (NULL and '' apart)."""
    return (posts.groupBy("user_location")
            .agg(F.avg(text_length(F.col("text")).cast("double")).alias("alen")))


def normalised_location(col: Column) -> Column:
    """A location folded for grouping: lower case, runs of blanks (space, tab,
    line breaks, form feed) made one space, and no blanks at either end. NULL
    stays NULL and '' stays ''."""
    return F.lower(F.trim(F.regexp_replace(col, "[ \t\n\r\f]+", " ")))


def avg_length_by_normalised_location(posts: DataFrame) -> DataFrame:
    """Mean text length and number of posts per normalised location."""
    return (posts.groupBy(normalised_location(F.col("user_location")).alias("user_location"))
            .agg(F.avg(text_length(F.col("text")).cast("double")).alias("alen"),
                 F.count(F.lit(1)).alias("posts")))


def avg_words_by_location(posts: DataFrame) -> DataFrame:
    """Mean whitespace-token count per exact location string."""
    return (posts.groupBy("user_location")
            .agg(F.avg(word_count(F.col("text")).cast("double")).alias("avg_words")))


def posts_per_user(posts: DataFrame) -> DataFrame:
    """Posts per user id; '0' stands for posts without a user id."""
    return count_by_key(posts, "user_id", "cnt")


def by_count_desc(count: str = "cnt", key: str = "user_id") -> list[Column]:
    """Largest count first, ties by key ascending as text."""
    return [F.col(count).desc(), F.col(key).asc_nulls_first()]


def sort_desc(df: DataFrame, order: list[Column]) -> DataFrame:
    """The whole result in the given order (a range-partitioned global sort)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: list[Column], k: int = 20, rank: str | None = "rank") -> DataFrame:
    """The first k rows in the given order, optionally numbered 1..k.

    `orderBy().limit()` plans as a per-task top-k followed by a merge of at
    most k rows per task, so no task ever sorts the whole input.
    """
    head = df.orderBy(*order).limit(k)
    if rank is None:
        return head
    # The window sees at most k rows.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_users(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k users with most posts, ranked 1..k (ties by user id)."""
    ranked = top_k(posts_per_user(posts), by_count_desc(), k)
    return ranked.select("rank", "user_id", "cnt")


def top_user_with_name(posts: DataFrame) -> DataFrame:
    """The most active user with one of their non-NULL names and the post count."""
    per_user = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("user_name").alias("user_name"))
    return top_k(per_user, by_count_desc(), 1, rank=None).select("user_id", "user_name", "cnt")


def count_in_time_range(posts: DataFrame, start: str, end: str) -> DataFrame:
    """Posts whose created_ts lies between two source-format instants, both included.

    On a stored posts table the bounds reach the Parquet scan; on the table
    partitioned by `created_date` they also select the day partitions to read.
    """
    lo, hi = parse_created_at(F.lit(start)), parse_created_at(F.lit(end))
    in_range = F.col("created_ts").between(lo, hi)
    if "created_date" in posts.columns:
        in_range = in_range & F.col("created_date").between(F.to_date(lo), F.to_date(hi))
    return posts.where(in_range).agg(F.count(F.lit(1)).alias("cnt"))


def describe_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of a column."""
    c = F.col(col)
    return df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"),
                  F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"),
                  F.max(c).alias("max"))


def location_share(report: DataFrame, n: int = 20) -> DataFrame:
    """The n locations with the longest mean text and each one's percentage of
    their summed `alen`, rounded half up to one decimal (the pie chart numbers)."""
    order = [F.col("alen").desc(), F.col("user_location").asc_nulls_first()]
    head = report.orderBy(*order).limit(n)
    total = F.sum("alen").over(Window.partitionBy())
    pct = F.when(total != 0, F.round(F.lit(100.0) * F.col("alen") / total, 1))
    return head.select("user_location", "alen", pct.alias("pct"))


def word_frequencies(cleaned: DataFrame, stop_words: DataFrame, col: str = "cleaned") -> DataFrame:
    """Occurrences of each lower-cased word, without stop words.

    Words are counted first (combined map-side, so Zipf-heavy words cost one row
    per task) and the stop list is removed from the distinct words afterwards.
    """
    counted = (cleaned.select(F.explode(words(F.col(col))).alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))
    stops = stop_words.select(F.lower(F.col("word")).alias("word")).distinct()
    return counted.join(stops, "word", "left_anti")


def approx_distinct_per_slot(posts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct users per hour slot (HyperLogLog++, relative standard
    error `rsd`). At 0.02 each slot keeps 4,096 registers (about 3 KB), and an
    error of 15% is more than seven standard errors; small counts are exact."""
    return (posts.select(time_slot(F.col("created_at")).alias("time"), "user_id")
            .groupBy("time").agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def approx_length_quantiles(posts: DataFrame, qs=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of text length; rank error at most 1/accuracy."""
    lengths = posts.select(text_length(F.col("text")).alias("length"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    agg = lengths.agg(F.percentile_approx("length", qarr, accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(qarr.alias("q"), F.col("v").alias("length")))) \
        .select(F.col("q").cast("double"), F.col("length").cast("int"))


def repeated_posts(posts_ts: DataFrame) -> DataFrame:
    """Post ids delivered in two or more frames, with counts and first/last arrival."""
    return (posts_ts.groupBy("id_str")
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.max("favorite_count").alias("max_favorite_count"),
                 F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen"))
            .where(F.col("frames") >= 2))

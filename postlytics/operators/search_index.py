"""An index for keyword searches, so that they read only the posts that may match.

Every post is listed under each run of three characters of its lower-cased text; the
last runs are shorter. A keyword looks up its rarest run, and the posts found there
are checked for the whole keyword. A keyword of one or two characters looks up all
runs that start with it, and an empty one an empty run that every post has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.session import run_folder

RUN = 3
# Runs are filed by their first character, so a lookup opens only its own folders.
FOLDERS = 64
INDEX_SCHEMA = "run string, id_str string, folder int"


def _runs(text: Column) -> Column:
    """The distinct runs of a text, one starting at each character."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{RUN}}}))."), F.lit(1)))


def _folder(run: Column) -> Column:
    return F.pmod(F.xxhash64(F.left(run, F.lit(1))), F.lit(FOLDERS)).cast("int")


def add_to_index(posts: DataFrame, path: str) -> None:
    """List posts (id_str, text) in the index at `path`, which is created if missing.

    Posts without a text are left out. Listing a post again does no harm.
    """
    runs = posts.select("id_str", F.explode(F.array_union(F.array(F.lit("")), _runs(F.lower("text"))))
                        .alias("run"))
    (runs.select("run", "id_str", _folder(F.col("run")).alias("folder")).hint("rebalance", "folder")
     # Neighbouring ids mostly begin alike, so sorted lists of them take little room.
     .sortWithinPartitions("folder", "run", "id_str")
     .write.mode("append").option("compression", "zstd").partitionBy("folder").parquet(path))


def _rarest(index: DataFrame, keys: DataFrame) -> DataFrame:
    """For each search the one of its runs that the fewest posts have.

    The result is written and read back: Spark then knows how small it is, and does not
    shuffle the whole index to look the runs up.
    """
    wanted = keys.select("key", "folder").distinct()
    posts = index.join(wanted, (index.run == wanted.key) & (index.folder == wanted.folder)) \
        .groupBy("key").agg(F.count(F.lit(1)).alias("posts"))
    rarest = keys.join(posts, "key").groupBy("search_id") \
        .agg(F.min_by(F.struct("key", "folder"), F.struct("posts", "key")).alias("rarest")) \
        .select("search_id", "rarest.*")
    path = run_folder(index.sparkSession, "rarest_runs")
    rarest.write.parquet(path)
    return index.sparkSession.read.schema(rarest.schema).parquet(path)


def indexed_matches(posts: DataFrame, searches: DataFrame, path: str) -> DataFrame:
    """Every pair of a search and an indexed post that matches, ready to be ranked.

    `posts` holds one row per id_str with text, lang, favorite_count and created_ts.
    Searches without a keyword (null) match nothing.
    """
    index = posts.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)
    keyword = F.lower("keyword")
    found = []
    for length in range(RUN + 1):
        size = F.char_length(keyword)
        keys = searches.where(size >= RUN if length == RUN else size == length) \
            .select("search_id", F.explode(_runs(keyword) if length == RUN else F.array(keyword)).alias("key")) \
            .where(F.char_length("key") == length).withColumn("folder", _folder(F.col("key")))
        if length == RUN:
            keys = _rarest(index, keys)
        listed = index.where(F.col("run") == "") if length == 0 else index
        found.append(listed.join(keys, (F.left(listed.run, F.lit(length)) == keys.key)
                                 & (listed.folder == keys.folder)).select("search_id", "id_str"))
    wanted = searches.select("search_id", keyword.alias("_keyword"), F.col("lang").alias("_lang"),
                             "result_type", F.col("max_results").alias("n"))
    return reduce(DataFrame.union, found).distinct().join(wanted, "search_id").join(posts, "id_str") \
        .where(F.lower("text").contains(F.col("_keyword"))
               & (F.col("_lang").isNull() | (F.col("_lang") == F.col("lang")))) \
        .select("search_id", "result_type", "n", "id_str", "favorite_count", "created_ts")

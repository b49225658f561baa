"""Catalog jobs: save posts as a table, read and describe it, list report tables,
and the bucketed and day-partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import reports as R
from postlytics.operators.tables import describe_table, list_tables, save_bucketed, save_table
from postlytics.plans.posts import posts
from postlytics.session import run_database, run_folder


def _fresh_db(spark: SparkSession, job: str) -> str:
    return run_database(spark, run_folder(spark, job))


def save_posts_table(spark: SparkSession, data_dir: str, db: str, name: str = "posts") -> str:
    """Save posts as the catalog table `<db>.<name>` and return its name."""
    table = f"{db}.{name}"
    save_table(posts(spark, data_dir), table)
    return table


def read_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts saved as a catalog table, then read back whole by name."""
    table = save_posts_table(spark, data_dir, _fresh_db(spark, "posts_table"))
    return spark.table(table)


def describe_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved posts table's columns with their types, in table order."""
    table = save_posts_table(spark, data_dir, _fresh_db(spark, "describe_posts"))
    return describe_table(spark, table)


def save_posts_and_reports(spark: SparkSession, data_dir: str, db: str) -> None:
    """Save posts as `posts` and the three reports, each computed from that table."""
    table = spark.table(save_posts_table(spark, data_dir, db))
    save_table(R.posts_per_hour(table), f"{db}.posts_per_hour")
    save_table(R.avg_length_by_location(table), f"{db}.avg_length_by_location")
    save_table(R.posts_per_user(table), f"{db}.posts_per_user")


def list_report_tables(spark: SparkSession, data_dir: str, pattern: str = "posts*") -> DataFrame:
    """In an empty database, save posts and the reports, then list names matching `pattern`."""
    db = _fresh_db(spark, "report_tables")
    save_posts_and_reports(spark, data_dir, db)
    return list_tables(spark, db, pattern)


def write_posts_bucketed(spark: SparkSession, data_dir: str, buckets: int = 42) -> DataFrame:
    """Posts saved hashed into buckets by user_id, sorted by created_ts in each bucket."""
    db = _fresh_db(spark, "posts_bucketed")
    return save_bucketed(posts(spark, data_dir), f"{db}.posts_bucketed", buckets,
                         by="user_id", sort_by="created_ts")


def write_posts_by_day(spark: SparkSession, data_dir: str, buckets: int = 42) -> DataFrame:
    """Posts saved in one directory partition per UTC day of creation (NULL in its
    own partition), each partition bucketed by user_id. Never partitioned by post id."""
    db = _fresh_db(spark, "posts_by_day")
    dated = posts(spark, data_dir).withColumn("created_date", F.to_date("created_ts"))
    return save_bucketed(dated, f"{db}.posts_by_day", buckets, by="user_id",
                         partition_by=["created_date"])

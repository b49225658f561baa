"""Files, loads, conversions and catalog tables: what a result hash cannot show."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from postlytics.operators.tables import bucket_spec, save_table
from postlytics.plans import posts, tables
from postlytics.session import run_database, run_folder
from postlytics.schemas import POSTS_COLUMNS

import brute


def _write_staged(spark, data_dir, dst):
    staged = spark.read.parquet(f"{data_dir}/staged_lines.parquet").where(F.col("layout") == "current")
    staged.orderBy("line_id").select("line").coalesce(3).write.option("lineSep", "\n").text(dst)
    return staged


def test_saving_a_report_twice_fails_unless_a_mode_is_given(spark, small_dir):
    db = run_database(spark, run_folder(spark, "save_test"))
    df = posts.posts(spark, small_dir).select("user_id")
    save_table(df, f"{db}.r")
    with pytest.raises(AnalysisException):
        save_table(df, f"{db}.r")
    assert save_table(df, f"{db}.r", mode="overwrite").count() == df.count()


def test_bucketed_table(spark, small_dir):
    from postlytics.operators.tables import save_bucketed
    db = run_database(spark, run_folder(spark, "bucket_test"))
    src = posts.posts(spark, small_dir)
    out = save_bucketed(src, f"{db}.b", 42, by="user_id", sort_by="created_ts")
    assert out.count() == src.count()
    assert bucket_spec(spark, f"{db}.b") == {
        "Num Buckets": "42", "Bucket Columns": "[`user_id`]", "Sort Columns": "[`created_ts`]"}
    buckets = collections.Counter(os.path.basename(f).split("_")[-1].split(".")[0]
                                  for f in out.inputFiles())
    assert max(buckets.values()) == 1
    assert tables.write_posts_bucketed(spark, small_dir).count() == src.count()


def test_day_partitions(spark, small_dir):
    out = tables.write_posts_by_day(spark, small_dir)
    dirs = {f.split("/")[-2] for f in out.inputFiles()}
    assert all(d.startswith("created_date=") for d in dirs)
    assert "created_date=__HIVE_DEFAULT_PARTITION__" in dirs
    rows = out.collect()
    assert len(rows) == posts.posts(spark, small_dir).count()
    assert all((r.created_date is None) == (r.created_ts is None) for r in rows)


def test_list_and_describe(spark, small_dir):
    assert sorted(r.table_name for r in tables.list_report_tables(spark, small_dir).collect()) == [
        "posts", "posts_per_hour", "posts_per_user"]
    got = [(r.ordinal, r.col_name, r.data_type) for r in
           tables.describe_posts_table(spark, small_dir).collect()]
    assert got == [(i, c, t) for i, (c, t) in enumerate([
        ("topic", "string"), ("kafka_partition", "int"), ("msg_offset", "bigint"),
        ("id_str", "string"), ("created_at", "string"), ("favorite_count", "int"),
        ("user_id", "string"), ("user_name", "string"), ("user_location", "string"),
        ("text", "string"), ("created_ts", "timestamp")], start=1)]


def _strip(line):
    line = line[1:] if line.startswith("\ufeff") else line
    return line.strip(" \t\r")


def test_saved_posts_table_equals_posts(spark, odd_dir):
    cols = POSTS_COLUMNS
    saved = tables.read_posts_table(spark, odd_dir)
    assert saved.columns == cols
    assert collections.Counter(map(tuple, saved.collect())) == collections.Counter(
        map(tuple, posts.posts(spark, odd_dir).collect()))


def test_move_mode_leaves_files_that_arrive_during_the_load(spark, scratch_dir):
    # Made-up lines; the second file arrives after the load has listed its source.
    from postlytics.operators.tables import load_lines_into
    source, archive = f"{scratch_dir}/source", f"{scratch_dir}/archive"
    table = f"{run_database(spark, run_folder(spark, 'late'))}.lines"
    spark.createDataFrame([("a",)], "value string").coalesce(1).write.text(source)
    rows = spark.read.text(source)
    spark.createDataFrame([("b",)], "value string").coalesce(1).write.mode("append").text(source)
    spark.sql(f"CREATE TABLE {table} (value string) USING parquet")
    assert load_lines_into(spark, table, rows, source, "move", archive) == 1
    assert [r.value for r in spark.table(table).collect()] == ["a"]
    assert [r.value for r in spark.read.text(source).collect()] == ["b"]

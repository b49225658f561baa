"""Physical plans: one JSON parse per message, no shuffle in row-wise ingest, no
Python in the reports, filters and columns pushed into the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlytics.operators import ingest, reports
from postlytics.plans import posts as P
from postlytics.plans import reports as plans_reports
from postlytics.schemas import FRAME_KEY, FRAME_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_json_parse_and_no_shuffle_in_ingest(spark, mid_dir):
    frames = spark.read.schema(FRAME_SCHEMA).parquet(f"{mid_dir}/post_messages.parquet")
    msgs = frames.select(*FRAME_KEY, "msg_ts", F.col("msg_value").cast("string").alias("raw_value"))
    kept = ingest.flatten_posts(ingest.validate(msgs), FRAME_KEY)
    plan = _plan(kept)
    assert plan.count("from_json(StructField(id_str") == 1  # the message
    assert plan.count("from_json(StructField(id,") == 1  # its user
    assert "Exchange" not in plan


def test_reports_run_without_python(spark, mid_dir):
    for df in [plans_reports.report_posts_per_user(spark, mid_dir),
               plans_reports.word_cloud_counts(spark, mid_dir),
               plans_reports.top_hashtags(spark, mid_dir),
               plans_reports.avg_words_by_location(spark, mid_dir)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_time_range_filter_and_columns_reach_the_scan(spark, small_dir, tmp_path):
    path = str(tmp_path / "posts")
    P.posts(spark, small_dir).write.parquet(path)
    stored = spark.read.parquet(path)
    df = reports.count_in_time_range(stored, "Tue Feb 10 02:36:10 +0000 2026",
                                     "Tue Feb 10 20:47:28 +0000 2026")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(created_ts), GreaterThanOrEqual(created_ts" in plan
    assert "ReadSchema: struct<created_ts:timestamp>" in plan


def test_report_shuffles_only_needed_columns(spark, mid_dir):
    frames = spark.read.schema(FRAME_SCHEMA).parquet(f"{mid_dir}/post_messages.parquet")
    msgs = frames.select(*FRAME_KEY, "msg_ts", F.col("msg_value").cast("string").alias("raw_value"))
    from postlytics.sources.frames import distinct_frames
    df = reports.posts_per_hour(distinct_frames(ingest.flatten_posts(ingest.validate(msgs), FRAME_KEY)))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    first_agg = [line for line in plan.splitlines() if "Aggregate" in line and "first" in line]
    assert first_agg and all("text" not in line for line in first_agg)


def test_time_range_prunes_day_partitions(spark, small_dir):
    from postlytics.plans import tables
    by_day = tables.write_posts_by_day(spark, small_dir)
    df = reports.count_in_time_range(by_day, "Tue Feb 10 02:36:10 +0000 2026",
                                     "Tue Feb 10 20:47:28 +0000 2026")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(created_date" in plan
    expected = reports.count_in_time_range(P.posts(spark, small_dir),
                                           "Tue Feb 10 02:36:10 +0000 2026",
                                           "Tue Feb 10 20:47:28 +0000 2026")
    assert df.first().cnt == expected.first().cnt


def test_frame_stores_are_read_without_a_shuffle(spark, mid_dir):
    from postlytics.sources.frames import read_frames
    assert "Exchange" not in _plan(read_frames(spark, f"{mid_dir}/post_messages.parquet"))

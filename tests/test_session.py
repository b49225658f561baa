"""The shared folder, run folders and databases, and the UTC rule."""

from __future__ import annotations

import pandas as pd

from postlytics.plans import posts as P
from postlytics.session import run_database, run_folder, shared_folder

import brute


def test_shared_folder_comes_from_the_checkpoint_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_folder(spark) == configured.rstrip("/")
    a, b = run_folder(spark, "job one"), run_folder(spark, "job one")
    assert a != b and a.startswith(f"{configured.rstrip('/')}/postlytics/job_one-")


def test_run_database_lives_in_the_run_folder(spark):
    folder = run_folder(spark, "db test")
    db = run_database(spark, folder)
    location = spark.sql(f"DESCRIBE DATABASE {db}").where("info_name = 'Location'").first()
    assert location.info_value.endswith(f"{folder}/{db}.db")
    assert spark.catalog.listTables(db) == []


def test_jobs_render_times_in_utc_whatever_the_session_zone(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.topic, r.kafka_partition, r.msg_offset): r.created_at
               for r in P.posts(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = {k: v[1] for k, v in brute.posts(pd.read_parquet(f"{small_dir}/post_messages.parquet")).items()}
    assert got == expected

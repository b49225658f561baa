"""Erasing accounts from stored posts and quarantined frames, also after a stop midway."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlytics.fs import delete_folder_of_this_run
from postlytics.plans import posts as P
from postlytics.plans import streams
from postlytics.schemas import POSTS_COLUMNS, POSTS_SCHEMA
from postlytics.session import run_folder
from postlytics.streaming import erasure, jobs, rewrite

IDS = ("27410593", "880211045")


def _stored(spark, root, schema):
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def _all_values(folder, column):
    """Values in every data file, those that Spark would skip too."""
    files = glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True)
    return [v for f in files if column in (t := pq.ParquetFile(f).read()).column_names for v in t[column].to_pylist()]


def test_erased_accounts_are_gone_and_all_other_posts_stay(spark, mid_dir):
    got = sorted(map(tuple, streams.erase_accounts(spark, mid_dir, IDS).select(POSTS_COLUMNS).collect()), key=repr)
    posts = P.posts(spark, mid_dir).collect()
    assert got == sorted((tuple(r) for r in posts if r.user_id not in IDS), key=repr)
    assert 0 < len(got) < len(posts)


def _batches(spark, name):
    """Two batches of posts and one of rejected frames, made up for the test."""
    root, quarantine = run_folder(spark, name), run_folder(spark, name)
    rows = spark.range(40).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in POSTS_SCHEMA],
                                  (F.col("id") % 4).cast("string").alias("user")) \
        .withColumn("user_id", F.col("user")).drop("user")
    rows.write.parquet(f"{root}/batch-a")
    rows.where("user_id != '1'").write.parquet(f"{root}/batch-b")
    values = ['{"id_str": null, "user": {"id": 1}}', '{"user": {"id": "1"}}', '{"user": {"id": 11}}',
              '{"text": "1"}', '{"user": {"id": 1}', None]
    spark.createDataFrame([("t", 0, i, "malformed", v) for i, v in enumerate(values)], jobs.QUARANTINE_SCHEMA) \
        .write.parquet(f"{quarantine}/batch-a")
    return root, quarantine


def _erase(spark, root, quarantine):
    return erasure.erase_accounts(spark, ["1", "unknown"], root, POSTS_SCHEMA, quarantine, jobs.QUARANTINE_SCHEMA)


def test_only_batches_with_listed_accounts_are_rewritten(spark):
    root, quarantine = _batches(spark, "erase_some")
    untouched = sorted(glob.glob(f"{root.removeprefix('file:')}/batch-b/*"))
    for _ in range(2):  # the second erasure finds nothing
        for old in _erase(spark, root, quarantine):
            delete_folder_of_this_run(spark, old)
        assert sorted(_all_values(root, "user_id")) == ["0"] * 20 + ["2"] * 20 + ["3"] * 20
        assert sorted(map(str, _all_values(quarantine, "raw_value"))) == sorted(
            ['{"user": {"id": 11}}', '{"text": "1"}', '{"user": {"id": 1}', "None"])
    assert sorted(glob.glob(f"{root.removeprefix('file:')}/batch-b/*")) == untouched
    with pytest.raises(PermissionError):
        delete_folder_of_this_run(spark, "/some/other/folder")


@pytest.mark.parametrize("stop_at", [1, 2])
def test_an_erasure_that_stopped_midway_is_completed(spark, monkeypatch, stop_at):
    root, quarantine = _batches(spark, f"erase_stop_{stop_at}")
    calls, move = [], rewrite.move_folder

    def failing(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise OSError("stopped for the test")
        move(*args)

    monkeypatch.setattr(rewrite, "move_folder", failing)
    with pytest.raises(OSError, match="stopped for the test"):
        _erase(spark, root, quarantine)
    monkeypatch.setattr(rewrite, "move_folder", move)
    for old in _erase(spark, root, quarantine):
        delete_folder_of_this_run(spark, old)
    assert _stored(spark, root, POSTS_SCHEMA).groupBy("user_id").count().where("count = 20").count() == 3
    assert "1" not in {r.user_id for r in _stored(spark, root, POSTS_SCHEMA).collect()}

"""Rebuilding stored posts from the archive, and the record of stored frames."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from postlytics.fs import data_files, subfolders
from postlytics.plans import posts as P
from postlytics.schemas import FRAME_KEY, POSTS_COLUMNS
from postlytics.session import run_database, run_folder
from postlytics.streaming import jobs, rebuild, sinks
from postlytics.streaming.sources import frame_file_stream

ONCE = {"availableNow": True}


def _rows(df, columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_rebuilt_posts_equal_the_archive_and_the_stream_goes_on(spark, small_dir, scratch_dir, monkeypatch):
    folder, source = run_folder(spark, "rebuild_test"), f"{scratch_dir}/topic"
    table = f"{run_database(spark, folder)}.posts"
    frames = spark.read.parquet(f"{small_dir}/post_messages.parquet")
    later = F.col("msg_offset") % 4 == 0
    frames.where(~later).coalesce(1).write.parquet(source)
    old, new = ([f"{folder}/{part}{end}" for part in ("posts", "quarantine")] for end in ("", "-new"))
    _run(jobs.ingest_posts(frame_file_stream(spark, source), table, *old, f"{folder}/checkpoint", ONCE))
    _run(jobs.archive_raw(frame_file_stream(spark, source), f"{folder}/archive", f"{folder}/archived", trigger=ONCE))

    # Rows as a faulty version may have left them: changed, doubled, and in the wrong place; one is not archived.
    posts = P.posts(spark, small_dir).where(~later)
    wrong = posts.limit(20).withColumn("text", F.lit("wrong"))
    foreign = wrong.limit(1).withColumn("topic", F.lit("other"))
    sinks.write_batch(wrong.union(foreign), old[0], "wrong")
    sinks.write_batch(posts.limit(9).select(*FRAME_KEY, F.lit("malformed").alias("reason"), F.lit("{").alias("raw_value")),
                      old[1], "wrong")
    archive = rebuild.read_archive(spark, f"{folder}/archive")
    places = list(zip(old, new))

    with monkeypatch.context() as stopped:
        stopped.setattr(rebuild, "remember_frames", lambda *_: 1 / 0)
        before = _rows(spark.table(table), POSTS_COLUMNS)
        with pytest.raises(ZeroDivisionError):
            rebuild.rebuild_posts(archive, table, *places)
        assert _rows(spark.table(table), POSTS_COLUMNS) == before
    for _ in range(2):
        rebuild.rebuild_posts(archive, table, *places)
        assert _rows(spark.table(table), POSTS_COLUMNS) == _rows(posts.union(foreign), POSTS_COLUMNS)

    # The stream goes on with new frames and some that it had stored before.
    frames.where(later | (F.col("msg_offset") % 7 == 0)).coalesce(1).write.mode("append").parquet(source)
    _run(jobs.ingest_posts(frame_file_stream(spark, source), table, *new, f"{folder}/checkpoint", ONCE))
    spark.catalog.refreshTable(table)  # this session has listed the table's files before
    assert _rows(spark.table(table), POSTS_COLUMNS) == _rows(P.posts(spark, small_dir).union(foreign), POSTS_COLUMNS)
    quarantine = spark.read.schema(jobs.QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").parquet(new[1])
    columns = [*FRAME_KEY, "reason", "raw_value"]
    assert _rows(quarantine, columns) == _rows(P.rejected_frames(spark, small_dir), columns)


def test_a_rebuild_reads_the_archive_once(spark, small_dir):
    folder, source = run_folder(spark, "rebuild_once"), f"{small_dir}/post_messages.parquet"
    table = f"{run_database(spark, folder)}.posts"
    old, new = ([f"{folder}/{part}{end}" for part in ("posts", "quarantine")] for end in ("", "-new"))
    _run(jobs.ingest_posts(frame_file_stream(spark, source), table, *old, f"{folder}/checkpoint", ONCE))
    _run(jobs.archive_raw(frame_file_stream(spark, source), f"{folder}/archive", f"{folder}/archived", trigger=ONCE))
    archive, read = rebuild.read_archive(spark, f"{folder}/archive"), spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    rebuild.rebuild_posts(archive.where(counted.asNondeterministic()("msg_offset")), table, *zip(old, new))
    assert read.value == archive.count()
    assert _rows(spark.table(table), POSTS_COLUMNS) == _rows(P.posts(spark, small_dir), POSTS_COLUMNS)


def test_record_of_stored_frames_stays_in_few_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "KEY_FILES", 4)
    schema = "topic string, kafka_partition int, msg_offset bigint"
    for i in range(12):
        new = spark.createDataFrame([("t", 0, 2 * i), ("t", 0, 2 * i + 1)], schema).coalesce(1)
        assert sinks.unseen_frames(new, scratch_dir).count() == 2
        sinks.remember_frames(new, scratch_dir)
        assert sinks.unseen_frames(new, scratch_dir).isEmpty()
        ranges = [r for r in subfolders(spark, f"{scratch_dir}/_frames") if r.startswith("offsets=")]
        assert len(ranges) == 1 and len(data_files(spark, f"{scratch_dir}/_frames/{ranges[0]}")) <= 4
    assert _rows(sinks.recorded_frames(spark, scratch_dir), schema.replace(",", "").split()[::2]) == {
        ("t", 0, i): 1 for i in range(24)}

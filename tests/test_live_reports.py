"""Reports that a stream keeps current, against plain Python, over batches in any order."""

from __future__ import annotations

import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlytics.schemas import FRAME_SCHEMA
from postlytics.session import run_database, run_folder
from postlytics.streaming import jobs
from postlytics.streaming import reports as live
from postlytics.streaming.merged import MergedTable
from postlytics.streaming.sources import frame_file_stream

import brute

ONCE = {"availableNow": True}


@pytest.fixture
def batches(spark, mid_dir, scratch_dir):
    """The frames table as seven files in random order, some rows in two of them, and its rows."""
    table = pd.read_parquet(f"{mid_dir}/post_messages.parquet")
    frames = spark.read.parquet(f"{mid_dir}/post_messages.parquet")
    for i in range(7):
        part = F.pmod(F.xxhash64("msg_offset"), F.lit(7))
        again = F.pmod(F.xxhash64("msg_offset"), F.lit(50)) == i
        frames.where((part == i) | again).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
    return f"{scratch_dir}/topic", table


def _run_twice(start, source):
    """Run a job to its end, then start it again with nothing new."""
    for _ in range(2):
        query = start(source)
        query.awaitTermination()
        assert query.exception() is None


def _place(spark, name):
    folder = run_folder(spark, name)
    return f"{run_database(spark, folder)}.{name}", f"{folder}/rows", f"{folder}/checkpoint"


def test_latest_state_of_every_post(spark, batches):
    source, table = batches
    place = _place(spark, "latest")
    _run_twice(lambda s: live.latest_posts(frame_file_stream(spark, s, 1), *place, ONCE, merge_after=3), source)
    frames = collections.defaultdict(list)
    for key, (time, value) in brute.frames(table).items():
        obj = brute.load(value)
        if brute.outcome(obj) == "kept":
            post = brute.flat_post(obj)
            frames[post[0]].append(((time.tz_convert(None).to_pydatetime(), *key), post))
    expected = {}
    for id_str, found in frames.items():
        newest, post = max(found, key=lambda f: f[0])
        expected[id_str] = (*post, min(f[0][0] for f in found), newest[0])
    rows = [tuple(r) for r in spark.table(place[0]).collect()]
    assert len(rows) == len(expected) and {r[0]: r for r in rows} == expected


def test_scores_of_trending_hashtags(spark, batches):
    source, table = batches
    place = _place(spark, "trending")
    _run_twice(lambda s: live.trending_hashtags(frame_file_stream(spark, s, 1), *place, trigger=ONCE, merge_after=3),
               source)
    newest = max(time for time, _ in brute.frames(table).values())
    uses = collections.defaultdict(list)
    for time, value in brute.frames(table).values():
        obj = brute.load(value)
        tags = (obj.get("entities") or {}).get("hashtags") if brute.outcome(obj) == "kept" else None
        for tag in tags if isinstance(tags, list) else []:
            text = tag.get("text") if isinstance(tag, dict) else tag
            if text is not None:
                uses[brute.as_text(text).lower()].append(time)
    expected = {tag: (sum(0.5 ** ((newest - t) / pd.Timedelta(hours=6)) for t in times), max(times))
                for tag, times in uses.items() if newest - max(times) <= pd.Timedelta(days=7)}
    got = {r.tag: r for r in spark.table(place[0]).collect()}
    assert got.keys() == expected.keys() and got
    for tag, (score, last) in expected.items():
        assert got[tag].score == pytest.approx(score, rel=1e-6)
        assert got[tag].last_used == last.tz_convert(None).to_pydatetime()


def test_merged_counts_add_each_batch_once(spark, scratch_dir):
    # Made-up counts: each batch comes twice, as after a stop, while merges happen in between.
    total = "SELECT k, sum(n) AS n FROM {rows} GROUP BY k"
    name = f"{run_database(spark, run_folder(spark, 'merged'))}.counts"
    table = MergedTable(name, f"{scratch_dir}/counts", total, total, merge_after=2)
    for i in range(7):
        rows = spark.createDataFrame([("a", 1), (None, i), (f"k{i}", 1)], "k string, n bigint")
        table.add(rows, f"b{i}")
        table.add(rows, f"b{i}")
    assert {r.k: r.n for r in spark.table(name).collect()} == {"a": 7, None: 21, **{f"k{i}": 1 for i in range(7)}}


def test_idle_tags_are_forgotten(spark, scratch_dir):
    start = dt.datetime(2026, 2, 2)
    # Made-up posts: one tag is used at the start only, the other goes on for 40 days.
    posts = [(i, 0, "t", start + dt.timedelta(days=i), None,
              ('{"id_str":"%d","text":"x","user":{},"entities":{"hashtags":["%s"]}}' % (i, "Old" if i < 1 else "new")).encode())
             for i in range(0, 40, 4)]
    for post in posts:
        spark.createDataFrame([post], FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/t")
    name, root, checkpoint = _place(spark, "idle")
    query = live.trending_hashtags(frame_file_stream(spark, f"{scratch_dir}/t", 1), name, root, checkpoint,
                                   trigger=ONCE, merge_after=2)
    query.awaitTermination()
    assert [r.tag for r in spark.table(name).collect()] == ["new"]
    assert spark.table(f"{name}_parts").where("tag = 'old'").isEmpty()


def test_streams_without_frames_give_empty_reports(spark, scratch_dir):
    spark.createDataFrame([], FRAME_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/t")
    for job in (live.latest_posts, live.trending_hashtags):
        place = _place(spark, "none")
        query = job(frame_file_stream(spark, f"{scratch_dir}/t"), *place, trigger=ONCE)
        query.awaitTermination()
        assert query.exception() is None and spark.table(place[0]).isEmpty()

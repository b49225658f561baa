"""Each ingest rule on small made-up frames, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlytics.functions.text import clean_tokens, words
from postlytics.operators import ingest, reports
from postlytics.schemas import FRAME_KEY
from postlytics.sources.frames import distinct_frames

# Made-up post messages for the tests, one per rule.
VALUES = [
    '{"id_str":"1","created_at":"Mon Jan 01 10:15:00 +0000 2024","favorite_count":3,"text":"plain","user":{"id":7,"name":"u7","location":"Oslo"}}',
    '{"id_str":"2","created_at":"Mon Jan 01 23:30:00 -0500 2024","text":"a;b\\nc","user":{"id":7,"name":"u7","location":""}}',
    '{"id_str":"3","created_at":"junk","text":"x","user":{"id":8,"name":"u8"}}',
    '{"id_str":"4","text":"","user":{}}',
    '{"id_str":5,"created_at":"Mon Jan 1 10:59:59 +0000 2024","favorite_count":"5","text":"a\U0001F600","user":{"id":"9","location":"A;B"}}',
    '{"id_str":"6","created_at":"Wed Apr 31 10:00:00 +0000 2024","text":"RT @a: #b rt http://c ok","user":{"id":9},"entities":{"hashtags":[{"text":"b"},"d"],"user_mentions":[{"screen_name":"a","id_str":"8"},"zed"],"urls":[{"url":"http://c"}]}}',
    '{"id_str":"1","created_at":"Mon Jan 01 10:15:00 +0000 2024","favorite_count":4,"text":"plain","user":{"id":7,"name":"u7","location":"Oslo"}}',
    "not json",
    "null",
    '{"id_str":"10","favorite_count":"many","text":"x","user":{"id":1}}',
    '{"id_str":"","text":"x","user":{"id":1}}',
    '{"id_str":"12","text":"x"}',
    '{"id_str":"13","user":{"id":1}}',
    '{"id_str":"14","text":"x","user":null,"favorite_count":null}',
    '{"id_str":"15","text":"x","user":{"id":"99999999999999999999"}}',
    '{"id_str":"16","text":"x","user":{"id":1},"favorite_count":2147483648}',
    '{"id_str":"17","text":"x","user":{"id":1},"favorite_count":1.5}',
    "",
    None,
    '{"id_str":"20","text":"tab\\there\\r\\nend","user":{"id":-3,"name":"  pad  ","location":"oslo "}}',
]
EXPECTED_OUTCOME = {
    0: "kept", 1: "kept", 2: "kept", 3: "kept", 4: "kept", 5: "kept", 6: "kept",
    7: "malformed", 8: "malformed", 9: "malformed", 10: "missing_id", 11: "missing_user",
    12: "missing_text", 13: "missing_user", 14: "malformed", 15: "malformed", 16: "malformed",
    17: "malformed", 18: "malformed", 19: "kept",
}


@pytest.fixture(scope="module")
def validated(spark):
    rows = [("t", 0, i, dt.datetime(2024, 1, 1), None,
             v.encode("utf-8") if v is not None else None) for i, v in enumerate(VALUES)]
    # Frame 0 delivered twice as an exact copy.
    rows.append(rows[0])
    frames = spark.createDataFrame(
        rows, "topic string, kafka_partition int, msg_offset bigint, msg_ts timestamp, "
              "msg_key binary, msg_value binary")
    msgs = frames.select(*FRAME_KEY, "msg_ts", F.col("msg_value").cast("string").alias("raw_value"))
    return ingest.validate(msgs).persist()


@pytest.fixture(scope="module")
def posts(validated):
    return {r.msg_offset: r for r in
            distinct_frames(ingest.flatten_posts(validated, FRAME_KEY)).collect()}


def test_outcomes(validated):
    got = {r.msg_offset: r.outcome for r in validated.select("msg_offset", "outcome").distinct().collect()}
    assert got == EXPECTED_OUTCOME


def test_flat_fields(posts):
    assert posts[0].created_at == "20240101:10:15:00" and posts[0].favorite_count == 3
    p = posts[1]
    assert (p.created_at, p.text, p.favorite_count, p.user_location) == (
        "20240102:04:30:00", "a.b c", 0, "")
    assert posts[2].created_at is None and posts[2].user_location is None
    p = posts[3]
    assert (p.created_at, p.user_id, p.text) == (None, "0", "")
    p = posts[4]
    assert (p.id_str, p.created_at, p.favorite_count, p.user_id, p.user_location) == (
        "5", "20240101:10:59:59", 5, "9", "A;B")
    assert posts[5].created_at is None
    p = posts[19]
    assert (p.text, p.user_id, p.user_name, p.user_location) == (
        "tab\there  end", "-3", "  pad  ", "oslo ")


def test_copies_count_once_and_repeats_count_each_time(posts):
    assert len(posts) == 8
    assert [p.id_str for p in posts.values()].count("1") == 2


def test_reports_over_edge_rows(spark, posts):
    df = spark.createDataFrame(list(posts.values()))
    hours = {r.time: r["count"] for r in reports.posts_per_hour(df).collect()}
    assert hours["20240101:10"] == 3 and hours["20240102:04"] == 1 and hours[None] == 4
    alen = {r.user_location: r.alen for r in reports.avg_length_by_location(df).collect()}
    assert alen["Oslo"] == 5.0 and alen[""] == 5.0 and alen["A;B"] == 2.0
    users = {r.user_id: r.cnt for r in reports.posts_per_user(df).collect()}
    assert users == {"7": 3, "9": 2, "0": 1, "8": 1, "-3": 1}


def test_clean_tokens_and_words(spark):
    df = spark.createDataFrame([("RT @a: #b rt http://c ok",), ("",), ("Don't STOP x\x1cy 42 café!",)],
                               "text string")
    got = [r.t for r in df.select(clean_tokens(F.col("text")).alias("t")).collect()]
    assert got == [["rt", "ok"], [], ["Don't", "STOP", "x", "y", "42", "café!"]]
    ws = [r.w for r in df.select(words(F.col("text")).alias("w")).collect()]
    assert ws[2] == ["don't", "stop", "x", "y", "café"]


def test_rejected_keep_raw_value(validated):
    rej = {r.msg_offset: (r.reason, r.raw_value)
           for r in ingest.rejected(validated, FRAME_KEY).collect()}
    assert rej[7] == ("malformed", "not json")
    assert rej[17] == ("malformed", "") and rej[18] == ("malformed", None)


def test_normalised_locations(spark):
    # Made-up location strings.
    df = spark.createDataFrame([("  Port   Halden\t",), ("port halden",), ("",), (None,), ("Ōsaka\nBay",)],
                               "loc string")
    got = [r.n for r in df.select(reports.normalised_location(F.col("loc")).alias("n")).collect()]
    assert got == ["port halden", "port halden", "", None, "ōsaka bay"]

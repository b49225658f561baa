"""parse, validate and flatten against the plain-Python rules, on whole tables."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from postlytics.plans import posts as P

import brute


def _pdf(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_posts_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = brute.posts(_pdf(data_dir, "post_messages"))
    got = {}
    for r in P.posts(spark, data_dir).collect():
        key = (r.topic, r.kafka_partition, r.msg_offset)
        assert key not in got
        ts = r.created_ts.replace(tzinfo=None) if r.created_ts else None
        got[key] = (r.id_str, r.created_at, r.favorite_count, r.user_id, r.user_name,
                    r.user_location, r.text, ts)
    assert set(got) == set(expected)
    diffs = [k for k in expected if got[k] != expected[k]]
    assert not diffs, [(got[k], expected[k]) for k in diffs[:3]]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_outcome_counts_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    frames = brute.frames(_pdf(data_dir, "post_messages"))
    expected = collections.Counter(brute.outcome(brute.load(v)) for _, v in frames.values())
    got = {r.outcome: r.frames for r in P.outcome_counts(spark, data_dir).collect()}
    assert set(got) == {"kept", "malformed", "missing_id", "missing_user", "missing_text"}
    assert {k: v for k, v in got.items() if v} == dict(expected)
    assert sum(got.values()) == len(frames)


def test_rejected_and_kept_partition_the_frames(spark, odd_dir):
    kept = P.posts(spark, odd_dir).select("topic", "kafka_partition", "msg_offset")
    rej = P.rejected_frames(spark, odd_dir)
    keys = ["topic", "kafka_partition", "msg_offset"]
    assert kept.join(rej.select(*keys), keys).count() == 0
    total = P.decoded_frames(spark, odd_dir).count()
    assert kept.count() + rej.count() == total
    assert set(r.reason for r in rej.select("reason").distinct().collect()) <= {
        "malformed", "missing_id", "missing_user", "missing_text"}


def test_parse_posts_keeps_text_of_values(spark, odd_dir):
    frames = brute.frames(_pdf(odd_dir, "post_messages"))
    got = {(r.topic, r.kafka_partition, r.msg_offset): r
           for r in P.parsed_posts(spark, odd_dir).collect()}
    objects = {k: brute.load(v) for k, (_, v) in frames.items()}
    objects = {k: o for k, o in objects.items() if o is not None}
    assert set(got) == set(objects)
    for k, o in objects.items():
        user = o.get("user") if isinstance(o.get("user"), dict) else {}
        exp = [brute.as_text(o.get(f)) for f in ["id_str", "created_at", "text", "favorite_count", "lang"]]
        exp += [brute.as_text(user.get(f)) for f in ["id", "name", "location"]]
        r = got[k]
        assert [r.id_str, r.created_at, r.text, r.favorite_count, r.lang, r.user_id,
                r.user_name, r.user_location] == exp


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_published_messages_parse_back_to_the_same_fields(spark, request, which):
    data_dir = request.getfixturevalue(which)
    published = P.publish_posts_as_messages(spark, data_dir).collect()
    parsed = P.parsed_posts(spark, data_dir).collect()
    kept = {(r.topic, r.kafka_partition, r.msg_offset) for r in
            P.posts(spark, data_dir).select("topic", "kafka_partition", "msg_offset").collect()}
    fields = ["id_str", "created_at", "text", "favorite_count", "lang", "user_id", "user_name",
              "user_location"]
    expected = collections.Counter(tuple(r[f] for f in fields) for r in parsed
                                   if (r.topic, r.kafka_partition, r.msg_offset) in kept)
    got = collections.Counter()
    for m in published:
        obj = brute.load(m.msg_value)
        user = obj.get("user") or {}
        got[tuple([obj.get(f) for f in fields[:5]] + [user.get("id"), user.get("name"),
                                                      user.get("location")])] += 1
        assert m.msg_key == obj["id_str"]
    assert got == expected

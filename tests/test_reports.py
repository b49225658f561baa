"""Reports without DuckDB SQL, against plain Python over the whole tables."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from postlytics.plans import reports

import brute


def _kept(data_dir):
    pm = pd.read_parquet(f"{data_dir}/post_messages.parquet")
    out = []
    for key, (ts, value) in brute.frames(pm).items():
        obj = brute.load(value)
        if brute.outcome(obj) == "kept":
            out.append((key, ts, brute.flat_post(obj)))
    return out


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_distinct_users_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = collections.defaultdict(set)
    for _, _, p in _kept(data_dir):
        exact[p[1][:11] if p[1] else None].add(p[3])
    got = {r.time: r.users for r in reports.approx_distinct_users_per_hour(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for slot, users in exact.items():
        assert abs(got[slot] - len(users)) <= 0.15 * len(users)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_length_quantiles_have_the_right_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lengths = sorted(len(p[6]) for _, _, p in _kept(data_dir))
    n = len(lengths)
    for r in reports.approx_text_length_quantiles(spark, data_dir).collect():
        assert r.length in lengths
        lo = lengths.index(r.length) + 1
        hi = n - lengths[::-1].index(r.length)
        assert lo <= (r.q + 0.01) * n and hi >= (r.q - 0.01) * n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_repeated_posts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    groups = collections.defaultdict(list)
    for _, ts, p in _kept(data_dir):
        groups[p[0]].append((ts.tz_convert(None).to_pydatetime(), p[2]))
    expected = {k: (len(v), max(f for _, f in v), min(t for t, _ in v), max(t for t, _ in v))
                for k, v in groups.items() if len(v) >= 2}
    got = {r.id_str: (r.frames, r.max_favorite_count, r.first_seen, r.last_seen)
           for r in reports.repeated_posts(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_top_user_and_preview(spark, request, which):
    data_dir = request.getfixturevalue(which)
    kept = _kept(data_dir)
    counts = collections.Counter(p[3] for _, _, p in kept)
    best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    row = reports.top_user_with_name(spark, data_dir).collect()
    assert len(row) == 1 and (row[0].user_id, row[0].cnt) == best
    names = {p[4] for _, _, p in kept if p[3] == best[0]}
    assert row[0].user_name in (names - {None} or {None})
    order = sorted(kept, key=lambda k: (k[2][0], k[0][0], k[0][1], k[0][2]))[:10]
    got = [(r.topic, r.kafka_partition, r.msg_offset) for r in
           reports.preview_posts(spark, data_dir).collect()]
    assert got == [k for k, _, _ in order]


def test_posts_per_user_order(spark, mid_dir):
    rows = reports.report_posts_per_user(spark, mid_dir).collect()
    assert rows == sorted(rows, key=lambda r: (-r.cnt, r.user_id))

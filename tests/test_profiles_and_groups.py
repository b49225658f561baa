"""Profiles of their time, users of any range and closely knit groups, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from postlytics.operators.active_users import hourly_users, users_in_ranges
from postlytics.operators.graph import core_numbers
from postlytics.plans import reports
from postlytics.plans.posts import posts

START = dt.datetime(2026, 2, 2)


def test_every_staged_post_has_one_row(spark, small_dir):
    rows = reports.posts_with_profile_then(spark, small_dir).collect()
    assert len({r.line_id for r in rows}) == len(rows) > 0
    assert any(r.profile_ts for r in rows)
    assert all(r.profile_ts <= r.created_ts for r in rows if r.profile_ts)


def test_users_of_ranges_are_near_the_exact_number(spark, mid_dir):
    exact = defaultdict(set)
    rows = [(r.created_ts, r.user_id) for r in posts(spark, mid_dir).select("created_ts", "user_id").collect()
            if r.created_ts and r.user_id != "0"]
    first, last = (f(t for t, _ in rows).replace(minute=0, second=0, microsecond=0) for f in (min, max))
    for time, user in rows:
        day = time.replace(hour=0, minute=0, second=0, microsecond=0)
        week = day - dt.timedelta(days=day.weekday())
        for span in {(day, day + dt.timedelta(days=1)), (week, week + dt.timedelta(days=7)),
                     (first, last + dt.timedelta(hours=1))}:
            exact[span].add(user)
    got = {(r.range_start, r.range_end): r.users for r in reports.users_in_any_range(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[span] - len(users)) <= 0.05 * len(users) + 1 for span, users in exact.items())


def test_summaries_of_one_hour_add_up(spark):
    rows = [(START + dt.timedelta(minutes=i), str(i % 7 + 1)) for i in range(180)] + [(None, "9"), (START, "0")]
    df = spark.createDataFrame(rows, "created_ts timestamp, user_id string")
    twice = hourly_users(df).union(hourly_users(df.where("user_id < '3'")))
    ranges = spark.createDataFrame([(START, START + dt.timedelta(hours=h)) for h in (0, 1, 1, 3)]
                                   + [(START - dt.timedelta(days=2), START)], "range_start timestamp, range_end timestamp")
    got = sorted((r.range_end - r.range_start, r.users) for r in users_in_ranges(twice, ranges).collect())
    assert got == [(dt.timedelta(hours=1), 7), (dt.timedelta(hours=3), 7)]


def _plain_cores(edges):
    links = defaultdict(set)
    for a, b in edges:
        if a != b:
            links[a].add(b)
            links[b].add(a)
    cores, k = {}, 1
    while links:
        weak = [n for n in links if len(links[n]) <= k]
        for node in weak:
            cores[node] = k
            for other in links.pop(node):
                links[other].discard(node) if other in links else None
        k += not weak
    return cores


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_equal_repeated_peeling(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(90)] + [(100, 100 + i) for i in range(1, 20)]
    edges += [(200 + i, 201 + i) for i in range(6)] + edges[:9]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "src string, dst string")
    assert {int(r.node): r.core for r in core_numbers(df).collect()} == _plain_cores(edges)
    assert core_numbers(df.where(F.lit(False))).count() == 0

"""Similar place names and the fields of messages, against plain Python."""

from __future__ import annotations

import collections
import json
import random
import re

import pandas as pd
import pytest

from postlytics.operators.field_drift import fields
from postlytics.operators.similar_names import SHORT, similar_names
from postlytics.plans import reports
from postlytics.plans.streams import shared_posts_table

import brute


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _all_pairs(counts):
    names, found = sorted(counts), set()
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if abs(len(a) - len(b)) <= 2 and (d := _distance(a, b)) <= 2:
                common, rare = (a, b) if counts[a] >= counts[b] else (b, a)
                found.add((common, rare, d, counts[common], counts[rare]))
    return found


def _edited(rng, name, edits):
    for _ in range(edits):
        i = rng.randrange(len(name) + 1)
        name = name[:i] + rng.choice(["", "é", "🎈", "a", "b"]) + name[i + rng.randrange(2):]
    return name


@pytest.mark.parametrize("length", [3, 8, SHORT - 1, SHORT, SHORT + 1, SHORT + 2, 90])
def test_similar_names_equal_a_comparison_of_all(spark, length):
    rng = random.Random(length)
    # Made-up names: a few of one length and damaged forms of them, some damaged too much.
    names = ["".join(rng.choice("ab é🎈") for _ in range(length)) for _ in range(6)]
    names += [_edited(rng, rng.choice(names), rng.randrange(4)) for _ in range(60)]
    counts = {name: rng.randrange(1, 4) for name in names if name}
    rows = similar_names(spark.createDataFrame(list(counts.items()), "name string, rows bigint")).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    assert {tuple(r) for r in rows} == _all_pairs(counts)


def test_no_names_give_no_pairs(spark):
    assert similar_names(spark.createDataFrame([], "name string, rows bigint")).isEmpty()


def _plain_fields(value, path=None):
    """The same by recursion."""
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    found = {(path, kind)}
    for name, inner in value.items() if isinstance(value, dict) else ():
        found |= _plain_fields(inner, name if path is None else f"{path}.{name}")
    for inner in value if isinstance(value, list) else ():
        found |= _plain_fields(inner, f"{path}[]")
    return found


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_fields_of_all_frames(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found, days = collections.Counter(), collections.Counter()
    for time, value in brute.frames(pd.read_parquet(f"{data_dir}/post_messages.parquet")).values():
        if brute.load(value) is not None:
            day = time.tz_convert("UTC").date() if time.tzinfo else time.date()
            days[day] += 1
            found.update((day, *field) for field in _plain_fields(json.loads(bytes(value))) if field[0] is not None)
    got = [tuple(r) for r in reports.message_field_drift(spark, data_dir).collect()]
    assert len(got) == len(found)
    assert set(got) == {(*key, n, days[key[0]]) for key, n in found.items()}


def test_fields_of_unusual_objects():
    # Made-up messages: nested arrays, empty names, long numbers, half a surrogate pair, great depth.
    assert fields('{}') == {(None, "object")}
    assert fields(' {"":{"a.b":[[1,"1"],[]]}} ') == {
        (None, "object"), ("", "object"), (".a.b", "array"), (".a.b[]", "array"), (".a.b[][]", "number"),
        (".a.b[][]", "string")}
    assert fields('{"n":' + "9" * 5000 + ',"\\ud800":null,"t":true}') == {
        (None, "object"), ("n", "number"), ("?", "null"), ("t", "boolean")}
    assert len(fields('{"a":' * 900 + "1" + "}" * 900)) == 901

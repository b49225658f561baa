"""Search, PageRank and the sentiment model against plain-Python versions."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from postlytics.operators.graph import pagerank
from postlytics.operators.sentiment import held_out

import brute


def _posts_with_lang(data_dir):
    pm = pd.read_parquet(f"{data_dir}/post_messages.parquet")
    rows = []
    for key, (_, value) in brute.frames(pm).items():
        obj = brute.load(value)
        if brute.outcome(obj) == "kept":
            rows.append((*brute.flat_post(obj), brute.as_text(obj.get("lang"))))
    return rows, pm


def _brute_search(rows, searches):
    cands = {}
    for (id_str, _, fav, _, _, _, text, ts, lang) in rows:
        c = cands.setdefault(id_str, [fav, ts, lang, text])
        c[0] = max(c[0], fav)
        c[1] = max([t for t in (c[1], ts) if t is not None], default=None)
        c[2] = max([v for v in (c[2], lang) if v is not None], default=None)
        c[3] = max(c[3], text)
    out = set()
    for s in searches.itertuples():
        kw = s.keyword.lower()
        lang = None if pd.isna(s.lang) else s.lang
        hits = [(i, c) for i, c in cands.items()
                if kw in c[3].lower() and (lang is None or c[2] == lang)]
        pop = [i for i, _ in sorted(hits, key=lambda h: (-h[1][0], h[0]))]
        rec = [i for i, _ in sorted(hits, key=lambda h: (h[1][1] is None,
                                                          -(h[1][1].timestamp() if h[1][1] else 0),
                                                          h[0]))]
        n = s.max_results
        if s.result_type == "recent":
            picked = rec[:n]
        elif s.result_type == "popular":
            picked = pop[:n]
        else:
            first = pop[:n // 2]
            picked = first + [i for i in rec if i not in set(first)][:n - len(first)]
        out |= {(s.search_id, r + 1, i) for r, i in enumerate(picked)}
    return out


def _numpy_pagerank(edges, d=0.85):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        new += d * dangling / n
        for s, ts in out.items():
            for t in ts:
                new[idx[t]] += d * r[idx[s]] / len(ts)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def test_pagerank_small_graph(spark):
    # Made-up graph: a cycle, a dangling node, a duplicate edge and a self-loop.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("a", "b"), ("d", "d"), ("e", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.rank for r in pagerank(df, tol=1e-9).collect()}
    clean = sorted({(s, t) for s, t in edges if s != t})
    expected = _numpy_pagerank(clean)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-7
    assert abs(sum(got.values()) - 1) < 1e-9


def test_held_out_ids_are_multiples_of_five(spark):
    ids = ["10", "15", "12", "7", "-25", "abc", "", "1e5", "2018114099577094145"]
    df = spark.createDataFrame([(i,) for i in ids], "id_str string")
    got = {r.id_str for r in df.where(held_out(df.id_str)).collect()}
    assert got == {"10", "15", "-25", "2018114099577094145"}

"""Near duplicates and similar vectors against plain comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postlytics.llm import similar_vectors, tables
from postlytics.llm.graph import connected_components
from postlytics.llm.near_duplicates import (
    _merge, band_keys, near_duplicates, registers, shingle_set, word_hashes)
from postlytics.llm.similar_vectors import link_similar_vectors


def _components(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def _shingles(text, width):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def _texts():
    """Made-up texts: copies with a few words changed, exact copies and odd rows."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "naïve", "語"]
    texts = [None, "", " \n\t", "one", "One", "two words", "TWO\twords", "a b c", "É b c", "é b c"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 40, 200]))]
        for changes in (0, 0, 1, 1, 2, 5, 20):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    texts = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    # The extra column clashes with a name used inside.
    df = spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(3)
    got = {r.doc_id: r for r in near_duplicates(df, words=3, percent=85).collect()}
    sets = [_shingles(t, 3) for t in texts]
    group = _components(len(texts), lambda i, j: bool(sets[i]) and bool(sets[j])
                        and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_groups_split_over_several_tasks_lose_no_link(spark, monkeypatch):
    from postlytics.llm import near_duplicates as module
    monkeypatch.setattr(module, "SHINGLES_PER_TASK", 150)
    monkeypatch.setattr(module, "ROWS_PER_TASK", 3)
    base = [f"w{i}" for i in range(60)]
    rows = [(k, " ".join(base + [f"end{k}"])) for k in range(20)]  # made-up near copies
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(df, words=3, percent=85).collect()} == {0}


def test_documents_without_rows_and_with_repeated_or_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1)]


def test_hashes_do_not_depend_on_where_a_long_text_is_cut():
    words = [f"word{i % 977}" for i in range(300_000)]
    whole = word_hashes(" ".join(words))
    assert len(whole) == len(words)
    assert (whole[:977] == np.concatenate([word_hashes(w) for w in words[:977]])).all()
    assert (whole[977:1954] == whole[:977]).all()
    assert len(shingle_set("x " * 50)) == 1


def test_registers_of_equal_sets_share_all_bands():
    some = shingle_set(" ".join(map(str, range(50))))
    assert (band_keys(registers(some)) == band_keys(registers(some.copy()))).all()
    assert len(band_keys(registers(some[:0]))) == 0
    assert _merge(np.zeros(0), np.zeros(0, int), np.zeros((0, 144)), np.zeros(0), np.zeros(0), 0.8) == []


def test_connected_components(spark):
    links = [(1, 2), (2, 3), (9, 3), (5, 6), (6, 5), (7, 7), *[(20 + i, 21 + i) for i in range(30)]]
    got = {r.vertex: r.component for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5, **{20 + i: 20 for i in range(31)}}


@pytest.mark.parametrize(("size", "per_task", "grid_from"),
                         [(3, 4000, 10**6), (16, 20, 10**6), (3, 4000, 0), (16, 5, 0)])
def test_similar_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch, size, per_task, grid_from):
    # Whole groups, groups in parts, grid cells, and grid cells in parts.
    monkeypatch.setattr(similar_vectors, "VECTORS_PER_TASK", per_task)
    monkeypatch.setattr(similar_vectors, "GRID_FROM", grid_from)
    rng = np.random.default_rng(size)
    rows = []
    for group in ("a", "b"):
        for _ in range(12):
            base = rng.standard_normal(size)
            for spread in (0, 0, 0.05, 0.2, 0.5):
                rows.append((base * 3 + spread * rng.standard_normal(size) * 3, group))
    vectors = [([float(x) for x in v], g) for v, g in rows]
    # Odd rows: none, empty, zero, holes, infinity, another length, no group.
    odd = [(None, "a"), ([], "a"), ([0.0] * size, "a"), ([None] * size, "a"),
           ([float("inf")] * size, "a"), ([float("nan")] * size, "a"), ([1.0], "a"), (vectors[0][0], None)]
    data = [(i, v, g) for i, (v, g) in enumerate(vectors + odd)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: r for r in link_similar_vectors(df).collect()}
    x = np.array([v for v, _ in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = (x @ x.T >= 0.93) & np.array([[g == h for _, h in vectors] for _, g in vectors])
    n = len(vectors)
    assert [got[i].n_links for i in range(n)] == [int(close[i].sum()) - 1 for i in range(n)]
    assert [got[i].component_id for i in range(n)] == _components(n, lambda i, j: close[i, j])
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(n, len(data)))


def test_vectors_and_their_cells_are_not_collected_for_a_broadcast(spark, monkeypatch):
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return tables.stored(df, name)

    monkeypatch.setattr(similar_vectors, "stored", stored)
    rows = [(i, [1.0, i % 7 / 10], i % 2) for i in range(40)]
    assert link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).count() == 40
    joins = [line for line in plans["vector_links"].splitlines() if "Join [" in line and "vertex#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_vectors_of_tiny_and_huge_numbers_without_rows_and_without_ids(spark):
    schema = "vec_id long, embedding array<double>, label string"
    assert link_similar_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1e-200, 2e-200], "a"), (2, [1e200, 2e200], "a"), (3, [5e-324, 1e-323], "a"), (4, [2.0, -1.0], "a"),
            (None, [2.0, -1.0], "a"), (None, [9.0, 0.0], "a")]
    got = link_similar_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r.vec_id or 0), r.n_links, (r.component_id or 0), r.kept) for r in got) == [
        (0, 0, 0, True), (0, 0, 0, True), (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)]

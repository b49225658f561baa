"""The jobs with their production settings on whole tables: held-out rows and plain versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from postlytics.llm import queries


@pytest.fixture
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _scored(df, folds, held_out):
    got = df.toPandas()
    assert (got.held_out == [zlib.crc32(str(i).encode()) % folds == held_out for i in got.doc_id]).all()
    assert got.score.between(0, 1).all()
    return got


def test_languages_of_held_out_documents(spark, mid_dir):
    documents = _table(mid_dir, "documents")
    got = _scored(queries.identified_languages(spark, mid_dir), 4, 2).merge(documents, on="doc_id")
    assert len(got) == len(documents)
    told = got[got.held_out & got.lang.notna() & (got.lang_pred != "und")]
    assert (told.lang == told.lang_pred).mean() > 0.95
    no_letter = got.text.fillna("").map(lambda t: not any(c.isalpha() for c in t))
    assert (got.lang_pred[no_letter] == "und").all()


def test_toxicity_of_held_out_documents(spark, large_dir):
    # The smaller tables label too few toxic documents to learn from: 10 of 18 are found there.
    got = _scored(queries.toxicity_scores(spark, large_dir), 3, 1)
    assert (got.predicted == (got.score >= 0.7)).all()
    told = got[got.held_out].merge(_table(large_dir, "labels").dropna(subset="toxic"), on="doc_id")
    assert told.predicted[told.toxic == 1].mean() > 0.6
    assert told.predicted[told.toxic == 0].mean() < 0.02


def test_quality_of_held_out_documents(spark, mid_dir):
    got = _scored(queries.quality_scores(spark, mid_dir), 5, 0)
    assert (got.predicted == (got.score >= 0.3)).all()
    told = got[got.held_out].merge(_table(mid_dir, "labels").dropna(subset="quality"), on="doc_id")
    assert told.predicted[told.quality == 1].mean() > 0.95
    assert told.predicted[told.quality == 0].mean() < 0.2


def _smallest_reachable(ids, links):
    """Smallest id that each id reaches through the links."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicates_of_a_whole_table(spark, small_dir):
    sets, holders = {}, defaultdict(list)
    for i, text in _table(small_dir, "documents")[["doc_id", "text"]].itertuples(index=False):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        width = min(3, len(words))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    links = set()
    for i, own in sets.items():
        shared = defaultdict(int)
        for shingle in own:
            for j in holders[shingle]:
                shared[j] += 1
        links |= {(i, j) for j, n in shared.items()
                  if i < j and 100 * n >= 85 * (len(own) + len(sets[j]) - n)}
    got = queries.near_duplicate_documents(spark, small_dir).toPandas().set_index("doc_id")
    assert got.n_shingles.to_dict() == {i: len(s) for i, s in sets.items()}
    assert got.component_id.to_dict() == _smallest_reachable(sets, links)
    assert (got.kept == (got.index == got.component_id)).all()


def test_similar_vectors_of_a_whole_table(spark, mid_dir):
    table = _table(mid_dir, "embeddings").dropna(subset=["embedding", "label"])
    links = []
    for _, rows in table.groupby("label"):
        x = np.stack(rows.embedding).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids = rows.vec_id.to_numpy()
        links += [(ids[i], ids[j]) for i, j in np.argwhere(np.triu(x @ x.T >= 0.93, 1))]
    times = defaultdict(int)
    for pair in links:
        for i in pair:
            times[i] += 1
    got = queries.similar_vectors(spark, mid_dir).toPandas().set_index("vec_id")
    assert got.n_links.to_dict() == {i: times[i] for i in got.index}
    assert got.component_id.to_dict() == _smallest_reachable(got.index, links)


def test_packed_sequences_are_gapless_and_few(spark, mid_dir):
    got = queries.packed_sequences(spark, mid_dir).toPandas()
    assert set(got.doc_id) == set(_table(mid_dir, "documents").doc_id)
    for _, pieces in got.sort_values("piece").groupby("doc_id"):
        assert pieces.start.tolist() == [4096 * k for k in range(len(pieces))]
        assert (pieces.length[:-1] == 4096).all()
    placed = got.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (placed.offset == before).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 4096
    assert got.sequence_id.nunique() <= 1.02 * -(-got.length.sum() // 4096) + 1

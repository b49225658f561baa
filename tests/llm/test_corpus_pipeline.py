"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_mixing_keeps_sources_of_one_long_document(spark):
    # Targets are 187.5, 75 and 37.5 words.
    rows = [(None, f"{source} " * 100, source) for source in "abc"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.mix_to_target_weights(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(r.source for r in got.collect()) == {"a": 2, "b": 1, "c": 1}


def test_near_duplicates_are_judged_by_text_not_by_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, two), (2, two), (2, three), (3, one + " end"), (None, three), (None, three), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got)) == [(1, one), (1, two), (2, three), (4, "")]


WORDS = {"en": "the house with three windows stands here though".split(),
         "de": "das haus mit drei fenstern steht hier doch".split(),
         "fr": "la maison avec trois fenêtres est ici pourtant".split()}


def _documents(spark, rows):
    """Documents whose other columns have names that the stages might use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string") \
        .withColumns({c: F.lit(i) for i, c in enumerate(("key", "key_", "row", "size", "first"))})


def test_texts_in_unknown_languages_go_and_others_stay(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[code], k=20)) + str(i), code, "web")
            for i, code in enumerate(["en", "de", "fr"] * 60)]
    foreign = "wszyscy ludzie rodzą się wolni równi pod względem swej godności"
    more = [(900, foreign, None, "web"), (901, "12 !", None, "web"), (902, None, None, "web"),
            (903, rows[0][1], None, "web")]
    docs = _documents(spark, rows + more)
    got = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == {*range(180), 903}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 184


def test_all_stages_together(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS[code], k=40)), code, "ab"[i % 2])
            for i, code in enumerate(["en", "de", "fr"] * 40)]
    # "dimwit" is made up as the toxic word of this test.
    toxic = [(200 + i, " ".join([*rng.choices(WORDS["en"], k=20), "dimwit"]), "en", "a") for i in range(30)]
    copies = [(300 + i, rows[0][1], "en", "b") for i in range(5)]
    _documents(spark, rows + toxic + copies).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] // 100 == 2)) for r in rows + toxic], "doc_id long, toxic int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    placed = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in placed}
    assert ids <= set(range(120)) and len(ids) > 60 and 0 in ids
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_stages_take_empty_tables(spark, scratch_dir):
    empty = _documents(spark, [])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert [stage(spark, empty, scratch_dir).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5

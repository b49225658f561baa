"""Classifiers, license notices and fingerprints on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from postlytics.llm import language, quality, toxicity
from postlytics.llm.licenses import TEMPLATES, LicenseScanner, align, scan_licenses
from postlytics.llm.spot_signatures import ANCHORS, likeness, with_signatures


def _sentence(rng, words, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def _letters(text):
    """Letter model of one text."""
    counts = np.full((28, 28, 28), 0.1)
    codes = [0, 0, *(ord(c) - 96 if c.isalpha() else 0 for c in text), 0]
    for triple in zip(codes, codes[1:], codes[2:], strict=False):
        counts[triple] += 1
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def test_languages_of_one_family_and_undetermined_texts(spark):
    rng = random.Random(1)
    words = {"en": "the house with three windows stands here though".split(),
             "de": "das haus mit drei fenstern steht hier doch".split(),
             "fr": "la maison avec trois fenêtres est ici pourtant".split(),
             "es": "la casa con tres ventanas está aquí aunque".split()}
    rows = [(f"{_sentence(rng, w)}", code) for code, w in words.items() for _ in range(30)]
    model = language.fit(spark.createDataFrame([*rows, (None, "en"), ("123", "en"), ("abc", None)],
                                               "text string, lang string"))
    tests = [*((" ".join(w), code) for code, w in words.items()), (None, "und"), ("", "und"), ("12 !?", "und"),
             ("haus " * 400_000, "de")]
    df = spark.createDataFrame(tests, "text string, expected string")
    got = language.identify_languages(df, model).collect()
    assert all(r.language.language == r.expected and 0 <= r.language.score <= 1 for r in got)
    empty = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("some text") == ("und", 0.0)


def test_languages_of_few_often_repeated_texts_are_learned(spark):
    copies = [("the house with three windows stands here", "en")] * 3000 \
        + [("das haus mit drei fenstern steht hier", "de")] * 3000
    others = [(f"la maison {'abcdefghij'[i % 10]} est {'klmnopqrst'[i // 10]} ici", "fr") for i in range(100)]
    model = language.fit(spark.createDataFrame(copies + others, "text string, lang string"), sample_rows=30)
    assert [model.predict(t)[0] for t in (copies[0][0], copies[-1][0], others[0][0])] == ["en", "de", "fr"]


def test_toxicity_finds_disguised_words(spark):
    rng = random.Random(2)
    plain = "the garden was quiet and green in late summer rain again".split()
    rude = ["dimwit", "numbskull"]  # made up as the toxic words of this test
    docs, labels = [], []
    for i in range(200):
        toxic = i % 4 == 0
        docs.append((i, _sentence(rng, plain) + (f" {rng.choice(rude)}," if toxic else "")))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame([*docs, (900, None), (None, "dimwit")], "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([*labels, (901, 1), (None, 1), (3, None)],
                                                          "doc_id long, toxic int"))
    for text in ("dimwit", "you D1mw1t!", "d i m w i t", "diiiimwit", "a n.u.m.b.s.k.u.l.l here"):
        assert model.score(text) > 0.5, text
    for text in ("t h e d i m w i t", "w a s " * 30 + "d i m w i t " + "r a i n " * 30, "d" + "i" * 90 + "mwit",
                 "d1mw!+", "d!mw!t!!", "the *umbskull is a n u m b s k u l l"):
        assert model.score(text) > 0.5, text
    assert {"idiot", "ass"} <= toxicity.restored_words("!d!0t a$$", _letters("idiot ass " * 50))
    for text in (None, "", "the quiet garden", "t h e q u i e t g a r d e n", "rain! " * 9, "rain " * 100_000):
        assert model.score(text) < 0.5


def test_quality_separates_repetition_from_prose(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "lo", "mi", "te", "su") for b in ("ran", "del", "kin", "por")]
    rows = []
    for i in range(160):
        good = i % 4 != 0
        text = _sentence(rng, words, 60) + "." if good else f"{rng.choice(words).upper()}!! " * 60
        rows.append((i, text, int(good)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality.measure(df).join(df.select("doc_id", "quality"), "doc_id")
    model = quality.fit(measured)
    got = quality.score(measured, model).collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in got)
    assert len(quality.text_statistics(None)) == len(quality.STATISTICS)
    assert (quality.fit(measured.limit(0)).score(np.zeros((2, 8))) == 0.5).all()


def test_license_notices_with_changed_words(spark):
    rows = [(1, "Intro text.\nReleased under the MIT License.\nMore."),
            (2, "licensed under the APACHE license version 2 0 twice. "
                "Licensed under the Apache License, Version 2.0."),
            (3, "This license is not a known one."), (4, None), (5, ""),
            (6, "word " * 50_000 + "All rights reserved.")]
    got = {r.doc_id: r for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].license for i in range(1, 7)] == [
        "MIT", "Apache-2.0", None, None, None, "all-rights-reserved"]
    assert len(got[2].notices) == 2 and got[1].coverage == 1.0 and got[6].notices[0].start == 50_000
    assert align("x a b c y".split(), "a q c".split()) == [(1, 0), (3, 2)]


def test_license_notices_name_the_right_relative():
    scanner = LicenseScanner(TEMPLATES, 0.8)
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the "
           "GNU {}General Public License as published by the Free Software Foundation; either version {} "
           "of the License, or (at your option) any later version.")
    clauses = TEMPLATES["BSD-2-Clause"][-1], TEMPLATES["BSD-3-Clause"][-1] + " This software is provided by"
    for text, name in {
            clauses[0]: "BSD-2-Clause", clauses[1]: "BSD-3-Clause",
            "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
            "Licensed under CC BY 4.0. More.": "CC-BY-4.0",
            "Released under the BSD License": "BSD",
            "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
            "This work is licensed under the GNU Lesser General Public License v3": "LGPL-3.0",
            "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.":
                "CC-BY-SA-3.0",
            gpl.format("", 2): "GPL-2.0", gpl.format("", 3): "GPL-3.0", gpl.format("Affero ", 3): "AGPL-3.0",
            "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause"}.items():
        assert [n[0] for n in scanner.scan(f"Some words. {text} And others.")] == [name], text
    assert scanner.scan("Released under the Foo License, by all means.") == []


def _plain_signatures(text):
    """Chains of two content words after common words, as the text of each chain."""
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    content = [i for i, w in enumerate(words) if w not in ANCHORS]
    return {tuple(words[j] for j in content[k:k + 2]) for k, i in enumerate(content)
            if i and words[i - 1] in ANCHORS}


def test_signatures_follow_common_words_and_change_little_with_one_more(spark):
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in "river stone bridge cloud épée 語".split() for b in "aeiou"]
    texts = [_sentence(rng, [*plain, "the", "of", "und"], n) for n in (1, 2, 5, 40, 300)]
    for n in (12, 40, 200):
        text = _sentence(rng, plain, n)
        texts += [text, f"{text} the {plain[0]}"]
    texts += ["", "the the the", "!!!", None]
    rows = with_signatures(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", "s")
    got = {r.id: set(r.s) for r in rows.collect()}
    assert all(len(got[i]) >= len(_plain_signatures(t or "")) for i, t in enumerate(texts))
    assert not got[len(texts) - 1] and not got[len(texts) - 4] and got[len(texts) - 2]
    for i in (5, 7, 9):  # with and without one common word
        assert len(got[i] & got[i + 1]) >= 0.5 * len(got[i] | got[i + 1]), texts[i]
    pairs = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], []), ([1], list(range(1000)))],
                                  "a array<int>, b array<int>")
    assert [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0, 0.001]


def test_short_and_long_disguises_are_read():
    model = _letters("ass numbskull the garden " * 20)
    assert {"ass"} <= toxicity.restored_words("you a s s", model) & toxicity.restored_words("a.s.s", model)
    long = "-".join(["garden"] * 9) + "-numb5kull"
    assert "numbskull" in toxicity.restored_words(long, model)


def test_emoji_junk_counts_as_symbols():
    place = quality.STATISTICS.index("symbols")
    assert quality.text_statistics("🎉🎉 \ufffd\ufffd" * 50)[place] > quality.text_statistics("漢字 かな。" * 50)[place] + 1

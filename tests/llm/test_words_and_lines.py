"""Repeated lines, spelling variants and token alignment against plain-Python versions."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlytics.llm.repeated_lines import drop_repeated_lines, judged_lines
from postlytics.llm.spelling import near_words, one_letter_apart, spelling_variants, text_words
from postlytics.llm.token_alignment import aligned_documents, shared_ends

# ---------------------------------------------------------------- repeated lines


def _plain_repeated_lines(rows, documents, characters):
    blanks = " \t\n\x0b\x0c\r"
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(blanks).translate(low)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key := line.strip(blanks).translate(low)) < characters
                or len(holders[key]) < documents or doc == max(holders[key])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(3)
    common = [f"Common line number {i} É" for i in range(12)]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "short\n" * 5)]
    for doc in range(5, 120):
        lines = [rng.choice([line, f" \t{line.upper()}\r", line.lower()])
                 for line in rng.choices(common, k=rng.randrange(0, 6))]
        lines += [f"Own line of {doc}: {i}" for i in range(rng.choice([1, 2, 150]))] + ["short"]
        rng.shuffle(lines)
        rows.append((doc, "\n".join([*lines, common[0]])))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7) \
        .withColumn("keep", F.lit(1)).withColumn("line", F.lit("x"))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text)
           for r in drop_repeated_lines(df, documents=5, characters=15).collect()}
    assert got == _plain_repeated_lines(rows, 5, 15)
    assert sum(v[1] for v in got.values()) > 100


def test_lines_are_judged_alike_however_the_sorted_rows_are_cut():
    rng = random.Random(4)
    rows = sorted({(rng.randrange(6), 0, -rng.randrange(9), 0, rng.randrange(3)) for _ in range(90)})
    rows = [(line, 0, doc, doc, position) for line, _, doc, _, position in rows]
    holders = defaultdict(list)
    for line, _, doc, *_ in rows:
        holders[line].append(doc)
    expected = {r for r in rows if len(set(holders[r[0]])) >= 4 and r[2] != holders[r[0]][0]}
    for cuts in ([], [7], [1, 2, 3, 40], [20, 21, 60]):
        parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True)]
        out = [row for part in parts for row in judged_lines(part, 4)]
        shared = defaultdict(set)
        for *row, state in out:
            if state == "holder":
                shared[row[0]].add(row[3])
        dropped = {tuple(row) for *row, state in out if state == "dropped"}
        dropped |= {tuple(row) for *row, state in out if state == "open"
                    and len(shared[row[0]]) >= 4 and row[3] != holders[row[0]][0]}
        assert dropped == expected


def test_repeated_rows_and_ids_and_empty_tables_of_lines(spark):
    line = "A line that several documents hold"
    rows = [(7, line)] * 3 + [(7, f"{line}\nmore"), (None, line), (None, f"x\n{line}"), (3, line)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    got = drop_repeated_lines(df, documents=5, characters=10).collect()
    # Five different documents hold the line; one text under the largest id keeps it.
    assert len(got) == 7
    assert Counter(r.doc_id for r in got if line in r.text) in (Counter({7: 3}), Counter({7: 1}))
    assert drop_repeated_lines(df.limit(0)).count() == 0
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(df, documents=6, characters=10).collect())


# ------------------------------------------------------------- spelling variants


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = len(os.path.commonprefix([a, b]))
    return any(a[start + i:] == b[start + j:] for i, j in ((1, 1), (0, 1), (1, 0)))


def _plain_variants(words, letters, least, times):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= letters).items() if c >= least}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    forms = {w: min(((-n[v], v) for v in near[w]), default=(0, None))[1] for w in n}
    forms = {w: v if v and n[v] >= times * n[w] else None for w, v in forms.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n[w], len(near[w]), n.get(forms[w])) for w in n}


@pytest.mark.parametrize("words_per_block", [3, 16_384])
def test_variants_equal_a_comparison_of_all_words(spark, words_per_block):
    rng = random.Random(5)
    words = [None, "", "abc"]
    for _ in range(60):
        word = "".join(rng.choice("abé𝒳") for _ in range(rng.randrange(4, 9)))
        words += [word] * rng.choice([1, 2, 3, 60, 700])
        for _ in range(rng.randrange(5)):  # made-up misspellings
            at = rng.randrange(len(word) + 1)
            changed = rng.choice([word[:at] + rng.choice("abé") + word[at:], word[:at] + word[at + 1:],
                                  word[:at] + rng.choice("abé") + word[at + 1:]])
            words += [changed] * rng.choice([1, 2, 5, 30])
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = spelling_variants(df, letters=5, least=2, times=5, words_per_block=words_per_block)
    assert {tuple(r) for r in got.collect()} == _plain_variants(words, 5, 2, 5)


def test_long_chains_of_forms_and_empty_vocabularies(spark):
    chain = ["aaaaaaab", "aaaaaabb", "aaaaabbb", "aaaabbbb", "aaabbbbb"]
    df = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(2 * 3 ** i)], "word string")
    got = {r.word: (r.form, r.root) for r in spelling_variants(df, times=3).collect()}
    assert got == {w: (v, chain[-1]) for w, v in zip(chain, chain[1:], strict=False)} | {chain[-1]: (None, chain[-1])}
    assert spelling_variants(df.limit(0)).count() == 0
    one = spark.createDataFrame([("x" * 50_000, 3), ("x" * 49_999 + "y", 9)], "word string, n long")
    assert sorted(r.near_n for r in near_words(one).collect()) == [3, 9]


def test_one_letter_apart_finds_each_pair_once():
    words = np.array(["abcd", "abd", "abc", "xbc", "bc", "abcı", "zzz"])
    pairs = sorted((words[a], words[b]) for a, b in zip(*one_letter_apart(words, 3), strict=True))
    assert pairs == sorted((a, b) for a in words if len(a) == 3 for b in words
                           if len(b) >= 3 and _near(a, b))


def test_words_are_whole_runs_of_letters(spark):
    df = spark.createDataFrame([(1, "Éclair-STRASSEN x1abcdefgh\nFußgänger"), (2, None)], "doc_id long, text string")
    got = sorted(r.word for r in text_words(df, letters=6).collect())
    assert got == sorted(["Éclair", "strassen", "abcdefgh", "fußgänger"])


# -------------------------------------------------------------- token alignment


def test_shared_ends_are_those_in_both_lists():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(1, 50))) for _ in range(2))
        assert list(shared_ends(a, b)) == sorted(np.flatnonzero(np.isin(a, b)))


def test_alignment_equals_a_plain_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    byte_file = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_file.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    texts = [None, "", " ", "a", "The tokenizers  disagree\n\n about spélling, 12345 and 日本!",
             "a▁b", "<s> <|endoftext|> </s>", "xylophone " * 400, "The tokenizers disagree again.", "\0\x01"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        entries = {i: e for e, i in json.load(file)["model"]["vocab"].items()}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    rows, links = [], []
    for text in texts:
        if not text or "▁" in text:
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        a = byte_file.encode(f" {text}", add_special_tokens=False).ids
        b = pieces.encode(text)
        bytes_a = [bytes(byte_of[c] for c in entries[i]) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(pieces.id_to_piece, b)]
        assert b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode()
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b)]
        groups, found, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            found.append((a[p - 1], b[q - 1]))
            i, j = p, q
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(found)
    counts = Counter(x for found in links for x in found)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = {i: (*row, len(found), sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found))
                for i, (row, found) in enumerate(zip(rows, links, strict=True))}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n", F.lit(0))
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum)
           for r in aligned_documents(df).collect()}
    assert got == expected
    assert aligned_documents(df.limit(0)).count() == 0

"""Packing, mixing and web archives: round trips and exact sums on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from postlytics.llm.mixing import mix_sources, source_targets
from postlytics.llm.packing import best_fit, pack, packed_documents
from postlytics.llm.warc import MAGIC, read_archives, reachable, write_archives
from postlytics.session import run_folder


def test_packed_pieces_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "It's a test,  isn't it?\n", "x\x1cy \x01 z", "<|endoftext|> ends", "é 語 ΣΑΣ",
             "many words of text " * 90, "one two", "one two", "12345 " * 40]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(packed_documents(df, capacity=64).collect())
    for doc, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = [r for r in got if r.doc_id == doc]
        assert [r.length for r in pieces] == [len(ids[a:a + 64]) for a in range(0, len(ids), 64)]
        for r in pieces:
            part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 600)
    sequence, _ = best_fit(lengths, (100, 3, 6000), rule=rule)
    assert np.bincount(sequence, lengths).max() <= 100
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths.astype(float) ** 2)[np.bincount(sequence) > 1].max() <= 6000


def test_a_piece_beyond_the_limits_is_an_error(spark):
    pieces = spark.createDataFrame([(1, 0, 90)], "doc_id long, piece int, length long")
    with pytest.raises(Exception, match="exceeds the limits"):
        pack(pieces, capacity=100, attention=1000.0).collect()


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("É", 0)],
                                  "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights a 5, b 2, É 1, null 5; a is full at 30, É has nothing, the rest is shared 2 to 5.
    assert got["a"] == 30 and got["É"] == 0
    assert got["b"] == pytest.approx(1480 * 2 / 7) and got[None] == pytest.approx(1480 * 5 / 7)


def test_mixed_words_meet_the_targets(spark):
    rows = [(i, "word " * (i % 9), [None, "a", "b", "c"][i % 4]) for i in range(400)]
    rows += [(7, "word word", "a"), (7, "word word", "a"), (None, "x", "c"), (999, None, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df).collect()
    again = mix_sources(df.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        source = (r.source_size, r.target)
        taken[source] = taken.get(source, 0) + r.taken
    assert len(taken) == 5
    assert all(abs(target - words) <= 3 for (_, target), words in taken.items())
    assert sum(r.size for r in got) == pytest.approx(sum(target for _, target in taken))
    assert mix_sources(df.limit(0)).count() == 0


def test_archives_return_every_page(spark):
    nested = f"<p>{MAGIC}1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{MAGIC}0 " * 3
    pages = [(1, "http://a/ b", "<p>" + "same " * 40), (2, None, "<p>" + "same " * 40), (3, "x", nested),
             (4, "x", None), (5, "x", ""), (6, "x", "short"), (7, "x", "short"), (8, "x", "é\r\n\r\n語" * 9),
             (0, "x", nested), (9, "x", MAGIC * 20)]
    path = run_folder(spark, "pages")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    got = {r.id: r for r in read_archives(spark, path, keep_payload=True).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].bytes, got[page].digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[page].payload is None or bytes(got[page].payload) == payload
    assert {p: r.refers_to for p, r in got.items() if r.type == "revisit"} == {2: 1, 3: 0}


def test_records_that_cross_file_splits(spark, tmp_path):
    records = []
    for i in range(40):
        body = (f"{i} {MAGIC}1\r\nContent-Length: 5\r\n\r\nfalse\r\n\r\n" * (i % 5 + 1)).encode()
        block = b"HTTP/1.1 200 OK\r\n\r\n" + body
        records.append(f"{MAGIC}1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
                       f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = read_archives(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.id for r in got) == list(range(40))
    assert all(r.bytes for r in got)


def test_pointer_jumping_skips_unreachable_offsets():
    offsets = np.array([0, 5, 10, 12, 20, 30])
    assert reachable(offsets, np.array([10, 12, 20, 30, 99, 99])).tolist() == [
        True, False, True, False, True, False]

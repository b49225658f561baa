"""Alignment of two tokenizers: which of their tokens end at the same place, and how often.

Both tokenizers cut the same bytes. Where a token of each ends, the text has a shared
cut, and the tokens between two shared cuts form a group. The last tokens of a group are
linked. One of them always ends with the bytes of the other, so the vocabularies alone
bound the number of different links, and their counts fit into every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

_CHARACTERS_AT_ONCE = 1_000_000


# How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# The letters that stand for bytes in vocabularies of byte-level tokenizers: printable
# Latin-1 characters stand for themselves, all other bytes for the letters from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {chr(b): b for b in _PLAIN} \
    | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class ByteTokenizer:
    """A byte-level tokenizer file whose ids follow the order of merges.

    A blank is put before each text. Names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["id"] for t in described["added_tokens"]}
        ranks = {bytes(map(BYTE_LETTERS.__getitem__, entry)): i
                 for entry, i in described["model"]["vocab"].items() if i not in special}
        self.encoding = Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {t}") for t in texts]


class PieceTokenizer:
    """A sentence-piece model, which puts a blank before each text itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i)
                       else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in `a` whose value is also in `b`; both are sorted and hold no value twice.

    Each interval of `a` is searched for the shared value nearest to its middle, first
    upwards, then downwards, by jumping from one list into the other by bisection. It cuts
    the interval in two. An interval without a shared value is done. All intervals of one
    depth are searched at once.
    """
    found = []
    low, high = np.array([0]), np.array([len(a)])
    while len(low):
        middle = (low + high) // 2
        at = np.full(len(low), -1)
        going, place = np.arange(len(low)), middle
        while len(going):  # upwards: the first value of each list from the other's on
            other = np.minimum(np.searchsorted(b, a[place]), len(b) - 1)
            same = b[other] == a[place]
            at[going[same]] = place[same]
            going, place, other = going[~same], place[~same], other[~same]
            after = np.searchsorted(a, b[other])
            ahead = (after > place) & (after < high[going])
            going, place = going[ahead], after[ahead]
        right = at >= 0
        going = np.flatnonzero(~right & (middle > low))
        place = middle[going] - 1
        while len(going):  # downwards: the last value of each list up to the other's
            other = np.searchsorted(b, a[place], "right") - 1
            same = (other >= 0) & (b[other] == a[place])
            at[going[same]] = place[same]
            going, other = going[~same & (other >= 0)], other[~same & (other >= 0)]
            before = np.searchsorted(a, b[other], "right") - 1
            ahead = before >= low[going]
            going, place = going[ahead], before[ahead]
        cut = at >= 0
        found.append(at[cut])
        # Between the middle and the cut nothing is shared.
        low, high = np.concatenate((low[cut], at[right] + 1)), \
            np.concatenate((np.where(right, middle, at)[cut], high[right]))
        some = low < high
        order = np.argsort(low[some], kind="stable")  # bisection is faster in order
        low, high = low[some][order], high[some][order]
    return np.sort(np.concatenate(found)) if found else np.array([], int)


@dataclass
class Aligner:
    """Aligns texts under two tokenizers that see the same bytes."""

    a: ByteTokenizer | PieceTokenizer
    b: ByteTokenizer | PieceTokenizer

    def __post_init__(self) -> None:
        if len(self.a.tokens) * len(self.b.tokens) > 1 << 32:
            raise ValueError("the vocabularies are too large for 32-bit links")
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in (self.a, self.b)]
        # Each id as text with the sign after it: within a group, and at the end of its side.
        self.written = [np.array([f"{i}{sign}" for sign in signs for i in range(len(side.tokens))], "S")
                        for side, signs in ((self.a, ",|"), (self.b, ",;"))]

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """For each text: tokens of both sides, groups, checksum of the groups, and links.

        Links are numbers id of a * size of b + id of b, as sorted unsigned 32-bit numbers.
        A text that is empty or changed by a tokenizer has none of all.
        """
        chosen, ids = [], ([], [])
        for i, (text, *both) in enumerate(zip(texts, self.a.encode(texts), self.b.encode(texts),
                                              strict=True)):
            whole = f" {text}".encode()
            if text and all(b"".join(map(side.tokens.__getitem__, some)) == whole
                            for side, some in zip((self.a, self.b), both, strict=True)):
                chosen.append(i)
                for side, some in zip(ids, both, strict=True):
                    side.append(np.array(some))
        out: list[tuple[int, int, int, str, bytes]] = [(0, 0, 0, "", b"")] * len(texts)
        if not chosen:
            return out
        a, b = (np.concatenate(side) for side in ids)
        ends_a, ends_b = (np.cumsum(n[x]) for n, x in zip(self.lengths, (a, b), strict=True))
        last_a = shared_ends(ends_a, ends_b)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        links = (a[last_a] * len(self.b.tokens) + b[last_b]).astype(np.uint32)

        # In writing, the b tokens of a group follow its a tokens.
        written = np.empty(len(a) + len(b), np.result_type(*self.written))
        is_last_a, is_last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        is_last_a[last_a], is_last_b[last_b] = True, True
        group_a, group_b = (np.cumsum(x) - x for x in (is_last_a, is_last_b))
        b_before, a_before = np.concatenate(([0], last_b + 1)), last_a + 1
        written[np.arange(len(a)) + b_before[group_a]] = self.written[0][a + is_last_a * len(self.a.tokens)]
        written[np.arange(len(b)) + a_before[group_b]] = self.written[1][b + is_last_b * len(self.b.tokens)]

        stops = [np.cumsum([len(x) for x in side]) for side in ids]
        groups = np.searchsorted(last_a, stops[0] - 1) + 1
        start = group = 0
        for k, i in enumerate(chosen):
            stop = stops[0][k] + stops[1][k]
            text = written[start:stop].tobytes().translate(None, b"\0")[:-1]
            out[i] = (len(ids[0][k]), len(ids[1][k]), int(groups[k] - group), sha256(text).hexdigest(),
                      np.sort(links[group:groups[k]]).tobytes())
            start, group = stop, groups[k]
        return out


@cache
def _aligner(folder: str, a: str, b: str) -> Aligner:
    return Aligner(ByteTokenizer(os.path.join(folder, a)), PieceTokenizer(os.path.join(folder, b)))


def align_tokens(documents: DataFrame, tokenizers: str | None = None,
                 byte_file: str = "byte_bpe_50k.json", piece_file: str = "piece_bpe_32k.model",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of each text under a byte-level and a sentence-piece tokenizer.

    `tokenizers` is the folder of both files; by default TOKENIZER_DIR names it on the
    executors. One row per text: the id, `n_a`, `n_b`, `n_groups`, `groups_sha256` (of the
    ids, written `a1,a2|b1;a3|b2,b3`) and `links`, as in `Aligner.align`. Null and empty
    texts, and texts that a tokenizer does not give back unchanged, have zeros and ''.
    """
    names = ["n_a", "n_b", "n_groups", "groups_sha256", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizers or os.environ["TOKENIZER_DIR"], byte_file, piece_file)
        for batch in batches:
            ids, texts = batch["id"], batch["text"].fill_null("").to_pylist()
            start = characters = 0
            for stop, text in enumerate(texts, 1):
                characters += len(text)
                if characters >= _CHARACTERS_AT_ONCE or stop == len(texts):
                    rows = aligner.align(texts[start:stop])
                    yield pa.RecordBatch.from_arrays(
                        [ids[start:stop], *map(pa.array, zip(*rows, strict=True))], ["id", *names])
                    start, characters = stop, 0

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, "
                                    "groups_sha256 string, links binary").withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each link occurs in all texts: `link` and `n`."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, times = np.array([], np.uint32), np.array([], int)
        for frame in frames:
            new, n = np.unique(np.frombuffer(b"".join(frame.links), np.uint32), return_counts=True)
            links, place = np.unique(np.concatenate((links, new)), return_inverse=True)
            times = np.bincount(place, np.concatenate((times, n)), len(links)).astype(int)
        yield pd.DataFrame({"link": links.astype(np.int64), "n": times})

    return aligned.select("links").mapInPandas(count, "link long, n long") \
        .groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame, pieces: int) -> DataFrame:
    """Add `n_best` and `count_sum`: how common the links of each text are in all texts.

    `pieces` is the size of the second vocabulary. `n_best` counts the links that are the
    most frequent one of their second token, `count_sum` adds up the counts of all links.
    The counts go to every task; their number is bounded by the vocabularies.
    """
    known = counts.orderBy("link").toPandas()
    links, times = known.link.to_numpy(np.uint32), known.n.to_numpy(np.int64)
    most = np.zeros(pieces, np.int64)
    second = (links % np.uint32(pieces)).astype(int)
    np.maximum.at(most, second, times)
    best = times == most[second]

    @F.pandas_udf("n_best long, count_sum long")
    def score(found: pd.Series) -> pd.DataFrame:
        rows = []
        for one in found:
            place = np.searchsorted(links, np.frombuffer(one, np.uint32))
            rows.append((best[place].sum(), times[place].sum()))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"], dtype="int64")

    return aligned.withColumn("score", score("links")).select("*", "score.*").drop("score")


def aligned_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document, scored by how common its links are in all documents."""
    aligned = stored(align_tokens(documents, tokenizers), "aligned_tokens")
    pieces = len(_aligner(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json",
                          "piece_bpe_32k.model").b.tokens)
    return score_links(aligned, count_links(aligned), pieces) \
        .withColumn("n_links", F.col("n_groups")).drop("links")

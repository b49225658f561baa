"""Documents cut into token pieces and packed into sequences by vector best fit."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from postlytics.llm.tables import stored
from postlytics.llm.token_alignment import BYTE_LETTERS

PIECES_PER_TASK = 10_000
_REMEMBERED_WORDS = 1_000_000
_CHARACTERS_AT_ONCE = 2_000_000
# White space to Python but not to tokenizers, and letters whose lower case depends on others.
_SPECIAL = "\x1c\x1d\x1e\x1f\u03a3\u0130"
_WORD_END = "\x01"
_LATIN_END = "\u0250"


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _letter_encoding(path: str) -> tuple[Encoding, np.ndarray]:
    """A fast encoding of words of letters, each with `_WORD_END` after it, and which ids end words."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special, suffix = {t["id"] for t in described["added_tokens"]}, described["model"]["end_of_word_suffix"]
    ranks, ends = {}, np.zeros(len(described["model"]["vocab"]) + len(special), bool)
    for entry, i in described["model"]["vocab"].items():
        if i not in special:
            stem = entry.removesuffix(suffix)
            ends[i] = stem != entry
            ranks[bytes(map(BYTE_LETTERS.__getitem__, stem)) + _WORD_END.encode() * bool(ends[i])] = i
    return Encoding(path, pat_str=f"[^{_WORD_END}]+{_WORD_END}", mergeable_ranks=ranks, special_tokens={}), ends


class WordEncoder:
    """Token ids of texts, for a tokenizer that lower-cases, drops white space and splits
    letters from punctuation.

    Each distinct word is encoded once and remembered. A full stop or comma after a
    word is looked up by itself.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # For words that are in normal form already.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.letters, self.ends = _letter_encoding(path)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def learn(self, words: set[str]) -> None:
        """Remember the ids of lower-case words.

        When too many are known, those learned last are forgotten: common words come early.
        """
        known = self.known
        new = {w for w in words if w not in known}
        if len(known) + len(new) > _REMEMBERED_WORDS:
            self.known = known = dict(islice(known.items(), _REMEMBERED_WORDS // 2))
            new = {w for w in words if w not in known}
        marked = {w for w in new if w[-1] in ".," and w[:-1].isalpha()}
        stems = {w[:-1] for w in marked} | {".", ","}
        new = (new - marked) | {w for w in stems if w not in known}
        simple = [w for w in new if w.isalpha() and max(w) < _LATIN_END]
        ids = np.array(self.letters.encode_ordinary(_WORD_END.join([*simple, ""])), np.uint32)
        # The last id of a word stands for an entry with a word end.
        stops = 4 * (np.flatnonzero(self.ends[ids]) + 1) if simple else []
        found = ids.tobytes()
        known.update((w, found[a:b]) for w, a, b in zip(simple, [0, *stops], stops, strict=False))
        plain = [w for w in new if w not in known and is_normalized("NFC", w)]
        for start in range(0, len(plain), 5000):
            some = plain[start:start + 5000]
            found = self.plain.encode_batch_fast(some, add_special_tokens=False)
            known.update((w, _as_bytes(e.ids)) for w, e in zip(some, found, strict=True))
        known.update((w, self._encode(w)) for w in new if w not in known)
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in marked)

    def words(self, text: str) -> list[str] | None:
        """Lower-case words of the text; None if it must be encoded as a whole."""
        lower = text.lower()
        whole = any(c in text for c in _SPECIAL) or any(t in lower for t in self.added)
        return None if whole else lower.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self.words(t) for t in texts]
        self.learn(set().union(*filter(None, split)))
        find = self.known.__getitem__
        return [self._encode(t) if words is None else b"".join(map(find, words))
                for t, words in zip(texts, split, strict=True)]


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = 4096,
                 end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document and the end id, cut only where they exceed `capacity`.

    `tokenizer` is the path of a tokenizer file; by default `word_bpe_49k.json` in the
    folder that TOKENIZER_DIR names on the executors. Columns: the id, `piece` (from
    0), `start` (ids before it), `length` and `ids` (little-endian unsigned 32-bit). A
    null text counts as empty and has the end id alone.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"],
                                                     "word_bpe_49k.json"))
        for whole in frames:
            part = whole.text.str.len().fillna(0).cumsum() // _CHARACTERS_AT_ONCE
            for _, frame in whole.groupby(part):
                rows = []
                for doc, ids in zip(frame.id, encoder.encode([t or "" for t in frame.text]), strict=True):
                    ids += end
                    rows.extend((doc, i, i * capacity, len(part) // 4, part)
                                for i, part in enumerate(ids[a:a + 4 * capacity] for a in
                                                         range(0, len(ids), 4 * capacity)))
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary") \
        .withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, limits: tuple[float, float, float],
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A sequence has three limits: tokens, documents and attention cost (the sum of
    squared lengths). Pieces are placed longest first. Among the sequences with room
    in all three, `norm` picks the one left with the smallest weighted residual,
    `dot` the one whose residual points most in the direction of the piece's needs.
    """
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) \
        / np.array(limits, float)
    factors = np.array(weights, float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, filled = np.ones((3, len(lengths))), np.zeros(len(lengths), np.int64)
    number = np.arange(len(lengths))
    smallest = lengths.min() / limits[0] if len(lengths) else 0
    opened = active = 0
    for count, k in enumerate(np.argsort(-lengths, kind="stable")):
        need = needs[k]
        now = room[:, :active]
        fits = np.flatnonzero((now[0] >= need[0] - 1e-12) & (now[1] >= need[1] - 1e-12)
                              & (now[2] >= need[2] - 1e-12))
        if len(fits):
            left = now[:, fits]
            if rule == "dot":
                best = fits[np.argmax((factors * need) @ left)]
            else:
                best = fits[np.argmin(factors @ (left - need[:, None]) ** 2)]
        else:
            best = active
            room[:, best], filled[best], number[best] = 1, 0, opened
            opened, active = opened + 1, active + 1
        sequence[k], offset[k] = number[best], filled[best]
        room[:, best] -= need
        filled[best] += lengths[k]
        if count % 256 == 255:  # forget sequences that no piece fits into
            usable = np.flatnonzero(room[0, :active] >= smallest - 1e-12)
            room[:, :len(usable)] = room[:, usable]
            filled[:len(usable)], number[:len(usable)] = filled[usable], number[usable]
            active = len(usable)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, documents: int | None = None,
         attention: float | None = None, id_col: str = "doc_id",
         rule: str = "norm") -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have the columns piece and length.

    `documents` and `attention` limit the pieces and the attention cost of one
    sequence; without them only tokens count. Pieces are dealt evenly to tasks of
    about `PIECES_PER_TASK`, each of which leaves at most a few sequences part full.
    A piece that alone exceeds a limit raises an error.
    """
    limits = (float(capacity), float(documents or capacity), float(attention or capacity ** 2))
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    dealt = pieces.withColumn("task_", F.pmod(F.xxhash64(id_col, "piece"), F.lit(tasks)))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([id_col, "piece"], ignore_index=True)
        lengths = frame.length.to_numpy()
        if len(lengths) and (lengths.max() > limits[0] or float(lengths.max()) ** 2 > limits[2]):
            raise ValueError(f"a piece of {lengths.max()} tokens exceeds the limits of a sequence")
        sequence, offset = best_fit(lengths, limits, rule=rule)
        frame["sequence_id"], frame["offset"] = sequence * tasks + int(frame.task_[0]), offset
        return frame.drop(columns="task_")

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return dealt.groupBy("task_").applyInPandas(
        place, ", ".join([*fields, "sequence_id long", "offset long"]))


def packed_documents(documents: DataFrame, tokenizer: str | None = None,
                     capacity: int = 4096) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids."""
    pieces = token_pieces(documents, tokenizer, capacity) \
        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token_pieces"), capacity)

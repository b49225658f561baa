"""Near-duplicate documents by compressed min-hash registers.

Every document is a set of word shingles. Each register of its sketch keeps the
smallest hash of one slice of the hash space, compressed to the number of leading
zeros and a few further bits. Documents that agree on a whole band of registers
are candidates unless their registers rule out the wanted similarity. The full
sets of each group of candidates are gathered once, and links confirmed on them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.graph import connected_components, pair_of_parts
from postlytics.llm.tables import stored

BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
# Share of registers that agree by chance for unrelated sets: 0.1699 / 2^bits each.
CHANCE_AGREEMENT = 0.1699 / (1 << MANTISSA_BITS)
SHINGLES_PER_TASK = 1_000_000
ROWS_PER_TASK = 20_000

_PRIME = np.uint64(0x100000001B3)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.full(n, _PRIME))).cumprod(dtype=np.uint64)


_SHORT_POWERS = _powers(256)


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word of the text, A-Z lower-cased, in order."""
    data = text.encode("utf-8", "surrogatepass").lower()
    found = []
    start = 0
    while start < len(data):  # about a megabyte at a time, cut between words
        end = min(len(data), start + (1 << 20))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        codes = np.frombuffer(data, np.uint8, end - start, start)
        inside = np.concatenate(([False], ~_SPACE[codes], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begins, ends = edges[::2], edges[1::2]
        if len(begins):
            lengths = ends - begins
            letters = codes[inside[1:-1]]
            first = np.cumsum(lengths) - lengths
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            longest = int(lengths.max())
            powers = _SHORT_POWERS if longest <= 256 else _powers(longest)
            found.append(np.add.reduceat(_BYTE_CODES[letters] * powers[place], first)
                         + lengths.astype(np.uint64))
        start = end
    return _mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    A text with fewer words has one shingle, its whole sequence; a null text or
    one without words has none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * _ODD + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(_mixed(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed minimum of each slice of the hash space; 0 marks an empty slice."""
    sketch = np.zeros(REGISTERS, np.uint16)
    if len(shingles):
        # The shingles are sorted, so those of one slice stand together.
        slices = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], slices[1:] != slices[:-1])))
        least = np.minimum.reduceat(_mixed(shingles ^ _ODD), first) >> np.uint64(11)
        fraction, exponent = np.frexp(least.astype(float))
        zeros = 53 - exponent
        mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).clip(0).astype(np.int64)
        sketch[slices[first].astype(np.int64)] = (zeros << MANTISSA_BITS) + mantissa + 1
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band that holds at least one shingle."""
    bands = sketch.reshape(BANDS, ROWS).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        total = total * _ODD + bands[:, row]
    return _mixed(total)[bands.any(axis=1)].astype(np.int64)


def likely_similar(sketch: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Whether registers leave room for a similarity of `threshold`, for each of the others.

    The share of agreeing registers, less chance agreement, estimates the
    similarity; five standard errors are allowed for.
    """
    used = ((others != 0) | (sketch != 0)).sum(axis=1)
    agree = ((others == sketch) & (sketch != 0)).sum(axis=1)
    estimate = agree / np.maximum(used, 1) - CHANCE_AGREEMENT
    return estimate >= threshold - 5 * np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1))


def _merge(keys: np.ndarray, rows: np.ndarray, sketches: np.ndarray, sizes: np.ndarray,
           sides: np.ndarray, threshold: float, confirm=None) -> list[tuple[int, int]]:
    """Links that join all similar rows, directly or through others.

    `rows` are compared where their `keys` are equal and if no earlier link joins
    them. A link needs similar registers and, if given, `confirm(i, j)`. With two
    sides, only rows of different sides are compared.
    """
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    root = np.arange(len(sketches))
    two = bool(sides.any())
    links, refused = [], set()
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - start < 2:
            continue
        bucket = rows[start:end]
        if (root[bucket] == root[bucket[0]]).all():
            continue
        for place, i in enumerate(bucket):
            others = bucket[place + 1:]
            keep = (root[others] != root[i]) & (np.minimum(sizes[others], sizes[i])
                                               >= threshold * np.maximum(sizes[others], sizes[i]))
            if two:
                keep &= sides[others] != sides[i]
            others = others[keep]
            if not len(others):
                continue
            for j in others[likely_similar(sketches[i], sketches[others], threshold)]:
                if root[j] == root[i] or (i, j) in refused:
                    continue
                if confirm is None or confirm(i, j):
                    links.append((int(i), int(j)))
                    root[root == root[j]] = root[i]
                else:
                    refused.add((i, j))
    return links


def _links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that share a band and overlap by `percent` of their union."""
    sketches = np.array([registers(s) for s in sets])
    bands = [band_keys(s) for s in sketches]
    sizes = np.array([len(s) for s in sets])

    def overlap(i: int, j: int) -> bool:
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * shared >= percent * (sizes[i] + sizes[j] - shared)

    return _merge(np.concatenate(bands), np.repeat(np.arange(len(sets)), [len(b) for b in bands]),
                  sketches, sizes, sides, percent / 100 - 1e-9, overlap)


def _pairs(frame: pd.DataFrame, links: list[tuple[int, int]]) -> pd.DataFrame:
    vertex = frame.vertex.to_numpy()
    return pd.DataFrame([(vertex[i], vertex[j]) for i, j in links], columns=["a", "b"],
                        dtype="int64")


def _in_tasks(rows: DataFrame, group_col: str, weight: Column, limit: int) -> DataFrame:
    """Deal whole groups into tasks of about `limit` total weight.

    Small groups share a task; a group above the limit is split into parts, each pair
    of which gets a task. Adds the columns task, i, j and side.
    """
    total = stored(rows.groupBy(group_col).agg(F.sum(weight).alias("weight")), "groups")
    tasks = max(1, math.ceil((total.agg(F.sum("weight")).first()[0] or 0) / limit))
    parts = total.filter(F.col("weight") > limit) \
        .select(group_col, F.ceil(F.col("weight") / limit).cast("int").alias("parts"))
    together = F.pmod(F.xxhash64(group_col), F.lit(tasks)).cast("string")
    return rows.join(parts, group_col, "left") \
        .withColumn("task", F.when(F.col("parts").isNull(), together)
                    .otherwise(F.concat(F.lit("group "), F.col(group_col).cast("string")))) \
        .withColumn("part", F.explode(pair_of_parts(F.col("vertex"), F.coalesce("parts", F.lit(1))))) \
        .select("vertex", group_col, "task", "part.*")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `percent` of their union.

    Returns one row per input row: the id, `n_shingles`, `component_id` (the
    smallest id reachable through links, its own included) and `kept`, true for that
    smallest id. Texts without words are linked with nothing. Rows with equal texts
    form one vertex, however many there are. A null id counts as larger than all
    others; if all ids of a component are null, so is its component id.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(frames):
        for frame in frames:
            found = []
            for text in frame.text:
                s = shingle_set(text, words)
                kept = registers(s)
                found.append((len(s), int(s.sum().astype(np.int64)),
                              int(_mixed(s + _ODD).sum().astype(np.int64)),
                              band_keys(kept), kept.tobytes()))
            out = pd.DataFrame(found, columns=["n_shingles", "key", "check", "bands", "registers"])
            out.insert(0, "id", frame.id.values)
            yield out

    sketches = stored(rows.mapInPandas(
        sketch, "id long, n_shingles long, key long, check long, bands array<long>, "
                "registers binary"), "sketches")
    # One representative for each set of shingles. Its vertex number is its smallest id.
    texts = stored(sketches.filter("n_shingles > 0 and id is not null")
                   .groupBy("key", "check", "n_shingles")
                   .agg(F.min("id").alias("vertex"), F.first("bands").alias("bands"),
                        F.first("registers").alias("registers")), "texts")

    # First, representatives that share a band are linked if their registers are similar.
    banded = texts.select("vertex", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "bands")
    alike = _in_tasks(banded.join(shared, "band"), "band", F.lit(1), ROWS_PER_TASK) \
        .join(texts.select("vertex", "n_shingles", "registers"), "vertex")

    def estimate(frame: pd.DataFrame) -> pd.DataFrame:
        links = _merge(frame.band.to_numpy(), np.arange(len(frame)),
                       np.frombuffer(b"".join(frame.registers), np.uint16).reshape(-1, REGISTERS),
                       frame.n_shingles.to_numpy(), frame.side.to_numpy(), percent / 100 - 1e-9)
        return _pairs(frame, links)

    candidates = connected_components(
        alike.groupBy("task", "i", "j").applyInPandas(estimate, "a long, b long"))

    # Then the full sets of each candidate group meet, and links are confirmed on them.
    members = texts.select("vertex", "n_shingles").join(candidates, "vertex")
    tasks = _in_tasks(members, "component", F.col("n_shingles"), SHINGLES_PER_TASK)

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        return _pairs(frame, _links([shingle_set(t, words) for t in frame.text],
                                    frame.side.to_numpy(), percent))

    links = rows.join(tasks, rows.id == tasks.vertex).groupBy("task", "i", "j") \
        .applyInPandas(confirm, "a long, b long")
    components = connected_components(links)
    of_text = texts.join(components, "vertex", "left") \
        .select("key", "check", "n_shingles", F.coalesce("component", "vertex").alias("component"))
    return sketches.drop("bands", "registers").join(of_text, ["key", "check", "n_shingles"], "left") \
        .select(F.col("id").alias(id_col), "n_shingles",
                F.coalesce("component", "id").alias("component_id"),
                F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))

"""Spelling variants: words one letter apart, each led back to its most common form.

Words are compared by a bit-sliced index. For every place and letter it has one bit per
word, so a handful of bit operations move a searched word one letter on against 64
others at once. Only words that agree outside a short window can be one letter apart, so
Spark groups them by the letters outside it, and each group is searched on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
WORDS_PER_BLOCK = 16_384
_WORDS_AT_ONCE = 2048
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(texts: DataFrame, letters: int = 7, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The id and `word` of every run of at least `letters` letters, A-Z in lower case."""
    found = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0))
    return texts.select(id_col, F.explode(found).alias("word")) \
        .withColumn("word", F.translate("word", _UPPER, _LOWER))


def one_letter_apart(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places (a, b) in `words` whose words differ by one letter.

    Every a has `length` letters, b as many or one more. Going through the letters of all
    words a together, three sets of words b are kept for each: those equal so far, those
    with one letter replaced, and those with one more, which are a place ahead.
    """
    n = len(words)
    codes = words.astype(f"U{length + 1}").view(np.uint32).reshape(n, length + 1)
    lengths = np.char.str_len(words)

    def as_bits(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), -(-n // 64) * 64), bool)
        padded[:, :n] = rows
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    index = []  # for each place its letters, and the words that have them; the last row is empty
    for place in range(length + 1):
        letters = np.unique(codes[:, place])
        having = np.vstack([codes[:, place] == letters[:, None], np.zeros(n, bool)])
        index.append((letters, as_bits(having)))

    def having(place: int, wanted: np.ndarray) -> np.ndarray:
        letters, bits = index[place]
        row = np.minimum(np.searchsorted(letters, wanted), len(letters) - 1)
        return bits[np.where(letters[row] == wanted, row, len(letters))]

    as_long, longer = as_bits(np.vstack([lengths == length, lengths == length + 1]))
    searched = np.flatnonzero(lengths == length)
    first, second = [], []
    step = max(1, 500_000 // len(as_long))
    for start in range(0, len(searched), step):
        some = searched[start:start + step]
        equal = np.full((len(some), len(as_long)), ~np.uint64(0))
        replaced, inserted = np.zeros_like(equal), np.zeros_like(equal)
        for place in range(length):
            here = having(place, codes[some, place])
            inserted = (inserted | equal) & having(place + 1, codes[some, place])
            replaced = (replaced & here) | (equal & ~here)
            equal &= here
        near = (replaced & as_long) | ((inserted | equal) & longer)
        row, block = np.nonzero(near)
        entry, bit = np.nonzero(np.unpackbits(near[row, block][:, None].view(np.uint8), axis=1,
                                              bitorder="little"))
        first.append(some[row[entry]])
        second.append(block[entry] * 64 + bit)
    return (np.concatenate(first), np.concatenate(second)) if first else (searched, searched)


def _near_in_blocks(block: pd.DataFrame) -> pd.DataFrame:
    """For each word of some whole blocks its number of near words there, and the most common one.

    A pair belongs to the block whose window holds the first letter at which it differs.
    """
    length = int(block.shorter.iloc[0])
    words = block.word.to_numpy().astype("U")
    a, b = one_letter_apart(words, length)
    keys, start, stop = block.key.to_numpy(), block.start.to_numpy(), block.stop.to_numpy()
    same = keys[a] == keys[b]
    a, b = a[same], b[same]
    codes = words.astype(f"U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    # The letter after the end always differs.
    differ = np.hstack([codes[a, :length] != codes[b, :length], np.ones((len(a), 1), bool)])
    at = np.minimum(differ.argmax(axis=1), np.where(stop[a] == length, length - 1, length))
    own = (start[a] <= at) & (at < stop[a])
    a, b = a[own], b[own]
    longer = np.char.str_len(words[b]) > length if len(b) else np.array([], bool)
    a, b = np.concatenate((a, b[longer])), np.concatenate((b, a[longer]))
    order = np.lexsort((words, -block.n.to_numpy()))
    rank = np.empty(len(words), int)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, rank[b])
    n_near = np.bincount(a, minlength=len(words))
    some = np.flatnonzero(n_near)
    near = order[best[some]]
    return pd.DataFrame({"word": words[some], "n_near": n_near[some], "near": words[near],
                         "near_n": block.n.to_numpy()[near]})


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the words of each block, reading blocks in order and several small ones together."""
    waiting: list[pd.DataFrame] = []

    def whole_blocks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        frame = frame[frame.duplicated("key", keep=False)]  # a word alone has nothing near
        for length, rows in frame.groupby("shorter"):
            most = min(_WORDS_AT_ONCE, 2_000_000 // (length + 1))
            sizes = rows.groupby("key", sort=False).size().cumsum()
            part = (sizes - 1) // max(1, most)
            for _, some in rows.groupby(rows.key.map(part), sort=False):
                yield _near_in_blocks(some)

    for frame in frames:
        last = frame.key.iloc[-1]
        done = frame[frame.key != last]
        if len(done):
            yield from whole_blocks(pd.concat([*waiting, done]))
            waiting = []
        waiting.append(frame[frame.key == last])
    if waiting:
        yield from whole_blocks(pd.concat(waiting))


def near_words(vocabulary: DataFrame, words_per_block: int = WORDS_PER_BLOCK) -> DataFrame:
    """For each word with near words their number `n_near`, and the most common: `near`, `near_n`.

    `vocabulary` has the different words in `word` and how often they occur in `n`. Words
    are near if one inserted, deleted or replaced letter turns one into the other. Of
    equally common ones the first in code-point order is given.

    Words are first grouped by one half of their letters. A group of more than
    `words_per_block` words is split by halving the window outside which they agree. A
    window of one letter bounds the group by the alphabet.
    """
    pairs = vocabulary.filter("length(word) > 0").select("word", "n", F.explode(F.expr(
        "array(length(word), length(word) - 1)")).alias("shorter")).filter("shorter > 0")
    placed = pairs.withColumn("start", F.lit(0)).withColumn("stop", F.col("shorter"))
    blocks, large = None, None
    while True:
        if large is not None:
            placed = placed.join(F.broadcast(large), "key", "left_semi")
        middle = F.expr("(start + stop) div 2").cast("int")
        halves = F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))
        placed = placed.select("word", "n", "shorter", F.explode(halves).alias("half")) \
            .select("word", "n", "shorter", "half.*").filter("start < stop") \
            .withColumn("key", F.expr("xxhash64(shorter, start, stop, left(word, start), "
                                      "right(word, shorter - stop))"))
        placed = stored(placed, "placed_words")
        # At most one key in `words_per_block` rows.
        large = stored(placed.filter("stop - start > 1").groupBy("key").count()
                       .filter(F.col("count") > words_per_block).select("key"), "large_blocks")
        if large.isEmpty():
            blocks = placed if blocks is None else blocks.unionByName(placed)
            break
        small = placed.join(F.broadcast(large), "key", "left_anti")
        blocks = small if blocks is None else blocks.unionByName(small)
    found = blocks.repartition("key").sortWithinPartitions("key") \
        .mapInPandas(_compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", "best.near", "best.near_n")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow each word's form to the last one; every step doubles the distance."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        roots = stored(roots, "word_roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, letters: int = 7, least: int = 2, times: int = 10,
                      words_per_block: int = WORDS_PER_BLOCK) -> DataFrame:
    """Group the words of a corpus around their common spellings.

    `words` has one row per occurrence in `word`. Words of at least `letters` letters that
    occur `least` times or more are compared. A word's `form` is its most common near word,
    if that is at least `times` times as common; `root` is the end of the chain of forms,
    or the word itself. Further columns: `n`, `n_near` (number of near words) and `form_n`.
    Null and shorter words are left out.
    """
    vocabulary = stored(words.filter(F.length("word") >= letters).groupBy("word")
                        .agg(F.count("*").alias("n")).filter(F.col("n") >= least), "vocabulary")
    near = near_words(vocabulary, words_per_block)
    is_form = F.col("near_n") >= times * F.col("n")
    judged = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "word_forms")
    most = judged.agg(F.max("form_n")).first()[0]
    # Each form is `times` times as common as the word before it.
    longest = 1 + math.log(most / least, times) if most else 1
    roots = _roots(judged.filter("form is not null"), math.ceil(math.log2(longest + 1)))
    return judged.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

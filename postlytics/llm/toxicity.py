"""Toxicity scores that see through disguised spelling.

Words may be disguised by look-alike characters (`l0ser`), by spacing
(`l o s e r`) or by repetition (`looooser`). Each disguised word spans a lattice
of possible letters, and the Viterbi path under a letter trigram model of the
corpus restores it. A word without such characters has a single path: itself.
A sparse logistic model then scores the restored words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that a look-alike character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
_SIGNS = re.escape("".join(LOOKALIKES))
_PUNCTUATION = ".,;:?!\"'()[]{}<>*#%&|-_"
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]+[^\W\d_]|^[{_SIGNS}]+[^\W\d_]|[^\W\d_][{_SIGNS}]+$")
_LONG_RUN = re.compile(r"(.)\1\1")
_DOTTED = re.compile(r"(?:[^\W\d_][.\-_]){2,}[^\W\d_]")
_SPACED_LETTERS = 3
_REPEATS = re.compile(r"(.)\1+", re.DOTALL)
_MARKS = "".join(c for c in _PUNCTUATION if c not in LOOKALIKES)
_LONGEST_WORD = 40  # characters without repeats; longer tokens are read in overlapping pieces

_SYMBOLS = 28  # word boundary, a to z, any other letter


def _symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27


@cache
def _symbol_of_byte() -> np.ndarray:
    table = np.zeros(256, np.int32)
    for byte in range(256):
        char = chr(byte).lower()
        table[byte] = 27 if byte >= 0x80 else _symbol(char) if "a" <= char <= "z" else 0
    return table


def letter_trigrams(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of each letter after two others, counted over all whole texts."""
    def count(frames):
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for frame in frames:
            for text in frame.text:
                for start in range(0, len(text or ""), 1 << 20):
                    data = np.frombuffer(text[start:start + (1 << 20)].encode("utf-8", "replace"),
                                         np.uint8)
                    data = data[(data & 0xC0) != 0x80]  # one symbol per character
                    s = np.concatenate(([0, 0], _symbol_of_byte()[data], [0]))
                    total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:],
                                         minlength=_SYMBOLS ** 3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    rows = documents.select(F.col(text_col).alias("text")) \
        .mapInPandas(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    counts = np.full(_SYMBOLS ** 3, 0.1)
    for r in rows.collect():  # at most 28^3 rows
        counts[r.trigram] += r.n
    cube = counts.reshape((_SYMBOLS,) * 3)
    return np.log(cube / cube.sum(axis=2, keepdims=True)).astype(np.float32)


def restore_word(token: str, language: np.ndarray, spaced: bool = False) -> str:
    """The likeliest plain spelling of a disguised lower-case token.

    States are the last two letters. A run of three or more equal characters may
    stand for one letter or for two at no cost, a pair for one at some cost, and
    a look-alike costs a little, so the letter model decides. In `spaced` letters it
    also decides where words end, and a pair stands for two letters.
    """
    runs = [(m.group()[0], len(m.group())) for m in
            re.finditer(r"(.)\1{2,}|." if spaced else r"(.)\1*", token, re.DOTALL)]
    paths = {(0, 0): (0.0, "")}
    for char, length in runs:
        letters = LOOKALIKES.get(char, char if char.isalpha() else "")
        if not letters:
            continue
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for letter in letters:
            s, cost = _symbol(letter), 0.0 if letter == char else 0.5
            for (a, b), (score, text) in paths.items():
                once = score + float(language[a, b, s]) - cost
                steps = [((b, s), once - 3.0 * (length == 2), text + letter)]
                if length > 1:
                    steps.append(((s, s), once + float(language[b, s, s]), text + letter * 2))
                for state, value, spelled in steps:
                    if state not in ahead or value > ahead[state][0]:
                        ahead[state] = (value, spelled)
        if spaced:
            for (a, b), (score, text) in list(ahead.items()):
                value = score + float(language[a, b, 0])
                if (b, 0) not in ahead or value > ahead[b, 0][0]:
                    ahead[b, 0] = (value, text + " ")
        paths = ahead
    return max((score + float(language[a, b, 0]), text) for (a, b), (score, text)
               in paths.items())[1]


def _has_long_run(text: str) -> bool:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    same = codes[1:] == codes[:-1]
    return bool((same[1:] & same[:-1]).any())


def _spaced_runs(tokens: list[str]) -> set[str]:
    """Runs of at least three single letters, joined."""
    single = np.fromiter(map(len, tokens), np.int64, len(tokens)) == 1
    edges = np.flatnonzero(np.diff(np.concatenate(([False], single, [False]))))
    return {"".join(tokens[a:b]) for a, b in edges.reshape(-1, 2) if b - a >= _SPACED_LETTERS}


def _spaced_words(run: str, language: np.ndarray) -> set[str]:
    """Words that a run of single letters may spell.

    Long runs are read in overlapping pieces, without the words cut at their ends.
    Up to three neighbours are also joined, as the letter model may split a rare word.
    """
    found = set()
    if len(run) <= _LONGEST_WORD:
        found = {restore_word(part, language) for part in (run, run[1:], run[:-1])}
    step = _LONGEST_WORD // 2
    for start in range(0, max(1, len(run) - step), step):
        words = restore_word(run[start:start + 2 * step], language, spaced=True).split()
        words = words[start > 0:len(words) - (start + 2 * step < len(run))]
        found.update("".join(words[i:i + n]) for i in range(len(words)) for n in (1, 2, 3))
    return found


def _is_short(token: str) -> bool:
    return len(token) <= _LONGEST_WORD or len(_REPEATS.sub(r"\1", token)) <= _LONGEST_WORD


def restored_words(text: str | None, language: np.ndarray) -> set[str]:
    """Distinct lower-case words of the whole text, disguised ones also in plain spelling."""
    tokens = (text or "").lower().split()
    distinct = set(tokens)
    stripped = {t.strip(_PUNCTUATION) for t in distinct}
    words = {t for t in stripped if t.isalpha()}
    disguised = set()
    if _has_long_run(" ".join(words)):
        disguised = {t for t in words if _LONG_RUN.search(t)}
    # A sign at the edge of a word may be a mark or a letter: both readings count.
    edged = {t for t in (t.strip(_MARKS) for t in distinct) if t and (t[0] in "!|*" or t[-1] in "!|*")}
    for token in edged:
        disguised.update(t for t in (token, token.lstrip(_PUNCTUATION), token.rstrip(_PUNCTUATION))
                         if _DISGUISED.search(t))
    runs = _spaced_runs(tokens)
    for token in stripped - words:
        words.update(_WORD.findall(token))
        if _DISGUISED.search(token):
            disguised.add(token)
        elif _DOTTED.fullmatch(token):
            runs.add(re.sub(r"[.\-_]", "", token))
    short = {token for token in disguised if _is_short(token)}
    return words.union((restore_word(token, language) for token in short),
                       *(_spaced_words(run, language) for run in runs | (disguised - short)))


PREFIX = 4


def with_stems(words: set[str]) -> set[str]:
    """The words and their first letters, marked with a dash; inflected forms share these."""
    return words | {w[:PREFIX] + "-" for w in words if len(w) > PREFIX}


@dataclass
class ToxicityModel:
    language: np.ndarray
    bias: float = 0.0
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null text counts as empty."""
        found = restored_words(text, self.language)
        total = self.bias + sum(self.words[w] for w in self.words.keys() & found)
        if self.stems:
            heads = {w[:PREFIX] for w in found if len(w) > PREFIX}
            total += sum(self.stems[s] for s in self.stems.keys() & heads)
        return float(1 / (1 + np.exp(-max(-50.0, min(50.0, total)))))

    def column(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype=float)
        return toxicity(text)


def _train(rows: list[np.ndarray], labels: np.ndarray, terms: int, penalty: float = 1e-4,
           steps: int = 600) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty and weights of zero or more.

    Chance companions of toxic words get no weight, as the toxic words already
    explain their documents.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    weight = before = np.zeros(terms)
    bias = bias_before = -2.0
    curvature = 0.25 * max(1.0, float(np.mean([len(r) for r in rows]) if rows else 0)) + 0.25
    for step in range(steps):
        pull = step / (step + 3)
        w, b = weight + pull * (weight - before), bias + pull * (bias - bias_before)
        z = b + np.bincount(row, w[term], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels
        before, bias_before = weight, bias
        slope = np.bincount(term, error[row], minlength=terms) / len(rows)
        weight = np.maximum(0, w - (slope + penalty) / curvature * 4)
        bias = b - error.mean() / curvature
    return bias, weight


def fit(documents: DataFrame, labelled: DataFrame, text_col: str = "text",
        label_col: str = "toxic", id_col: str = "doc_id", sample_rows: int = 20000,
        least_documents: int = 3) -> ToxicityModel:
    """Learn the letter model from all documents and the word weights from labelled ones.

    `labelled` holds ids with labels 0 or 1. At most `sample_rows` of them, chosen
    by a hash of the id, train the word weights; of equal ids one row counts, and of
    different labels of one id the larger. A word or stem becomes a term
    when at least `least_documents` toxic documents hold it and it is three times
    as common in toxic documents as in all of them.
    """
    language = letter_trigrams(documents, text_col)
    chosen = labelled.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "label").limit(sample_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def words(frames):
        for frame in frames:
            yield pd.DataFrame({"key": frame.key, "label": frame.label, "words": [
                sorted(with_stems(restored_words(t, language))) for t in frame.text]})

    # The sample is bounded by `sample_rows`, so sending it to every task is safe.
    sample = texts.join(F.broadcast(chosen), "id") \
        .select(F.xxhash64("id").alias("key"), "label", "text") \
        .mapInPandas(words, "key long, label int, words array<string>").dropDuplicates(["key"]).persist()
    total = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(total) < 2:
        sample.unpersist()
        return ToxicityModel(language, bias=50.0 if 1 in total else -50.0)
    rate = total[1] / (total[0] + total[1])
    terms = [r.word for r in sample.select("label", F.explode("words").alias("word"))
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
             .filter((F.col("toxic") >= least_documents)
                     & (F.col("toxic") >= min(0.9, 3 * rate) * F.col("n"))).collect()]
    terms.sort()
    place = {word: i for i, word in enumerate(terms)}

    def places(frames):
        for frame in frames:
            yield pd.DataFrame({"label": frame.label, "places": [
                np.sort([place[w] for w in ws if w in place]).astype(np.int64)
                for ws in frame.words]})

    rows = sorted((r.label, r.places) for r in
                  sample.mapInPandas(places, "label int, places array<long>").collect())
    sample.unpersist()
    bias, weight = _train([np.array(p, np.int64) for _, p in rows],
                          np.array([label for label, _ in rows], float), len(terms))
    useful = {w: float(v) for w, v in zip(terms, weight, strict=True) if v > 0.01}
    return ToxicityModel(language, float(bias),
                         {w: v for w, v in useful.items() if not w.endswith("-")},
                         {w[:-1]: v for w, v in useful.items() if w.endswith("-")})


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the probability of toxicity for each whole text."""
    return documents.withColumn(into, model.column(F.col(text_col)))

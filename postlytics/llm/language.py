"""Hierarchical language identification with linear support vector machines.

A text is first assigned to a language family, then machines trained for each
pair of languages inside that family decide between the close relatives. The
features are hashed letter trigrams of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.tables import hashed_share, stored

UNDETERMINED = "und"

# ISO 639-1 codes by language family; a language outside the list is its own family.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky",
    "indo-aryan": "hi bn ur pa gu mr ne",
    "semitic": "ar he mt am",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

DIMENSIONS = 2048


def family(language: str) -> str:
    return _FAMILY_OF.get(language.lower().split("-")[0], language)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigram_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed letter trigrams; None for a text without letters."""
    if not text:
        return None
    total = np.zeros(DIMENSIONS, np.int64)
    found = False
    step = 1 << 20  # long texts are counted piece by piece, with an overlap of two letters
    for start in range(0, len(text), step):
        piece = text[max(0, start - 2):start + step].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where(_is_letter()[codes], codes, 0)
        found = found or bool(letters.any())
        letters = np.concatenate(([0], letters, [0])).astype(np.uint32)
        keep = letters != 0
        keep[1:] |= letters[:-1] != 0  # one gap between words, however long
        keep[0] = True
        letters = letters[keep]
        if len(letters) < 3:
            continue
        mixed = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA77)
                 ^ letters[2:] * np.uint32(0xC2B2AE3D))
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
        total += np.bincount(mixed >> np.uint32(21), minlength=DIMENSIONS)
    if not found:
        return None
    profile = np.sqrt(total).astype(np.float32)
    return profile / np.linalg.norm(profile)


def train_machine(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4,
                  steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, classes weighted equally."""
    x = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    signs = signs.astype(np.float32)
    share = np.where(signs > 0, 1 / max(1, (signs > 0).sum()), 1 / max(1, (signs < 0).sum()))
    pull = (share * signs).astype(np.float32)  # twice each row's share of the loss
    w = momentum = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (4 + penalty))  # rows have norm sqrt(2): the curvature is 4 at most
    for step in range(steps):
        ahead = w + momentum * np.float32(step / (step + 3))
        slack = np.maximum(0, 1 - signs * (x @ ahead))
        moved = ahead + rate * ((pull * slack) @ x - np.float32(penalty) * ahead)
        momentum, w = moved - w, moved
    return w


@dataclass
class PairwiseMachines:
    """One machine for each pair of classes; the class that wins by the widest margins is chosen."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, names: np.ndarray) -> PairwiseMachines:
        classes = sorted(set(names))
        weights = {}
        for i, first in enumerate(classes):
            for j in range(i + 1, len(classes)):
                chosen = (names == first) | (names == classes[j])
                weights[i, j] = train_machine(rows[chosen],
                                              np.where(names[chosen] == first, 1.0, -1.0))
        return cls(classes, weights)

    def predict(self, profile: np.ndarray) -> tuple[str, float]:
        """The class and its probability-like confidence against its closest rival."""
        worst = np.full(len(self.classes), np.inf)
        for (i, j), w in self.weights.items():
            margin = float(profile @ w[:-1] + w[-1])
            worst[i], worst[j] = min(worst[i], margin), min(worst[j], -margin)
        best = int(np.argmax(worst))
        return self.classes[best], float(1 / (1 + np.exp(-3 * min(worst[best], 50))))


@dataclass
class LanguageModel:
    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        profile = trigram_profile(text)
        if profile is None or not self.families.classes:
            return UNDETERMINED, 0.0
        group, sure = self.families.predict(profile)
        language, surer = self.languages[group].predict(profile)
        return language, sure * surer

    def column(self, text: Column) -> Column:
        """Struct (language, score) for each text."""
        @F.pandas_udf("language string, score double")
        def identify(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict(t) for t in texts], columns=["language", "score"])
        return identify(text)


def fit(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
        sample_rows: int = 6000) -> LanguageModel:
    """Train on at most `sample_rows` different texts, shared equally between the languages.

    Each language gives those of its texts with the smallest hashes, one at least, so
    the same table gives the same model, however often a text is repeated. Rows
    without a language or without letters teach nothing. With one language only,
    every text with letters gets it.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")) \
        .filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .withColumn("key", F.xxhash64("text"))
    keys = stored(rows.select("language", "key").distinct(), "texts_by_language")
    counts = {r.language: r["count"] for r in keys.groupBy("language").count().collect()}
    if not counts:
        return LanguageModel(PairwiseMachines([], {}), {})
    quota = max(1, sample_rows // len(counts))
    # Twice the quota and some more are ranked, so no task ranks a whole language.
    share = F.create_map(*[F.lit(v) for k, n in counts.items()
                           for v in (k, min(1.0, (2 * quota + 50) / n))])
    place = hashed_share("key")
    chosen = keys.filter(place < share[F.col("language")]) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(place, "key"))) \
        .filter(F.col("rank") <= quota).select("language", "key")

    def profiles(batches):
        seen = set()
        for batch in batches:
            found = []
            for lang, key, text in zip(batch.language, batch.key, batch.text, strict=True):
                if (lang, key) not in seen and (p := trigram_profile(text)) is not None:
                    found.append((lang, key, p.astype(np.float16).tobytes()))
                seen.add((lang, key))
            yield pd.DataFrame(found, columns=["language", "key", "profile"])

    # The choice is bounded by `sample_rows`, so sending it to every task is safe.
    got = sorted(rows.join(F.broadcast(chosen), ["language", "key"]).select("language", "key", "text")
                 .mapInPandas(profiles, "language string, key long, profile binary")
                 .dropDuplicates(["language", "key"]).select("language", "profile").collect())
    names = np.array([r.language for r in got], dtype=object)
    x = np.frombuffer(b"".join(r.profile for r in got), np.float16) \
        .reshape(-1, DIMENSIONS).astype(np.float32)
    groups = np.array([family(n) for n in names], dtype=object)
    return LanguageModel(
        PairwiseMachines.fit(x, groups),
        {g: PairwiseMachines.fit(x[groups == g], names[groups == g]) for g in sorted(set(groups))})


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text",
                       into: str = "language") -> DataFrame:
    """Add the struct column `into` with the predicted language and its score.

    `und` with score 0 stands for a null text and for a text without letters.
    """
    return documents.withColumn(into, model.column(F.col(text_col)))

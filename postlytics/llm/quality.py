"""Quality scores from a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ["word_length", "upper", "digits", "marks", "symbols", "repeats", "distinct",
              "commonest"]
# Shares expected in ordinary text; a short text counts as this many more ordinary words.
_USUAL = {"upper": 0.04, "marks": 0.03, "commonest": 0.05}
_ORDINARY_WORDS = 25
_UPPER, _DIGIT, _MARK, _SYMBOL, _SPACE = 1, 2, 3, 4, 5
_MARKS = ".,;:!?'\"()-、。「」，；：！？（）"


@cache
def _kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        kinds[code] = (_UPPER if char.isupper() else _DIGIT if char.isdigit()
                       else _SPACE if char.isspace() else 0 if char.isalpha()
                       else _MARK if char in _MARKS else _SYMBOL)
    return kinds


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; a null text counts as empty.

    Shares are put on a logarithmic scale, on which ordinary text is roughly
    normally distributed, and a few ordinary words are added to each text, so
    that short texts don't stand out by chance.
    """
    text = text or ""
    counts = np.zeros(6, np.int64)
    for start in range(0, len(text), 1 << 20):
        codes = np.frombuffer(text[start:start + (1 << 20)].encode("utf-32-le", "surrogatepass"),
                              np.uint32)
        counts += np.bincount(_kinds()[codes], minlength=6)
    visible = max(1, len(text) - int(counts[_SPACE]))
    words = text.split()
    n = max(1, len(words))
    tally = Counter(words)
    repeats = sum(map(eq, words, words[1:]))

    def share(name: str, count: float, of: int, unit: int = 1) -> float:
        extra = _ORDINARY_WORDS * unit
        return float(np.log((count + _USUAL.get(name, 0) * extra) / (of + extra) + 0.01))

    letters = 5  # characters of an ordinary word
    return [float(np.log((visible + letters * _ORDINARY_WORDS) / (n + _ORDINARY_WORDS))),
            share("upper", counts[_UPPER], visible, letters),
            share("digits", counts[_DIGIT], visible, letters),
            share("marks", counts[_MARK], visible, letters),
            share("symbols", counts[_SYMBOL], visible, letters), share("repeats", repeats, n),
            float(np.log(len(tally) + _ORDINARY_WORDS) / np.log(n + _ORDINARY_WORDS)),
            share("commonest", max(tally.values(), default=0), n)]


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and one double per entry of `STATISTICS`."""
    def batches(frames):
        for frame in frames:
            rows = pd.DataFrame([text_statistics(t) for t in frame.text], columns=STATISTICS,
                                dtype=float)
            rows.insert(0, "id", frame.id.values)
            yield rows

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, " \
        + ", ".join(f"{s} double" for s in STATISTICS)
    return source.mapInPandas(batches, schema).withColumnRenamed("id", id_col)


@dataclass
class Gaussian:
    """A class: mean, inverse Cholesky factor of its covariance and log density at the mean."""

    mean: np.ndarray
    whiten: np.ndarray
    peak: float

    @classmethod
    def fit(cls, n: float, sums: np.ndarray, products: np.ndarray, shrinkage: float,
            share: float) -> Gaussian:
        mean = sums / n
        covariance = products / n - np.outer(mean, mean)
        # Towards its own diagonal, with a floor that keeps constant statistics harmless.
        target = np.diag(np.diag(covariance) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target
                                    + 1e-6 * np.eye(len(mean)))
        return cls(mean, np.linalg.inv(factor),
                   float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.peak - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass
class QualityModel:
    classes: dict[int, Gaussian]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1; 0.5 without labels, the known label where there is only one."""
        if len(self.classes) < 2:
            return np.full(len(rows), float(next(iter(self.classes), 0.5)))
        difference = self.classes[1].log_density(rows) - self.classes[0].log_density(rows)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit(labelled: DataFrame, label_col: str = "quality", shrinkage: float = 0.1) -> QualityModel:
    """Fit both classes on all labelled rows of measured statistics.

    Spark sums the first and second moments, so only two rows reach the driver.
    """
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    moments = labelled.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).alias("label")) \
        .agg(F.count("*").alias("n"), F.array(*[F.sum(s) for s in STATISTICS]).alias("sums"),
             F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products")).collect()
    total = sum(m.n for m in moments)
    classes = {}
    for m in moments:
        products = np.zeros((len(STATISTICS),) * 2)
        upper = np.triu_indices(len(STATISTICS))
        products[upper] = m.products
        products.T[upper] = m.products
        classes[int(m.label)] = Gaussian.fit(m.n, np.array(m.sums), products, shrinkage,
                                             m.n / total)
    return QualityModel(classes)


def score(measured: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """Add the probability of good quality to measured documents."""
    @F.pandas_udf("double")
    def scores(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack([c.to_numpy(float) for c in columns])))
    return measured.withColumn(into, scores(*STATISTICS))

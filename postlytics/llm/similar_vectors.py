"""Similarity join of embeddings by blocks of rotated coordinates.

If two unit vectors lie within a squared distance D, then in at least one of
their blocks of coordinates they lie within that block's proportional share of D.
So pairs close enough in some block are confirmed by their exact cosine. A fixed
random rotation spreads the variance over all blocks. The vectors of a group meet part
by part, every pair once; in a very large group each block is joined by range on a grid,
where a vector would otherwise be sent to more parts than it has cells.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.graph import connected_components, pair_of_parts
from postlytics.llm.tables import stored

BLOCKS = 8
VECTORS_PER_TASK = 4000
# A vector stands in its own cell and visits these neighbours, so two vectors in
# neighbouring cells meet exactly once.
_VISITS = ((0, 1), (1, -1), (1, 0), (1, 1))
# With as many parts as a vector has cells, the grid sends it no more often.
GRID_FROM = BLOCKS * (1 + len(_VISITS)) * VECTORS_PER_TASK
_WHOLE_GROUP = -1  # stands for the block where all blocks are compared at once
_CELL = ["grp", "size", "block", "x", "y"]


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _blocks(size: int) -> list[np.ndarray]:
    return np.array_split(np.arange(size), min(BLOCKS, size))


def _budgets(size: int, cosine: float) -> np.ndarray:
    """Each block's share of the squared distance, with room for rounding."""
    return np.array([2 * (1 - cosine) * len(b) / size for b in _blocks(size)]) * (1 + 1e-9) + 1e-12


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows times a power of two, so that squares of tiny or huge numbers are exact, and their norms."""
    exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.linalg.norm(scaled, axis=-1, keepdims=True)


def grid_cells(unit: np.ndarray, cosine: float) -> list[tuple[int, int, int, bool]]:
    """Cells (block, x, y, home) in which a unit vector meets its possible neighbours."""
    turned = _rotation(len(unit)) @ unit
    cells = []
    for k, (block, budget) in enumerate(zip(_blocks(len(unit)), _budgets(len(unit), cosine),
                                            strict=True)):
        x, y = (int(np.floor(turned[i] / np.sqrt(budget))) for i in (block[0], block[-1]))
        cells.append((k, x, y, True))
        cells.extend((k, x + dx, y + dy, False) for dx, dy in _VISITS)
    return cells


def _close_pairs(vectors: np.ndarray, home: np.ndarray, sides: np.ndarray, block: int,
                 cosine: float):
    """Pairs of rows with at least this cosine whose first close block is `block`.

    With _WHOLE_GROUP for the block, pairs that are close in any block. If there are
    two sides, only rows of different sides are paired.
    """
    vectors, norms = _scaled(vectors)
    size = vectors.shape[1]
    turned = (vectors / norms) @ _rotation(size).T
    norms = norms[:, 0]
    blocks, budgets = _blocks(size), _budgets(size, cosine)
    tested = range(len(blocks)) if block == _WHOLE_GROUP else [block]
    apart = bool(sides.any())
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides) if apart else left
    # The product of a row of `ones` and one of `others` is the squared distance in the block.
    ones, others = {}, {}
    for k in tested:
        own = turned[:, blocks[k]]
        squares, unit = (own ** 2).sum(axis=1, keepdims=True), np.ones((len(own), 1))
        ones[k], others[k] = np.hstack([own, squares, unit]), np.hstack([-2 * own, unit, squares])
    step = max(1, 2_000_000 // max(1, len(right)))
    for start in range(0, len(left), step):
        a, b = left[start:start + step], right if apart else right[start:]
        near = np.zeros((len(a), len(b)), bool)
        for k in tested:
            near |= ones[k][a] @ others[k][b].T <= budgets[k] + 1e-9
        near &= home[a, None] | home[b]
        rows, columns = np.nonzero(near if apart else np.triu(near, 1))
        for part in range(0, len(rows), 100_000):
            i, j = a[rows[part:part + 100_000]], b[columns[part:part + 100_000]]
            linked = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine * norms[i] * norms[j]
            i, j = i[linked], j[linked]
            first = np.ones(len(i), bool)
            for k in range(block):  # an earlier block reports the pair
                gap = turned[i][:, blocks[k]] - turned[j][:, blocks[k]]
                first &= (gap ** 2).sum(axis=1) > budgets[k]
            yield i[first], j[first]


def _tasks(placed: DataFrame, distinct: DataFrame) -> DataFrame:
    """The vectors of each cell with more than one row, once for each task (i, j) that compares them.

    Cells compress so well that Spark takes them for a small table, whatever their
    number; the hint keeps it from collecting them on the driver for a broadcast.
    """
    crowded = placed.groupBy(_CELL).agg(F.count("*").alias("rows"), F.max("home").alias("any_home")) \
        .filter("rows > 1 and any_home") \
        .withColumn("parts", F.ceil(F.col("rows") / VECTORS_PER_TASK).cast("int")) \
        .drop("rows", "any_home")
    return placed.join(crowded, _CELL) \
        .join(distinct.select("grp", "vertex", "vector").hint("merge"), ["grp", "vertex"]) \
        .withColumn("part", F.explode(pair_of_parts(F.col("vertex"), F.col("parts")))) \
        .select(*_CELL, "vertex", "n", "home", "vector", "part.*")


def link_similar_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                         vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of the same group whose cosine is at least `cosine`.

    Returns one row per input row: the id, `n_links` (other rows linked directly),
    `component_id` (the smallest id reachable, its own included) and `kept`, true for
    that smallest id. Null, empty and zero vectors, those with null or non-finite
    components and those without a group or an id are linked with nothing and kept;
    vectors of different lengths never link. Equal vectors form one vertex that counts
    for all.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(group_col).cast("string").alias("grp"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.col("id").isNotNull() & F.col("grp").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    # Negative zero equals zero.
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0))))
    distinct = stored(rows.filter("vector is not null").groupBy("grp", "vector")
                      .agg(F.min("id").alias("vertex"), F.count("*").alias("n"))
                      .withColumn("size", F.size("vector")), "vectors")
    on_grid = distinct.groupBy("grp", "size").agg(F.count("*").alias("rows")) \
        .filter(F.col("rows") > GRID_FROM).select("grp", "size", F.lit(True).alias("on_grid"))

    @F.pandas_udf("array<struct<block: int, x: long, y: long, home: boolean>>")
    def cells(column: pd.Series) -> pd.Series:
        whole = [(_WHOLE_GROUP, 0, 0, True)]
        return pd.Series([[{"block": k, "x": x, "y": y, "home": h} for k, x, y, h in
                           (whole if v is None else grid_cells(np.divide(*_scaled(v)), cosine))]
                          for v in column])

    placed = stored(distinct.join(F.broadcast(on_grid), ["grp", "size"], "left")
                    .select("grp", "vertex", "n", "size",
                            F.explode(cells(F.when(F.col("on_grid"), F.col("vector")))).alias("cell"))
                    .select("grp", "size", "vertex", "n", "cell.*"), "vector_cells")
    tasks = _tasks(placed, distinct)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["vertex", "home"], ignore_index=True)
        ids, times = frame.vertex.to_numpy(), frame.n.to_numpy()
        links = np.zeros(len(frame), np.int64)
        root = np.arange(len(frame))
        joined = []
        for i, j in _close_pairs(np.stack(frame.vector), frame.home.to_numpy(bool),
                                 frame.side.to_numpy(), int(frame.block[0]), cosine):
            links += np.bincount(i, times[j], len(frame)).astype(np.int64)
            links += np.bincount(j, times[i], len(frame)).astype(np.int64)
            while len(i):  # keep one link for each merger of two sets of rows
                apart = root[i] != root[j]
                i, j = i[apart], j[apart]
                if len(i):
                    joined.append((ids[i[0]], ids[j[0]], 0))
                    root[root == root[j[0]]] = root[i[0]]
        counts = [(ids[k], ids[k], links[k]) for k in np.flatnonzero(links)]
        return pd.DataFrame(joined + counts, columns=["a", "b", "links"], dtype="int64")

    found = stored(tasks.groupBy(*_CELL, "i", "j")
                   .applyInPandas(compare, "a long, b long, links long"), "vector_links")
    counts = found.filter("a = b").groupBy(F.col("a").alias("vertex")) \
        .agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    of_vector = distinct.join(counts, "vertex", "left").join(components, "vertex", "left") \
        .select("grp", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                F.coalesce("component", "vertex").alias("component"))
    return rows.join(of_vector, ["grp", "vector"], "left") \
        .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"),
                F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))

"""Find names that differ by one or two edits, without comparing all names with one another.

An edit inserts, deletes or replaces one code point. Two names within two edits become
equal if at most two code points are deleted from each, so short names meet in what such
deletions leave. A long name has too many of these. Instead it is cut into three
parts: two edits leave one part whole and move it by at most two places. Names meet by
hashes of these keys, and Spark's `levenshtein` confirms every pair that met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
# A pair meets by deletions if its shorter name has at most so many code points.
SHORT = 32

# What is left after deleting code points i and j; places after the end delete nothing.
_LEFT_BY_DELETIONS = """array_distinct(flatten(transform(sequence(1, length(name) + 1), i ->
    transform(sequence(i + 1, length(name) + 2), j -> xxhash64(concat(
        substring(name, 1, i - 1), substring(name, i + 1, j - i - 1), substring(name, j + 1)))))))"""


def _part(n: str, shift: str) -> str:
    """Key of one of the three parts of a name with `n` code points, read `shift` places further on."""
    start, end = f"int(part * {n} div 3)", f"int((part + 1) * {n} div 3)"
    return f"xxhash64({n}, part, substring(name, greatest(1, 1 + {start} + {shift}), {end} - {start}))"


_OWN_PARTS = f"transform(sequence(0, 2), part -> {_part('length(name)', '0')})"
# The same parts where an equally long or shorter name within two edits can have them.
_PARTS_OF_OTHERS = f"""array_distinct(flatten(transform(sequence(length(name) - 2, length(name)), n ->
    flatten(transform(sequence(0, 2), part -> transform(sequence(-2, 2), shift -> {_part('n', 'shift')}))))))"""


def _keyed(names: DataFrame, keys: str, name: str, count: str) -> DataFrame:
    return names.select(F.explode(F.expr(keys)).alias("key"), F.col("name").alias(name), F.col("rows").alias(count))


def _near(pairs: DataFrame) -> DataFrame:
    distance = F.levenshtein("a", "b", EDITS)
    return pairs.withColumn("distance", distance).where(F.col("distance") > 0).drop("key")


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs of different names with an edit distance of 1 or 2.

    `names` has the columns `name` (not null, each name once) and `rows` (how often it
    occurs). Each pair comes once: `common` is the name with more rows (a tie goes to the
    smaller one by code point), `rare` the other, with `distance`, `common_rows` and `rare_rows`.
    """
    length = F.char_length("name")
    short, long = names.where(length <= SHORT + EDITS), names.where(length > SHORT)
    by_deletions = _keyed(short, _LEFT_BY_DELETIONS, "a", "a_rows") \
        .join(_keyed(short, _LEFT_BY_DELETIONS, "b", "b_rows"), "key").where("a < b")
    by_parts = _keyed(long, _OWN_PARTS, "a", "a_rows") \
        .join(_keyed(long, _PARTS_OF_OTHERS, "b", "b_rows"), "key") \
        .where("length(a) < length(b) OR (length(a) = length(b) AND a < b)")
    pairs = _near(by_deletions).unionByName(_near(by_parts))
    first = (F.col("a_rows") > F.col("b_rows")) | ((F.col("a_rows") == F.col("b_rows")) & (F.col("a") < F.col("b")))

    def pick(left: str, right: str) -> Column:
        return F.when(first, F.col(left)).otherwise(F.col(right))

    return pairs.select(pick("a", "b").alias("common"), pick("b", "a").alias("rare"), "distance",
                        pick("a_rows", "b_rows").alias("common_rows"),
                        pick("b_rows", "a_rows").alias("rare_rows")).dropDuplicates(["common", "rare"])

"""Document fingerprints from spot signatures, in column expressions only.

A signature is the chain of content words that follows a very common word. The
set of a text's signatures is its fingerprint: it follows the running text and
ignores headings, menus and other lists, which have few common words. Chains that
their own hash selects are added, so that texts with few common words, or in other
languages, have fingerprints that grow with the text too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Very common words of English, German, French and Spanish.
ANCHORS = (
    "the a an of and to in is it that was for on as with by at from are be "
    "der die das den dem ein eine und ist von zu im mit auf für nicht des sich "
    "le la les un une de du et est dans en que qui pour par sur au pas "
    "el los las una del y es por con no se lo para su al").split()

CHAIN = 2
# Besides chains after common words, one in eight of all chains counts, and about 16 more.
SELECTED_SHARE, SELECTED_AT_LEAST = 1 / 8, 16


def with_signatures(df: DataFrame, text_col: str, into: str, anchors: list[str] | None = None,
                    chain: int = CHAIN) -> DataFrame:
    """Add the sorted distinct 32-bit hashes of the text's spot signatures.

    Chains count if they follow a common word or if their hash is small enough: one in
    eight, and 16 more in texts of any length. So a common word more or less changes one
    signature. A text that has characters but no words has one signature, itself; an
    empty or null text has none.
    """
    common = "|".join(anchors or ANCHORS)
    following = rf"(\S+(?: +\S+){{0,{chain - 1}}})"
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Each run of common words becomes a mark on the word after it.
    marks = F.regexp_replace("words_", rf"(?<= )(?:{common})(?= )", "^")
    marked = F.replace(F.regexp_replace(marks, r" \^(?= \^)", ""), F.lit(" ^ "), F.lit(" ^"))
    hashes = lambda chains: F.transform(chains, lambda s: F.hash(s))
    share = SELECTED_SHARE + SELECTED_AT_LEAST / F.size("every_")
    selected = F.filter("every_", lambda h: F.pmod(h, F.lit(1 << 20)) < F.col("most_"))
    whole = F.when(F.length(text_col) > 0, F.array(F.hash(text_col))).otherwise(F.array().cast("array<int>"))
    # Separate steps, so that no expression is evaluated twice.
    return df.withColumn("words_", words) \
        .withColumn("spots_", hashes(F.regexp_extract_all(marked, F.lit(rf"\^(?={following})"), F.lit(1)))) \
        .withColumn("every_", hashes(F.regexp_extract_all("words_", F.lit(rf" (?={following})"), F.lit(1)))) \
        .withColumn("most_", share * (1 << 20)) \
        .withColumn(into, F.sort_array(F.array_distinct(
            F.when(F.size("every_") > 0, F.concat("spots_", selected)).otherwise(whole)))) \
        .drop("words_", "spots_", "every_", "most_")


def as_text(signatures: Column) -> Column:
    """The fingerprint as text: its signed 32-bit numbers in order, with blanks between."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; with `least`, smaller ones may be given as 0.

    For that, sets are divided into classes by their length, each 1 / `least` times the
    one before. Sets of classes that aren't neighbours cannot reach `least` and are not
    compared. Two empty sets are equal.
    """
    shared = F.size(F.array_intersect(a, b))
    similarity = shared / (F.size(a) + F.size(b) - shared)
    if least > 0:
        length_class = lambda s: F.floor(F.log(F.size(s) + F.lit(1.0)) / math.log(1 / least))
        similarity = F.when(F.abs(length_class(a) - length_class(b)) > 1, 0.0).otherwise(similarity)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(similarity)

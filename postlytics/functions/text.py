"""Text expressions: sanitising, lengths, whitespace tokens and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of whitespace: characters with the Unicode White_Space property plus the
# separators U+001C..U+001F, the same set as Python's str.split().
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"
# A word: a Unicode letter followed by letters or apostrophes.
WORD = r"\p{L}[\p{L}']*"


def sanitize_text(col: Column) -> Column:
    """Line feed and carriage return become a space, ';' becomes '.'."""
    return F.translate(col, "\n\r;", "  .")


def text_length(col: Column) -> Column:
    """Number of Unicode code points."""
    return F.char_length(col)


def split_words(col: Column) -> Column:
    """Tokens between runs of whitespace; never an empty token."""
    return F.filter(F.split(col, WHITESPACE), lambda t: t != "")


def word_count(col: Column) -> Column:
    """Number of whitespace-separated tokens; 0 for empty text."""
    return F.size(split_words(col))


def _is_noise(token: Column) -> Column:
    return (token.contains("http") | token.startswith("@") | token.startswith("#")
            | (token == "RT"))


def clean_tokens(col: Column) -> Column:
    """Tokens without links, @mentions, #hashtags and the repost marker RT."""
    return F.filter(split_words(col), lambda t: ~_is_noise(t))


def clean_text(col: Column) -> Column:
    """The kept tokens of `clean_tokens`, joined by single spaces."""
    return F.array_join(clean_tokens(col), " ")


def words(col: Column) -> Column:
    """Lower-cased words of a text: letter runs that may hold apostrophes."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORD), 0)

"""Strict integer parsing of untrusted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 digits with an optional leading minus, nothing else (no spaces, no '+').
INTEGER_TEXT = r"^-?[0-9]+\z"


def strict_int(col: Column) -> Column:
    """The 32-bit integer written in `col`, or NULL if it is not exactly one."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


def strict_long(col: Column) -> Column:
    """The 64-bit integer written in `col`, or NULL if it is not exactly one."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))

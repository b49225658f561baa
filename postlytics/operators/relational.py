"""Plain projections and filters, as a user writes them in the DataFrame API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns."""
    return df.select(*cols)


def project_arithmetic(df: DataFrame, col: str, k: int, out: str, keep: list[str] = ()) -> DataFrame:
    """`col + k` as column `out`; NULL stays NULL."""
    return df.select(*keep, (F.col(col) + F.lit(k)).alias(out))


def filter_compare(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows with `col` strictly above `bound`; NULL never qualifies."""
    return df.where(F.col(col) > F.lit(bound))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with lo <= col <= hi; NULL never qualifies."""
    return df.where(F.col(col).between(lo, hi))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose `col` is not NULL."""
    return df.where(F.col(col).isNotNull())


def prefix_label(df: DataFrame, col: str, prefix: str, out: str = "label") -> DataFrame:
    """`prefix` followed by the value of `col`; NULL gives NULL."""
    return df.select(F.concat(F.lit(prefix), F.col(col)).alias(out))

"""Intermediate tables and deterministic row splits shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    This cuts the lineage with files that every executor can read, so a lost
    executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a row: crc32 of its id written as text, modulo `folds` (null id: null)."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def hashed_share(*cols: str) -> Column:
    """A number in [0, 1) per row that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols, F.lit(7)), 11) / F.lit(float(1 << 53))

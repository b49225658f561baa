"""Generic readers: by format name, JSON with an inferred or declared schema,
delimited text split into typed fields, and local rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions.numbers import strict_int

FORMATS = ["parquet", "json", "orc", "csv", "text", "libsvm", "jdbc"]


def scan_by_format(spark: SparkSession, fmt: str, path: str | None = None,
                   schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Load data by format name: parquet, json, orc, csv, text, libsvm or jdbc."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def scan_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0,
                       **options: str) -> DataFrame:
    """JSON-lines files with a nested schema inferred from the data. Lines that
    are not JSON objects land in `_corrupt_record`; blank lines are skipped."""
    return spark.read.option("samplingRatio", str(sampling_ratio)).options(**options).json(path)


def scan_json_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines files bound to a declared record type by field name."""
    return spark.read.schema(schema).json(path)


def scan_json_strings(df: DataFrame, col: str, schema: T.StructType) -> DataFrame:
    """A column of JSON texts turned into nested rows (bad texts give NULL fields)."""
    return df.select(F.from_json(F.col(col), schema).alias("_j")).select("_j.*")


def scan_text_split(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """'name, age' text lines as typed rows: the first part trimmed (NULL if empty)
    and the second trimmed as a 32-bit integer (NULL if not one)."""
    parts = F.split(F.col("value"), sep, -1)
    name = F.trim(F.get(parts, 0))
    age = F.trim(F.get(parts, 1))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.when(name != "", name).alias("name"), strict_int(age).alias("age"))


def from_local_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table built from local records, for lookups and literals."""
    return spark.createDataFrame(rows, schema)

"""Extension points for user code: per-value functions, row mappers and a
user-defined average callable from SQL.

User functions run in Python on Arrow batches (pandas), never row by row. The
average is split like Spark's own aggregates: SQL sums and counts inside each
input partition, and the registered Python aggregate only merges those partial
results, so it never receives more than one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_values(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series],
               return_type: T.DataType | str, out: str = "value",
               keep: list[str] = ()) -> DataFrame:
    """Apply a vectorised function (pandas Series to Series) to one column.

    Integer columns arrive as pandas' nullable integers, so that a NULL among
    them does not turn the others into floating-point numbers.
    """
    def run(values: pa.Array) -> pa.Array:
        if pa.types.is_integer(values.type):
            series = pd.Series(values.to_pylist(), dtype="Int64")
        else:
            series = values.to_pandas()
        return pa.Array.from_pandas(fn(series))

    udf = F.arrow_udf(run, returnType=return_type)
    return df.select(*keep, udf(F.col(col)).alias(out))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Map each batch of rows (a pandas DataFrame) to output rows of `schema`."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def _merge_average(partial_sum: pd.Series, partial_count: pd.Series) -> float:
    count = partial_count.fillna(0).sum()
    return float(partial_sum.fillna(0).sum()) / count if count else float("nan")


def register_average(spark: SparkSession, name: str = "my_average") -> None:
    """Register the average aggregate `name(partial_sum, partial_count)` for SQL.

    It merges per-partition (sum, count) pairs of a long column into their
    average as a double: NULLs are skipped, and no values at all give NaN.
    Use `average_sql` to call it on a column.
    """
    merge = F.pandas_udf(_merge_average, returnType="double")
    spark.udf.register(name, merge)


def average_sql(table: str, col: str, out: str, name: str = "my_average") -> str:
    """SQL computing the registered average of `table.col` as column `out`."""
    return (f"SELECT coalesce({name}(s, c), double('NaN')) AS {out} FROM "
            f"(SELECT sum({col}) AS s, count({col}) AS c FROM {table} "
            f"GROUP BY spark_partition_id())")


def exact_average(col: str) -> Column:
    """The same average as a built-in aggregate expression, for the DataFrame API."""
    return F.coalesce(F.try_divide(F.sum(col), F.count(col)), F.lit(float("nan")))

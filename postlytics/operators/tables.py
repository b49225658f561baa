"""Catalog tables and views: create, load, save, list, describe, bucket.

Tables are Spark data-source tables (Parquet by default), so everything works
without Hive support. Statements quote every identifier and location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.fs import move_data_files
from postlytics.schemas import FLAT_SCHEMA


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def quote_name(name: str) -> str:
    """A possibly qualified name with each part in backquotes."""
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_string(text: str) -> str:
    """A SQL string literal of `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def save_table(df: DataFrame, name: str, mode: str = "errorifexists",
               fmt: str = "parquet") -> DataFrame:
    """Save a result as a catalog table; by default fail if it already exists."""
    df.write.format(fmt).mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 fmt: str = "parquet", partition_by: list[str] = ()) -> None:
    """Create a managed table if it is missing."""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({_ddl_columns(schema)}) "
              f"USING {fmt}{part}")


def create_external_table(spark: SparkSession, name: str, location: str,
                          schema: T.StructType, fmt: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Declare a table over existing files if it is missing; dropping it keeps them."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{sql_string(k)} {sql_string(v)}"
                                        for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({_ddl_columns(schema)}) "
              f"USING {fmt}{opts} LOCATION {sql_string(location)}")
    return spark.table(name)


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(name)


def create_posts_table(spark: SparkSession, name: str, schema: T.StructType = FLAT_SCHEMA) -> None:
    """Create the flat posts table (seven fields plus created_ts) if it is missing."""
    create_table(spark, name, schema)


def list_tables(spark: SparkSession, database: str, pattern: str) -> DataFrame:
    """Names of the tables in `database` matching a case-insensitive pattern
    ('*' any characters, '|' alternatives)."""
    return spark.sql(f"SHOW TABLES IN {quote_name(database)} LIKE {sql_string(pattern)}") \
        .where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column in table order: ordinal, col_name and lower-case data_type."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string")


def _bucket_id(col: str, buckets: int):
    # The same hash and modulus that bucketed tables use for their files.
    return F.pmod(F.hash(F.col(col)), F.lit(buckets))


def save_bucketed(df: DataFrame, name: str, buckets: int, by: str, sort_by: str | None = None,
                  partition_by: list[str] = (), mode: str = "errorifexists",
                  fmt: str = "parquet") -> DataFrame:
    """Save a table hashed into `buckets` buckets on `by`, sorted within each bucket,
    optionally inside directory partitions.

    Rows are first rebalanced on (partition, bucket id), so each bucket is written
    by one task and gets one file; adaptive execution still splits a bucket that a
    hot key makes too large, giving it a few files instead of one huge task.
    """
    tmp = f"_bucket_{uuid.uuid4().hex[:8]}"
    spread = (df.withColumn(tmp, _bucket_id(by, buckets))
              .hint("rebalance", *partition_by, tmp).drop(tmp))
    writer = spread.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.bucketBy(buckets, by)
    if sort_by:
        writer = writer.sortBy(sort_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def bucket_spec(spark: SparkSession, name: str) -> dict[str, str]:
    """Bucket count, bucket columns and sort columns as the catalog reports them."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    keys = {"Num Buckets", "Bucket Columns", "Sort Columns"}
    return {r.col_name: r.data_type for r in rows if r.col_name in keys}


def temp_view_sql(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register a session view and run SQL that reads it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def global_view_from_new_session(df: DataFrame, view: str) -> DataFrame:
    """Share a DataFrame as a global view and read it from a second session."""
    df.createOrReplaceGlobalTempView(view)
    other = df.sparkSession.newSession()
    db = other.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.sql(f"SELECT * FROM {quote_name(db)}.{quote_name(view)}")


def sql_on_file(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """Query a file by its path in SQL, without registering a table."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def load_lines_into(spark: SparkSession, table: str, rows: DataFrame, src: str,
                    mode: str = "copy", archive: str | None = None) -> int:
    """Append parsed rows read from the files in `src` to `table`.

    mode 'copy' keeps the source files, so loading twice doubles the rows.
    mode 'move' consumes them: after the append commits, the files that `rows` reads
    are moved out of `src` into `archive`, like LOAD DATA INPATH moves files into a
    table. Files that arrive during the load stay for the next one.
    """
    if mode not in ("copy", "move"):
        raise ValueError(f"mode must be 'copy' or 'move', not {mode!r}")
    if mode == "move" and not archive:
        raise ValueError("mode 'move' needs an archive folder")
    files = rows.inputFiles() if mode == "move" else []
    append_to_table(rows, table)
    if mode == "move":
        return move_data_files(spark, src, archive, files)
    return 0

"""Writers: delimited staging lines, appends, compaction, format conversion, reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import sanitize_text
from postlytics.fs import hadoop_fs
from postlytics.schemas import FLAT_FIELDS

NULL_FIELD = r"\N"


def delimited_line(fields: list[str] = FLAT_FIELDS) -> Column:
    """One ';'-delimited line of the seven flat fields.

    Each field is sanitised (line breaks to spaces, ';' to '.') so the line
    splits back into the same fields; a NULL field is written as \\N.
    """
    parts = [F.coalesce(sanitize_text(F.col(f).cast("string")), F.lit(NULL_FIELD))
             for f in fields]
    return F.concat_ws(";", *parts)


def delimited_lines(posts: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Posts as delimited lines (column `line`), after any `keep` columns."""
    return posts.select(*keep, delimited_line().alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write the `line` column as LF-terminated text files. `append` creates the
    folder if needed, so repeated loads add files instead of replacing them."""
    lines.select("line").write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every text file in a folder (split at LF only), as `line`."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(path).withColumnRenamed("value", "line"))


def compact_text_files(spark: SparkSession, src: str, dst: str, files: int | None = None,
                       target_file_bytes: int = 512 << 20) -> DataFrame:
    """Rewrite the lines of the text files in `src` as exactly `files` files in
    the new folder `dst`; `src` is left as it is. Line order is not kept.

    Without `files`, the count follows the size of `src`: one file per
    `target_file_bytes`, so each writing task gets a bounded share however large
    the folder is. `repartition(files)` gives a round-robin shuffle into exactly
    that many tasks, so sizes are even whatever the input file sizes were.
    """
    if files is None:
        fs, path = hadoop_fs(spark, src)
        size = fs.getContentSummary(path).getLength()
        files = max(1, -(-size // target_file_bytes))
    lines = read_lines(spark, src)
    lines.repartition(files).write.mode("errorifexists").option("lineSep", "\n").text(dst)
    return read_lines(spark, dst)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists",
                 **options: str) -> None:
    """Save a DataFrame in a named format (parquet, json, orc, csv, text, ...)."""
    df.write.format(fmt).mode(mode).options(**options).save(path)


def convert_format(spark: SparkSession, src: str, dst: str, from_fmt: str, to_fmt: str,
                   schema=None, mode: str = "errorifexists") -> DataFrame:
    """Read `src` in one format and write it to `dst` in another."""
    reader = spark.read.format(from_fmt)
    if schema is not None:
        reader = reader.schema(schema)
    write_format(reader.load(src), dst, to_fmt, mode)
    return spark.read.format(to_fmt).load(dst) if schema is None else \
        spark.read.format(to_fmt).schema(schema).load(dst)


def export_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a report to a folder."""
    write_format(df, path, fmt, mode)

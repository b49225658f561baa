"""Broker frames: the messages of the posts topic, as stored or as read from Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.schemas import FRAME_KEY, FRAME_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table `name` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Frames stored as Parquet (a file or a folder of files)."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path)


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the frame layout."""
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("kafka_partition"),
        "topic",
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 to text, byte for byte; NULL stays NULL."""
    return frames.select(
        *FRAME_KEY, "msg_ts",
        F.col("msg_key").cast("string").alias("msg_key"),
        F.col("msg_value").cast("string").alias("msg_value"),
    )


def distinct_frames(df: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """One row per frame (and per `extra_keys` value, for operators that give a
    frame several rows). Redelivered copies of a frame are exact, so any copy will do.

    `dropDuplicates` plans as an aggregate over the key whose other columns are
    `first()` values, so Spark prunes every column that later steps do not read:
    a report that needs one column shuffles the key and that column, not the
    post text.
    """
    return df.dropDuplicates([*FRAME_KEY, *extra_keys])

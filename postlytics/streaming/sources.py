"""Stream sources that yield frames in the stored frame layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.fs import is_file
from postlytics.schemas import FRAME_SCHEMA
from postlytics.sources.frames import from_kafka_columns


def frame_file_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames from Parquet files arriving in a folder (or one file), as a stream.

    Each new file is picked up once; `max_files_per_trigger` bounds a batch.
    """
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def frame_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None,
                       **options: str) -> DataFrame:
    """Frames of a Kafka topic, as a stream (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka_columns(reader.options(**options).load())

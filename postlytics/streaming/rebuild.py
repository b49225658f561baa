"""Rebuild the posts table and the quarantine from the raw archive, after a parsing rule was mended.

The new rows are written to new folders. Only when both are complete does the posts table
switch to its new folder, so readers have the old rows until then, and a rebuild that stops
midway leaves them whole. Running it again with the same folders completes it. Afterwards
the ingest goes on with its checkpoint and the new folders, which know all stored frames.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import ingest
from postlytics.operators.tables import quote_name, sql_string
from postlytics.schemas import FRAME_KEY, POSTS_COLUMNS, POSTS_SCHEMA
from postlytics.streaming.jobs import QUARANTINE_SCHEMA
from postlytics.streaming.sinks import recorded_frames, remember_frames, write_batch

ARCHIVE_SCHEMA = "topic string, kafka_partition int, msg_offset bigint, msg_key string, msg_value string"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The frames of a raw JSON archive, each once."""
    return spark.read.option("recursiveFileLookup", "true").schema(ARCHIVE_SCHEMA).json(path) \
        .dropDuplicates(FRAME_KEY)


def rebuild_posts(archived: DataFrame, table: str, posts: tuple[str, str], quarantine: tuple[str, str]) -> None:
    """Judge all `archived` frames anew and switch `table` to the result.

    `posts` and `quarantine` each give the old and the new folder. Stored rows of frames
    that the archive lacks are taken over as they are. Posts of erased accounts come back
    if the archive still holds them; erase these again.
    """
    spark = archived.sparkSession
    # Read and parsed once for all outputs. Kept on disk, as an archive may exceed the memory.
    judged = ingest.validate(archived, "msg_value").select(
        *FRAME_KEY, "outcome", F.col("p").dropFields("lang", "entities").alias("p"),
        F.when(F.col("outcome") != "kept", F.col("msg_value")).alias("msg_value")).persist(StorageLevel.DISK_ONLY)
    frames = judged.select(*FRAME_KEY)
    known = frames.union(recorded_frames(spark, posts[0])).distinct().persist(StorageLevel.DISK_ONLY)
    try:
        for (old, new), rows, schema in (
                (posts, ingest.flatten_posts(judged, FRAME_KEY).select(*POSTS_COLUMNS), POSTS_SCHEMA),
                (quarantine, ingest.rejected(judged, FRAME_KEY, "msg_value"), QUARANTINE_SCHEMA)):
            stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(old)
            write_batch(rows.unionByName(stored.join(frames, FRAME_KEY, "left_anti")), new, "rebuilt")
        remember_frames(known, posts[1])
    finally:
        known.unpersist()
        judged.unpersist()
    spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION {sql_string(posts[1])}")
    spark.catalog.refreshTable(table)

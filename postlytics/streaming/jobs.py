"""Streaming jobs. Each takes a frame stream (see `streaming.sources`) and the
folders it writes to, starts one or more queries and returns their handles.

All jobs checkpoint their progress, so stopping a job at any point and starting
it again with the same checkpoint neither loses nor repeats a frame.
Redelivered copies of a frame (same topic, partition and offset) are removed by
the keys of stored frames, which stand beside each output. No frame is too late:
a topic partition may lag behind the others by any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlytics.fs import subfolders
from postlytics.functions.time import time_slot
from postlytics.operators import ingest
from postlytics.operators.first_frames import first_frames, overtaken, seen_times
from postlytics.operators.publish import messages
from postlytics.operators.sinks import delimited_lines
from postlytics.schemas import FLAT_SCHEMA, FRAME_KEY, POSTS_COLUMNS, POSTS_SCHEMA
from postlytics.sources.frames import decode_frames
from postlytics.streaming.merged import MergedTable
from postlytics.streaming.rewrite import rewrite_batches
from postlytics.streaming.sinks import (
    batch_name, commit_write, committed, create_batch_table, remember_frames, unseen_frames, upsert,
    write_batch)

DEFAULT_TRIGGER = {"processingTime": "15 seconds"}

# A posts table shared by the stream and file loads: where a row comes from, and the post.
SHARED_SCHEMA = T.StructType([T.StructField("source", T.StringType()), *FLAT_SCHEMA.fields])


# Rejected frames as they stand in a quarantine.
QUARANTINE_SCHEMA = T.StructType([*[POSTS_SCHEMA[c] for c in FRAME_KEY],
                                  T.StructField("reason", T.StringType()),
                                  T.StructField("raw_value", T.StringType())])


def start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a stream writer, by default with a micro-batch every 15 seconds."""
    return writer.option("checkpointLocation", checkpoint).trigger(
        **(trigger or DEFAULT_TRIGGER)).start()


def each_new_frame(frames: DataFrame, root: str, checkpoint: str, trigger: dict | None,
                   write: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Call `write` with the frames of each micro-batch that are not yet stored below
    `root`, and with the batch's name. `frames` has the columns of FRAME_KEY.

    Keys are recorded after the output. If the job stops in between, the replayed
    batch holds the same frames and finds its output committed.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        # Each use of `batch` would read and parse its source again.
        new = frames = batch.dropDuplicates(FRAME_KEY).persist()
        try:
            new = unseen_frames(frames, root)
            if new is not frames:
                new.persist()
            write(new, batch_name(batch.sparkSession, checkpoint, batch_id))
            remember_frames(new, root)
        finally:
            new.unpersist()
            frames.unpersist()

    return start(frames.writeStream.foreachBatch(run), checkpoint, trigger)


def validated_stream(frames: DataFrame) -> DataFrame:
    """One row per delivered frame: key, msg_ts, outcome, the flat post (for kept
    frames) and the raw value (for rejected ones)."""
    msgs = frames.select(*FRAME_KEY, "msg_ts",
                         F.col("msg_value").cast("string").alias("raw_value"))
    v = ingest.validate(msgs)
    return v.select(*FRAME_KEY, "msg_ts", "outcome", *ingest.flat_fields(F.col("p")),
                    F.when(F.col("outcome") != "kept", F.col("raw_value")).alias("raw_value"))


def _kept(batch: DataFrame, *extra: str) -> DataFrame:
    return batch.where(F.col("outcome") == "kept").select(*POSTS_COLUMNS, *extra)


def _rejected(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("outcome") != "kept").select(
        *FRAME_KEY, F.col("outcome").alias("reason"), "raw_value")


def ingest_posts(frames: DataFrame, table: str, table_root: str, quarantine: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's kept posts to `table` (created if missing, stored
    under `table_root`) and its rejected frames, with reasons, to `quarantine`."""
    spark = frames.sparkSession
    create_batch_table(spark, table, table_root, POSTS_SCHEMA)

    def write(batch: DataFrame, name: str) -> None:
        write_batch(_kept(batch), table_root, name)
        write_batch(_rejected(batch), quarantine, name, skip_empty=True)
        batch.sparkSession.catalog.refreshTable(table)

    return each_new_frame(validated_stream(frames), table_root, checkpoint, trigger, write)


def flush_nonempty(frames: DataFrame, table: str, table_root: str, checkpoint: str,
                   interval: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Every `interval`, append the batch's kept posts to `table`; a batch without
    kept posts writes no file and makes no commit."""
    spark = frames.sparkSession
    create_batch_table(spark, table, table_root, POSTS_SCHEMA)

    def write(batch: DataFrame, name: str) -> None:
        if write_batch(_kept(batch), table_root, name, skip_empty=True):
            batch.sparkSession.catalog.refreshTable(table)

    return each_new_frame(validated_stream(frames), table_root, checkpoint,
                           trigger or {"processingTime": interval}, write)


def append_to_shared_table(frames: DataFrame, table: str, table_root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's kept posts to a posts table that file loads fill too
    (see `load_into_shared_table`). The table is created if missing."""
    create_batch_table(frames.sparkSession, table, table_root, SHARED_SCHEMA)

    def write(batch: DataFrame, name: str) -> None:
        posts = _kept(batch).withColumn("source", F.lit("stream"))
        write_batch(posts.select(*SHARED_SCHEMA.names), table_root, name, skip_empty=True)
        batch.sparkSession.catalog.refreshTable(table)

    return each_new_frame(validated_stream(frames), table_root, checkpoint, trigger, write)


def load_into_shared_table(posts: DataFrame, source: str, load: str, table: str,
                           table_root: str) -> bool:
    """Append posts from files to the table that the stream fills, marked with `source`.

    `load` names the set of files. A load with a name that was loaded before adds
    nothing and returns False, so a failed load can simply be run again.
    """
    spark = posts.sparkSession
    create_batch_table(spark, table, table_root, SHARED_SCHEMA)
    rows = posts.withColumn("source", F.lit(source)).select(*SHARED_SCHEMA.names)
    loaded = write_batch(rows, table_root, f"load-{load}")
    spark.catalog.refreshTable(table)
    return loaded


def stream_to_staging(frames: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's kept posts as delimited lines into its own folder
    below `path`; a batch without kept posts writes nothing."""
    def write(batch: DataFrame, name: str) -> None:
        write_batch(delimited_lines(batch.where(F.col("outcome") == "kept")), path, name, "text",
                    skip_empty=True, lineSep="\n")

    return each_new_frame(validated_stream(frames), path, checkpoint, trigger, write)


def archive_raw(frames: DataFrame, path: str, checkpoint: str, fmt: str = "json",
                trigger: dict | None = None) -> StreamingQuery:
    """Archive every frame once, good or bad, unparsed, with text key and value."""
    def write(batch: DataFrame, name: str) -> None:
        columns = ["msg_value"] if fmt == "text" else [*FRAME_KEY, "msg_key", "msg_value"]
        write_batch(batch.select(*columns), path, name, fmt)

    return each_new_frame(decode_frames(frames), path, checkpoint, trigger, write)


def batch_metrics(frames: DataFrame, root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Record per micro-batch the rows read and the non-empty input partitions.

    One aggregation over the batch gives both numbers (rows per input partition,
    then their sum and count), so the batch is read once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        per_part = batch.groupBy(F.spark_partition_id().alias("pid")).agg(
            F.count(F.lit(1)).alias("n"))
        row = per_part.agg(F.lit(batch_id).cast("bigint").alias("batch_id"),
                           F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
                           F.count(F.lit(1)).cast("int").alias("partitions"))
        write_batch(row, root, batch_name(batch.sparkSession, checkpoint, batch_id))

    return start(frames.writeStream.foreachBatch(write), checkpoint, trigger)


def update_counts(frames: DataFrame, table: str, root: str, checkpoint: str, key: str,
                  trigger: dict | None = None, merge_after: int = 100) -> StreamingQuery:
    """Keep a posts-per-key report current in the view `table`: each micro-batch appends
    its own counts, and the view adds them up. `key` is 'user_id' or 'time' (hour slot)."""
    value = "cnt" if key == "user_id" else "count"
    total = f"SELECT {key}, sum({value}) AS {value} FROM {{rows}} GROUP BY {key}"
    target = MergedTable(table, root, total, total, merge_after)

    def write(batch: DataFrame, name: str) -> None:
        posts = batch.where(F.col("outcome") == "kept")
        keyed = posts.select(time_slot(F.col("created_at")).alias("time")) if key == "time" \
            else posts.select(key)
        target.add(keyed.groupBy(key).agg(F.count(F.lit(1)).alias(value)), name)

    return each_new_frame(validated_stream(frames), root, checkpoint, trigger, write)


def publish_stream(frames: DataFrame, checkpoint: str, path: str | None = None,
                   topic: str | None = None, bootstrap_servers: str | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Publish each kept post of the stream as a keyed JSON message, to a Kafka
    topic or to a message folder. Kafka may get a batch twice if the job stops while
    sending it; the folder never does."""
    root = path or f"{checkpoint.rstrip('/')}-sent"

    def write(batch: DataFrame, name: str) -> None:
        keyed = messages(ingest.validate(batch))
        if topic:
            keyed.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")) \
                .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
                .option("topic", topic).save()
        else:
            write_batch(keyed, path, name)

    rows = frames.select(*FRAME_KEY, "msg_ts", F.col("msg_value").cast("string").alias("raw_value"))
    return each_new_frame(rows, root, checkpoint, trigger, write)


def posts_stream_to_files(frames: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Kept posts with their broker time, in one folder per micro-batch below `path`,
    which can feed further streaming queries (read it with recursiveFileLookup)."""
    def write(batch: DataFrame, name: str) -> None:
        write_batch(_kept(batch, "msg_ts"), path, name, skip_empty=True)

    return each_new_frame(validated_stream(frames), path, checkpoint, trigger, write)


def live_hourly_counts(posts: DataFrame, table: str, root: str, checkpoint: str,
                       lateness: str = "4 days", trigger: dict | None = None) -> StreamingQuery:
    """Posts per UTC clock hour of created_ts from a stream of posts, with a
    watermark `lateness` behind the newest created_ts. Counts of changed
    windows are upserted into `table` after each micro-batch."""
    counts = (posts.where(F.col("created_ts").isNotNull())
              .withWatermark("created_ts", lateness)
              .groupBy(F.window("created_ts", "1 hour"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, root, ["window_start"],
               batch_name(batch.sparkSession, checkpoint, batch_id), how="replace")

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


FIRST_SEEN_SCHEMA = T.StructType([*POSTS_SCHEMA.fields, T.StructField("first_seen", T.TimestampType())])


def _withdraw_overtaken(new: DataFrame, path: str, name: str, window_us: int) -> None:
    """Remove stored first frames below `path` that late frames of the batch `name` precede.

    `new` holds the `seen_times` of the batch. The list of removed frames is stored first,
    so a replayed batch removes the same ones.
    """
    spark = new.sparkSession
    listed = f"{path.rstrip('/')}/_withdrawn/{name}"
    if not committed(spark, listed):
        earliest = new.agg(F.timestamp_micros(F.min("first_us"))).first()[0]
        if earliest is None or not any(f.startswith("batch-") for f in subfolders(spark, path)):
            return
        stored = spark.read.schema(FIRST_SEEN_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
        late = overtaken(stored.where(F.col("first_seen") > F.lit(earliest)), new, window_us).select(*FRAME_KEY)
        commit_write(late.write.format("parquet"), spark, listed)
    gone = spark.read.schema(T.StructType([POSTS_SCHEMA[c] for c in FRAME_KEY])).parquet(listed)
    if not gone.isEmpty():
        rewrite_batches(spark, path.rstrip("/"), FIRST_SEEN_SCHEMA,
                        lambda rows: rows.join(gone, FRAME_KEY, "left_anti"),
                        lambda rows: rows.join(gone, FRAME_KEY, "left_semi"))


def dedupe_posts(frames: DataFrame, path: str, checkpoint: str, window: str = "7 days",
                 trigger: dict | None = None, method: str = "exact") -> StreamingQuery:
    """Keep the first frame of each post id: a kept frame is dropped when another
    kept frame of the same id_str has a smaller broker time at most `window`
    earlier (of frames with equal id and time exactly one stays).

    method='exact' applies that rule to all frames that have arrived, in any order. The
    times of each post id stand beside the output in one folder per `window` of broker
    time, and a batch reads only the folders it can touch. If a frame arrives late, the
    frames that it precedes are taken out of the output again. method='first_arrival' uses Spark's
    `dropDuplicatesWithinWatermark` instead: it keeps the first frame to arrive and
    forgets an id `window` after that frame, so a chain of repeats longer than `window`
    yields a second survivor.
    """
    if not window.endswith("days"):
        raise ValueError("window must be given in days, e.g. '7 days'")
    window_us = int(window.split()[0]) * 86400 * 1_000_000
    rows = validated_stream(frames).withWatermark("msg_ts", window)
    if method == "first_arrival":
        survivors = _kept(rows, "msg_ts").dropDuplicatesWithinWatermark(["id_str"]) \
            .withColumnRenamed("msg_ts", "first_seen")
        return start(survivors.writeStream.format("parquet").option("path", path)
                      .outputMode("append"), checkpoint, trigger)
    if method != "exact":
        raise ValueError(f"method must be 'exact' or 'first_arrival', not {method!r}")
    times = f"{path.rstrip('/')}/_times"

    def write(batch: DataFrame, name: str) -> None:
        posts = _kept(batch, "msg_ts")
        new = seen_times(posts, window_us).persist()
        try:
            slots = {r.slot - back for r in new.select("slot").distinct().collect() for back in (0, 1)}
            folders = [f for f in (f"{times}/slot={s}" for s in sorted(slots))
                       if committed(batch.sparkSession, f)]
            _withdraw_overtaken(new, path, name, window_us)
            seen = batch.sparkSession.read.schema(new.schema).option("basePath", times) \
                .parquet(*folders) if folders else new.where(F.lit(False))
            write_batch(first_frames(posts, seen, window_us).withColumnRenamed("msg_ts", "first_seen"),
                        path, name, skip_empty=True)
            # Recorded after the output; a replayed batch may record its times twice without harm.
            new.repartition("slot", F.pmod(F.xxhash64("id_str"), F.lit(8))) \
                .write.mode("append").partitionBy("slot").parquet(times)
        finally:
            new.unpersist()

    return each_new_frame(rows, path, checkpoint, trigger, write)

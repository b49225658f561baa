"""Streaming jobs run over the stored frames table as their source.

Each function starts its query (or queries) with an `availableNow` trigger, so
the stream processes every frame that exists and stops; it then returns the
sink's content read back as a batch. In production the same jobs run on a Kafka
topic with a processing-time trigger (see `postlytics.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.fs import delete_folder_of_this_run
from postlytics.operators import ingest
from postlytics.operators.reconcile import reconcile
from postlytics.plans.files import dump_lines, staged_lines
from postlytics.schemas import FRAME_KEY, POSTS_SCHEMA, POSTS_TS_SCHEMA
from postlytics.session import run_database, run_folder, use_utc
from postlytics.sources.dumps import dump_values
from postlytics.sources.frames import read_frames, table_path
from postlytics.sources.staged import parse_current, parse_legacy
from postlytics.streaming import erasure, jobs, rebuild
from postlytics.streaming import reports as live_reports
from postlytics.streaming.sources import frame_file_stream

ONCE = {"availableNow": True}


def _setup(spark: SparkSession, data_dir: str, job: str):
    use_utc(spark)
    folder = run_folder(spark, job)
    frames = frame_file_stream(spark, table_path(data_dir, "post_messages"))
    return folder, frames


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _ingest(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """Run the ingest to its end; its posts table and the folder with `posts` and `quarantine`."""
    folder, frames = _setup(spark, data_dir, job)
    table = f"{run_database(spark, folder)}.posts"
    _run(jobs.ingest_posts(frames, table, f"{folder}/posts", f"{folder}/quarantine",
                           f"{folder}/checkpoint", ONCE))
    return table, folder


def ingest_stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream frames into a posts table, rejects into a quarantine folder."""
    table, _ = _ingest(spark, data_dir, "ingest_stream")
    return spark.table(table)


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per topic partition and day that an ingest lost and doubled no frame."""
    table, folder = _ingest(spark, data_dir, "reconcile_ingest")
    rejects = spark.read.schema(spark.table(table).select(*FRAME_KEY).schema) \
        .option("recursiveFileLookup", "true").parquet(f"{folder}/quarantine")
    source = read_frames(spark, table_path(data_dir, "post_messages"))
    return reconcile(source, spark.table(table), rejects)


def erase_accounts(spark: SparkSession, data_dir: str,
                   user_ids: tuple[str, ...] = ("27410593", "880211045")) -> DataFrame:
    """Ingest all frames, then delete everything that two accounts posted; the posts that stay."""
    table, folder = _ingest(spark, data_dir, "erase_accounts")
    replaced = erasure.erase_accounts(spark, user_ids, f"{folder}/posts", POSTS_SCHEMA,
                                      f"{folder}/quarantine", jobs.QUARANTINE_SCHEMA)
    for old in replaced:
        delete_folder_of_this_run(spark, old)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def rebuild_posts_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and ingest all frames, then rebuild the posts and the quarantine from the archive."""
    table, folder = _ingest(spark, data_dir, "rebuild_posts")
    _, frames = _setup(spark, data_dir, "rebuild_posts")
    _run(jobs.archive_raw(frames, f"{folder}/archive", f"{folder}/checkpoint-archive", "json", ONCE))
    rebuild.rebuild_posts(rebuild.read_archive(spark, f"{folder}/archive"), table,
                          (f"{folder}/posts", f"{folder}/posts-rebuilt"),
                          (f"{folder}/quarantine", f"{folder}/quarantine-rebuilt"))
    return spark.table(table)


def stream_flush_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream kept posts into a table, skipping batches without any."""
    folder, frames = _setup(spark, data_dir, "flush_nonempty")
    table = f"{run_database(spark, folder)}.posts"
    _run(jobs.flush_nonempty(frames, table, f"{folder}/posts", f"{folder}/checkpoint",
                             trigger=ONCE))
    return spark.table(table)


def stream_to_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream kept posts into per-batch delimited staging files."""
    folder, frames = _setup(spark, data_dir, "stream_staging")
    path = f"{folder}/staging"
    _run(jobs.stream_to_staging(frames, path, f"{folder}/checkpoint", ONCE))
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n") \
        .text(path).withColumnRenamed("value", "line")


def stream_archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every frame once, unparsed, into a JSON archive."""
    folder, frames = _setup(spark, data_dir, "archive_raw")
    path = f"{folder}/archive"
    _run(jobs.archive_raw(frames, path, f"{folder}/checkpoint", "json", ONCE))
    return spark.read.option("recursiveFileLookup", "true").schema(
        "topic string, kafka_partition int, msg_offset bigint, msg_key string, msg_value string"
    ).json(path)


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and non-empty input partitions of each micro-batch."""
    folder, frames = _setup(spark, data_dir, "batch_metrics")
    root = f"{folder}/metrics"
    _run(jobs.batch_metrics(frames, root, f"{folder}/checkpoint", ONCE))
    return spark.read.option("recursiveFileLookup", "true").parquet(root)


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first frame of each post id within 7 days."""
    folder, frames = _setup(spark, data_dir, "dedupe_posts")
    path = f"{folder}/first_frames"
    _run(jobs.dedupe_posts(frames, path, f"{folder}/checkpoint", "7 days", ONCE))
    return spark.read.option("recursiveFileLookup", "true") \
        .schema(jobs.FIRST_SEEN_SCHEMA).parquet(path)


def stream_update_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the posts-per-user report current from the stream."""
    folder, frames = _setup(spark, data_dir, "user_counts")
    table = f"{run_database(spark, folder)}.posts_per_user"
    _run(jobs.update_counts(frames, table, f"{folder}/report", f"{folder}/checkpoint",
                            "user_id", ONCE))
    return spark.table(table)


def stream_update_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the posts-per-hour report current from the stream."""
    folder, frames = _setup(spark, data_dir, "hourly_counts")
    table = f"{run_database(spark, folder)}.posts_per_hour"
    _run(jobs.update_counts(frames, table, f"{folder}/report", f"{folder}/checkpoint",
                            "time", ONCE))
    return spark.table(table)


def latest_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post once, in its latest state, kept current from the stream."""
    folder, frames = _setup(spark, data_dir, "latest_posts")
    table = f"{run_database(spark, folder)}.latest_posts"
    _run(live_reports.latest_posts(frames, table, f"{folder}/posts", f"{folder}/checkpoint", ONCE))
    return spark.table(table)


def live_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that trend now: scores that halve every 6 hours, kept current from the stream."""
    folder, frames = _setup(spark, data_dir, "trending_hashtags")
    table = f"{run_database(spark, folder)}.trending_hashtags"
    _run(live_reports.trending_hashtags(frames, table, f"{folder}/scores", f"{folder}/checkpoint", trigger=ONCE))
    return spark.table(table)


def live_posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two chained queries: frames to a deduplicated posts folder, then windowed
    hourly counts with a 4-day watermark from that folder."""
    folder, frames = _setup(spark, data_dir, "live_hourly")
    posts_path = f"{folder}/posts"
    _run(jobs.posts_stream_to_files(frames, posts_path, f"{folder}/checkpoint-posts", ONCE))
    posts = spark.readStream.schema(POSTS_TS_SCHEMA) \
        .option("recursiveFileLookup", "true").parquet(posts_path)
    table = f"{run_database(spark, folder)}.live_posts_per_hour"
    _run(jobs.live_hourly_counts(posts, table, f"{folder}/report",
                                 f"{folder}/checkpoint-counts", "4 days", ONCE))
    return spark.table(table)


def shared_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One posts table that the stream, the dump backfill and the staging loads append to."""
    folder, frames = _setup(spark, data_dir, "shared_posts")
    table, root = f"{run_database(spark, folder)}.posts", f"{folder}/posts"
    dumps = ingest.validate(dump_values(dump_lines(spark, data_dir), ["line_id"]))
    jobs.load_into_shared_table(ingest.flatten_posts(dumps, []), "dump", "dumps", table, root)
    _run(jobs.append_to_shared_table(frames, table, root, f"{folder}/checkpoint", ONCE))
    staged = staged_lines(spark, data_dir)
    jobs.load_into_shared_table(parse_current(staged.where(F.col("layout") == "current")),
                                "staged", "staged", table, root)
    jobs.load_into_shared_table(parse_legacy(staged), "legacy", "legacy", table, root)
    return spark.table(table)

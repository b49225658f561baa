"""Reports that a stream keeps current: the latest state of every post, and hashtags that trend now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators import ingest
from postlytics.operators.entities import hashtags
from postlytics.schemas import FLAT_SCHEMA, FRAME_KEY
from postlytics.streaming.jobs import each_new_frame, start, validated_stream
from postlytics.streaming.merged import MergedTable
from postlytics.streaming.sinks import batch_name

# The state of a post: its newest frame, which sorts last by time and key, and its first time.
_MERGE_POSTS = """SELECT id_str, max(latest) AS latest, min(first_seen) AS first_seen
FROM {rows} GROUP BY id_str"""

_LATEST_POSTS = f"""SELECT id_str, {', '.join(f'latest.{c}' for c in FLAT_SCHEMA.names if c != 'id_str')},
first_seen, latest.msg_ts AS last_seen FROM ({_MERGE_POSTS})"""


def latest_posts(frames: DataFrame, table: str, root: str, checkpoint: str, trigger: dict | None = None,
                 merge_after: int = 100) -> StreamingQuery:
    """Keep the view `table` with every post once, as its newest frame gives it.

    The newest frame has the largest broker time, then topic, partition and offset.
    Merging a frame twice or in another order gives the same state, so frames may come
    late or again, and no record of them is needed.
    """
    target = MergedTable(table, root, _MERGE_POSTS, _LATEST_POSTS, merge_after)
    fields = [c for c in FLAT_SCHEMA.names if c != "id_str"]

    def write(batch: DataFrame, batch_id: int) -> None:
        states = batch.where("outcome = 'kept'").groupBy("id_str").agg(
            F.max(F.struct("msg_ts", *FRAME_KEY, *fields)).alias("latest"), F.min("msg_ts").alias("first_seen"))
        target.add(states, batch_name(batch.sparkSession, checkpoint, batch_id))

    return start(validated_stream(frames).writeStream.foreachBatch(write), checkpoint, trigger)


def _trending_queries(half_life_hours: float, idle_days: int) -> tuple[str, str]:
    """Merge and result query of partial scores, each valid at its time `as_of`.

    The row without a tag carries the newest time of all frames. Idle tags stay in the
    partial rows twice as long as readers see them, so a use that arrives late still
    meets the earlier ones.
    """
    age = f"(unix_micros(newest) - unix_micros(as_of)) / {half_life_hours * 3.6e9!r}D"
    merge = f"""SELECT tag, sum(score * pow(0.5D, {age})) AS score, newest AS as_of, max(last_used) AS last_used
                FROM (SELECT *, (SELECT max(as_of) FROM {{rows}}) AS newest FROM {{rows}})
                GROUP BY tag, newest
                HAVING tag IS NULL OR max(last_used) >= newest - INTERVAL {2 * idle_days} DAYS"""
    result = f"""SELECT tag, score, last_used FROM ({merge})
                 WHERE tag IS NOT NULL AND last_used >= as_of - INTERVAL {idle_days} DAYS"""
    return merge, result


def trending_hashtags(frames: DataFrame, table: str, root: str, checkpoint: str, half_life_hours: float = 6,
                      idle_days: int = 7, trigger: dict | None = None, merge_after: int = 100) -> StreamingQuery:
    """Keep the view `table` with a score per lower-cased hashtag that fades over time.

    Each use counts 1 at its broker time and half as much after every `half_life_hours`,
    up to the newest frame of the stream. Tags not used for `idle_days` are left out.
    """
    target = MergedTable(table, root, *_trending_queries(half_life_hours, idle_days), merge_after)
    rows = ingest.validate(frames.select(*FRAME_KEY, "msg_ts", F.col("msg_value").cast("string").alias("raw_value")))
    tagged = rows.select(*FRAME_KEY, "msg_ts", F.when(F.col("outcome") == "kept", hashtags(F.col("p"))).alias("tags"))

    def write(batch: DataFrame, name: str) -> None:
        newest = batch.agg(F.max(F.unix_micros("msg_ts"))).first()[0]
        newest = F.lit(newest).cast("long")  # null if the batch is empty
        as_of = F.timestamp_micros(newest).alias("as_of")
        age = (newest - F.unix_micros("msg_ts")) / F.lit(half_life_hours * 3.6e9)
        scores = batch.select("msg_ts", F.explode("tags").alias("tag")).groupBy("tag").agg(
            F.sum(F.pow(F.lit(0.5), age)).alias("score"), as_of, F.max("msg_ts").alias("last_used"))
        # One more partial row, without a tag, carries the newest time.
        time = batch.sparkSession.range(1).select(
            F.lit(None).cast("string").alias("tag"), F.lit(0.0).alias("score"), as_of, as_of.alias("last_used"))
        target.add(time.unionByName(scores), name)

    return each_new_frame(tagged, root, checkpoint, trigger, write)

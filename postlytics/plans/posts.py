"""From broker frames to the posts relation: decode, parse, validate, flatten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import ingest
from postlytics.operators.publish import messages, write_messages
from postlytics.schemas import FRAME_KEY, OUTCOMES, POSTS_COLUMNS
from postlytics.session import run_folder, use_utc
from postlytics.sources.frames import decode_frames, distinct_frames, read_frames, table_path


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored broker frames."""
    use_utc(spark)
    return read_frames(spark, table_path(data_dir, "post_messages"))


def validated_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored frame (copies included) with its parse `p` and `outcome`."""
    msgs = frames(spark, data_dir).select(
        *FRAME_KEY, "msg_ts", F.col("msg_value").cast("string").alias("raw_value"))
    return ingest.validate(msgs)


def posts_with_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """posts plus each frame's msg_ts, one row per kept frame."""
    kept = ingest.flatten_posts(validated_frames(spark, data_dir), FRAME_KEY, ["msg_ts"])
    return distinct_frames(kept)


def posts_with_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """posts plus the post's language code (as given), one row per kept frame."""
    kept = ingest.flatten_posts(validated_frames(spark, data_dir), FRAME_KEY,
                                [F.col("p")["lang"].alias("lang")])
    return distinct_frames(kept)


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts relation: one flat row per kept frame; copies of a frame count once."""
    kept = ingest.flatten_posts(validated_frames(spark, data_dir), FRAME_KEY)
    return distinct_frames(kept).select(*POSTS_COLUMNS)


def decoded_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """decode_frames: key and value as text, one row per frame."""
    return distinct_frames(decode_frames(frames(spark, data_dir)))


def parsed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """parse_posts: the post fields as text for every frame holding a JSON object."""
    return distinct_frames(ingest.parse_posts(validated_frames(spark, data_dir), FRAME_KEY))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """validate_outcome_counts: frames per outcome, all five outcomes present."""
    per_frame = validated_frames(spark, data_dir).select(*FRAME_KEY, "outcome").distinct()
    totals = per_frame.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    pairs = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("frames"))
                      for o in OUTCOMES])
    return totals.select(F.inline(pairs))


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected frame with its reason and raw value, once per frame."""
    return distinct_frames(ingest.rejected(validated_frames(spark, data_dir), FRAME_KEY))


def quarantine_rejected_frames(spark: SparkSession, data_dir: str,
                               path: str | None = None) -> DataFrame:
    """Write every rejected frame with its reason to a quarantine folder and read it back."""
    path = path or f"{run_folder(spark, 'quarantine')}/rejected"
    rejected_frames(spark, data_dir).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# The same rules as DuckDB SQL, written independently of the Spark code to
# check the jobs: every stored frame once, with its outcome and its flat post.
FRAMES_SQL = r"""
WITH frames AS (
  SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, msg_value FROM post_messages
), v AS (
  SELECT topic, kafka_partition, msg_offset, msg_ts, decode(msg_value) AS raw FROM frames
), o AS (
  SELECT *, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_obj
  FROM v
), f AS (
  SELECT topic, kafka_partition, msg_offset, msg_ts, raw, is_obj,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.id_str') END AS id_str,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.created_at') END AS created_at_src,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.text') END AS text_src,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.favorite_count') END AS fav,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.lang') END AS lang,
         CASE WHEN is_obj THEN json_type(raw, '$.user') END AS user_type,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.user.id') END AS uid,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.user.name') END AS user_name,
         CASE WHEN is_obj THEN json_extract_string(raw, '$.user.location') END AS user_location,
         CASE WHEN is_obj THEN json_extract(raw, '$.entities') END AS entities
  FROM o
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(fav, '-?[0-9]+') THEN TRY_CAST(fav AS INTEGER) END AS fav_int,
    CASE WHEN regexp_full_match(uid, '-?[0-9]+') THEN TRY_CAST(uid AS BIGINT) END AS uid_long
  FROM f
), k AS (
  SELECT *, CASE
    WHEN NOT is_obj OR (fav IS NOT NULL AND fav_int IS NULL)
         OR (uid IS NOT NULL AND uid_long IS NULL) THEN 'malformed'
    WHEN id_str IS NULL OR id_str = '' THEN 'missing_id'
    WHEN user_type IS NULL OR user_type = 'NULL' THEN 'missing_user'
    WHEN text_src IS NULL THEN 'missing_text'
    ELSE 'kept' END AS outcome
  FROM c
), t AS (
  SELECT *, timezone('UTC', try_strptime(substr(created_at_src, 5), '%b %d %H:%M:%S %z %Y'))
            AS created_ts
  FROM k
)
SELECT topic, kafka_partition, msg_offset, msg_ts, raw, is_obj, outcome, lang, entities,
       created_at_src, text_src, fav, uid, id_str,
       strftime(created_ts, '%Y%m%d:%H:%M:%S') AS created_at,
       coalesce(fav_int, 0) AS favorite_count,
       coalesce(CAST(uid_long AS VARCHAR), '0') AS user_id, user_name, user_location,
       replace(replace(replace(text_src, chr(10), ' '), chr(13), ' '), ';', '.') AS text,
       created_ts
FROM t
"""

# The posts relation (kept frames) as DuckDB SQL.
POSTS_SQL = f"SELECT * FROM ({FRAMES_SQL}) AS frames_checked WHERE outcome = 'kept'"

OUTCOME_COUNTS_SQL = f"""
SELECT o.outcome, count(f.outcome) AS frames
FROM (VALUES ('kept'), ('malformed'), ('missing_id'), ('missing_user'), ('missing_text')) o(outcome)
LEFT JOIN ({FRAMES_SQL}) f ON f.outcome = o.outcome
GROUP BY o.outcome
"""

PARSED_POSTS_SQL = f"""
SELECT topic, kafka_partition, msg_offset, id_str, created_at_src AS created_at,
       text_src AS text, fav AS favorite_count, lang, uid AS user_id, user_name, user_location
FROM ({FRAMES_SQL}) f WHERE is_obj
"""

REJECTED_FRAMES_SQL = f"""
SELECT topic, kafka_partition, msg_offset, outcome AS reason, raw AS raw_value
FROM ({FRAMES_SQL}) f WHERE outcome <> 'kept'
"""


def publish_posts_as_messages(spark: SparkSession, data_dir: str,
                              path: str | None = None) -> DataFrame:
    """Publish every kept post as a keyed JSON message to a message folder, read back."""
    path = path or f"{run_folder(spark, 'published')}/messages"
    keyed = distinct_frames(messages(validated_frames(spark, data_dir), FRAME_KEY))
    write_messages(keyed.select("msg_key", "msg_value"), path)
    return spark.read.parquet(path)

"""Report jobs over the posts relation, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import clean_text
from postlytics.functions.time import parse_created_at
from postlytics.operators import accounts
from postlytics.operators import entities as E
from postlytics.operators import reports as R
from postlytics.operators.active_users import calendar_ranges, hourly_users, users_in_ranges
from postlytics.operators.field_drift import fields_per_day
from postlytics.operators.ingest import is_json_object
from postlytics.operators.sinks import export_report
from postlytics.operators.tables import save_table
from postlytics.plans import posts as posts_sql
from postlytics.plans.files import staged_lines
from postlytics.plans.posts import posts, posts_with_ts, validated_frames
from postlytics.schemas import FRAME_KEY
from postlytics.session import run_database, run_folder
from postlytics.sources.frames import distinct_frames, table_path
from postlytics.sources.staged import parse_current, parse_legacy

# The range of the time-range report, in the source time format.
RANGE_START = "Tue Feb 10 02:36:10 +0000 2026"
RANGE_END = "Tue Feb 10 20:47:28 +0000 2026"


def _report_db(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    return folder, run_database(spark, folder)


def count_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts (kept frames; copies of a frame count once)."""
    return R.count_rows(posts(spark, data_dir), "posts")


def preview_posts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n posts by id_str, then frame key."""
    order = [F.col(c).asc() for c in ["id_str", *FRAME_KEY]]
    return R.top_k(posts(spark, data_dir), order, n, rank=None)


def report_posts_per_hour(spark: SparkSession, data_dir: str,
                          mode: str = "errorifexists") -> DataFrame:
    """Posts per UTC hour, saved as the report table `posts_per_hour`."""
    _, db = _report_db(spark, "posts_per_hour")
    return save_table(R.posts_per_hour(posts(spark, data_dir)), f"{db}.posts_per_hour", mode)


def report_avg_length_by_location(spark: SparkSession, data_dir: str,
                                  export_to: str | None = None,
                                  mode: str = "errorifexists") -> DataFrame:
    """Mean text length per location, saved as a table and, if `export_to` names a
    folder, exported there as Parquet."""
    _, db = _report_db(spark, "avg_length_by_location")
    table = save_table(R.avg_length_by_location(posts(spark, data_dir)),
                       f"{db}.avg_length_by_location", mode)
    if export_to:
        export_report(table, export_to)
    return table


def report_posts_per_user(spark: SparkSession, data_dir: str,
                          mode: str = "errorifexists") -> DataFrame:
    """Posts per user, saved as a table and returned largest first."""
    _, db = _report_db(spark, "posts_per_user")
    table = save_table(R.posts_per_user(posts(spark, data_dir)), f"{db}.posts_per_user", mode)
    return R.sort_desc(table, R.by_count_desc())


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with most posts, ranked."""
    return R.top_users(posts(spark, data_dir), 20)


def top_user_with_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active user with a display name and post count."""
    return R.top_user_with_name(posts(spark, data_dir))


def avg_length_by_normalised_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean text length per location after folding case and blanks, with post counts."""
    return R.avg_length_by_normalised_location(posts(spark, data_dir))


def avg_words_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whitespace-token count of post texts per exact location."""
    return R.avg_words_by_location(posts(spark, data_dir))


def export_count_in_time_range(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                               end: str = RANGE_END, path: str | None = None) -> DataFrame:
    """Posts created in [start, end], written to a folder as JSON and read back."""
    path = path or f"{run_folder(spark, 'count_in_time_range')}/export"
    export_report(R.count_in_time_range(posts(spark, data_dir), start, end), path, "json")
    return spark.read.schema("cnt bigint").json(path)


def length_report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the per-location mean lengths."""
    return R.describe_stats(R.avg_length_by_location(posts(spark, data_dir)), "alen")


def location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 locations with the longest mean text and their percentage shares."""
    return R.location_share(R.avg_length_by_location(posts(spark, data_dir)), 20)


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text without links, mentions, hashtags and RT."""
    return posts(spark, data_dir).select(*FRAME_KEY, clean_text(F.col("text")).alias("cleaned"))


def word_cloud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word of the cleaned texts, without stop words."""
    stop_words = spark.read.parquet(table_path(data_dir, "stop_words"))
    return R.word_frequencies(clean_post_text(spark, data_dir), stop_words)


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct posting users per hour slot."""
    return R.approx_distinct_per_slot(posts(spark, data_dir))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length."""
    return R.approx_length_quantiles(posts(spark, data_dir))


def repeated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids delivered in two or more frames, with counts and arrival times."""
    return R.repeated_posts(posts_with_ts(spark, data_dir))


def project_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags, mentions and links of kept frames, one row per entity."""
    return distinct_frames(E.project_entities(validated_frames(spark, data_dir), FRAME_KEY),
                           ["kind", "pos"])


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most used hashtags, ranked."""
    return E.top_hashtags(project_entities(spark, data_dir), 20)


def hashtag_trends_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags of each UTC day of post creation."""
    v = validated_frames(spark, data_dir)
    dated = E.project_entities(v.withColumn("day", F.to_date(parse_created_at(F.col("p.created_at")))),
                               [*FRAME_KEY, "day"])
    return E.hashtag_trends(distinct_frames(dated, ["kind", "pos"]), k)


def mentions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions each user id receives from other users' kept posts (every
    mention counts, repeats of a post included)."""
    edges = distinct_frames(E.mention_edges(validated_frames(spark, data_dir), FRAME_KEY),
                            ["pos"])
    return E.mentions_received(edges)


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used together in posts, to find further keywords for searches."""
    return E.related_hashtags(E.project_entities(validated_frames(spark, data_dir), FRAME_KEY))


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting account with its latest profile."""
    return accounts.account_directory(validated_frames(spark, data_dir))


def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of posts of each user, less than 30 minutes apart."""
    return accounts.activity_sessions(posts(spark, data_dir))


def save_named_reports(spark: SparkSession, data_dir: str, names: tuple[str, str, str],
                       mode: str = "errorifexists") -> DataFrame:
    """Save the hour, location and user reports as the catalog tables `names`.

    Returns the rows of all three. Without a mode an existing table stays as it is and
    the call fails; `overwrite` replaces its rows and `append` adds to them.
    """
    stored = f"{run_folder(spark, 'named_reports')}/posts"
    posts(spark, data_dir).select("created_at", "user_location", "user_id", "text") \
        .write.parquet(stored)
    rows = spark.read.parquet(stored)
    reports = [R.posts_per_hour(rows), R.avg_length_by_location(rows), R.posts_per_user(rows)]
    parts = []
    for name, report in zip(names, reports, strict=True):
        key, value = report.columns
        parts.append(save_table(report, name, mode).select(
            F.lit(name).alias("report"), F.col(key).alias("group_key"),
            F.col(value).cast("double").alias("value")))
    return parts[0].union(parts[1]).union(parts[2])


def refresh_named_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three reports that dashboards read, under their usual table names."""
    return save_named_reports(spark, data_dir, ("posts_per_hour", "avg_length_by_location", "posts_per_user"),
                              mode="overwrite")


def users_in_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many accounts posted on each day, in each week and in all, from hourly summaries."""
    path = f"{run_folder(spark, 'hourly_users')}/summaries"
    hourly_users(posts(spark, data_dir)).write.mode("append").parquet(path)
    summaries = spark.read.parquet(path)
    return users_in_ranges(summaries, calendar_ranges(summaries))


def posts_with_profile_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged posts of all layouts with their author's profile as known when each was written."""
    staged = staged_lines(spark, data_dir)
    loaded = parse_current(staged.where(F.col("layout") == "current"), ["line_id"]) \
        .unionByName(parse_legacy(staged, ["line_id"]).drop("layout"))
    return accounts.with_profile_then(loaded.select("line_id", "id_str", "user_id", "created_ts"),
                                      accounts.profiles(validated_frames(spark, data_dir)))


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: every field that frames carry, with its types and the number of frames."""
    frames = distinct_frames(validated_frames(spark, data_dir).where(is_json_object(F.col("p")))
                             .select(*FRAME_KEY, F.to_date("msg_ts").alias("day"), F.col("raw_value").alias("value")))
    path = f"{run_folder(spark, 'fields')}/counts"
    # The outermost object has no path of its own; its row counts the frames of the day.
    fields_per_day(frames).write.parquet(path)
    counts = spark.read.parquet(path)
    days = counts.where("path IS NULL").select("day", F.col("frames").alias("day_frames"))
    return counts.where("path IS NOT NULL").join(days, "day").select("day", "path", "type", "frames", "day_frames")


def rejects_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected frames per UTC hour of broker time and reason."""
    rejected = distinct_frames(validated_frames(spark, data_dir)
                               .where(F.col("outcome") != "kept")
                               .select(*FRAME_KEY, "msg_ts", "outcome"))
    return (rejected.groupBy(F.date_format("msg_ts", "yyyyMMdd:HH").alias("hour"),
                             F.col("outcome").alias("reason"))
            .agg(F.count(F.lit(1)).alias("frames")))


# The reports as DuckDB SQL over the DuckDB posts relation, to check the jobs.
_POSTS = f"({posts_sql.POSTS_SQL}) AS posts"
# Whitespace as in the Spark code, for DuckDB's regular expressions.
_WS = r"[\s\pZ\x0b\x1c-\x1f\x85]+"

COUNT_POSTS_SQL = f"SELECT count(*) AS posts FROM {_POSTS}"

POSTS_PER_HOUR_SQL = f"SELECT substr(created_at, 1, 11) AS time, count(*) AS count FROM {_POSTS} GROUP BY 1"

AVG_LENGTH_BY_LOCATION_SQL = (
    f"SELECT user_location, avg(length(text)) AS alen FROM {_POSTS} GROUP BY 1")

POSTS_PER_USER_SQL = f"SELECT user_id, count(*) AS cnt FROM {_POSTS} GROUP BY 1"

TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, user_id) AS INTEGER) AS rank, user_id, cnt
FROM ({POSTS_PER_USER_SQL}) u ORDER BY cnt DESC, user_id LIMIT 20
"""

AVG_WORDS_BY_LOCATION_SQL = f"""
SELECT user_location,
       avg(len(list_filter(regexp_split_to_array(text, '{_WS}'), lambda x: x <> ''))) AS avg_words
FROM {_POSTS} GROUP BY 1
"""

COUNT_IN_TIME_RANGE_SQL = f"""
SELECT count(*) AS cnt FROM {_POSTS}
WHERE created_ts BETWEEN
  timezone('UTC', strptime(substr('{RANGE_START}', 5), '%b %d %H:%M:%S %z %Y'))
  AND timezone('UTC', strptime(substr('{RANGE_END}', 5), '%b %d %H:%M:%S %z %Y'))
"""

LENGTH_REPORT_STATS_SQL = f"""
SELECT count(alen) AS n, avg(alen) AS mean, stddev_samp(alen) AS stddev, min(alen) AS min,
       max(alen) AS max
FROM ({AVG_LENGTH_BY_LOCATION_SQL}) r
"""

CLEAN_POST_TEXT_SQL = f"""
SELECT topic, kafka_partition, msg_offset,
       array_to_string(list_filter(regexp_split_to_array(text, '{_WS}'),
         lambda x: x <> '' AND NOT (contains(x, 'http') OR starts_with(x, '@')
                               OR starts_with(x, '#') OR x = 'RT')), ' ') AS cleaned
FROM {_POSTS}
"""

WORD_CLOUD_COUNTS_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(cleaned), '\\p{{L}}[\\p{{L}}'']*')) AS word
      FROM ({CLEAN_POST_TEXT_SQL}) c) w
WHERE word NOT IN (SELECT lower(word) FROM stop_words)
GROUP BY word
"""

TOP_HASHTAGS_SQL = f"""
WITH tags AS (
  SELECT CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.text')
              ELSE json_extract_string(e, '$') END AS tag
  FROM (SELECT unnest(json_extract(entities, '$.hashtags[*]')) AS e FROM {_POSTS}) x
), counted AS (
  SELECT tag, count(*) AS cnt FROM tags WHERE tag IS NOT NULL GROUP BY tag
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, tag) AS INTEGER) AS rank, tag, cnt
FROM counted ORDER BY cnt DESC, tag LIMIT 20
"""

LOCATION_SHARE_SQL = f"""
WITH top AS (
  SELECT user_location, alen FROM ({AVG_LENGTH_BY_LOCATION_SQL}) r
  ORDER BY alen DESC, user_location NULLS FIRST LIMIT 20
)
SELECT user_location, alen,
       CASE WHEN sum(alen) OVER () <> 0 THEN round(100 * alen / sum(alen) OVER (), 1) END AS pct
FROM top
"""

HASHTAG_TRENDS_PER_DAY_SQL = f"""
WITH tags AS (
  SELECT CAST(created_ts AS DATE) AS day,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.text')
              ELSE json_extract_string(e, '$') END AS tag
  FROM (SELECT created_ts, unnest(json_extract(entities, '$.hashtags[*]')) AS e FROM {_POSTS}) x
), counted AS (
  SELECT day, tag, count(*) AS cnt FROM tags
  WHERE tag IS NOT NULL AND day IS NOT NULL GROUP BY day, tag
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, tag) AS INTEGER) AS rank,
         tag, cnt
  FROM counted
)
SELECT day, rank, tag, cnt FROM ranked WHERE rank <= 10
"""

MENTIONS_PER_USER_SQL = f"""
SELECT dst AS user_id, count(*) AS mentions
FROM (SELECT user_id AS src,
             CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id_str') END AS dst
      FROM (SELECT user_id, unnest(json_extract(entities, '$.user_mentions[*]')) AS e
            FROM {_POSTS}) x) m
WHERE dst IS NOT NULL AND dst <> src
GROUP BY dst
"""

REJECTS_PER_HOUR_SQL = f"""
SELECT strftime(timezone('UTC', msg_ts), '%Y%m%d:%H') AS hour, outcome AS reason,
       count(*) AS frames
FROM ({posts_sql.FRAMES_SQL}) f WHERE outcome <> 'kept'
GROUP BY 1, 2
"""

AVG_LENGTH_BY_NORMALISED_LOCATION_SQL = f"""
SELECT lower(trim(regexp_replace(user_location, '[ \\t\\n\\r\\f]+', ' ', 'g'))) AS user_location,
       avg(length(text)) AS alen, count(*) AS posts
FROM {_POSTS} GROUP BY 1
"""

PROJECT_ENTITIES_SQL = f"""
WITH arrays AS (
  SELECT topic, kafka_partition, msg_offset, id_str, 'hashtag' AS kind,
         json_extract(entities, '$.hashtags') AS arr FROM {_POSTS}
  UNION ALL
  SELECT topic, kafka_partition, msg_offset, id_str, 'mention',
         json_extract(entities, '$.user_mentions') FROM {_POSTS}
  UNION ALL
  SELECT topic, kafka_partition, msg_offset, id_str, 'url',
         json_extract(entities, '$.urls') FROM {_POSTS}
), positions AS (
  SELECT *, unnest(range(CASE WHEN json_type(arr) = 'ARRAY'
                               THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END))
            AS pos
  FROM arrays
), elements AS (
  SELECT *, json_extract(arr, '$[' || pos || ']') AS e FROM positions
)
SELECT topic, kafka_partition, msg_offset, id_str, kind, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e,
                CASE kind WHEN 'hashtag' THEN '$.text' WHEN 'mention' THEN '$.screen_name'
                          ELSE '$.url' END)
            WHEN kind = 'url' THEN NULL
            ELSE json_extract_string(e, '$') END AS value
FROM elements
"""

USER_ACTIVITY_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT user_id, id_str, created_ts,
         coalesce(created_ts - lag(created_ts) OVER (PARTITION BY user_id ORDER BY created_ts)
                  < INTERVAL 30 MINUTE, false) AS goes_on
  FROM {_POSTS} WHERE created_ts IS NOT NULL AND user_id <> '0'
), numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
            OVER (PARTITION BY user_id ORDER BY created_ts ROWS UNBOUNDED PRECEDING) AS session
  FROM timed
)
SELECT user_id, min(created_ts) AS session_start, max(created_ts) AS session_end,
       count(DISTINCT id_str) AS posts
FROM numbered GROUP BY user_id, session
"""

RELATED_HASHTAGS_SQL = f"""
WITH tags AS (
  SELECT DISTINCT id_str, lower(value) AS tag FROM ({PROJECT_ENTITIES_SQL}) AS e
  WHERE kind = 'hashtag' AND value IS NOT NULL
), used AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag
), pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
  FROM tags a JOIN tags b ON a.id_str = b.id_str AND a.tag < b.tag GROUP BY 1, 2
)
SELECT tag_a, tag_b, posts, posts / (ua.n + ub.n - posts) AS overlap
FROM pairs JOIN used ua ON ua.tag = tag_a JOIN used ub ON ub.tag = tag_b
"""

ACCOUNT_DIRECTORY_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY msg_ts DESC, topic DESC,
                               kafka_partition DESC, msg_offset DESC) AS age
  FROM {_POSTS} WHERE user_id <> '0'
), seen AS (
  SELECT user_id, count(DISTINCT id_str) AS posts,
         timezone('UTC', min(msg_ts)) AS first_seen, timezone('UTC', max(msg_ts)) AS last_seen
  FROM latest GROUP BY user_id
)
SELECT user_id, json_extract_string(raw, '$.user.screen_name') AS screen_name, user_name,
       user_location,
       CASE WHEN regexp_full_match(json_extract_string(raw, '$.user.followers_count'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(raw, '$.user.followers_count') AS BIGINT) END
         AS followers_count,
       posts, first_seen, last_seen
FROM latest JOIN seen USING (user_id) WHERE age = 1
"""

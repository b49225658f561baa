"""Schemas of the inputs and of the central `posts` relation."""

from __future__ import annotations

from pyspark.sql import types as T

# A broker frame: one message of the posts topic.
FRAME_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

# (topic, partition, offset) identifies a frame; redelivered copies share it.
FRAME_KEY = ["topic", "kafka_partition", "msg_offset"]

CORRUPT = "_corrupt_record"

# The parts of a post object the jobs read. Every leaf is a string so that any
# JSON value is kept as its text (numbers keep all their digits) and a value of
# an unexpected type never fails the record; the typed checks come afterwards.
# `user` and `entities` stay JSON text here and are parsed in a second step.
POST_VALUE_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("favorite_count", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("entities", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

# The parts of a post's `user` object the jobs read.
USER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.StringType()),
])

# Columns of parse_posts: each JSON value as text.
PARSED_COLUMNS = ["id_str", "created_at", "text", "favorite_count", "lang",
                  "user_id", "user_name", "user_location"]

# The seven fields of a flat post, in delimited-file order.
FLAT_FIELDS = ["id_str", "created_at", "favorite_count", "user_id", "user_name",
               "user_location", "text"]

FLAT_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

# The central relation: one row per kept frame.
POSTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    *FLAT_SCHEMA.fields,
])
POSTS_COLUMNS = POSTS_SCHEMA.fieldNames()

# posts plus the broker time of each frame.
POSTS_TS_SCHEMA = T.StructType([*POSTS_SCHEMA.fields, T.StructField("msg_ts", T.TimestampType())])

OUTCOMES = ["kept", "malformed", "missing_id", "missing_user", "missing_text"]

"""Publishing posts as keyed JSON messages, for a topic or a message folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def message_value(p: Column) -> Column:
    """One JSON object per post with its fields as given: every value is written
    as a JSON string, so parsing the message again yields the same text for each
    field (numbers keep their digits). Absent or null fields are left out; the
    text is carried unchanged, line breaks and all."""
    user = F.when(p["user"].isNotNull(), F.struct(
        p["user"]["id"].alias("id"), p["user"]["name"].alias("name"),
        p["user"]["location"].alias("location")))
    return F.to_json(F.struct(
        p["id_str"].alias("id_str"), p["created_at"].alias("created_at"),
        p["text"].alias("text"), p["favorite_count"].alias("favorite_count"),
        p["lang"].alias("lang"), user.alias("user")))


def messages(validated: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Kept messages as (msg_key, msg_value): the post id and the post's JSON."""
    p = F.col("p")
    return (validated.where(F.col("outcome") == "kept")
            .select(*keep, p["id_str"].alias("msg_key"), message_value(p).alias("msg_value")))


def write_messages(msgs: DataFrame, path: str | None = None, topic: str | None = None,
                   bootstrap_servers: str | None = None) -> None:
    """Publish to a Kafka topic, or append to a message folder (Parquet)."""
    if topic:
        (msgs.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        msgs.select("msg_key", "msg_value").write.mode("append").parquet(path)

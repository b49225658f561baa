"""Erase accounts from the posts table and the quarantine that a stream fills.

The keys of erased frames stay recorded, so the stream does not store them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions.numbers import strict_long
from postlytics.operators import ingest
from postlytics.streaming.rewrite import rewrite_batches


def _is_listed(user_id: Column, user_ids: Sequence[str]) -> Column:
    return F.coalesce(user_id.isin(*user_ids), F.lit(False))


def erase_accounts(spark: SparkSession, user_ids: Sequence[str], posts_root: str, posts_schema: T.StructType,
                   quarantine: str, quarantine_schema: T.StructType) -> tuple[str, str]:
    """Remove all posts and quarantined frames of the accounts `user_ids` from both folders.

    Ids are compared exactly, in the quarantine with the user id inside the raw value.
    Returns the two folders that now hold the replaced batches; whoever owns the data
    must delete them to complete the erasure.
    """
    listed = _is_listed(F.col("user_id"), user_ids)
    rewrite_batches(spark, posts_root, posts_schema, lambda rows: rows.where(~listed),
                    lambda rows: rows.where(listed))

    def judged(rows: DataFrame) -> DataFrame:
        p = F.col("p_")
        user_id = F.coalesce(strict_long(p["user"]["id"]).cast("string"), p["user"]["id"])
        return ingest.with_parsed(rows, "raw_value", "p_") \
            .withColumn("erase_", ingest.is_json_object(p) & _is_listed(user_id, user_ids)).drop("p_")

    rewrite_batches(spark, quarantine, quarantine_schema,
                    lambda rows: judged(rows).where(~F.coalesce("erase_", F.lit(False))).drop("erase_"),
                    lambda rows: judged(rows).where("erase_"))
    return f"{posts_root}/_replaced", f"{quarantine}/_replaced"

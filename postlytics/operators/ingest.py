"""Parse, validate and flatten JSON post messages.

Each message value is parsed once with `from_json`; bad input never stops a job.
The outcome of a message is the first rule that applies:

- malformed: the value is NULL or not a JSON object, has text after the object, or favorite_count / user.id
  is present but not an integer (a JSON integer or a string of base-10 digits)
  in range (32-bit / 64-bit);
- missing_id: id_str absent, null or '';
- missing_user: user absent or null;
- missing_text: text absent or null;
- kept: everything else. Empty text is kept, a numeric id_str is valid.

Kept messages become flat posts; rejected ones go to a quarantine with their
reason. All functions here are row-wise, so they work unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions.numbers import strict_int, strict_long
from postlytics.functions.text import sanitize_text
from postlytics.functions.time import format_created_at, parse_created_at
from postlytics.schemas import (
    CORRUPT, FLAT_FIELDS, POST_VALUE_SCHEMA, POSTS_COLUMNS, USER_SCHEMA)

# The text of a JSON object starts with a brace after optional JSON white space.
OBJECT_START = r"^[ \t\r\n]*\{"
# It also ends with one.
OBJECT_ALONE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The struct of a JSON object's text; NULL for NULL and for any other JSON value."""
    return F.from_json(F.when(text.rlike(OBJECT_START), text), schema, _JSON_OPTIONS)


def only_object(text: Column) -> Column:
    """The text if it holds one JSON object and nothing after it, else NULL.

    The JSON parser stops at the end of the first object. As the only element of an
    array, the object must be followed by the array's end.
    """
    alone = text.rlike(OBJECT_ALONE) & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.when(alone, text)


def _with_user(p: Column) -> Column:
    # A user that is not an object is present but has no fields.
    no_fields = F.struct(*[F.lit(None).cast("string").alias(f) for f in USER_SCHEMA.fieldNames()])
    user = F.when(p["user"].isNotNull(), F.coalesce(parse_object(p["user"], USER_SCHEMA), no_fields))
    return p.withField("user", user)


def with_parsed(df: DataFrame, value: str = "raw_value", out: str = "p") -> DataFrame:
    """Add the parsed struct of column `value` as column `out`.

    The struct has the fields of `schemas.POST_VALUE_SCHEMA`, with `user` parsed
    into those of `schemas.USER_SCHEMA`. The parse sits in a generator so that
    filters on its fields are not pushed below it, which would make Spark
    evaluate `from_json` once per use.
    """
    parsed = F.transform(F.array(parse_object(only_object(F.col(value)), POST_VALUE_SCHEMA)), _with_user)
    return df.select(*df.columns, F.explode(parsed).alias(out))


def is_json_object(p: Column) -> Column:
    """True when the message value parsed as a JSON object."""
    return p.isNotNull() & p[CORRUPT].isNull()


def outcome(p: Column) -> Column:
    """Validation outcome of a parsed message: 'kept' or the first reason to reject."""
    fav, uid = p["favorite_count"], p["user"]["id"]
    bad_number = ((fav.isNotNull() & strict_int(fav).isNull())
                  | (uid.isNotNull() & strict_long(uid).isNull()))
    id_str = p["id_str"]
    return (F.when(~is_json_object(p) | bad_number, "malformed")
            .when(id_str.isNull() | (id_str == ""), "missing_id")
            .when(p["user"].isNull(), "missing_user")
            .when(p["text"].isNull(), "missing_text")
            .otherwise("kept"))


def validate(messages: DataFrame, value: str = "raw_value") -> DataFrame:
    """Add the parsed struct `p` and the column `outcome` to text messages."""
    parsed = with_parsed(messages, value)
    return parsed.withColumn("outcome", outcome(F.col("p")))


def parsed_fields(p: Column) -> list[Column]:
    """parse_posts columns: every JSON value as text, NULL when absent or null."""
    return [
        p["id_str"].alias("id_str"),
        p["created_at"].alias("created_at"),
        p["text"].alias("text"),
        p["favorite_count"].alias("favorite_count"),
        p["lang"].alias("lang"),
        p["user"]["id"].alias("user_id"),
        p["user"]["name"].alias("user_name"),
        p["user"]["location"].alias("user_location"),
    ]


def flat_user_id(p: Column) -> Column:
    """user.id as decimal text, '0' when absent or null."""
    return F.coalesce(strict_long(p["user"]["id"]).cast("string"), F.lit("0"))


def flat_fields(p: Column) -> list[Column]:
    """The flat post of a kept message, with `created_ts` last."""
    created_ts = parse_created_at(p["created_at"])
    return [
        p["id_str"].alias("id_str"),
        format_created_at(created_ts).alias("created_at"),
        F.coalesce(strict_int(p["favorite_count"]), F.lit(0)).alias("favorite_count"),
        flat_user_id(p).alias("user_id"),
        p["user"]["name"].alias("user_name"),
        p["user"]["location"].alias("user_location"),
        sanitize_text(p["text"]).alias("text"),
        created_ts.alias("created_ts"),
    ]


def parse_posts(validated: DataFrame, keys: list[str]) -> DataFrame:
    """One row per message whose value is a JSON object, fields as text."""
    p = F.col("p")
    return validated.where(is_json_object(p)).select(*keys, *parsed_fields(p))


def flatten_posts(validated: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Kept messages as flat posts: `keys`, the eight post columns, then `extra`."""
    return (validated.where(F.col("outcome") == "kept")
            .select(*keys, *flat_fields(F.col("p")), *extra))


def rejected(validated: DataFrame, keys: list[str], value: str = "raw_value") -> DataFrame:
    """Rejected messages with their reason and the unchanged raw value."""
    return (validated.where(F.col("outcome") != "kept")
            .select(*keys, F.col("outcome").alias("reason"), F.col(value).alias("raw_value")))


__all__ = ["FLAT_FIELDS", "POSTS_COLUMNS", "flat_user_id", "flatten_posts", "is_json_object", "outcome",
           "parse_object", "parse_posts", "parsed_fields", "rejected", "validate",
           "with_parsed"]

"""List the fields that JSON messages carry, whatever schema the other jobs declare.

Fields lie at any depth and under any name, so no column expression can name them in
advance. A small Python function walks each message, and each Arrow batch is reduced to
counts before anything is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

# Integers are read as floats, as only the type counts and Python limits the digits of integers.
_DECODER = json.JSONDecoder(parse_int=float, strict=False)


def fields(text: str) -> set[tuple[str | None, str]]:
    """Path and type of the JSON object that `text` starts with and of every value inside.

    A path joins member names by '.'; '[]' stands for the elements of an array. The
    outermost object has the path None.
    """
    found: set[tuple[str | None, str]] = {(None, "object")}
    waiting = [(None, _DECODER.raw_decode(text.lstrip(" \t\r\n"))[0])]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        else:
            inside = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inside)
        waiting += [(p, v) for p, v in inside if isinstance(v, (dict, list))]
    # Half of a surrogate pair, which JSON can escape, becomes '?', as in Spark's own JSON functions.
    return {(path and path.encode("utf-8", "replace").decode(), kind) for path, kind in found}


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter((day, *field) for day, text in zip(batch["day"], batch["value"]) for field in fields(text))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["day", "path", "type", "frames"])


def fields_per_day(messages: DataFrame) -> DataFrame:
    """How many messages of each day hold a value of each path and type.

    `messages` has the columns `day` and `value`, the text of one JSON object per row. The
    row of a day without a path counts all its messages.
    """
    valid = messages.select("day", F.make_valid_utf8("value").alias("value"))
    return (valid.mapInPandas(_count_fields, "day date, path string, type string, frames bigint")
            .groupBy("day", "path", "type").agg(F.sum("frames").alias("frames")))

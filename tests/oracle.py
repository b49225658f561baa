"""Run DuckDB SQL over a data folder and compare its rows with Spark results."""

from __future__ import annotations

import collections
import math
import os

import duckdb

TABLES = ["post_messages", "dump_lines", "staged_lines", "post_sentiment", "stop_words",
          "saved_searches", "customer", "supplier", "part"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows):
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (list(only_spark.items())[:5], list(only_duck.items())[:5])

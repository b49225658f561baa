"""Change rows of an output that streams store as one folder per micro-batch.

Only batches that hold rows to change are written anew. Each is switched by two renames:
the old folder moves to the hidden folder `_replaced`, then the new one takes its name. A
rewrite that stops in between is put right by the next one, which first brings back
batches without a successor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.fs import move_folder, subfolders


def restore_unfinished(spark: SparkSession, root: str) -> None:
    """Bring back batches that an interrupted rewrite took away and did not replace."""
    there = set(subfolders(spark, root))
    for name in subfolders(spark, f"{root}/_replaced"):
        if name.rsplit("~", 1)[0] not in there:
            move_folder(spark, f"{root}/_replaced/{name}", f"{root}/{name.rsplit('~', 1)[0]}")


def rewrite_batches(spark: SparkSession, root: str, schema: T.StructType,
                    without: Callable[[DataFrame], DataFrame], holds: Callable[[DataFrame], DataFrame]) -> int:
    """Replace every batch below `root` for which `holds` gives rows by its rows in `without`.

    Returns the number of batches written anew. The old ones are then in `_replaced`.
    """
    restore_unfinished(spark, root)
    if not subfolders(spark, root):
        return 0
    stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    # One name for each batch that holds such rows.
    found = holds(stored.withColumn("batch_", folder)).select("batch_").distinct().collect()
    names = sorted(r.batch_ for r in found)
    for name in names:
        mark = uuid.uuid4().hex[:12]
        attempt = f"{root}/_attempts/{name}~{mark}"
        without(spark.read.schema(schema).parquet(f"{root}/{name}")).write.parquet(attempt)
        move_folder(spark, f"{root}/{name}", f"{root}/_replaced/{name}~{mark}")
        move_folder(spark, attempt, f"{root}/{name}")
    return len(names)

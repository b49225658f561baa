"""Restart-safe sinks for `foreachBatch`.

Spark replays a micro-batch after a failure, so a batch writer must give the
same result when run twice. A batch is known by its number and the id of the
query that Spark keeps in the checkpoint, so a new checkpoint never meets the
batches of an old one.

- `write_batch` writes a batch's rows to a folder named after the batch.
- `upsert` merges a batch into a keyed report stored as numbered snapshots. The
  catalog table is then pointed at the newest.
- `unseen_frames` and `remember_frames` keep the keys of stored frames beside the
  output, so a frame delivered again, however late, is not stored again.

The writers save each attempt to a hidden `_attempts/` folder and commit it by
renaming it to its final name, which happens only if no earlier attempt of the
same batch committed. A failed attempt leaves only a hidden folder that readers
skip, and nothing is deleted. A table over the parent folder (see
`create_batch_table`) sees every batch once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.fs import data_files, hadoop_fs, move_data_files
from postlytics.operators.tables import quote_name, sql_string
from postlytics.schemas import FRAME_KEY, POSTS_SCHEMA


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch that no other query or checkpoint gives."""
    lines = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").collect()
    return f"{batch_id:012d}-{json.loads(lines[0].value)['id']}"


def batch_folder(root: str, batch: str) -> str:
    """Folder of one micro-batch's rows below `root`."""
    return f"{root.rstrip('/')}/batch-{batch}"


# Frame keys are stored in folders of so many consecutive offsets of one topic partition.
OFFSETS_PER_FOLDER = 1_000_000
# A folder with more files than this is merged into one file.
KEY_FILES = 100
_KEY_SCHEMA = T.StructType([POSTS_SCHEMA[c] for c in FRAME_KEY])


def _with_offset_range(frames: DataFrame) -> DataFrame:
    return frames.withColumn("offsets", F.concat_ws(
        "-", F.hex(F.xxhash64("topic")), "kafka_partition",
        F.floor(F.col("msg_offset") / OFFSETS_PER_FOLDER)))


def unseen_frames(frames: DataFrame, root: str) -> DataFrame:
    """The frames that `remember_frames` has not recorded below `root`, or `frames` itself if it has none of them.

    `frames` has one row per frame and is read up to three times. Only the recorded keys
    in its own ranges of offsets are read.
    """
    spark, own = frames.sparkSession, frames.select(*FRAME_KEY)
    ranges = _with_offset_range(own).select("offsets").distinct().collect()
    folders = [f"{root.rstrip('/')}/_frames/offsets={r.offsets}" for r in ranges]
    stored = [f for f in folders if committed(spark, f)]
    if not stored:
        return frames
    keys = spark.read.schema(own.schema).parquet(*stored)
    if keys.join(own, FRAME_KEY, "left_semi").isEmpty():
        return frames
    return frames.join(keys, FRAME_KEY, "left_anti")


def remember_frames(frames: DataFrame, root: str) -> None:
    """Record the keys of frames whose output is committed. Recording them twice is harmless."""
    keys, path = _with_offset_range(frames.select(*FRAME_KEY)), f"{root.rstrip('/')}/_frames"
    keys.repartition("offsets").write.mode("append").partitionBy("offsets").parquet(path)
    for r in keys.select("offsets").distinct().collect():
        _merge_key_files(frames.sparkSession, path, f"offsets={r.offsets}")


def _merge_key_files(spark: SparkSession, path: str, name: str) -> None:
    """Merge the files of one range of offsets once there are more than `KEY_FILES`.

    The merged file joins the old ones before these move to the hidden folder
    `_replaced`. A stop in between leaves keys twice, which is harmless.
    """
    folder, old = f"{path}/{name}", data_files(spark, f"{path}/{name}")
    if len(old) <= KEY_FILES:
        return
    merged = f"{path}/_merged/{name}~{uuid.uuid4().hex[:12]}"
    spark.read.schema(_KEY_SCHEMA).parquet(folder).distinct().coalesce(1).write.parquet(merged)
    move_data_files(spark, merged, folder, data_files(spark, merged))
    move_data_files(spark, folder, f"{path}/_replaced/{name}", old)


def recorded_frames(spark: SparkSession, root: str) -> DataFrame:
    """The keys of all frames that `remember_frames` has recorded below `root`."""
    path = f"{root.rstrip('/')}/_frames"
    if not committed(spark, path):
        return spark.createDataFrame([], _KEY_SCHEMA)
    return spark.read.schema(_KEY_SCHEMA).parquet(path).select(*FRAME_KEY)


def create_batch_table(spark: SparkSession, name: str, root: str, schema: T.StructType,
                       fmt: str = "parquet") -> None:
    """Create, if missing, a table over all batch folders below `root`."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({cols}) USING {fmt} "
              f"OPTIONS ('recursiveFileLookup' 'true') LOCATION {sql_string(root)}")


def committed(spark: SparkSession, path: str) -> bool:
    """True when `path` exists, i.e. a write to it was committed."""
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


def commit_write(writer: DataFrameWriter, spark: SparkSession, final: str) -> bool:
    """Save through `writer` into a new hidden attempt folder beside `final`, then
    rename it to `final`. Returns False when `final` was already committed."""
    if committed(spark, final):
        return False
    parent, name = final.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    writer.save(attempt)
    fs, target = hadoop_fs(spark, final)
    _, source = hadoop_fs(spark, attempt)
    return bool(fs.rename(source, target)) or committed(spark, final)


def write_batch(df: DataFrame, root: str, batch: str, fmt: str = "parquet",
                skip_empty: bool = False, **options: str) -> bool:
    """Write one batch to its own folder, once; return False if the batch was
    already committed or was skipped as empty."""
    final = batch_folder(root, batch)
    if committed(df.sparkSession, final) or (skip_empty and df.isEmpty()):
        return False
    return commit_write(df.write.format(fmt).options(**options), df.sparkSession, final)


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed report versions, oldest first."""
    fs, path = hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(n for n in names if n.startswith("v-"))


def upsert(updates: DataFrame, table: str, root: str, keys: list[str], batch: str,
           how: str = "add") -> None:
    """Merge per-key values of one batch into the report `table`.

    how='add' adds the batch's values to the stored ones (new keys are
    inserted); how='replace' overwrites the stored values of the batch's keys.
    A batch that was merged before changes nothing, but it is still computed, as
    Spark expects a replayed batch of a stateful query to update its state.
    NULL is a key like any other. The merge is a union and one aggregation, so
    its cost grows with the report and the batch, never with their product.
    """
    spark = updates.sparkSession
    values = [c for c in updates.columns if c not in keys]
    versions = _versions(spark, root)
    if any(v.endswith(f"-{batch}") for v in versions):
        updates.write.format("noop").mode("overwrite").save()
        _point_table_at(updates, table, f"{root.rstrip('/')}/{versions[-1]}")
        return
    if versions:
        base = spark.read.parquet(f"{root.rstrip('/')}/{versions[-1]}").select(*keys, *values)
    else:
        base = spark.createDataFrame([], updates.schema)
    if how == "add":
        merged = base.unionByName(updates).groupBy(*keys).agg(
            *[F.sum(v).cast(updates.schema[v].dataType).alias(v) for v in values])
    elif how == "replace":
        tagged = base.withColumn("_newer", F.lit(0)).unionByName(
            updates.withColumn("_newer", F.lit(1)))
        latest = F.max_by(F.struct(*values), F.col("_newer"))
        merged = tagged.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
    else:
        raise ValueError(f"how must be 'add' or 'replace', not {how!r}")
    number = int(versions[-1].split("-")[1]) + 1 if versions else 0
    target = f"{root.rstrip('/')}/v-{number:012d}-{batch}"
    commit_write(merged.write.format("parquet"), spark, target)
    _point_table_at(updates, table, target)


def _point_table_at(rows: DataFrame, table: str, path: str) -> None:
    spark = rows.sparkSession
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({cols}) USING parquet "
              f"LOCATION {sql_string(path)}")
    spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION {sql_string(path)}")
    spark.catalog.refreshTable(table)

"""Tables that a stream keeps current without writing them anew for every micro-batch.

Each micro-batch appends *partial rows*, such as the number of its posts per user. Readers
query a view that merges the partial rows of each key, so they see every key once. After
`merge_after` batches the partial rows are merged into the start of a new folder, a
*generation*, which the next batches go on with. A batch therefore costs what it brings,
plus its share of one merge.

A generation appears by one rename, with all its merged rows, and the older ones stay
for queries that still read them. A batch that is replayed is found in the newest two
generations and adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlytics.fs import subfolders
from postlytics.operators.tables import quote_name, sql_string
from postlytics.streaming.sinks import (
    batch_folder, commit_write, committed, create_batch_table, write_batch)


@dataclass(frozen=True)
class MergedTable:
    """A view `name` over partial rows stored below `root`.

    `merge` is a query over `{rows}` that gives one partial row per key, with the same
    columns. `result` is a query over `{rows}` too and gives what readers see.
    """
    name: str
    root: str
    merge: str
    result: str
    merge_after: int = 100

    def _generations(self, spark: SparkSession) -> list[str]:
        return [g for g in subfolders(spark, self.root) if g.startswith("generation-")]

    def _folder(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/generation-{number:09d}"

    def _show(self, rows: DataFrame, folder: str) -> None:
        spark, parts = rows.sparkSession, f"{self.name}_parts"
        create_batch_table(spark, parts, folder, rows.schema)
        spark.sql(f"ALTER TABLE {quote_name(parts)} SET LOCATION {sql_string(folder)}")
        spark.catalog.refreshTable(parts)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {quote_name(self.name)} AS "
                  f"{self.result.format(rows=quote_name(parts))}")

    def add(self, rows: DataFrame, batch: str) -> None:
        """Add the partial rows of one micro-batch, unless they were added before."""
        spark = rows.sparkSession
        there = self._generations(spark)
        number = max(len(there) - 1, 0)
        self._show(rows, self._folder(number))
        if any(committed(spark, batch_folder(f"{self.root.rstrip('/')}/{g}", batch)) for g in there[-2:]):
            return
        batches = [b for b in subfolders(spark, self._folder(number)) if b.startswith("batch-")]
        if len(batches) >= self.merge_after:
            merged = spark.sql(self.merge.format(rows=quote_name(f"{self.name}_parts")))
            number += 1
            commit_write(merged.select(*rows.columns).write.format("parquet"), spark, self._folder(number))
        write_batch(rows, self._folder(number), batch)
        self._show(rows, self._folder(number))

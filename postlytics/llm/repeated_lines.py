"""Lines that many documents share, as one compressed bitmap of kept lines per document.

Only hashes of lines are moved and sorted, never the lines. They are dealt into ranges of
(hash, document, position), so a line that stands in a third of all documents is spread
over as many tasks as it needs. Each task reads its range in order, keeps the lines of the
first document that holds them and reports those of the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINE = ["line_1", "line_2"]
_DOCUMENT = ["id", "text_key"]


def line_key(line: Column) -> Column:
    """What lines are compared by: no blanks at either end, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _LOWER)


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def text_key(id_col: str, text_col: str) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(id_col, text_col)


def judged_lines(rows: Iterable[tuple], documents: int) -> Iterator[tuple]:
    """Judge the lines of one range, sorted by line, document and position.

    Rows are (line_1, line_2, id, text_key, position) and come back with one of three
    states. `dropped`: at least `documents` documents hold the line, and an earlier one
    keeps it. `open`: the lines before or after this range decide. `holder`: one row for
    each of the first documents that hold a line at an end of the range, to settle those.
    At most the lines of `documents` - 1 documents are held back at a time.
    """
    held: list[tuple] = []
    holders: list[tuple] = []
    for number, (_, run) in enumerate(groupby(rows, key=itemgetter(0, 1))):
        if number == 1:
            yield from ((*row, "holder") for row in holders)
        held, holders = [], []  # too few documents hold the line before
        for rank, (_, lines) in enumerate(groupby(run, key=itemgetter(3))):
            for _, same in groupby(lines, key=itemgetter(4)):  # equal rows count once
                row = next(same)
                if number == 0:  # the range before may hold this line too
                    yield (*row, "open")
                elif rank < documents - 1:
                    held.append((rank, row))
                else:
                    yield from ((*early, "dropped") for before, early in held if before)
                    held = []
                    yield (*row, "dropped")
            if rank < documents:
                holders.append(row)
    yield from ((*row, "open") for _, row in held)
    yield from ((*row, "holder") for row in holders)


def keep_bitmaps(texts: DataFrame, documents: int = 5, characters: int = 40,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines each text keeps if repeated lines stay only in their last document.

    A line counts if its `line_key` has at least `characters` characters and stands in at
    least `documents` documents. It is dropped from all but the one with the largest id.
    Columns: `id`, `text_key` and `keep`, an array of (word, bits): bit b of word w tells
    whether line 64 w + b stays. Words without a dropped line are left out, and so are
    texts that keep all their lines. Different texts under one id are different documents,
    equal rows are one. A null id is smaller than all others.
    """
    lines = texts.select(F.col(id_col).alias("id"), text_key(id_col, text_col).alias("text_key"),
                         F.posexplode(text_lines(F.col(text_col))).alias("position", "line")) \
        .withColumn("line", line_key(F.col("line"))).filter(F.length("line") >= characters)
    hashed = stored(lines.select(F.xxhash64("line").alias("line_1"),
                                 F.xxhash64(F.lit(1), "line").alias("line_2"),
                                 "id", "text_key", "position"), "line_hashes")
    order = [*_LINE, F.desc("id"), F.desc("text_key"), "position"]
    columns = [*_LINE, *_DOCUMENT, "position", "state"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                types[:] = [*batch.schema.types, pa.string()]
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for some in batched(judged_lines(rows(), documents), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)],
                columns)

    kind = hashed.schema["id"].dataType.simpleString()
    judged = stored(
        hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            judge, f"line_1 long, line_2 long, id {kind}, text_key long, position int, state string"),
        "judged_lines")
    # At most two lines for each task touch an end of its range.
    shared = judged.filter("state = 'holder'").groupBy(*_LINE).agg(
        F.count_distinct("text_key").alias("n"), F.max(F.struct(*_DOCUMENT)).alias("keeper")) \
        .filter(F.col("n") >= documents)
    settled = judged.filter("state = 'open'").join(F.broadcast(shared), _LINE) \
        .filter(F.col("text_key") != F.col("keeper.text_key"))
    dropped = judged.filter("state = 'dropped'").select(*_DOCUMENT, "position") \
        .unionByName(settled.select(*_DOCUMENT, "position"))
    bit = F.expr("shiftleft(1L, position % 64)")
    return dropped.groupBy(*_DOCUMENT, F.expr("position div 64").cast("int").alias("word")) \
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")) \
        .groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; without a bitmap, all of them."""
    gap = lambda i: keep[i]["word"] - F.when(i == 0, -1).otherwise(keep[i - 1]["word"]) - 1
    words = F.flatten(F.transform(keep, lambda entry, i: F.concat(
        F.array_repeat(F.lit(-1).cast("long"), gap(i)), F.array(entry["bits"]))))
    bits = F.flatten(F.transform(words, lambda word: F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(word, b))))
    kept = F.zip_with(text_lines(text), bits,
                      lambda line, bit: F.when(F.coalesce(bit, F.lit(1)) == 1, line))
    return F.when(keep.isNull(), text_lines(text)).otherwise(F.array_compact(kept))


def drop_repeated_lines(texts: DataFrame, documents: int = 5, characters: int = 40,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each text with `n_lines`, `n_dropped` and its `text` without repeated lines.

    Lines are dropped as `keep_bitmaps` says. A null text counts as empty and has one line.
    """
    keep = keep_bitmaps(texts, documents, characters, id_col, text_col)
    rows = texts.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("row_text"),
                        text_key(id_col, text_col).alias("row_key"))
    return rows.join(keep, (F.col("row_key") == F.col("text_key"))
                     & F.col("row_id").eqNullSafe(F.col("id")), "left") \
        .withColumn("kept", kept_lines(F.col("row_text"), F.col("keep"))) \
        .withColumn("n_lines", F.size(text_lines(F.col("row_text"))).cast("long")) \
        .select(F.col("row_id").alias(id_col), "n_lines",
                (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                F.array_join("kept", "\n").alias(text_col))

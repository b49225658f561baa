"""Web archives: written as WARC records, read back by following record boundaries.

The reader cuts archives wherever the format's magic stands, also inside
payloads. Each cut is a candidate that names the offset of its successor. Only
candidates on the chain that starts at the beginning of the file are records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

MAGIC = "WARC/1."
_END = "\r\n\r\n"
_RECORD = "urn:page:"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 100) -> None:
    """Write one record per page as gzip-compressed WARC files below `path`.

    Of pages with equal payloads of at least `least_bytes` bytes the one with the
    smallest id becomes a response, the others revisit it and have no payload.
    Smaller payloads are always written. A null payload is empty, a null url is left out.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html")) \
        .withColumn("bytes", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    first = rows.filter(F.col("bytes") >= least_bytes).groupBy("digest") \
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(first, "digest", "left") \
        .withColumn("revisit", F.coalesce(F.col("id") != F.col("first"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    record = F.concat(
        F.lit(f"{MAGIC}1"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD}"), F.col("id").cast("string"), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD}"), F.col("first").cast("string"), F.lit(">"))),
            line("WARC-Profile", F.lit(
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(_END), block)
    # The separator that Spark writes after each row is the end mark of a record.
    rows.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip") \
        .text(path)


def parse_record(chunk: bytes) -> dict:
    """Fields of a record whose magic was cut off; `length` is null without a valid header.

    `length` counts from the magic to the next record. `complete` tells whether the
    chunk holds the whole record.
    """
    found = {"length": None, "complete": False, "type": None, "id": None, "refers_to": None,
             "url": None, "bytes": None, "digest": None, "payload": None}
    head, end, rest = chunk.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    size = fields.get(b"content-length", "")
    if not end or not size.isascii() or not size.isdigit():
        return found
    block = rest[:int(size)]
    found |= {"length": len(MAGIC) + len(head) + len(end) + int(size) + len(_END),
              "complete": len(block) == int(size), "type": fields.get(b"warc-type"),
              "url": fields.get(b"warc-target-uri")}
    number = lambda key: fields.get(key, "").removeprefix(f"<{_RECORD}").removesuffix(">")
    for field, key in (("id", b"warc-record-id"), ("refers_to", b"warc-refers-to")):
        if number(key).removeprefix("-").isdigit():
            found[field] = int(number(key))
    http, _, payload = block.partition(b"\r\n\r\n")
    if found["type"] == "revisit":
        sizes = [x.partition(b":")[2] for x in http.split(b"\r\n")
                 if x.lower().startswith(b"content-length:")]
        found["bytes"] = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else None
        found["digest"] = fields.get(b"warc-payload-digest", "").removeprefix("sha256:") or None
    elif found["complete"]:
        found |= {"bytes": len(payload), "digest": hashlib.sha256(payload).hexdigest(),
                  "payload": payload}
    return found


_FIELDS = ("length long, complete boolean, type string, id long, refers_to long, url string, "
           "bytes long, digest string, payload binary")
_NAMES = [f.split()[0] for f in _FIELDS.split(", ")]


def _candidates(keep_payload: bool):
    """Reads the pieces of each file split in order; `at` counts bytes from the split's first piece."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, at, chain = None, 0, 0
        for frame in frames:
            rows = []
            for file, block, piece in zip(frame.file, frame.block, frame.piece, strict=True):
                if place != (file, block):
                    place, at, chain = (file, block), 0, len(MAGIC)
                    if block == 0:  # what stands before the first magic
                        rows.append((file, block, 0, len(piece) + len(MAGIC), piece or None)
                                    + (None,) * len(_NAMES))
                        at = len(piece) + len(MAGIC)
                        continue
                record = parse_record(piece)
                # In a file's first split the chain is known; elsewhere a piece may belong to a
                # record of an earlier split, so its bytes are kept until the chain is known.
                sure = block == 0 and at == chain and record["complete"]
                if at == chain and record["length"]:
                    chain = at + record["length"]
                if not keep_payload:
                    record["payload"] = None
                rows.append((file, block, at, len(piece) + len(MAGIC), None if sure else piece)
                            + tuple(record[n] for n in _NAMES))
                at += len(piece) + len(MAGIC)
            out = pd.DataFrame(rows, columns=["file", "block", "at", "extent", "piece", *_NAMES])
            for name in ("length", "id", "refers_to", "bytes"):
                out[name] = out[name].astype("Int64")
            yield out
    return read


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates lie on the chain from offset 0, found by pointer jumping.

    `offsets` are sorted. The set of candidates known to be reachable doubles its
    steps in every round.
    """
    n = len(offsets)
    target = np.searchsorted(offsets, successors)
    target = np.where((target < n) & (offsets[np.minimum(target, n - 1)] == successors), target, n)
    target = np.append(target, n)
    known = np.append(offsets == 0, False)
    while True:
        ahead = known.copy()
        ahead[target[known]] = True
        ahead[n] = False
        if (ahead == known).all() and (target == target[target]).all():
            return known[:n]
        known, target = ahead, target[target]


def _follow_chain(frame: pd.DataFrame) -> pd.DataFrame:
    """Marks the records of one file and the record that each other piece belongs to."""
    frame = frame.sort_values(["block", "at"], ignore_index=True)
    extents = frame.extent.to_numpy(np.int64)
    offsets = np.cumsum(extents) - extents - len(MAGIC)
    successors = offsets + frame.length.fillna(0).to_numpy(np.int64)
    successors[frame.length.isna().to_numpy()] = -1
    real = np.zeros(len(frame), bool)
    candidate = offsets >= 0
    if candidate.any():
        real[candidate] = reachable(offsets[candidate], successors[candidate])
    frame["record"] = np.maximum.accumulate(np.where(real, offsets, -1))
    frame["offset"] = offsets
    return frame[["file", "block", "at", "offset", "record"]]


def read_archives(spark: SparkSession, path: str, keep_payload: bool = False) -> DataFrame:
    """Records of all WARC files below `path`, plain or gzip-compressed.

    Columns: `file`, `offset`, `type`, `id`, `refers_to`, `url`, `bytes` and `digest` (length
    and SHA-256 of the payload; for revisits as their headers state them) and `payload`,
    null unless asked for. A file that doesn't start with a record has none. Only
    offsets of one file at a time meet in a task, never its payloads.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"))
    candidates = stored(pieces.mapInPandas(_candidates(keep_payload), (
        f"file string, block long, at long, extent long, piece binary, {_FIELDS}")), "candidates")
    chain = candidates.select("file", "block", "at", "extent", "length").groupBy("file") \
        .applyInPandas(_follow_chain, "file string, block long, at long, offset long, record long")
    placed = candidates.join(chain, ["file", "block", "at"])
    whole = placed.filter("record = offset and record >= 0 and complete")
    result = ["file", "offset", "type", "id", "refers_to", "url", "bytes", "digest", "payload"]

    def join_pieces(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("offset", ignore_index=True)
        record = parse_record(MAGIC.encode().join(frame.piece))
        if not keep_payload:
            record["payload"] = None
        return pd.DataFrame([{"file": frame.file[0], "offset": frame.offset[0]} | record])[result]

    # Records whose payload holds the magic were cut into several pieces.
    broken = placed.filter("record = offset and record >= 0 and not complete") \
        .select("file", "record")
    mended = placed.join(broken, ["file", "record"]).select("file", "record", "offset", "piece") \
        .groupBy("file", "record").applyInPandas(
            join_pieces, "file string, offset long, type string, id long, refers_to long, "
                         "url string, bytes long, digest string, payload binary")
    return whole.select(result).unionByName(mended)

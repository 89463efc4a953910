"""Web pages in WARC files: write them, and read them back by following the records from the file's start.

A WARC file is a row of records, each as long as its header says.  The line that
starts a record may also stand inside a page, so it is no proof of a record.
``read_archives`` takes every such line as a candidate, computes where the record
after it would start, and keeps the candidates that are reached from the start of
the file.  Spark's text source finds the candidates, so large files are read in
parts, on any file system.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.session import new_run_dir, stash, table_path

MAGIC = "WARC/1.1\r\n"  # starts every record
END = "\r\n\r\n"  # ends every header and every record
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTS = 16  # that the copies of a page are dealt out to, so that a frequent page isn't one task's work


def write_archives(pages: DataFrame, key: str, url: str, html: str, path: str, least_bytes: int = 100) -> None:
    """Write a record for every row to WARC 1.1 files in ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    key is written as a response and the others as revisits that refer to it, without
    the payload.  Null pages are empty.  White space and control characters in URLs
    become ``%20``; a null URL is left out of the header.  Rows with a null key are
    responses unless another row has their payload.  Rows repeated with the smallest
    key are all responses.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(key).cast("string").alias("id"),
        F.col(key).alias("key"),
        F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce(html, F.lit("")).alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    first = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1 and first is not null").select(
        "digest", "first", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    )
    first = stash(first, "repeated-pages")  # its size is known then, and if it is small, no page is shuffled
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    refers = F.concat(line("WARC-Refers-To", F.format_string("<urn:page:%s>", F.col("first").cast("string"))), F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\n"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(written)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, refers).otherwise(F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(END),
        "block",
    )
    joined = rows.withColumn("part", part).join(first, ["digest", "part"], "left").withColumn("block", block)
    joined.select(record.alias("value")).write.option("lineSep", END).text(path)


LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|$)", re.I)


def _extent(chunk: bytes) -> tuple[int, int] | None:
    """Where the block of the record that starts with this chunk begins and ends in it; the end may lie beyond."""
    head = chunk.find(END.encode())
    length = LENGTH.search(b"\r\n" + chunk[:head]) if head >= 0 else None
    return (head + len(END), head + len(END) + int(length[1])) if length else None


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the candidate lines: ``file, block, text``, in order of the files' parts."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("text")
    )


def _placed(with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The place of every chunk in its part of the file, and the place of the record that would follow."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, 0
        for batch in batches:
            places, following, sizes = [], [], []
            for file, block, text in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "text"))):
                if part != (file, block):
                    part, at = (file, block), 0
                extent = _extent(text)
                places.append(at)
                sizes.append(len(text) + len(MAGIC))
                following.append(at + extent[1] + len(END) + len(MAGIC) if extent else None)
                at += sizes[-1]
            columns = [batch.column("file"), batch.column("block"), *(pa.array(c, pa.int64()) for c in (places, following, sizes))]
            names = ["file", "block", "place", "following", "size"]
            yield pa.RecordBatch.from_arrays(columns + [batch.column("text")] * with_text, names + ["text"] * with_text)

    return place


PLACED = "file string, block long, place long, following long, size long"


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Where each candidate and its successor are in the whole file, in runs of candidates that follow each other.

    ``file, block, place, at, next, run``; ``starts`` marks the first of a run.
    """
    found = stash(_chunks(spark, path).mapInArrow(_placed(False), PLACED), "archive-candidates")
    parts = found.groupBy("file", "block").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    at = F.col("start") + F.col("place")
    ordered = Window.partitionBy("file").orderBy("at")
    return (
        found.join(parts, ["file", "block"])
        .where((at > 0) | (F.col("size") > len(MAGIC)))  # nothing stands before the first record
        .select("file", "block", "place", at.alias("at"), (F.col("start") + F.col("following")).alias("next"))
        .withColumn("starts", F.coalesce(F.lag("next").over(ordered) != F.col("at"), F.lit(True)))
        .withColumn("run", F.sum(F.col("starts").cast("int")).over(ordered))
    )


def _reached(candidates: DataFrame) -> DataFrame:
    """``file, run, entry``: the runs that are reached from their file's start, and from where on.

    Each round doubles the number of runs that a jump passes.
    """
    runs = candidates.groupBy("file", "run").agg(F.min("at").alias("first"), F.max_by("next", "at").alias("entry"))
    landing = candidates.select("file", F.col("at").alias("entry"), F.col("run").alias("to"))
    jumps = stash(runs.join(landing, ["file", "entry"]).select("file", "run", "to", "entry"), "archive-jumps")
    reached = stash(runs.where(F.col("first") == len(MAGIC)).select("file", "run", F.col("first").alias("entry")), "archive-reached")
    while True:
        new = stash(reached.drop("entry").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry"), "archive-reached")
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("end"), F.col("entry").alias("last"))
        longer = jumps.drop("entry").join(onward, ["file", "to"])
        jumps = stash(longer.select("file", "run", F.col("end").alias("to"), F.col("last").alias("entry")), "archive-jumps")


def _torn(candidates: DataFrame) -> DataFrame:
    """``file, block, place, owner``: chunks that aren't a record each, with the place of the record they belong to."""
    marked = candidates.join(_reached(candidates), ["file", "run"], "left")
    real = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False))
    owner = F.last(F.when(real, F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    pieces = F.count("*").over(Window.partitionBy("file", "owner"))
    owned = marked.withColumn("owner", owner).withColumn("pieces", pieces)
    return stash(owned.where("pieces > 1 or owner is null").select("file", "block", "place", "owner"), "archive-torn")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Header fields and payload of every whole record."""
    schema = pa.schema(
        [("file", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string())]
        + [("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )
    for batch in batches:
        rows = []
        for file, text in zip(batch.column("file").to_pylist(), batch.column("text").to_pylist()):
            extent = _extent(text)
            if not extent or extent[1] > len(text):
                continue
            lines = text[: extent[0]].decode("utf-8", "replace").split("\r\n")
            fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            payload, size = text[extent[0] : extent[1]], None
            if fields.get("content-type", "").startswith("application/http"):
                inner = _extent(payload)
                payload = payload.partition(END.encode())[2]
                size = inner[1] - inner[0] if inner else None
            revisit = fields.get("warc-type") == "revisit"
            rows.append(
                {
                    "file": file,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "refers_to": fields.get("warc-refers-to"),
                    "payload_digest": fields.get("warc-payload-digest"),
                    "payload_bytes": size if revisit else len(payload),
                    "payload": None if revisit else payload,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC 1.1 files in ``path``.

    ``file, record_id, record_type, url, refers_to, payload_digest, payload_bytes,
    payload``.  A revisit has no payload; its ``payload_bytes`` is what the stored HTTP
    header says.  Lines inside a payload that look like the start of a record are part
    of the payload.  Where a record's length is wrong, its file can't be followed any
    further: the records behind it are left out, and so is one that is cut off.
    """
    candidates = _candidates(spark, path)
    text = _chunks(spark, path).select("file", "text")
    if not candidates.where(F.col("starts") & (F.col("at") != len(MAGIC))).isEmpty():
        torn = _torn(stash(candidates, "archive-runs"))
        placed = _chunks(spark, path).mapInArrow(_placed(True), f"{PLACED}, text binary")
        single = placed.join(torn, ["file", "block", "place"], "left_anti").select("file", "text")
        pieces = F.array_sort(F.collect_list(F.struct("block", "place", F.col("text").cast("string").alias("text"))))
        whole = F.array_join(F.transform(pieces, lambda piece: piece["text"]), MAGIC).cast("binary")
        joined = placed.join(torn.where("owner is not null"), ["file", "block", "place"]).groupBy("file", "owner").agg(whole.alias("text"))
        text = single.unionByName(joined.select("file", "text"))
    return text.mapInArrow(
        _records,
        "file string, record_id string, record_type string, url string, refers_to string, "
        "payload_digest string, payload_bytes long, payload binary",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and describe each by what the files hold.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``, the last being
    the page whose response has a revisit's payload.
    """
    path = new_run_dir(spark, "web-archive")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), "page_id", "url", "html", path)
    number = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    stored = F.substring_index("payload_digest", ":", -1)
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), stored).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )

"""Exact duplicates by sorting the texts themselves and comparing neighbours in full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.session import stash, table_path

SPLITTER_CHARACTERS = 32  # of a text go into the splitters, which the driver holds


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted rows ``id, digest, text`` into ``id, digest, keep_id, group_size, keeper, edge``.

    Equal texts follow one another; the last row of such a run is its keeper. The
    first and last run may go on in the neighbouring partitions: they are edges.
    Only the ids and the digest of a run that is still open are held, not its texts.
    """
    ids: list[pa.Array] = []  # of the open run
    text = digest = None
    first = True

    def closed(run_ids: pa.Array, digests: pa.Array, sizes: np.ndarray, edge: bool) -> pa.RecordBatch:
        last = np.cumsum(sizes) - 1
        keeper = np.zeros(len(run_ids), bool)
        keeper[last] = True
        keep = run_ids.take(pa.array(np.repeat(last, sizes)))
        size = pa.array(np.repeat(sizes, sizes), pa.int64())
        edges = pa.array(np.full(len(run_ids), edge))
        return pa.RecordBatch.from_arrays(
            [run_ids, digests, keep, size, pa.array(keeper), edges],
            ["id", "digest", "keep_id", "group_size", "keeper", "edge"],
        )

    def close_open(edge: bool) -> pa.RecordBatch:
        run = pa.concat_arrays(ids)
        return closed(run, pa.array([digest] * len(run), pa.string()), np.array([len(run)]), edge)

    for batch in batches:
        if not batch.num_rows:
            continue
        own, digests, texts = batch.column("id"), batch.column("digest"), batch.column("text")
        new = np.ones(len(own), bool)
        new[0] = text is None or texts[0].as_py() != text
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if not len(starts):
            ids.append(own)
            continue
        if ids:
            yield close_open(first) if starts[0] == 0 else (ids.append(own[: starts[0]]) or close_open(first))
            first = False
        if len(starts) > 1:
            if first:  # the partition's first run ends in this batch
                yield closed(own[: starts[1]], digests[: starts[1]], np.array([starts[1]]), True)
                first, starts = False, starts[1:]
            if len(starts) > 1:
                inner = slice(starts[0], starts[-1])
                yield closed(own[inner], digests[inner], np.diff(starts), False)
        ids = [own[starts[-1] :]]
        text, digest = texts[-1].as_py(), digests[-1].as_py()
    if ids:
        yield close_open(True)


def content_groups(rows: DataFrame, key: str, text: Column, keep: str = "smallest") -> DataFrame:
    """Group rows of equal ``text``. Returns ``key, keep_id, group_size, kept, text_sha256``, a row for each row.

    ``text`` is the normalised text; null counts as empty. Of each group, the row
    with the ``smallest`` or ``largest`` key stays, never one with a null key if
    another is there; of rows with the same key, one. The rows are range-partitioned
    by the start of the text, its digest and the key, so a group of any size is
    split over many tasks, and sorted on disk where memory doesn't do. Neighbours are
    compared in full. What partitions say of the runs at their two ends is
    put together in a table of at most two rows for each partition.
    """
    order = F.desc_nulls_first("id") if keep == "smallest" else F.asc_nulls_first("id")
    full = rows.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "id", F.sha2("text", 256).alias("digest"), "text"
    )
    start = F.substring("text", 1, SPLITTER_CHARACTERS)
    kind = full.schema["id"].dataType.simpleString()
    runs = stash(
        full.repartitionByRange(start, "digest", "id")
        .sortWithinPartitions(start, "digest", "text", order)
        .mapInArrow(_runs, f"id {kind}, digest string, keep_id {kind}, group_size long, keeper boolean, edge boolean")
        .withColumn("part", F.spark_partition_id()),
        "content-runs",
    )
    best = F.min if keep == "smallest" else F.max
    ends = (
        runs.where("edge and keeper")
        .groupBy("digest")
        .agg(
            best(F.struct(F.col("keep_id").isNull() == F.lit(keep == "smallest"), "keep_id", "part")).alias("best"),
            F.sum("group_size").alias("all"),
        )
        .withColumn("edge", F.lit(True))
    )
    return runs.join(F.broadcast(ends), ["edge", "digest"], "left").select(
        F.col("id").alias(key),
        F.when(F.col("all").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("all", "group_size").alias("group_size"),
        (F.col("keeper") & (F.col("all").isNull() | (F.col("best.part") == F.col("part")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(rows: DataFrame, key: str, text: Column, keep: str = "smallest") -> DataFrame:
    """The rows of ``rows`` that stay: one for each text, with all their columns."""
    kept = content_groups(rows, key, text, keep).where("kept").select(F.col(key).alias("_key"), F.col("text_sha256").alias("_digest"))
    digest = F.sha2(F.coalesce(text, F.lit("")), 256)
    matched = rows.withColumn("_own", digest)
    return (
        matched.join(kept, matched[key].eqNullSafe(kept["_key"]) & (matched["_own"] == kept["_digest"]))
        .dropDuplicates(["_key", "_digest"])
        .drop("_own", "_key", "_digest")
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, texts compared as they are; the largest ``doc_id`` stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return content_groups(docs, "doc_id", F.col("text"), keep="largest")

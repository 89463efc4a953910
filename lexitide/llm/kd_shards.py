"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree splits every node at the weighted median of its widest metadata
dimension, so documents of one source, language, length or age end up in the
same few shards, and a reader that wants only some of them can skip the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.llm.names import free_name
from lexitide.llm.ordering import running_total
from lexitide.session import stash, table_path


def kd_shards(rows: DataFrame, dimensions: dict[str, Column], size: str, target_bytes: float) -> DataFrame:
    """Add ``shard`` (from 0) to every row, such that the mean shard has at most ``target_bytes``.

    ``dimensions`` maps a name to a numeric column; nulls count as -1. A node's
    widest dimension is the one with the largest range relative to the whole
    table's; of equally wide ones, the first. Rows are ordered by that dimension
    and then by a row number, so ties are split too, and both halves of a node
    differ by one row's ``size`` at most. ``size`` must be positive.

    Repeated rows are sharded one by one. An empty table gives an empty result.
    If there is a column ``shard`` already, it stays and the added one is ``shard_``.
    Names that start with an underscore are reserved.
    """
    axes = [f"_x{i}" for i in range(len(dimensions))]
    points = stash(
        rows.select(
            "*",
            *(F.coalesce(x.cast("double"), F.lit(-1.0)).alias(a) for a, x in zip(axes, dimensions.values())),
            F.monotonically_increasing_id().alias("_row"),
            F.lit(0).alias("_node"),
        ),
        "kd-points",
    )
    whole = points.agg(F.sum(size).alias("bytes"), *((F.max(a) - F.min(a)).alias(a) for a in axes)).first()
    depth = max(0, math.ceil(math.log2((whole["bytes"] or 0) / target_bytes))) if whole["bytes"] else 0
    for _ in range(depth):
        widths = [(F.max(a) - F.min(a)) / F.lit(float(whole[a] or 1.0)) for a in axes]
        # one row for each node, of which there are as many as shards at most
        nodes = (
            points.groupBy("_node")
            .agg(F.sum(size).alias("_bytes"), F.array(*widths).alias("_widths"))
            .select("_node", "_bytes", F.array_position("_widths", F.array_max("_widths")).cast("int").alias("_axis"))
        )
        ordered = running_total(
            points.join(F.broadcast(nodes), "_node").withColumn("_x", F.element_at(F.array(*axes), F.col("_axis"))),
            "_node",
            ["_x", "_row"],
            size,
            "_before",
        )
        right = 2 * F.col("_before") + F.col(size) >= F.col("_bytes")
        points = stash(
            ordered.withColumn("_node", 2 * F.col("_node") + right.cast("int")).drop("_bytes", "_axis", "_x", "_before"),
            "kd-points",
        )
    return points.withColumnRenamed("_node", free_name("shard", rows.columns)).drop(*axes)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into ``shards`` shards (a power of two) of near-equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. The size
    is the text's UTF-8 bytes plus one, so that empty and null texts count. The
    slot numbers a shard's documents from 0 without gaps, by ``doc_id``. A k-d
    tree balances bytes, hence ``law`` is ``bytes`` and ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.crc32(F.coalesce("source", F.lit(""))).alias("source"),
        F.crc32(F.coalesce("lang", F.lit(""))).alias("lang"),
    )
    total = docs.agg(F.sum("size")).first()[0] or 0
    dimensions = {
        "source": F.col("source"),
        "language": F.col("lang"),
        "length": F.log2("size"),
        "age": F.col("doc_id"),
    }
    sharded = kd_shards(docs, dimensions, "size", max(1, total) / shards).withColumn("_one", F.lit(1))
    return running_total(sharded, "shard", ["doc_id", "_row"], "_one", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )

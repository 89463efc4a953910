"""Per-topic message counts, the leaderboard and the ranked chart feed.

Counts cover every topic of the model, with 0 for topics never matched.  The
order is count descending, then topic ascending by code point, so ties are
broken the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitide.operators.training import join_topics
from lexitide.session import stash


def count_order() -> list[Column]:
    """Count descending, then topic ascending by code point."""
    return [F.desc("n_messages"), F.asc("topic")]


def batch_counts(labels: DataFrame) -> DataFrame:
    """``topic, n``: matched labels per topic.  Unmatched rows count nowhere."""
    return labels.where(F.col("status") == "matched").groupBy("topic").agg(F.count("*").alias("n"))


def shares(labels: DataFrame, group: str) -> DataFrame:
    """``group, topic, n_messages, share``: labels by topic, and their part of the group's labels."""
    counts = labels.groupBy(group, "topic").agg(F.count("*").alias("n_messages"))
    whole = F.sum("n_messages").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("n_messages") / whole)


def zero_filled_counts(topics: DataFrame, labels: DataFrame, n_topics: int | None = None) -> DataFrame:
    """``topic, n_messages`` for every topic of ``topics``, zeros included."""
    joined = join_topics(batch_counts(labels), topics.select("topic"), n_topics, how="right")
    return joined.select("topic", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_messages"))


def leaderboard(counts: DataFrame, top_n: int = 10, skip: int = 0) -> DataFrame:
    """``rank, topic, n_messages`` for ranks ``skip + 1`` to ``top_n``.

    ``orderBy(...).limit(top_n)`` runs as a per-partition top-n and a merge of
    at most ``top_n`` rows per partition; the rank is then numbered over those
    few rows.
    """
    top = counts.select("topic", "n_messages").orderBy(*count_order()).limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*count_order())).cast("int"))
    return ranked.where(F.col("rank") > skip).select("rank", "topic", "n_messages")


def sequential_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` without gathering the rows into one task.

    The rows are range-partitioned and sorted by Spark, and written once with
    their partition and position: a second sort may cut the ranges elsewhere.
    Each partition counts its rows; a running sum over that per-partition table
    (one row per partition) gives each partition its first rank; every row adds
    its offset inside the partition.
    """
    s = stash(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
        ),
        "ranked-rows",
    )
    parts = s.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = s.join(F.broadcast(parts), "_part").withColumn(
        name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_part", "_pos", "_first", "_before")


def ranked_feed(counts: DataFrame) -> DataFrame:
    """``rank, topic, n_messages`` for every topic; no gaps or repeats in rank."""
    return sequential_rank(counts.select("topic", "n_messages"), count_order()).select("rank", "topic", "n_messages")


def counts_json(counts: DataFrame, category: str) -> DataFrame:
    """``category, content``: one row whose content is a JSON map of topic to count.

    This is an export view for consumers of a single JSON document; the
    snapshot tables themselves stay one row per topic.
    """
    return counts.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("topic", "n_messages")))).alias("content")
    ).select(F.lit(category).alias("category"), "content")

"""Exact running totals over groups of any size, without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitide.session import stash


def running_total(rows: DataFrame, group: str, order: list[str], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows that come before each row of its ``group``.

    The rows are dealt out by range of (``group``, ``order``) and written once,
    so a large group spans many tasks. Each row's total is that of the earlier
    ranges of its group plus that of the earlier rows in its own range. The
    table of range totals has at most as many rows as there are ranges and
    groups together, which is why it is broadcast.

    ``group`` must not be null, and ``order`` must tell the rows of a group apart.
    """
    ranged = stash(
        rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ordered-rows"
    )
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(group, "_range")
        .agg(F.sum(weight).alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    before = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        .join(F.broadcast(offsets), [group, "_range"])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_range", "_offset", "_inside")
    )

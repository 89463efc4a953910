"""Counts that a stream keeps by some columns, in tables that grow with its batches only.

Every micro-batch writes what it has counted itself, once.  The tally is the sum over
all batches.  From time to time a batch also writes that sum, and readers need only the
newest sum and the batches after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.streaming.counts import committed_batches, write_once


@dataclass(frozen=True)
class Tally:
    """``by, n_messages`` in the folders ``name`` and ``name_sums`` of a stream's output."""

    out_dir: str
    name: str
    by: tuple[str, ...]
    sum_every: int = 100

    def add(self, matched: DataFrame, batch_id: int) -> None:
        """Count the rows of a batch.  A batch that is run again changes nothing."""
        counts = matched.groupBy(*self.by).agg(F.count("*").alias("n_messages"))
        write_once(counts, f"{self.out_dir}/{self.name}/batch_id={batch_id}")
        if batch_id % self.sum_every == self.sum_every - 1:
            write_once(self.read(matched.sparkSession), f"{self.out_dir}/{self.name}_sums/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The counts over all batches that are complete."""
        batches = committed_batches(spark, self.out_dir, self.name)
        if not batches:
            raise FileNotFoundError(f"no {self.name} under {self.out_dir}")
        sums = committed_batches(spark, self.out_dir, f"{self.name}_sums")
        since = sums[-1] if sums else -1
        paths = [f"{self.out_dir}/{self.name}_sums/batch_id={since}"] * bool(sums)
        paths += [f"{self.out_dir}/{self.name}/batch_id={b}" for b in batches if b > since]
        return spark.read.parquet(*paths).groupBy(*self.by).agg(F.sum("n_messages").alias("n_messages"))

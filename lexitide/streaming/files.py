"""Count the messages of each file per topic while lines arrive.

The lines are those of raw message files, in Parquet with ``file_name, line_no, line``; a
file may come in several portions.  Lines that ingest rejects count nowhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators import ingest, scoring
from lexitide.plans.messages import text_messages
from lexitide.plans.model import TopicModel
from lexitide.session import temporary_tables
from lexitide.streaming.counts import PROGRESS, write_once
from lexitide.streaming.tallies import Tally


def file_tally(out_dir: str, sum_every: int = 100) -> Tally:
    return Tally(out_dir, "file_counts", ("file_name", "topic"), sum_every)


def file_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_name, topic, n_messages`` over all batches that are complete, also while the stream runs."""
    return file_tally(out_dir).read(spark)


@dataclass
class FileCounter:
    """``foreachBatch`` handler that counts the accepted lines of each file by their topic."""

    model: TopicModel
    stop_words: Sequence[str]
    out_dir: str
    top_k: int = 10
    min_total: float = 0
    sum_every: int = 100

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = ingest.classify_lines(batch).where("outcome = 'accepted'").select("file_name", "text")
        messages = text_messages(accepted, "text", self.stop_words).drop("text").persist()
        try:
            with temporary_tables(spark):
                labels = scoring.classify(messages, self.model, ["file_name"], self.top_k, self.min_total)
                file_tally(self.out_dir, self.sum_every).add(labels.where("status = 'matched'"), batch_id)
            accepted_lines = messages.agg(F.count("*").alias("num_accepted"))
            write_once(accepted_lines, f"{self.out_dir}/{PROGRESS}/batch_id={batch_id}")
        finally:
            messages.unpersist()

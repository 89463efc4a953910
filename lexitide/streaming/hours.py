"""Message counts by topic and hour from a stream, whatever the order of arrival.

Every micro-batch adds its own matches per hour and topic to a tally, so a record
that comes late adds to the hour it was logged in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.operators import scoring
from lexitide.plans.messages import log_messages
from lexitide.plans.model import TopicModel
from lexitide.session import temporary_tables
from lexitide.streaming.tallies import Tally


def utc_hour(time: Column | str) -> Column:
    """The full UTC hour of a timestamp, in any session time zone."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(time) / 3600) * 3600).cast("long"))


def hour_tally(out_dir: str, sum_every: int = 100) -> Tally:
    return Tally(out_dir, "hours", ("hour", "topic"), sum_every)


def hour_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour, topic, n_messages`` over all batches that are complete."""
    return hour_tally(out_dir).read(spark)


@dataclass
class HourCounter:
    """``foreachBatch`` handler that counts the matched records of a message log by hour and topic."""

    model: TopicModel
    stop_words: Sequence[str]
    out_dir: str
    top_k: int = 10
    min_total: float = 0
    sum_every: int = 100

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with temporary_tables(spark):
            messages = log_messages(batch, self.stop_words, keep=["logged_at"]).persist()
            labels = scoring.classify(messages, self.model, ["logged_at"], self.top_k, self.min_total)
            matched = labels.where("status = 'matched'").select(utc_hour("logged_at").alias("hour"), "topic")
            hour_tally(self.out_dir, self.sum_every).add(matched, batch_id)
            messages.unpersist()


def trends(counts: DataFrame) -> DataFrame:
    """Add to hourly counts each topic's ``change`` from the clock hour before and its ``rank`` in the hour."""
    earlier = Window.partitionBy("topic").orderBy("hour")
    follows = F.lag("hour").over(earlier) == F.col("hour") - F.expr("INTERVAL 1 HOUR")
    before = F.when(follows, F.lag("n_messages").over(earlier)).otherwise(0)
    places = Window.partitionBy("hour").orderBy(F.desc("n_messages"), "topic")
    return counts.select(
        "hour",
        "topic",
        "n_messages",
        (F.col("n_messages") - before).alias("change"),
        F.row_number().over(places).alias("rank"),
    )

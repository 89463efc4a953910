"""A counting stream that takes over a new model while it runs.

Which model labels a record follows from the record's own time, not from its arrival.
A switch names a version of the stored model and the time from which it holds; the
stream looks for new switches before every micro-batch.  So late records still get the
model of their time, a restart changes nothing, and the counts of each version stay apart.

A switch is an empty file under the stream's output folder:

    <out>/switches/<microseconds since 1970>_<version>

Announce it before records from its time on arrive.  ``switch_model`` refuses one for
which the stream has already counted such records with the earlier model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators import scoring, training
from lexitide.plans.messages import log_messages
from lexitide.plans.model import TopicModel
from lexitide.session import matching_paths, put_marker, temporary_tables
from lexitide.sources import model_store
from lexitide.streaming.counts import PROGRESS, committed_batches, read_all_batches, write_once
from lexitide.streaming.tallies import Tally

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def switches(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """``(microseconds, version)`` of every announced model, in order of time."""
    names = [path.rsplit("/", 1)[1].split("_") for path in matching_paths(spark, f"{out_dir}/switches/*_*")]
    return [(int(since), version) for since, version in names]


def switch_model(spark: SparkSession, out_dir: str, version: str, since: dt.datetime = EPOCH) -> None:
    """Let a published version label all records logged at ``since`` (with its time zone) or later.

    The first call, before the stream starts, names the model to begin with.
    """
    if since.tzinfo is None:
        raise ValueError("since needs a time zone")
    micros = (since - EPOCH) // dt.timedelta(microseconds=1)
    announced = switches(spark, out_dir)
    if announced and micros <= announced[-1][0]:
        raise ValueError("a switch must be later than the one before")
    if committed_batches(spark, out_dir, PROGRESS):
        newest = read_all_batches(spark, out_dir, PROGRESS).agg(F.max(F.unix_micros("newest"))).first()[0]
        if newest is not None and newest >= micros:
            raise ValueError("the stream has already counted records from that time on")
    put_marker(spark, f"{out_dir}/switches/{micros:020d}_{version}")


def _tally(out_dir: str, sum_every: int = 100) -> Tally:
    return Tally(out_dir, "model_counts", ("version", "topic"), sum_every)


@dataclass
class SwitchingCounter:
    """``foreachBatch`` handler that labels each record of a message log with the model of its time.

    Records before the first switch, or without a time, get the first model.
    """

    model_dir: str
    stop_words: Sequence[str]
    out_dir: str
    top_k: int = 10
    min_total: float = 0
    sum_every: int = 100
    _models: dict[str, TopicModel] = field(default_factory=dict, repr=False)

    def model(self, spark: SparkSession, version: str) -> TopicModel:
        if version not in self._models:
            self._models[version] = TopicModel.from_store(*model_store.read_model(spark, self.model_dir, version))
        return self._models[version]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        announced = switches(spark, self.out_dir)
        if not announced:
            raise RuntimeError(f"no model is named under {self.out_dir}; call switch_model first")
        messages = log_messages(batch, self.stop_words, keep=["logged_at"]).withColumn("version", _version_at("logged_at", announced))
        messages = messages.persist()
        try:
            used = [row.version for row in messages.select("version").distinct().collect()]  # at most one for each switch
            models = {version: self.model(spark, version) for version in used}  # these outlive the batch
            with temporary_tables(spark):
                matched = messages.select("version", F.lit(None).cast("string").alias("topic")).limit(0)
                for version, model in models.items():
                    own = messages.where(F.col("version") == version)
                    labels = scoring.classify(own, model, ["version"], self.top_k, self.min_total)
                    matched = matched.unionByName(labels.where("status = 'matched'").select("version", "topic"))
                _tally(self.out_dir, self.sum_every).add(matched, batch_id)
            seen = messages.agg(F.count("*").alias("num_input_rows"), F.max("logged_at").alias("newest"))
            write_once(seen, f"{self.out_dir}/{PROGRESS}/batch_id={batch_id}")
        finally:
            messages.unpersist()


def _version_at(time: str, announced: list[tuple[int, str]]) -> Column:
    """The version that labels records of a time."""
    found = F.lit(announced[0][1])
    for since, version in announced[1:]:
        found = F.when(F.unix_micros(time) >= since, F.lit(version)).otherwise(found)
    return found


def counts_by_model(spark: SparkSession, model_dir: str, out_dir: str) -> DataFrame:
    """``version, topic, n_messages`` for every topic of every model of the stream, zeros included."""
    counted = _tally(out_dir).read(spark)
    tables = []
    for _, version in switches(spark, out_dir):
        topics = model_store.read_model(spark, model_dir, version)[0].select(F.col("subreddit").alias("topic"))
        own = counted.where(F.col("version") == version).select("topic", "n_messages")
        joined = training.join_topics(topics, own, None, how="left")
        tables.append(joined.select(F.lit(version).alias("version"), "topic", F.coalesce("n_messages", F.lit(0).cast("long")).alias("n_messages")))
    every = tables[0]
    for table in tables[1:]:
        every = every.unionByName(table)
    return every

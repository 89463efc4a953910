"""Streaming classification with running per-topic counts and a leaderboard.

The message stream is classified micro-batch by micro-batch in
``foreachBatch``: ranking needs window functions, which a streaming DataFrame
does not allow, while inside ``foreachBatch`` each batch is an ordinary
DataFrame.  The model is fixed for the whole run.

Every batch ``b`` writes, under the output folder,

* ``labels/batch_id=b``      the label of each record of the batch (optional),
* ``counts/batch_id=b``      cumulative counts of every topic after ``b``,
* ``leaderboard/batch_id=b`` the ``top_n`` topics after ``b``,
* ``progress/batch_id=b``    records read, milliseconds taken and end time of ``b``.

Counts after ``b`` are the counts after ``b - 1`` plus the matches of ``b``.
A batch folder is complete once its ``_SUCCESS`` marker exists; readers take only
such folders, and a complete one never changes.  When a batch is run again after a
failure (the stream's checkpoint gives it the same offsets), it writes what is
missing: no record is lost or counted twice, and restarting on the same
checkpoint resumes where the last committed batch ended.

A stream that counts with a stored model keeps the version that it started with
(``model_of_stream``), whatever is published while it runs or is down.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lexitide.operators import ranking, scoring
from lexitide.plans.messages import log_messages, record_messages
from lexitide.plans.model import TopicModel
from lexitide.session import delete_made, exists, matching_paths, put_marker, temporary_tables
from lexitide.sources import model_store

log = logging.getLogger("lexitide.streaming")

LABELS = "labels"
COUNTS = "counts"
LEADERBOARD = "leaderboard"
PROGRESS = "progress"


def committed_batches(spark: SparkSession, out_dir: str, kind: str) -> list[int]:
    """Batch ids whose ``kind`` snapshot folder carries a ``_SUCCESS`` marker, ascending."""
    found = matching_paths(spark, f"{out_dir}/{kind}/batch_id=*/_SUCCESS")
    return sorted(int(path.split("/")[-2].split("=")[1]) for path in found)


def write_once(df: DataFrame, path: str) -> None:
    """Write a table unless it is there already, complete; replace what an interrupted write has left."""
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)


def model_of_stream(spark: SparkSession, model_dir: str, out_dir: str) -> TopicModel:
    """The stored model that the stream with this output folder counts with.

    It is the current version in ``model_dir`` when the stream first starts, and that
    same version after every restart.
    """
    kept = matching_paths(spark, f"{out_dir}/model/*")
    version = kept[0].rsplit("/", 1)[1] if kept else model_store.current_version(spark, model_dir)
    if not kept:
        put_marker(spark, f"{out_dir}/model/{version}")
    return TopicModel.from_store(*model_store.read_model(spark, model_dir, version))


def read_batch(spark: SparkSession, out_dir: str, kind: str, batch_id: int) -> DataFrame:
    """Read one committed batch folder."""
    return spark.read.parquet(f"{out_dir}/{kind}/batch_id={batch_id}")


def read_latest(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The newest fully committed snapshot of ``kind``; never one still being written."""
    ids = committed_batches(spark, out_dir, kind)
    if not ids:
        raise FileNotFoundError(f"no committed {kind} snapshot under {out_dir}")
    return read_batch(spark, out_dir, kind, ids[-1])


def read_board(spark: SparkSession, out_dir: str, skip: int = 0) -> DataFrame:
    """``rank, topic, n_messages`` of the newest leaderboard, without its first ``skip`` places.

    It needs the folder only, so a dashboard reads it in a job of its own while the
    stream goes on.  What it returns comes from one micro-batch and is whole.
    """
    return read_latest(spark, out_dir, LEADERBOARD).where(F.col("rank") > skip).select("rank", "topic", "n_messages")


def read_all_batches(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """All committed batches of ``kind`` with a ``batch_id`` column."""
    ids = committed_batches(spark, out_dir, kind)
    if not ids:
        raise FileNotFoundError(f"no committed {kind} snapshot under {out_dir}")
    return spark.read.option("basePath", f"{out_dir}/{kind}").parquet(
        *[f"{out_dir}/{kind}/batch_id={i}" for i in ids]
    )


@dataclass
class TopicCounter:
    """``foreachBatch`` handler that labels a batch and chains the count snapshots.

    ``kind`` is ``"log"`` for message-log records (``shard, seq, payload``) or
    ``"records"`` for published records (``value``).  With ``preview > 0`` the
    first labels of each batch (in key order) are logged once its output is
    written, for an operator watching the stream.

    ``keep_seconds`` limits the snapshots on disk: of those that this object has
    written, counts and leaderboards go once a newer one is that old.  A reader that
    takes no longer than that isn't disturbed.  By default all stay.
    """

    model: TopicModel
    stop_words: Sequence[str]
    out_dir: str
    top_k: int = 10
    min_total: float = 0
    top_n: int = 10
    write_labels: bool = True
    kind: str = "log"
    preview: int = 0
    keep_seconds: float | None = None
    _written: list[tuple[float, int]] = field(default_factory=list, repr=False)

    def messages(self, batch: DataFrame) -> tuple[DataFrame, list[str]]:
        if self.kind == "log":
            return log_messages(batch, self.stop_words), ["shard", "seq"]
        return record_messages(batch, self.stop_words), []

    def previous_counts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        topics = self.model.totals.select("topic")
        if batch_id == 0:
            return topics.select("topic", F.lit(0).cast("bigint").alias("n_messages"))
        try:
            return read_batch(spark, self.out_dir, COUNTS, batch_id - 1)
        except AnalysisException as err:
            raise RuntimeError(f"counts snapshot of batch {batch_id - 1} is missing") from err

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            self.count(batch, batch_id)

    def count(self, batch: DataFrame, batch_id: int) -> None:
        spark, began = batch.sparkSession, time.monotonic()
        msgs, keep = self.messages(batch)
        msgs = msgs.persist()
        labels = scoring.classify(msgs, self.model, keep, self.top_k, self.min_total).persist()
        try:
            if self.write_labels and keep:
                write_once(labels, f"{self.out_dir}/{LABELS}/batch_id={batch_id}")
            prev = self.previous_counts(spark, batch_id)
            new = ranking.batch_counts(labels)
            cum = prev.join(new, "topic", "left").select(
                "topic",
                (F.col("n_messages") + F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("n_messages"),
            )
            write_once(cum, f"{self.out_dir}/{COUNTS}/batch_id={batch_id}")
            cum_saved = read_batch(spark, self.out_dir, COUNTS, batch_id)
            board = ranking.leaderboard(cum_saved, self.top_n)
            write_once(board, f"{self.out_dir}/{LEADERBOARD}/batch_id={batch_id}")
            took = int(1000 * (time.monotonic() - began))
            progress = msgs.agg(
                F.count("*").alias("num_input_rows"), F.lit(took).cast("bigint").alias("batch_ms"), F.now().alias("ended_at")
            )
            write_once(progress, f"{self.out_dir}/{PROGRESS}/batch_id={batch_id}")
            if self.preview > 0:
                first = labels.orderBy(*keep).limit(self.preview) if keep else labels.limit(self.preview)
                for row in first.collect():
                    log.info("batch %d: %s", batch_id, row.asDict())
            self.retire(spark, batch_id)
        finally:
            labels.unpersist()
            msgs.unpersist()

    def retire(self, spark: SparkSession, batch_id: int) -> None:
        """Delete own snapshots whose successor is older than ``keep_seconds``."""
        now = time.monotonic()
        self._written.append((now, batch_id))
        while self.keep_seconds is not None and len(self._written) > 2 and self._written[1][0] <= now - self.keep_seconds:
            old = self._written.pop(0)[1]
            for kind in (COUNTS, LEADERBOARD):
                delete_made(spark, f"{self.out_dir}/{kind}/batch_id={old}")


def start_topic_counts(
    source: DataFrame,
    counter: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the counting stream on a streaming DataFrame.

    ``available_now`` processes what is there and stops (batch replays and
    tests); otherwise the stream runs with a ``processing_time`` trigger.
    """
    writer = source.writeStream.foreachBatch(counter).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


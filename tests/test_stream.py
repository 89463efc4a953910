from __future__ import annotations

import pytest
from fixtures import CORPUS, MESSAGES, STOP_WORDS, payload
from pyspark.errors import StreamingQueryException

from lexitide.operators import ranking
from lexitide.plans.model import TopicModel
from lexitide.sources.messages import LOG_SCHEMA, read_log_stream
from lexitide.streaming import counts as stream

TEXT = dict(MESSAGES)
BATCHES = [[1, 2, 3], [4, 5, 6], [2, 2]]
# Cumulative counts after each batch, with top_k=2 and min_total=2.
WANT = [
    {"space": 2, "cooking": 0, "quiet": 0, "tiny": 0},
    {"space": 2, "cooking": 2, "quiet": 0, "tiny": 0},
    {"space": 4, "cooking": 2, "quiet": 0, "tiny": 0},
]
WANT_BOARD = [["space", "cooking", "quiet"], ["cooking", "space", "quiet"], ["space", "cooking", "quiet"]]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(str(i), t, b) for i, (t, b) in enumerate(CORPUS)]
    return TopicModel.fit(spark.createDataFrame(rows, "id string, subreddit string, body string"), STOP_WORDS)


def write_log(spark, folder):
    """One Parquet file per batch, written in order."""
    seq = 0
    for b, ids in enumerate(BATCHES):
        rows = []
        for i in ids:
            rows.append((0, seq, None, None, payload(i, TEXT[i]), "twitter"))
            seq += 1
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


class FailOnce:
    """Run the handler, then fail after ``batch`` has written its output."""

    def __init__(self, handler, batch):
        self.handler = handler
        self.batch = batch

    def __call__(self, df, batch_id):
        self.handler(df, batch_id)
        if batch_id == self.batch:
            raise RuntimeError("failure injected by the test after the batch output")


def _counter(model, out):
    return stream.TopicCounter(model, STOP_WORDS, out, top_k=2, min_total=2, top_n=3)


def _counts(spark, out, batch):
    return {r.topic: r.n_messages for r in stream.read_batch(spark, out, stream.COUNTS, batch).collect()}


def test_counts_accumulate_per_batch(spark, model, scratch):
    write_log(spark, f"{scratch}/log")
    out = f"{scratch}/out"
    q = stream.start_topic_counts(read_log_stream(spark, f"{scratch}/log", 1), _counter(model, out), f"{out}/_cp")
    q.awaitTermination()
    assert stream.committed_batches(spark, out, stream.COUNTS) == [0, 1, 2]
    for b, want in enumerate(WANT):
        assert _counts(spark, out, b) == want
        board = stream.read_batch(spark, out, stream.LEADERBOARD, b).orderBy("rank").collect()
        assert [r.topic for r in board] == WANT_BOARD[b]
    latest = stream.read_latest(spark, out, stream.LEADERBOARD)
    feed = ranking.leaderboard(stream.read_latest(spark, out, stream.COUNTS), 3, skip=1).collect()
    assert [r.topic for r in feed] == ["cooking", "quiet"]
    assert latest.count() == 3
    labels = stream.read_all_batches(spark, out, stream.LABELS).collect()
    assert len(labels) == sum(len(b) for b in BATCHES)


def test_restart_after_failure_gives_the_same_counts(spark, model, scratch):
    write_log(spark, f"{scratch}/log")
    out = f"{scratch}/out"
    counter = _counter(model, out)
    first = stream.start_topic_counts(read_log_stream(spark, f"{scratch}/log", 1), FailOnce(counter, 1), f"{out}/_cp")
    with pytest.raises(StreamingQueryException):
        first.awaitTermination()
    assert _counts(spark, out, 0) == WANT[0]
    second = stream.start_topic_counts(read_log_stream(spark, f"{scratch}/log", 1), counter, f"{out}/_cp")
    second.awaitTermination()
    for b, want in enumerate(WANT):
        assert _counts(spark, out, b) == want
    labels = stream.read_all_batches(spark, out, stream.LABELS).collect()
    assert len(labels) == len({(r.shard, r.seq) for r in labels}) == 8


def test_result_does_not_depend_on_batch_cuts(spark, model, scratch):
    write_log(spark, f"{scratch}/log")
    results = []
    for per_trigger, name in [(1, "one"), (3, "all")]:
        out = f"{scratch}/{name}"
        q = stream.start_topic_counts(
            read_log_stream(spark, f"{scratch}/log", per_trigger), _counter(model, out), f"{out}/_cp"
        )
        q.awaitTermination()
        results.append({r.topic: r.n_messages for r in stream.read_latest(spark, out, stream.COUNTS).collect()})
    assert results[0] == results[1] == WANT[-1]


def test_progress_rows(spark, model, scratch):
    write_log(spark, f"{scratch}/log")
    out = f"{scratch}/out"
    q = stream.start_topic_counts(read_log_stream(spark, f"{scratch}/log", 1), _counter(model, out), f"{out}/_cp")
    q.awaitTermination()
    rows = stream.read_all_batches(spark, out, stream.PROGRESS).orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == [0, 1, 2]
    assert [r.num_input_rows for r in rows] == [3, 3, 2]


def test_preview_logs_the_first_labels(spark, model, scratch, caplog):
    write_log(spark, f"{scratch}/log")
    out = f"{scratch}/out"
    counter = stream.TopicCounter(model, STOP_WORDS, out, top_k=2, min_total=2, top_n=3, preview=2)
    with caplog.at_level("INFO", logger="lexitide.streaming"):
        q = stream.start_topic_counts(read_log_stream(spark, f"{scratch}/log", 1), counter, f"{out}/_cp")
        q.awaitTermination()
    lines = [r.getMessage() for r in caplog.records if r.name == "lexitide.streaming"]
    assert len(lines) == 6
    assert lines[0].startswith("batch 0:")

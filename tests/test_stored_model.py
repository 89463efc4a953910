"""The versioned model store, updates of a stored model, and streams that run on one."""

from __future__ import annotations

import datetime as dt
import json
import os
import signal
import subprocess
import sys
import time

import pytest
from fixtures import CORPUS, MESSAGES, STOP_WORDS, payload

from lexitide.operators import training
from lexitide.plans.model import TopicModel
from lexitide.session import matching_paths, stash, temporary_tables
from lexitide.sources import model_store
from lexitide.sources.messages import LINE_SCHEMA, LOG_SCHEMA
from lexitide.streaming import counts, files, hours, switching

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def corpus(spark, rows):
    return spark.createDataFrame([(str(i), t, b) for i, (t, b) in enumerate(rows)], "id string, subreddit string, body string")


def publish(spark, rows, place):
    model = TopicModel.fit(corpus(spark, rows), STOP_WORDS)
    return model_store.publish_model(model.totals, training.index_json(model.postings), place)


def postings(model):
    return {(r.word, r.topic): (r.n, r.total, round(r.tf, 12), r.df, round(r.idf, 12)) for r in model.postings.collect()}


def test_readers_get_one_whole_fit(spark, scratch):
    first = publish(spark, CORPUS[:3], scratch)
    old_totals, old_index = model_store.read_model(spark, scratch)
    # A fit that is being written, and one that was broken off, have no marker yet.
    model_store.write_totals(old_totals.selectExpr("'half' AS topic", "word_count AS total"), f"{scratch}/versions/broken/totals")
    assert model_store.current_version(spark, scratch) == first
    second = publish(spark, CORPUS, scratch)
    assert model_store.versions(spark, scratch) == [first, second]
    totals, index = model_store.read_model(spark, scratch)
    assert {r.subreddit for r in totals.collect()} == {t for t, _ in CORPUS}
    assert {r.word for r in index.collect()} > {r.word for r in old_index.collect()}  # who has the old one keeps it


def test_no_model_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        model_store.read_model(spark, scratch)


@pytest.mark.parametrize("cut", [0, 2, len(CORPUS)])
def test_an_update_equals_one_fit_over_all(spark, scratch, cut):
    publish(spark, CORPUS[:cut], scratch)
    updated = TopicModel.updated(*model_store.read_model(spark, scratch), corpus(spark, CORPUS[cut:]), STOP_WORDS)
    whole = TopicModel.fit(corpus(spark, CORPUS), STOP_WORDS)
    assert postings(updated) == postings(whole)
    assert sorted(updated.totals.collect()) == sorted(whole.totals.collect())


def test_temporary_tables_go_and_others_stay(spark):
    kept = stash(spark.range(3), "kept")
    with temporary_tables(spark):
        gone = stash(spark.range(3), "gone").inputFiles()
        with temporary_tables(spark):
            inner = stash(spark.range(3), "inner").inputFiles()
        assert not matching_paths(spark, inner[0]) and matching_paths(spark, gone[0])
    assert not matching_paths(spark, gone[0]) and kept.count() == 3


def write_log(spark, folder, ids, start=0, times=None):
    text = dict(MESSAGES)
    times = times or [None] * len(ids)
    rows = [(0, start + n, times[n], None, payload(i, text[i]), "twitter") for n, i in enumerate(ids)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("sum_every", [1, 2, 100])
def test_late_records_count_in_their_own_hour(spark, scratch, sum_every):
    at = lambda hour, minute: dt.datetime(2017, 2, 3, hour, minute)
    model = TopicModel.fit(corpus(spark, CORPUS), STOP_WORDS)
    best = {1: "space", 2: "tiny", 5: "tiny", 6: "cooking"}
    log = [([1, 2], [at(9, 59), at(10, 0)]), ([6, 5], [at(10, 30), at(12, 1)]), ([2, 3, 2], [at(9, 0), at(9, 1), at(10, 59)])]
    counter = hours.HourCounter(model, STOP_WORDS, f"{scratch}/out", sum_every=sum_every)
    for n, (ids, times) in enumerate(log):
        write_log(spark, f"{scratch}/log{n}", ids, times=times)
        for _ in range(2):  # a batch that is run again changes nothing
            counter(spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/log{n}"), n)
    got = {(r.hour.hour, r.topic): (r.n_messages, r.change, r.rank) for r in hours.trends(hours.hour_counts(spark, f"{scratch}/out")).collect()}
    assert best[2] == "tiny" and got == {
        (9, "space"): (1, 1, 1),
        (9, "tiny"): (1, 1, 2),
        (10, "tiny"): (2, 1, 1),
        (10, "cooking"): (1, 1, 2),
        (12, "tiny"): (1, 1, 1),  # nothing at 11, so all of it is change
    }


def test_each_record_gets_the_model_of_its_time(spark, scratch):
    """A late record gets the earlier model, and a new counter goes on with the same switches."""
    day = lambda number: dt.datetime(2017, 2, number, tzinfo=dt.timezone.utc)
    out, models = f"{scratch}/out", f"{scratch}/model"
    old = publish(spark, CORPUS, models)
    switching.switch_model(spark, out, old)

    def count(number, ids, days):
        write_log(spark, f"{scratch}/log{number}", ids, times=[day(d) for d in days])
        for _ in range(2):  # a batch that is run again changes nothing
            counter = switching.SwitchingCounter(models, STOP_WORDS, out, sum_every=2)
            counter(spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/log{number}"), number)

    count(0, [1, 2], [3, 4])
    new = publish(spark, [("other", "rocket orbit bread"), ("unused", "nothing")], models)
    with pytest.raises(ValueError, match="already counted"):
        switching.switch_model(spark, out, new, day(4))
    switching.switch_model(spark, out, new, day(5))
    with pytest.raises(ValueError, match="later than"):
        switching.switch_model(spark, out, old, day(5))
    count(1, [1, 1], [5, 4])
    count(2, [1, 3], [6, 6])
    got = {(r.version, r.topic): r.n_messages for r in switching.counts_by_model(spark, models, out).collect()}
    assert {key: n for key, n in got.items() if n} == {(old, "space"): 2, (old, "tiny"): 1, (new, "other"): 2}
    assert (new, "unused") in got and (old, "cooking") in got


def test_lines_count_for_their_file_however_they_arrive(spark, scratch):
    model = TopicModel.fit(corpus(spark, CORPUS), STOP_WORDS)
    text = dict(MESSAGES)
    line = lambda i, lang="en": json.dumps({"text": json.loads(payload(i, text[i]))["text"], "lang": lang})
    portions = [[("a", 1, line(1)), ("b", 1, line(1)), ("a", 2, "{")], [("a", 3, line(1)), ("b", 2, line(2)), ("b", 3, line(1, "de"))], []]
    for number, rows in enumerate(portions):
        files.FileCounter(model, STOP_WORDS, f"{scratch}/out")(spark.createDataFrame(rows, LINE_SCHEMA), number)
    got = {tuple(r) for r in files.file_counts(spark, f"{scratch}/out").collect()}
    assert got == {("a", "space", 2), ("b", "space", 1), ("b", "tiny", 1)}


def test_replaced_snapshots_are_deleted_and_the_newest_stay(spark, scratch):
    model = TopicModel.fit(corpus(spark, CORPUS), STOP_WORDS)
    write_log(spark, f"{scratch}/log", [1, 2])
    counter = counts.TopicCounter(model, STOP_WORDS, f"{scratch}/out", write_labels=False, keep_seconds=0)
    for batch in range(4):
        counter(spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/log"), batch)
    assert counts.committed_batches(spark, f"{scratch}/out", counts.LEADERBOARD) == [2, 3]
    assert counts.read_board(spark, f"{scratch}/out").first().n_messages == 4


def command(*args, **more):
    env = {**os.environ, "PYTHONPATH": REPO, "SPARK_LOCAL_IP": "127.0.0.1", "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false --master local[2] pyspark-shell"}
    return subprocess.Popen([sys.executable, "-m", "lexitide", *args], env=env, stdout=subprocess.PIPE, text=True, **more)


def test_a_stream_keeps_its_model_over_a_restart(spark, scratch):
    """Run the stream as its own process, publish another model, start it again, and read it from a third."""
    first = publish(spark, CORPUS, f"{scratch}/model")
    spark.createDataFrame([(w,) for w in STOP_WORDS], "word string").write.parquet(f"{scratch}/stop_words")
    write_log(spark, f"{scratch}/log", [1, 2, 6])
    args = ["stream", "--model", f"{scratch}/model", "--stop-words", f"{scratch}/stop_words", "--log", f"{scratch}/log", "--out", f"{scratch}/out"]

    def wait_for(batches):
        until = time.monotonic() + 240
        while len(counts.committed_batches(spark, f"{scratch}/out", counts.PROGRESS)) < batches:
            assert running.poll() is None and time.monotonic() < until
            time.sleep(1)

    running = command(*args, "--every", "1 second")
    wait_for(1)
    write_log(spark, f"{scratch}/log", [1], start=3)  # arrives while the stream runs
    wait_for(2)
    running.send_signal(signal.SIGTERM)
    assert running.wait(60) == 0

    publish(spark, [("other", "rocket orbit bread")], f"{scratch}/model")
    write_log(spark, f"{scratch}/log", [2], start=4)
    assert command(*args, "--drain").wait(240) == 0
    assert [p.rsplit("/", 1)[1] for p in matching_paths(spark, f"{scratch}/out/model/*")] == [first]

    lines = command("board", "--snapshots", f"{scratch}/out", "--skip", "1").communicate(timeout=240)[0]
    assert [json.loads(line) for line in lines.splitlines() if line.startswith("{")] == [
        {"rank": 2, "topic": "tiny", "n_messages": 2},
        {"rank": 3, "topic": "cooking", "n_messages": 1},
        {"rank": 4, "topic": "quiet", "n_messages": 0},
    ]

"""Jobs whose output is a JSON document or a map, checked against the row forms."""

from __future__ import annotations

import json
import math
import os

import pytest
from compare import duck

from lexitide.plans import jobs
from lexitide.plans.sql_statements import FITTED_POSTINGS_SQL, LEADERBOARD_SQL, ZERO_FILLED_COUNTS_SQL


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def postings(tables):
    return {(w, t): tf for w, t, _, _, tf, _, _ in duck(tables, FITTED_POSTINGS_SQL)}


def test_index_write_holds_exactly_the_fitted_maps(spark, tables, postings):
    rows = jobs.index_write_job(spark, tables).collect()
    got = {}
    for r in rows:
        for topic, tf in json.loads(r.counts).items():
            got[(r.word, topic)] = tf
    assert set(got) == set(postings)
    for k, v in postings.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)
    assert len(rows) == len({w for w, _ in postings})


def test_inverted_index_maps(spark, tables, postings):
    got = {}
    for r in jobs.inverted_index_job(spark, tables).collect():
        for topic, tf in r.topic_tf.items():
            got[(r.word, topic)] = tf
    assert set(got) == set(postings)


def test_totals_write_leaves_no_earlier_topic(spark, tables):
    stored = {r.subreddit for r in jobs.totals_write_job(spark, tables).collect()}
    corpus_topics = {r.subreddit for r in jobs.comments(spark, tables).where("subreddit is not null").collect()}
    assert stored == corpus_topics


def test_counts_snapshot_export(spark, tables):
    row = jobs.counts_snapshot_export_job(spark, tables).first()
    assert row.category == "tweet_count"
    assert json.loads(row.content) == dict(duck(tables, ZERO_FILLED_COUNTS_SQL))


def test_leaderboard_snapshot_export(spark, tables):
    row = jobs.leaderboard_snapshot_export_job(spark, tables).first()
    assert row.category == "tweet_count_web"
    assert json.loads(row.content) == {t: n for _, t, n in duck(tables, LEADERBOARD_SQL)}


def test_stream_batch_snapshots_and_preview(spark, tables):
    snaps = jobs.stream_batch_snapshots_job(spark, tables).collect()
    assert {r.batch_id for r in snaps} == {0}
    preview = jobs.label_preview_job(spark, tables).collect()
    assert 0 < len(preview) <= 10
    progress = jobs.stream_progress_job(spark, tables).collect()
    assert sum(r.num_input_rows for r in progress) == spark.read.parquet(f"{tables}/message_log.parquet").count()

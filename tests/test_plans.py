"""Shape of the physical plans: no Python evaluation, no all-pairs joins, pruned scans."""

from __future__ import annotations

import os

import pytest

from lexitide.plans import jobs

SLOW_PATH_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]
ALL_PAIRS_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        jobs.classify_messages_job,
        jobs.classify_stored_model_job,
        jobs.fit_topic_model_job,
        jobs.ingest_reject_counts_job,
        jobs.corpus_validation_job,
        jobs.ranked_feed_job,
        jobs.holdout_accuracy_job,
    ],
)
def test_no_python_and_no_all_pairs(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in SLOW_PATH_NODES + ALL_PAIRS_NODES:
        assert node not in plan, node


def test_training_scan_reads_only_topic_and_text(spark, tables):
    plan = jobs.topic_totals_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<body:string,subreddit:string>" in plan
    assert "PushedFilters: [IsNotNull(subreddit)]" in plan


def test_small_model_is_broadcast_to_the_scoring_join(spark, tables):
    plan = _plan(jobs.tfidf_scores_job(spark, tables))
    assert "BroadcastHashJoin" in plan

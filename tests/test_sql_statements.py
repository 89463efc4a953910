"""Every job against its DuckDB statement, on tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck

from lexitide.plans import jobs
from lexitide.plans.sql_statements import ORACLE_SQL

JOB_NAMES = sorted(name for name in ORACLE_SQL if hasattr(jobs, f"{name}_job"))

# The smallest scale gets the classification jobs too, for a second data set.
SMALL_SCALE = [
    "classify_messages",
    "classify_stored_model",
    "classify_with_size_gate",
    "holdout_accuracy",
    "ingest_reject_counts",
    "fit_topic_model",
    "stream_topic_counts",
]


def _check(spark, tables, name):
    got = [tuple(r) for r in getattr(jobs, f"{name}_job")(spark, tables).collect()]
    want = duck(tables, ORACLE_SQL[name])
    problems = diff(got, want)
    assert not problems, problems


def test_every_statement_has_a_job():
    missing = [n for n in ORACLE_SQL if not hasattr(jobs, f"{n}_job")]
    assert set(missing) <= {"corpus_scan", "stream_restart_counts"}


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_statement_on_odd_tables(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)


@pytest.mark.parametrize("name", SMALL_SCALE)
def test_job_matches_statement_on_smallest_scale(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.001"), name)

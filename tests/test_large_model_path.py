"""Models and topic tables that are too big to broadcast, and word sets with very many records."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from compare import diff, duck

from lexitide.operators import scoring, training
from lexitide.plans import jobs
from lexitide.plans.sql_statements import ORACLE_SQL


AUTO_BROADCAST = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_POSTINGS", 0)
    monkeypatch.setattr(training, "MAX_BROADCAST_TOPICS", 0)
    old = {k: spark.conf.get(k, None) for k in AUTO_BROADCAST}
    for k in AUTO_BROADCAST:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


LARGE = ["classify_messages", "topic_scale_classify", "top_k_candidates", "tfidf_scores", "message_postings", "best_topic"]


def test_blocks_make_few_copies():
    sets = scoring.WordSets(None, 10_000, 80_000, 1, 400_000_000)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring.WordSets, "partitions", 800)
        groups = scoring.block_counts(sets, 5_000_000, 36_000)
        assert groups == (4, 224)
        assert scoring.block_counts(sets, 5_000_000, 3) == (267, 3)
        assert scoring.block_counts(sets, 1, 36_000) == (800, 1)


def test_a_common_word_meets_its_topics_in_many_places(spark, monkeypatch):
    """One word in every set and every topic: no block holds more than its share."""
    monkeypatch.setattr(scoring, "FANOUT_ROWS_PER_PARTITION", 1_000)
    words = [["all", f"w{i}"] for i in range(300)]
    rows = spark.createDataFrame([(w, 1) for w in words], "words array<string>, n_records long")
    sets = scoring.WordSets(rows.select(*scoring.set_key_columns(), "words", "n_records"), 300, 600, 1, 60_000)
    post = spark.range(200).select(scoring.F.lit("all").alias("word"), scoring.F.col("id").cast("int").alias("topic_id"))
    met = scoring._in_blocks(sets, post, 200, 200)
    assert met.count() == met.distinct().count() == 60_000
    sizes = [r["count"] for r in met.groupBy(*scoring.BLOCK).count().collect()]
    assert len(sizes) > 50 and max(sizes) < 3_000


@pytest.mark.parametrize("name", ["classify_messages", "tfidf_scores", "message_postings"])
def test_records_of_a_heavy_set_are_dealt_out(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(scoring, "JOIN_BACK_ROWS", 2)
    tables = os.path.join(data_root, "sf0.001")
    got = [tuple(r) for r in getattr(jobs, f"{name}_job")(spark, tables).collect()]
    assert not diff(got, duck(tables, ORACLE_SQL[name]))


@pytest.mark.parametrize("name", [*LARGE, "classify_stored_model", "zero_filled_counts"])
def test_large_model_path_gives_the_same_rows(spark, data_root, no_broadcast, name):
    tables = os.path.join(data_root, "odd")
    df = getattr(jobs, f"{name}_job")(spark, tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    got = [tuple(r) for r in df.collect()]
    assert not diff(got, duck(tables, ORACLE_SQL[name]))


@pytest.mark.parametrize("name", ["classify_messages", "best_topic", "top_k_candidates"])
def test_best_candidates_need_no_row_for_each_posting(spark, data_root, no_broadcast, monkeypatch, name):
    monkeypatch.setattr(scoring, "_in_blocks", None)
    monkeypatch.setattr(scoring, "POSTINGS_PER_TASK", 500)
    monkeypatch.setattr(scoring, "SETS_PER_ROW", 3)
    tables = os.path.join(data_root, "sf0.001")
    got = [tuple(r) for r in getattr(jobs, f"{name}_job")(spark, tables).collect()]
    assert not diff(got, duck(tables, ORACLE_SQL[name]))


@pytest.mark.parametrize("low", [-3, 0, 1])
def test_best_topics_of_posting_arrays(low):
    """Many ties, and scores of 0 and less, against sums in plain Python."""
    draw = np.random.default_rng(low + 3)
    lists = [
        [{"topic_id": int(t) * 3, "weight": float(draw.integers(low, 4))} for t in draw.permutation(400)[:n]]
        for n in (400, 250, 30, 3)
    ]
    kind = pa.list_(pa.struct([("topic_id", pa.int32()), ("weight", pa.float64())]))
    arrays = scoring.PostingArrays(pa.chunked_array([["a", "b", "c", "d"]]), pa.chunked_array([pa.array(lists, kind)]))
    for words in ([0], [1, 2], [0, 1, 2, 3], [2], [3]):
        sums = {}
        for posting in (p for w in words for p in lists[w]):
            sums[posting["topic_id"]] = sums.get(posting["topic_id"], 0) + posting["weight"]
        wanted = sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:10]
        ids, scores = arrays.best(np.array(words), 10, 1e12)
        assert list(zip(ids.tolist(), scores.tolist())) == wanted


def test_a_known_bound_spares_reading_all_postings(monkeypatch):
    """The best topics of several sets, ties included, without the sums over every topic."""
    draw = np.random.default_rng(5)
    n_topics, names = 3_000, ["a", "b", "c", "d"]
    sizes = draw.integers(1, 200, n_topics)
    lists = [[{"topic_id": int(t), "weight": 1.0 / int(sizes[t])} for t in draw.permutation(n_topics)[:n]] for n in (3_000, 2_000, 900, 40)]
    kind = pa.list_(pa.struct([("topic_id", pa.int32()), ("weight", pa.float64())]))
    arrays = scoring.PostingArrays(pa.chunked_array([names]), pa.chunked_array([pa.array(lists, kind)]))
    sets = [[0, 1], [0, 1, 2, 3], [], [2], [1, 3]]
    alone = [arrays.best(np.array(words), 10, 1e12) if words else ([], []) for words in sets]
    arrays.sort()
    rows, words = np.repeat(np.arange(5), [len(s) for s in sets]), np.array([w for s in sets for w in s])
    least = np.array([scores[-1] if len(scores) else -np.inf for _, scores in alone]) - 2e-12

    def got():
        return [(r, t, round(float(s), 12)) for r, t, s in zip(*arrays.best_of_sets(words, rows, 10, 1e12, least))]

    wanted = [(n, t, round(float(s), 12)) for n, (ids, scores) in enumerate(alone) for t, s in zip(ids, scores)]
    with monkeypatch.context() as patch:
        patch.setattr(arrays, "best", None)
        assert got() == wanted
    least[[0, 3]] = -np.inf  # no bound is known for these two
    assert sorted(got()) == sorted(wanted)


def test_sorted_postings_give_the_same_labels(spark, data_root, no_broadcast, monkeypatch):
    monkeypatch.setattr(scoring, "SORT_FROM", 0)
    monkeypatch.setattr(scoring, "POSTINGS_PER_TASK", 2_000)
    tables = os.path.join(data_root, "sf0.001")
    got = [tuple(r) for r in jobs.top_k_candidates_job(spark, tables).collect()]
    assert not diff(got, duck(tables, ORACLE_SQL["top_k_candidates"]))


def test_groups_of_topics_leave_out_what_cannot_win(spark, monkeypatch):
    """The rows to rank don't grow with the number of groups, and a negative weight switches the bound off."""
    monkeypatch.setattr(scoring, "POSTINGS_PER_TASK", 20)
    rows = spark.createDataFrame([(["a", "b"], 1), (["a", "c"], 1)], "words array<string>, n_records long")
    rows = rows.select(*scoring.set_key_columns(), "words", "n_records")
    weights = [("a", t, t / 1000) for t in range(1000)] + [("b", 5, 2.0), ("c", 999, -0.5)]
    post = spark.createDataFrame(weights, "word string, topic_id int, weight double")
    found = scoring._best_scores(scoring.WordSets(rows, 2, 4, 1, 2_002), post, len(weights), 12, 10)
    by_set = {tuple(r.words): (r.set_h1, r.set_h2) for r in rows.collect()}
    got = {words: [r for r in found.collect() if (r.set_h1, r.set_h2) == key] for words, key in by_set.items()}
    best = {words: sorted(rows, key=lambda r: -r.score)[:10] for words, rows in got.items()}
    assert len(got["a", "b"]) <= 20
    assert [r.topic_id for r in best["a", "b"]] == [5, *range(999, 990, -1)]
    assert [r.topic_id for r in best["a", "c"]] == [*range(998, 988, -1)]

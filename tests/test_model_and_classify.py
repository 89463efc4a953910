from __future__ import annotations

import math

import pytest
from fixtures import (
    BEST,
    BEST_TF,
    CORPUS,
    GATED,
    MESSAGES,
    SCORES,
    STOP_WORDS,
    TF,
    TIE_CORPUS,
    TIE_LABELS,
    TOTALS,
)

from lexitide.functions.json import author_id
from lexitide.operators import ranking, scoring, training
from lexitide.plans.jobs import median_total
from lexitide.plans.messages import text_messages
from lexitide.plans.model import TopicModel


def _corpus(spark, rows):
    return spark.createDataFrame([(str(i), t, b) for i, (t, b) in enumerate(rows)], "id string, subreddit string, body string")


@pytest.fixture(scope="module")
def model(spark):
    return TopicModel.fit(_corpus(spark, CORPUS), STOP_WORDS)


@pytest.fixture(scope="module")
def messages(spark):
    df = spark.createDataFrame(MESSAGES, "id bigint, text string")
    return text_messages(df, "text", STOP_WORDS)


def test_totals_keep_zero_topics(model):
    got = {r.topic: r.total for r in model.totals.collect()}
    assert got == TOTALS
    assert model.n_topics == 4


def test_postings_tf_df_idf(model):
    rows = model.postings.collect()
    assert len(rows) == 12
    df = {}
    for r in rows:
        assert math.isclose(r.tf, TF[(r.word, r.topic)], rel_tol=1e-12)
        df[r.word] = r.df
        assert math.isclose(r.idf, math.log(4 / r.df), rel_tol=1e-12)
    assert df["day"] == 3 and df["rocket"] == 2 and df["bread"] == 1


def test_topic_ids_follow_name_order(model):
    rows = sorted(model.topics.collect(), key=lambda r: r.topic_id)
    assert [r.topic for r in rows] == sorted(TOTALS)
    assert [r.topic_id for r in rows] == [1, 2, 3, 4]


def test_candidate_scores(model, messages):
    rows = scoring.candidate_scores(messages, model, ["id"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.id, {})[r.topic] = r.score
    assert set(got) == set(SCORES)
    for i, want in SCORES.items():
        assert set(got[i]) == set(want)
        for t, s in want.items():
            assert abs(got[i][t] - s) < 5e-7


@pytest.mark.parametrize("setting", sorted(GATED))
def test_rank_before_gate(model, messages, setting):
    top_k, min_total = setting
    rows = scoring.classify(messages, model, ["id"], top_k=top_k, min_total=min_total).collect()
    got = {r.id: (r.topic if r.status == "matched" else r.status) for r in rows}
    assert got[3] == "no_tokens"
    assert got[4] == "no_candidates"
    for i, want in GATED[setting].items():
        assert got[i] == want, (setting, i)
    assert len(rows) == len(MESSAGES)
    for r in rows:
        assert (r.topic is not None) == (r.status == "matched")
        assert (r.score is not None) == (r.status == "matched")


def test_best_topic_without_gate(model, messages):
    rows = scoring.best_topic(messages, model, ["id"]).collect()
    got = {r.id: r.topic for r in rows}
    assert {i: got[i] for i in BEST} == BEST
    assert got[3] is None and got[4] is None


def test_tf_weighting_changes_the_winner(model, messages):
    rows = scoring.classify(messages, model, ["id"], top_k=1, min_total=-1, weighting="tf").collect()
    got = {r.id: r.topic for r in rows}
    assert {i: got[i] for i in BEST_TF} == BEST_TF


def test_top_candidates_keep_zero_total_topics_in_place(spark):
    corpus = _corpus(spark, CORPUS + [("empty", "the of and")])
    m = TopicModel.fit(corpus, STOP_WORDS)
    msgs = text_messages(spark.createDataFrame([(1, "rocket orbit")], "id bigint, text string"), "text", STOP_WORDS)
    rows = scoring.top_candidates(msgs, m, ["id"], top_k=10).orderBy("rank").collect()
    assert [r.topic for r in rows] == ["space", "tiny"]
    assert [r.rank for r in rows] == [1, 2]
    assert m.n_topics == 5


def test_ties_break_by_topic_name(spark):
    m = TopicModel.fit(_corpus(spark, TIE_CORPUS), STOP_WORDS)
    texts = list(TIE_LABELS)
    msgs = text_messages(spark.createDataFrame(list(enumerate(texts)), "id bigint, text string"), "text", STOP_WORDS)
    rows = scoring.classify(msgs, m, ["id"], top_k=2, min_total=0).collect()
    got = {texts[r.id]: r.topic for r in rows}
    assert got == TIE_LABELS


def test_repeated_messages_keep_their_rows(model, spark):
    df = spark.createDataFrame([(1, "rocket"), (1, "rocket"), (2, "rocket")], "id bigint, text string")
    rows = scoring.classify(text_messages(df, "text", STOP_WORDS), model, ["id"], top_k=2, min_total=2).collect()
    assert sorted(r.id for r in rows) == [1, 1, 2]
    assert {r.topic for r in rows} == {"space"}


def test_term_frequency_sums_to_one_per_topic(model):
    sums = {}
    for r in model.postings.collect():
        sums[r.topic] = sums.get(r.topic, 0.0) + r.tf
    for t, s in sums.items():
        assert math.isclose(s, 1.0, rel_tol=1e-12), t


def test_inverted_index_maps(model):
    rows = {r.word: r.topic_tf for r in training.inverted_index(model.postings).collect()}
    assert set(rows["day"]) == {"cooking", "space", "tiny"}
    assert math.isclose(rows["bread"]["cooking"], 2 / 6)


def test_topic_top_terms(model):
    rows = training.topic_top_terms(model.postings, 2).collect()
    got = {(r.topic, r.rank): r.word for r in rows}
    assert got[("space", 1)] == "launch" and got[("space", 2)] == "rocket"
    assert got[("cooking", 1)] == "bread" and got[("cooking", 2)] == "bake"
    assert "quiet" not in {r.topic for r in rows}


def test_median_total_of_an_even_number_of_topics(model):
    assert median_total(model) == 4.0


def test_hot_payload_and_hot_topic_keep_exact_counts(spark):
    # made-up skewed input: one topic holds most documents, one message a third of the rows
    corpus = [("hot", "rocket launch day")] * 300 + [("cold", "bread soup day"), ("mild", "orbit day")]
    m = TopicModel.fit(_corpus(spark, corpus), STOP_WORDS)
    texts = ["rocket launch"] * 1000 + ["bread soup"] * 10 + ["orbit"] * 5 + [f"zebra{i}" for i in range(1985)]
    msgs = text_messages(spark.createDataFrame(list(enumerate(texts)), "id bigint, text string"), "text", STOP_WORDS)
    labels = scoring.classify(msgs, m, ["id"], top_k=10, min_total=0)
    counts = {r.topic: r.n_messages for r in ranking.zero_filled_counts(m.totals, labels, m.n_topics).collect()}
    assert counts == {"hot": 1000, "cold": 10, "mild": 5}
    assert labels.count() == len(texts)


def test_author_ids_are_whole_numbers(spark):
    cases = [('{"user":{"id":7}}', 7), ('{"user":{"id":-7, "x":1}}', -7), ('{"user":{"id":"7"}}', None), ('{"user":{"id":7.0}}', None)]
    cases += [('{"user":{"id":9223372036854775808}}', None), ('{"user":7}', None), ('{"id":7}', None), ('{"user":{"id":7', None), (None, None)]
    rows = spark.createDataFrame(cases, "text string, want long")
    assert all(r.got == r.want for r in rows.select("want", author_id("text").alias("got")).collect())


@pytest.mark.parametrize("best", [(1, 0), (2, 2)])
def test_label_rule_is_tuned_by_correct_labels(spark, model, best):
    """Labels as in ``GATED`` and ``BEST``: with (2, 2), message 2 is about space and 5 about cooking."""
    truth = {(1, 0): ["space", "tiny", "tiny", "cooking"], (2, 2): ["space", "space", "cooking", "cooking"]}[best]
    text = dict(MESSAGES)
    rows = [(text[i], t) for i, t in zip((1, 2, 5, 6), truth)] + [("zebra", "space"), ("the", "space")]
    messages = text_messages(spark.createDataFrame(rows, "text string, truth string"), "text", STOP_WORDS)
    got = {(r.top_k, r.min_total): r for r in scoring.rule_outcomes(messages, model, "truth", [1, 2], [0, 2]).collect()}
    assert [k for k, r in got.items() if r.best] == [best] and got[best].n_correct == 4
    assert {k: (r.n_rows, r.n_matched) for k, r in got.items()} == {(1, 0): (6, 4), (1, 2): (6, 2), (2, 0): (6, 4), (2, 2): (6, 4)}

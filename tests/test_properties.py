"""Properties of the model and the analyzers over generated inputs."""

from __future__ import annotations

import math
import random

from fixtures import STOP_WORDS
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexitide.functions import message_words
from lexitide.operators import scoring
from lexitide.plans.messages import text_messages
from lexitide.plans.model import TopicModel

VOCAB = ["rocket", "the", "day", "and", "bread", "Soup", "naïve", "x1", "42", "of", "😀", "launch", "is"]
TOPICS = ["a", "B", "c c", "é"]

texts = st.lists(st.sampled_from(VOCAB), min_size=0, max_size=8).map(" ".join)
corpora = st.lists(st.tuples(st.sampled_from(TOPICS), texts), min_size=1, max_size=12)

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(corpus=corpora)
def test_model_invariants(spark, corpus):
    rows = [(str(i), t, b) for i, (t, b) in enumerate(corpus)]
    df = spark.createDataFrame(rows, "id string, subreddit string, body string")
    model = TopicModel.fit(df, STOP_WORDS)
    totals = {r.topic: r.total for r in model.totals.collect()}
    assert set(totals) == {t for t, _ in corpus}
    assert model.n_topics == len(totals)
    tf_sum = {}
    for p in model.postings.collect():
        assert 0 < p.tf <= 1
        assert 1 <= p.df <= model.n_topics
        assert p.idf >= 0
        tf_sum[p.topic] = tf_sum.get(p.topic, 0.0) + p.tf
    for t, total in totals.items():
        if total > 0:
            assert math.isclose(tf_sum[t], 1.0, rel_tol=1e-9)
        else:
            assert t not in tf_sum


@SLOW
@given(messages=st.lists(texts, min_size=1, max_size=20), seed=st.integers(0, 1000))
def test_word_order_and_repeats_do_not_change_message_words(spark, messages, seed):
    rnd = random.Random(seed)
    rows = []
    for i, text in enumerate(messages):
        parts = text.split(" ")
        shuffled = parts + parts[: rnd.randint(0, len(parts))]
        rnd.shuffle(shuffled)
        rows.append((i, text, " ".join(shuffled)))
    df = spark.createDataFrame(rows, "i int, a string, b string")
    out = df.select(message_words("a", STOP_WORDS).alias("wa"), message_words("b", STOP_WORDS).alias("wb")).collect()
    for r in out:
        assert r.wa == r.wb
        assert r.wa == sorted(set(r.wa))


@SLOW
@given(corpus=corpora, messages=st.lists(texts, min_size=1, max_size=15))
def test_one_outcome_per_message(spark, corpus, messages):
    rows = [(str(i), t, b) for i, (t, b) in enumerate(corpus)]
    model = TopicModel.fit(spark.createDataFrame(rows, "id string, subreddit string, body string"), STOP_WORDS)
    msgs = text_messages(spark.createDataFrame(list(enumerate(messages)), "id bigint, text string"), "text", STOP_WORDS)
    labels = scoring.classify(msgs, model, ["id"], top_k=3, min_total=0).collect()
    assert sorted(r.id for r in labels) == list(range(len(messages)))
    totals = {r.topic: r.total for r in model.totals.collect()}
    for r in labels:
        assert r.status in scoring.STATUSES
        if r.status == "matched":
            assert totals[r.topic] > 0

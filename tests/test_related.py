from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lexitide.operators import related
from lexitide.sources.corpus import COMMENT_SCHEMA


def brute_force(entries, top_n):
    common = defaultdict(int)
    for feature, a, x in entries:
        for other, b, y in entries:
            if feature == other and a != b:
                common[a, b] += x * y
    best = defaultdict(list)
    for (a, b), n in common.items():
        if n > 0:
            best[a].append((-n, b))
    return {(a, place, b, -n) for a, found in best.items() for place, (n, b) in enumerate(sorted(found)[:top_n], 1)}


@pytest.mark.parametrize("topics_per_part", [1, 7, 2000])
def test_closest_topics_equal_all_pairs_however_they_are_dealt(spark, monkeypatch, topics_per_part):
    """One feature belongs to all topics; weights may be negative, and many sums tie."""
    monkeypatch.setattr(related, "TOPICS_PER_PART", topics_per_part)
    draw = random.Random(5)
    entries = [("common", t, 1) for t in range(1, 31)]
    entries += [(f"f{f}", t, draw.choice([-1, 1, 2])) for f in range(12) for t in draw.sample(range(1, 31), f)]
    df = spark.createDataFrame(entries, "feature string, topic_id int, weight bigint")
    got = related.closest_topics(df, 30, top_n=4, precision=0).select("topic_id", "rank", "other_id", "common").collect()
    assert {tuple(r) for r in got} == brute_force(entries, 4) and len(got) == len(set(got))


def test_every_pair_of_parts_has_a_partition_of_its_own(spark):
    topics = "array(named_struct('topic_id', id, 'weight', 1))"
    features = spark.sql(f"SELECT array_agg(named_struct('part', id, 'topics', {topics})) AS parts FROM range(9)")
    dealt = related._dealt(features, 9)
    assert dealt.groupBy(related.F.spark_partition_id()).count().where("count = 1").count() == 45


def test_parts_grow_with_the_work_and_the_topics():
    assert related.part_count(0, 0, 8) == 4
    assert related.part_count(10**12, 30_000, 8) == 317  # 50,000 blocks
    assert related.part_count(0, 100_000, 8) == 50


def test_audience_overlap_counts_authors_once_and_leaves_out_removed_accounts(spark):
    rows = [("ann", "a"), ("ann", "a"), ("ann", "b"), ("bob", "a"), ("Ann", "b"), ("[deleted]", "a"), ("[deleted]", "c"), ("ann", None)]
    comments = spark.createDataFrame(rows, "author string, subreddit string")
    got = {tuple(r) for r in related.audience_overlap(comments).collect()}
    assert got == {("a", 1, "b", 1, 0.5), ("b", 1, "a", 1, 0.5)}
    assert related.audience_overlap(spark.createDataFrame([], COMMENT_SCHEMA)).count() == 0

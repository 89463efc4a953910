"""Topics that have something in common: a similar vocabulary, or the same authors.

Both are sums over what two topics share (words or authors, called features here), so
one operator finds them: ``closest_topics`` multiplies the weights that two topics give
a feature, sums over all features, and keeps each topic's best partners.

The topics are dealt into parts.  Every pair of parts is a block, and a feature goes to
the blocks in which it has topics, with these topics only.  A block sums and ranks its
pairs of topics by itself, and only its best are shuffled again.  So a word that every
topic has is spread over all blocks, an author of one topic goes nowhere, and no feature
is left out.  A feature is one row for each of its topics, which bounds every row here by
the number of topics, however large the corpus is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitide.operators.ranking import sequential_rank
from lexitide.operators.scoring import score_key
from lexitide.operators.training import MAX_BROADCAST_TOPICS
from lexitide.plans.model import TopicModel
from lexitide.session import stash

PRODUCTS_PER_BLOCK = 20_000_000
TOPICS_PER_PART = 2_000  # a block then sums at most four million pairs of topics

REMOVED_AUTHOR = "[deleted]"  # stands for every removed account


def part_count(products: int, n_topics: int, cores: int) -> int:
    """Parts of topics that give each block a bounded share of the work, and every core a block."""
    blocks = max(cores, products / PRODUCTS_PER_BLOCK)
    return max(math.ceil(math.sqrt(2 * blocks)), math.ceil(n_topics / TOPICS_PER_PART))


def _dealt(features: DataFrame, parts: int) -> DataFrame:
    """``block, apart, topics, others``: the topics of each feature for every pair of parts that has it.

    Every block is a partition of its own, so no task sums the pairs of two blocks.
    """
    block = F.col("b.part") * (F.col("b.part") + 1) / 2 + F.col("a.part")  # numbers the pairs of parts from 0
    return (
        features.select("parts", F.explode("parts").alias("a"))
        .select("a", F.explode("parts").alias("b"))
        .where("a.part <= b.part")
        .select(
            block.cast("int").alias("block"),
            (F.col("a.part") < F.col("b.part")).alias("apart"),
            "a.topics",
            F.col("b.topics").alias("others"),
        )
        .repartitionById(parts * (parts + 1) // 2, "block")
    )


def closest_topics(entries: DataFrame, n_topics: int, top_n: int = 10, precision: int = 12) -> DataFrame:
    """``topic_id, rank, other_id, common`` for the ``top_n`` topics with most in common with each.

    ``entries`` has ``feature, topic_id, weight``, one row for each feature of a topic.
    ``common`` is the sum of the products of both weights, and above 0.  Sums equal to
    ``precision`` decimals tie, and then the smaller id comes first.
    """
    shared = entries.groupBy("feature").agg(F.count("*").alias("n")).where("n > 1")
    products = shared.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    parts = part_count(products, n_topics, entries.sparkSession.sparkContext.defaultParallelism)
    features = (
        entries.repartition("feature")
        .groupBy("feature", F.pmod("topic_id", F.lit(parts)).alias("part"))
        .agg(F.collect_list(F.struct("topic_id", "weight")).alias("topics"))
        .groupBy("feature")
        .agg(F.collect_list(F.struct("part", "topics")).alias("parts"), F.sum(F.size("topics")).alias("n"))
        .where("n > 1")
    )
    dealt = _dealt(features, parts)
    sums = (
        dealt.select("block", "apart", F.explode("topics").alias("a"), "others")
        .select("block", "apart", "a", F.explode("others").alias("b"))
        .where("apart OR a.topic_id < b.topic_id")
        .groupBy("block", F.col("a.topic_id").alias("id_a"), F.col("b.topic_id").alias("id_b"))
        .agg(F.sum(F.col("a.weight") * F.col("b.weight")).alias("common"))
        .where("common > 0")
    )
    both = F.array(
        F.struct(F.col("id_a").alias("topic_id"), F.col("id_b").alias("other_id")),
        F.struct(F.col("id_b").alias("topic_id"), F.col("id_a").alias("other_id")),
    )
    pairs = sums.select("block", "common", F.explode(both).alias("pair")).select("block", "pair.*", "common")
    order = [score_key(F.col("common"), precision).desc(), F.asc("other_id")]

    def best(of: DataFrame, *within: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*within, "topic_id").orderBy(*order))
        return of.withColumn("rank", place).where(F.col("rank") <= top_n)

    return best(best(pairs, "block").drop("block", "rank")).select("topic_id", "rank", "other_id", "common")


def _per_topic(big: DataFrame, topics: DataFrame, n_topics: int, key: str = "topic_id") -> DataFrame:
    """Join a table with one row for each topic id, broadcast if the counted number of topics is small."""
    return big.join(F.broadcast(topics) if n_topics <= MAX_BROADCAST_TOPICS else topics, key)


def related_topics(model: TopicModel, top_n: int = 10) -> DataFrame:
    """``topic, rank, related_topic, similarity``: the topics with the most similar vocabulary.

    The similarity is the cosine of the topics' ``tf * idf`` vectors.  Topics that the
    totals don't know take no part; neither do those whose words all have an idf of 0.
    """
    weights = model.postings.where("total IS NOT NULL").select("word", "topic_id", (F.col("tf") * F.col("idf")).alias("x"))
    lengths = weights.groupBy("topic_id").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length")).where("length > 0")
    scaled = _per_topic(weights.where("x <> 0"), lengths, model.n_topics)
    entries = stash(scaled.select(F.col("word").alias("feature"), "topic_id", (F.col("x") / F.col("length")).alias("weight")), "topic-vectors")
    names = model.topics.select("topic_id", "topic")
    others = names.select(F.col("topic_id").alias("other_id"), F.col("topic").alias("related_topic"))
    found = _per_topic(closest_topics(entries, model.n_topics, top_n), names, model.n_topics)
    return _per_topic(found, others, model.n_topics, "other_id").select(
        "topic", "rank", "related_topic", F.col("common").alias("similarity")
    )


def audience_overlap(comments: DataFrame, top_n: int = 10) -> DataFrame:
    """``topic, rank, other_topic, n_shared, share``: where else the authors of each topic write.

    ``n_shared`` is the number of authors that both topics have, and ``share`` their part of
    the topic's authors.  Comments without a topic and those of removed accounts don't count.
    """
    written = comments.where(F.col("subreddit").isNotNull() & (F.col("author") != REMOVED_AUTHOR))
    audience = stash(written.select(F.col("subreddit").alias("topic"), "author").distinct(), "audience")
    sizes = audience.groupBy("topic").agg(F.count("*").alias("n_authors"))
    topics = stash(sequential_rank(sizes, [F.asc("topic")], "topic_id"), "audience-topics")
    n_topics = topics.count()
    entries = _per_topic(audience, topics, n_topics, "topic").select(
        F.col("author").alias("feature"), "topic_id", F.lit(1).cast("long").alias("weight")
    )
    found = _per_topic(closest_topics(entries, n_topics, top_n, precision=0), topics, n_topics)
    others = topics.select(F.col("topic_id").alias("other_id"), F.col("topic").alias("other_topic"))
    return _per_topic(found, others, n_topics, "other_id").select(
        "topic", "rank", "other_topic", F.col("common").alias("n_shared"), (F.col("common") / F.col("n_authors")).alias("share")
    )

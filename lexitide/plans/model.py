"""The topic model as DataFrames: postings, topic totals and topic ids.

``TopicModel`` is what classification reads.  Either it is fitted from a
corpus, or it is loaded from a stored totals table and index table.

* ``postings``: ``word, topic, topic_id, tf, idf, total`` (a fitted model also
  has ``n`` and ``df``).  ``total`` is null for a topic that the totals table
  does not know, which makes that topic rank but never win.
* ``totals``:   ``topic, total``, one row per topic of the model.
* ``topics``:   ``topic_id, topic, total`` for every topic that has postings
  or a total.  Ids are dense and follow the code-point order of the names,
  so ordering by id is ordering by name; scoring groups and sorts on the
  integer and attaches names only to its (small) results.
* ``n_topics``: ``N``, the row count of ``totals``.
* ``n_postings``: the row count of ``postings``, used to decide whether the
  postings can be broadcast to the scoring join.
* ``word_df``:  ``word, df``, one row per word: how many postings a word
  contributes to a message that contains it, used to size the scoring.

Fitting and loading write the model's tables once as Parquet in the shared
checkpoint folder (``lexitide.session.stash``): the model is read by several
joins and by every micro-batch of a stream, and a lost executor must not
trigger a refit from the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.functions.text import WORD_PATTERN
from lexitide.operators import training
from lexitide.operators.ranking import sequential_rank
from lexitide.session import checkpoint_root, stash
from lexitide.sources.corpus import training_texts
from lexitide.sources.model_store import decode_index


def _topic_ids(names: DataFrame, totals: DataFrame, n_topics: int) -> DataFrame:
    """``topic_id, topic, total``: dense ids in name order for the given topic names."""
    ranked = sequential_rank(names.select("topic").distinct(), [F.asc("topic")], "topic_id")
    return training.join_topics(ranked, totals, n_topics, how="left").select("topic_id", "topic", "total")


@dataclass
class TopicModel:
    postings: DataFrame
    totals: DataFrame
    topics: DataFrame
    n_topics: int
    n_postings: int
    word_df: DataFrame

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        stop_words: Sequence[str],
        pattern: str = WORD_PATTERN,
        topic: str = "subreddit",
        text: str = "body",
    ) -> "TopicModel":
        """Fit on a comment table (``topic`` and ``text`` columns; null topics dropped)."""
        checkpoint_root(comments.sparkSession)
        corpus = training.spread(training_texts(comments, topic, text))
        counts_all = stash(training.word_topic_counts_with_empty(corpus, stop_words, pattern), "model-counts")
        return cls.from_counts(
            training.word_topic_counts_only(counts_all), training.topic_totals_from_counts(counts_all)
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, totals_all: DataFrame) -> "TopicModel":
        """The model of word counts (``word, topic, n``) and totals (``topic, total``), one row for each key."""
        ranked = sequential_rank(totals_all, [F.asc("topic")], "topic_id")
        topics = stash(ranked.select("topic_id", "topic", "total"), "model-topics")
        n_topics = topics.count()
        totals = topics.select("topic", "total")
        tf = training.term_frequency(counts, topics, n_topics, keep=["topic_id"])
        post = stash(training.postings(tf, n_topics), "model-postings")
        word_df = stash(post.select("word", "df").dropDuplicates(["word"]), "model-word-df")
        return cls(post, totals, topics, n_topics, post.count(), word_df)

    @classmethod
    def updated(
        cls, stored_totals: DataFrame, stored_index: DataFrame, comments: DataFrame, stop_words: Sequence[str]
    ) -> "TopicModel":
        """A stored model with new comments added, as one fit over the old and new comments would give it.

        The old comments aren't needed: their counts follow from the stored
        frequencies and totals.  ``stop_words`` apply to the new comments only.
        """
        checkpoint_root(comments.sparkSession)
        corpus = training.spread(training_texts(comments))
        new = stash(training.word_topic_counts_with_empty(corpus, stop_words), "model-counts")
        old_totals = stored_totals.select(F.col("subreddit").alias("topic"), F.col("word_count").cast("bigint").alias("total"))
        old = training.stored_counts(decode_index(stored_index), old_totals, old_totals.count())
        counts = training.word_topic_counts_only(new).unionByName(old)
        totals = training.topic_totals_from_counts(new).unionByName(old_totals)
        return cls.from_counts(
            counts.groupBy("word", "topic").agg(F.sum("n").alias("n")),
            totals.groupBy("topic").agg(F.sum("total").alias("total")),
        )

    @classmethod
    def from_store(cls, stored_totals: DataFrame, stored_index: DataFrame) -> "TopicModel":
        """Load from stored tables (``subreddit, word_count`` and ``word, counts``).

        ``N`` is the row count of the totals; ``df`` is the number of entries in
        a word's map, so a topic missing from the totals still counts in
        ``df``.  Such a topic gets a null total and can never be a label.
        """
        checkpoint_root(stored_totals.sparkSession)
        totals = stash(
            stored_totals.select(
                F.col("subreddit").alias("topic"), F.col("word_count").cast("bigint").alias("total")
            ),
            "model-totals",
        )
        n_topics = totals.count()
        entries = stash(decode_index(stored_index), "model-entries")
        names = entries.select("topic").unionByName(totals.select("topic"))
        topics = stash(_topic_ids(names, totals, n_topics), "model-topics")
        n_ids = topics.count()
        post = training.join_topics(entries, topics, n_ids).select(
            "word",
            "topic",
            "topic_id",
            "tf",
            "df",
            training.idf_column(n_topics, F.col("df")).alias("idf"),
            "total",
        )
        post = stash(post, "model-postings")
        word_df = stash(post.select("word", "df").dropDuplicates(["word"]), "model-word-df")
        return cls(post, totals, topics, n_topics, post.count(), word_df)

"""Training operators: from a labelled corpus to topic totals and postings.

Definitions (``t`` a topic, ``w`` a word):

* ``total(t)``  tokens of all documents of ``t``; 0 is allowed.
* ``n(w, t)``   occurrences of ``w`` among them.
* ``tf(w, t)``  ``n(w, t) / total(t)``.
* ``N``         number of topics, zero totals included.
* ``df(w)``     number of topics with ``n(w, t) > 0``.
* ``idf(w)``    ``ln(N / df(w))``, natural log, unsmoothed.

The corpus is tokenized and scanned once.  Word runs are exploded and stop
words turned into nulls, so a topic whose documents yield no token still
reaches the aggregation, with ``n = 0``, and keeps its zero total.
The one wide aggregation groups by ``(topic, word)`` with map-side partial
aggregation, so a hot topic or a common word costs at most one row per map
task before the shuffle; a word's group afterwards holds at most ``N`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitide.functions.text import WORD_PATTERN, unless_stop_word, word_runs

# Topic-keyed tables at or below this many rows are broadcast to joins; above
# it the join shuffles.  A topic row is a name and a bigint.
MAX_BROADCAST_TOPICS = 1_000_000


def join_topics(big: DataFrame, topics: DataFrame, n_topics: int | None, how: str = "inner") -> DataFrame:
    """Join a table to a topic-keyed table, broadcasting it when its row count is small."""
    if n_topics is not None and n_topics <= MAX_BROADCAST_TOPICS:
        topics = F.broadcast(topics)
    return big.join(topics, "topic", how)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Tokenizing is CPU-bound; a corpus read as one or two splits would use one
    or two cores.  Large inputs already have many splits and pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def word_topic_counts_with_empty(
    corpus: DataFrame, stop_words: Sequence[str], pattern: str = WORD_PATTERN
) -> DataFrame:
    """``topic, word, n`` for a projected corpus (``topic, text``).

    Word runs are exploded one per row and stop words become null, so the
    stop-word test is generated code.  ``explode_outer`` keeps a document
    without word runs as a null word.  Null words count 0, which leaves one
    ``(topic, null, 0)`` row for every topic that has a document without
    tokens, and so keeps topics whose total is 0.
    """
    runs = corpus.select("topic", F.explode_outer(word_runs("text", pattern)).alias("run"))
    return (
        runs.select("topic", unless_stop_word("run", stop_words).alias("word"))
        .groupBy("topic", "word")
        .agg(F.count("word").alias("n"))
    )


def topic_totals_from_counts(counts_with_empty: DataFrame) -> DataFrame:
    """``topic, total``: the token total of every topic, zero totals kept."""
    return counts_with_empty.groupBy("topic").agg(F.sum("n").cast("bigint").alias("total"))


def word_topic_counts_only(counts_with_empty: DataFrame) -> DataFrame:
    """``word, topic, n`` with ``n > 0``."""
    return counts_with_empty.where(F.col("word").isNotNull()).select("word", "topic", "n")


def term_frequency(
    counts: DataFrame, totals: DataFrame, n_topics: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """``word, topic, n, total, tf`` (plus ``keep`` columns of ``totals``).

    ``tf = n / total``, or 0 when the total is 0.
    """
    joined = join_topics(counts, totals, n_topics)
    return joined.select(
        "word",
        "topic",
        *keep,
        "n",
        "total",
        F.coalesce(F.try_divide(F.col("n").cast("double"), F.col("total")), F.lit(0.0)).alias("tf"),
    )


def word_topic_frequency(counts: DataFrame) -> DataFrame:
    """``word, df``: the number of topics in which each word occurs."""
    return counts.groupBy("word").agg(F.count("*").cast("bigint").alias("df"))


def idf_column(n_topics: int | F.Column, df: F.Column) -> F.Column:
    """``ln(N / df)``, natural logarithm, without smoothing."""
    n = F.lit(n_topics) if isinstance(n_topics, int) else n_topics
    return F.ln(n.cast("double") / df.cast("double"))


def inverse_topic_frequency(counts: DataFrame, n_topics: int) -> DataFrame:
    """``word, df, idf`` for every word of the corpus."""
    return word_topic_frequency(counts).withColumn("idf", idf_column(n_topics, F.col("df")))


def postings(tf: DataFrame, n_topics: int) -> DataFrame:
    """``word, topic, n, total, tf, df, idf``: one row per word and topic with ``n > 0``.

    ``df`` is a window count over the word's rows, so the postings of a word,
    at most ``N`` of them, are counted where they are and never joined back.
    """
    df = F.count("*").over(Window.partitionBy("word")).cast("bigint")
    return tf.withColumn("df", df).withColumn("idf", idf_column(n_topics, F.col("df")))


def stored_counts(entries: DataFrame, totals: DataFrame, n_topics: int | None = None) -> DataFrame:
    """``word, topic, n``: the counts behind stored frequencies (``word, topic, tf``), rounded half up.

    ``totals`` (``topic, total``) are those that the frequencies were divided by.
    Entries of topics without a total are left over from another fit and dropped.
    """
    n = F.floor(F.col("tf") * F.col("total") + F.lit(0.5)).cast("bigint")
    return join_topics(entries, totals, n_topics).select("word", "topic", n.alias("n")).where("n > 0")


def inverted_index(post: DataFrame) -> DataFrame:
    """``word, topic_tf``: per word, a map from each topic containing it to its tf."""
    return post.groupBy("word").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("topic", "tf")))).alias("topic_tf")
    )


def index_json(post: DataFrame) -> DataFrame:
    """``word, counts``: the inverted index with its map written as JSON text."""
    return inverted_index(post).select("word", F.to_json("topic_tf").alias("counts"))


def topic_top_terms(post: DataFrame, k: int = 10) -> DataFrame:
    """``topic, rank, word, tf``: the ``k`` words of highest tf per topic, ties by word."""
    w = Window.partitionBy("topic").orderBy(F.desc("tf"), F.asc("word"))
    return (
        post.where(F.col("total") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", "rank", "word", "tf")
    )


def document_term_counts(comments: DataFrame, stop_words: Sequence[str], pattern: str = WORD_PATTERN) -> DataFrame:
    """``id, word, n``: occurrences of each word in each comment id.

    Repeated rows with the same id count again, as they do in training.
    """
    runs = comments.select("id", F.explode(word_runs("body", pattern)).alias("run"))
    return (
        runs.select("id", unless_stop_word("run", stop_words).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("id", "word")
        .agg(F.count("*").alias("n"))
    )

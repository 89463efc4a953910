"""Scoring, ranking and labelling of messages against a topic model.

A message's outcome depends only on its word set, so every distinct word set
is scored once and the result is joined back to each record.  Repeated
payloads (a third of a replayed log, say) then cost one scoring, and a single
hot payload collapses in the map-side partial aggregation of the
de-duplication instead of piling its postings onto one task.

Plan shape:

1. ``distinct_sets`` keeps the messages with words, groups them by their word
   set and its 128-bit hash, counts the records of each, and measures how many
   postings the sets meet (their fan-out).
2. ``set_scores`` pairs the words with their postings and sums by topic.

   * A small model (its posting count is checked) is broadcast.  The sets are
     spread by their key over as many partitions as the fan-out needs, and the
     aggregation, the ranking and the label choice run with no further shuffle.
   * A large model, or a large fan-out, is cut into groups of topics and the sets
     into groups of sets.  Each pair of groups meets in one place.  A common word is
     spread over all pairs of groups, so no task holds all its postings or all the
     sets that have it.
   * Where only the best candidates are wanted, a task holds the postings of one
     group of topics as arrays and the sets stream past them (``_best_scores``).  The
     fan-out never becomes rows: what is shuffled grows with the model and the
     sets, not with their product.  Nor are all postings of a set read, once a score
     is known that its best topics reach (``PostingArrays.best_of_sets``).
   * Where every posting or score is wanted, all of them are rows (``_in_blocks``).

   Topics travel as integer ids; names are attached to the small results only.
3. ``rank_sets`` numbers each set's candidates by score, descending, with
   scores equal to ``precision`` decimals tied, then by topic name.
4. ``label_sets`` picks, among ranks 1 to ``top_k``, the best-ranked topic
   whose total is above ``min_total``.  Ranking comes before the gate.
5. ``join_back`` attaches the results to the records.  The records of a set
   that makes too many rows for one task are dealt out over several.

Statuses: ``invalid`` (not a JSON object), ``no_tokens`` (empty word set),
``no_candidates`` (no word has a posting), ``matched`` and
``below_threshold`` (no candidate of ranks 1 to ``top_k`` passes the gate).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitide.operators import training
from lexitide.plans.model import TopicModel
from lexitide.session import stash

SET_KEY = ["set_h1", "set_h2"]

# Models with at most this many postings are broadcast to the scoring join.
# A scoring posting is a word, an int id and a double, about 40 bytes.
MAX_BROADCAST_POSTINGS = 2_000_000

STATUSES = ["invalid", "no_tokens", "no_candidates", "matched", "below_threshold"]


def set_key_columns(words: Column | str = "words") -> list[Column]:
    """Two independent 64-bit hashes of a word set, 128 bits together."""
    w = F.col(words) if isinstance(words, str) else words
    return [F.xxhash64(w).alias("set_h1"), F.xxhash64(F.lit("set"), w).alias("set_h2")]


def scorable(messages: DataFrame) -> Column:
    """True for valid messages with at least one word."""
    return F.col("valid") & (F.size("words") > 0)


# Target number of (set, posting) rows per task of the scoring fan-out; a
# task's aggregation map then stays well inside its memory share.
FANOUT_ROWS_PER_PARTITION = 500_000
MAX_FANOUT_PARTITIONS = 200_000

# Largest fan-out that becomes rows when only the best candidates are wanted.
MAX_FANOUT_ROWS = 100_000_000

# Postings that a task holds as arrays, about 50 bytes each while they are read, and
# the postings that its sets should meet together: a minute or two of sums.
POSTINGS_PER_TASK = 3_000_000
FANOUT_PER_TASK = 20_000_000_000
SETS_PER_ROW = 50  # travel together to a task and are scored together there

# Sorting a task's postings pays when its sets meet each of them more often than this.
SORT_FROM = 200

# Sets examined to estimate the fan-out; below this many, all of them.
FANOUT_SAMPLE_SETS = 200_000

# Result rows that the records of one word set may make in one task.
JOIN_BACK_ROWS = 2_000_000

# The group of word sets and the group of topics that meet in one place.
BLOCK = ["set_group", "topic_group"]


@dataclass(frozen=True)
class WordSets:
    """Distinct word sets of some messages, with the numbers that size their scoring.

    ``rows`` has the set key, ``words`` and ``n_records``, the messages with that set.
    ``fanout`` is the number of postings that all sets meet together.
    """

    rows: DataFrame
    n_sets: int
    n_words: int
    most_records: int
    fanout: int

    @property
    def partitions(self) -> int:
        """Tasks that the fan-out needs."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(max(cores, -(-self.fanout // FANOUT_ROWS_PER_PARTITION)), MAX_FANOUT_PARTITIONS)

    def words(self) -> DataFrame:
        """``set key, word``, spread by set key.

        The explicit number of partitions matters: the sets are small, and adaptive
        execution would otherwise pack them into one partition just before each set
        multiplies into thousands of postings.
        """
        return self.rows.repartition(self.partitions, *SET_KEY).select(*SET_KEY, F.explode("words").alias("word"))


def measured_fanout(sets: DataFrame, n_sets: int, model: TopicModel) -> int:
    """Postings that the sets meet: the sum of ``df`` over their words.

    It is measured by joining the words of the sets, or of a uniform sample of
    about ``FANOUT_SAMPLE_SETS`` sets scaled back up, to ``word_df`` (one row per
    word, no topic fan-out), which is cheap next to the scoring itself.
    """
    fraction = min(1.0, FANOUT_SAMPLE_SETS / max(n_sets, 1))
    sample = sets if fraction >= 1.0 else sets.sample(False, fraction, seed=17)
    words = sample.select(F.explode("words").alias("word"))
    return int((words.join(model.word_df, "word").agg(F.sum("df")).first()[0] or 0) / fraction)


def distinct_sets(messages: DataFrame, model: TopicModel) -> WordSets:
    """Each distinct non-empty word set of valid messages once, written once."""
    found = messages.where(scorable(messages)).select(*set_key_columns(), "words")
    rows = stash(found.groupBy(*SET_KEY, "words").agg(F.count("*").alias("n_records")), "word-sets")
    n_sets, n_words, most = rows.agg(F.count("*"), F.sum(F.size("words")), F.max("n_records")).first()
    return WordSets(rows, n_sets, n_words or 0, most or 0, measured_fanout(rows, n_sets, model))


def _weighted_postings(model: TopicModel, weighting: str) -> DataFrame:
    if weighting == "tfidf":
        weight = F.col("tf") * F.col("idf")
    elif weighting == "tf":
        weight = F.col("tf")
    else:
        raise ValueError("weighting must be 'tfidf' or 'tf'")
    return model.postings.select("word", "topic_id", weight.alias("weight"))


def _small(model: TopicModel) -> bool:
    return model.n_postings <= MAX_BROADCAST_POSTINGS


def block_counts(sets: WordSets, n_postings: int, n_topics: int) -> tuple[int, int]:
    """Groups of word sets and groups of topics for a large model.

    Together they make as many blocks as the fan-out needs tasks.  Every word of a
    set is copied to all groups of topics and every posting to all groups of sets;
    this choice makes the fewest copies.
    """
    blocks, ratio = sets.partitions, max(n_postings, 1) / max(sets.n_words, 1)
    topic_groups = min(max(1, round(math.sqrt(blocks * ratio))), max(n_topics, 1), blocks)
    return -(-blocks // topic_groups), topic_groups


def _in_blocks(sets: WordSets, post: DataFrame, n_postings: int, n_topics: int) -> DataFrame:
    """``BLOCK, set key, word`` and the columns of ``post`` for every posting of every word of each set.

    Words and postings are dealt out by block and meet there in one grouping by
    word.  A group holds at most the sets of one group of sets and the topics of one
    group of topics.  The result stays partitioned by ``BLOCK``.
    """
    set_groups, topic_groups = block_counts(sets, n_postings, n_topics)
    columns = [c for c in post.columns if c != "word"]
    words = sets.rows.select(*SET_KEY, F.explode("words").alias("word"))
    used = post.join(words.select("word").distinct(), "word", "left_semi")
    left = words.select(
        F.pmod("set_h1", F.lit(set_groups)).cast("int").alias("set_group"),
        F.explode(F.sequence(F.lit(0), F.lit(topic_groups - 1))).alias("topic_group"),
        "word",
        F.struct(*SET_KEY).alias("word_set"),
    )
    right = used.select(
        F.explode(F.sequence(F.lit(0), F.lit(set_groups - 1))).alias("set_group"),
        F.pmod("topic_id", F.lit(topic_groups)).cast("int").alias("topic_group"),
        "word",
        F.struct(*columns).alias("posting"),
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .repartition(sets.partitions, *BLOCK)
        .groupBy(*BLOCK, "word")
        .agg(F.collect_list("word_set").alias("word_sets"), F.collect_list("posting").alias("postings"))
        .select(*BLOCK, "word", F.explode("word_sets").alias("word_set"), "postings")
        .select(*BLOCK, "word", "word_set", F.explode("postings").alias("posting"))
        .select(*BLOCK, "word_set.*", "word", "posting.*")
    )


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all places in spans that begin at ``starts``, one span after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class PostingArrays:
    """The postings of one group of topics, by word, to sum the scores of word sets."""

    def __init__(self, words: pa.ChunkedArray, postings: pa.ChunkedArray):
        self.words = words.combine_chunks()
        lists = postings.combine_chunks()
        self.sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        topic_ids, weights = lists.flatten().flatten()
        self.weights = weights.to_numpy()
        self.ids, self.topics = np.unique(topic_ids.to_numpy(), return_inverse=True)
        self.sorted = False

    def sort(self) -> None:
        """Put each word's largest weights first and list the words of each topic, for ``best_of_sets``."""
        self.most = self.weights.max(initial=0.0)
        if self.sorted or not 0 < self.most < math.inf:
            return
        word = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        # One ascending number for each posting: twice its word's, plus 0 for the largest weight to 1 for none.
        places = 2.0 * word + 1 - np.clip(self.weights, 0, None) / self.most
        order = np.argsort(places)
        self.places, self.weights, self.topics = places[order], self.weights[order], self.topics[order].astype(np.int32)
        order = np.argsort(self.topics, kind="stable")
        self.topic_words, self.topic_weights = word[order], self.weights[order]
        self.topic_sizes = np.bincount(self.topics, minlength=len(self.ids))
        self.topic_starts = np.cumsum(self.topic_sizes) - self.topic_sizes
        self.sorted = True

    def best_of_sets(
        self, words: np.ndarray, rows: np.ndarray, top_k: int, scale: float, least: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, topic id and score of what ``best`` finds for each of several word sets.

        ``rows`` says to which set a word belongs, in ascending order, and ``least`` has a
        value for each set.  A topic can only reach it if one of the words gives its share
        or more, whatever the shares are.  Such topics are few, however many there are in
        all, and are summed from their own words.  That needs sorted postings.
        """
        n_sets, n_words = len(least), len(self.words)
        met = np.bincount(rows, self.sizes[words], n_sets)
        few = (least > 0) & self.sorted
        some = few[rows]
        if some.any():
            w, r = words[some], rows[some]
            share = self.sizes[w] ** 0.25  # words of many topics have to give more
            share = least[r] * share / np.bincount(r, share, n_sets)[r]
            starts = self.ends[w] - self.sizes[w]
            # The small number is far above rounding errors and lets a few more topics in.
            above = np.searchsorted(self.places, 2.0 * w + 1 - share / self.most + 1e-8, side="right") - starts
            above = np.maximum(above, 0)
            found = np.unique(np.repeat(r, above) * len(self.ids) + self.topics[_spans(starts, above)])
            row, topic = np.divmod(found, len(self.ids))
            few &= np.bincount(row, self.topic_sizes[topic], n_sets) <= met  # else reading all is less work
            row, topic = row[few[row]], topic[few[row]]
            sizes = self.topic_sizes[topic]
            at = _spans(self.topic_starts[topic], sizes)
            has = np.zeros(n_sets * n_words, bool)
            has[r * n_words + w] = True
            at_set = np.flatnonzero(has[np.repeat(row * n_words, sizes) + self.topic_words[at]])
            scores = np.bincount(np.searchsorted(np.cumsum(sizes), at_set, side="right"), self.topic_weights[at[at_set]], len(row))
            reach = scores >= least[row]
            row, topic, scores = row[reach], topic[reach], scores[reach]
            first = np.lexsort((topic, -np.floor(scores * scale + 0.5), row))
            row = row[first]
            first = first[np.arange(len(row)) - np.searchsorted(row, row) < top_k]
            row = np.repeat(np.arange(n_sets), np.minimum(np.bincount(row, minlength=n_sets), top_k))
            parts = [(row, self.ids[topic[first]], scores[first])]
        else:
            parts = [(rows[:0], self.ids[:0], self.weights[:0])]
        for n in np.flatnonzero(~few & (met > 0)):
            ids, scores = self.best(words[slice(*np.searchsorted(rows, [n, n + 1]))], top_k, scale, least[n])
            parts.append((np.full(len(ids), n), ids, scores))
        return tuple(np.concatenate(column) for column in zip(*parts))

    def best(self, words: np.ndarray, top_k: int, scale: float, least: float = -math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top_k`` best topics for the words with these numbers, without scores below ``least``."""
        spans = [slice(self.ends[w - 1] if w else 0, self.ends[w]) for w in words]
        topics = np.concatenate([self.topics[s] for s in spans])
        weights = np.concatenate([self.weights[s] for s in spans])
        found = None
        if len(topics) * 20 > len(self.ids):
            scores = np.bincount(topics, weights, len(self.ids))
            # The best scores of ``top_k`` different columns are a lower bound for those wanted.
            width = max(math.isqrt(len(scores)), top_k)
            rows = len(scores) // width
            if rows:
                columns = scores[: rows * width].reshape(rows, width).max(axis=0)
                bound = max(np.partition(columns, width - top_k)[width - top_k] - 2 / scale, least)
                found = np.flatnonzero(scores >= bound) if bound > 0 else None
        if found is None:  # a topic with a score of 0 or less counts if it has one of the words
            found, places = np.unique(topics, return_inverse=True)
            scores = np.bincount(places, weights)
        else:
            scores = scores[found]
        first = np.lexsort((found, -np.floor(scores * scale + 0.5)))[:top_k]
        first = first[scores[first] >= least]
        return self.ids[found[first]], scores[first]


def _scorer(top_k: int, precision: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best topics of the word sets of one block, whose rows come after those of its postings."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, postings = [], None
        for batch in batches:
            is_set = batch.column("word_sets").is_valid()
            read.append(batch.filter(pc.invert(is_set)).select(["word", "postings"]))
            sets = pa.RecordBatch.from_struct_array(batch.column("word_sets").filter(is_set).flatten())
            if not len(sets):
                continue
            if postings is None:
                table = pa.Table.from_batches(read)
                if not len(table):
                    return
                postings = PostingArrays(table["word"], table["postings"])
                del table
            read = []
            lists = sets.column("words")
            codes = pc.index_in(lists.flatten(), postings.words).fill_null(-1).to_numpy()
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            least = sets.column("least").fill_null(-math.inf).to_numpy() - 2 / 10.0**precision
            rows = np.repeat(np.arange(len(sets)), np.diff(ends, prepend=0))
            rows, codes = rows[codes >= 0], codes[codes >= 0]
            if postings.sizes[codes].sum() > SORT_FROM * len(postings.weights):
                postings.sort()
            found = []
            for start in range(0, len(sets), SETS_PER_ROW):
                some = slice(*np.searchsorted(rows, [start, start + SETS_PER_ROW]))
                bounds = least[start : start + SETS_PER_ROW]
                row, ids, scores = postings.best_of_sets(codes[some], rows[some] - start, top_k, 10.0**precision, bounds)
                found.append((row + start, ids, scores))
            row, ids, scores = (pa.array(np.concatenate(column)) for column in zip(*found))
            keys = [sets.column(c).take(row) for c in SET_KEY]
            yield pa.RecordBatch.from_arrays([*keys, ids, scores], [*SET_KEY, "topic_id", "score"])

    return score


def task_groups(sets: WordSets, n_postings: int, cores: int) -> tuple[int, int]:
    """Groups of word sets and groups of topics for tasks that hold their postings as arrays."""
    topic_groups = max(1, -(-n_postings // POSTINGS_PER_TASK))
    return max(-(-cores // topic_groups), -(-sets.fanout // (FANOUT_PER_TASK * topic_groups))), topic_groups


def least_scores(sets: WordSets, post: DataFrame, top_k: int) -> DataFrame:
    """``set key, least``: a score that at least ``top_k`` topics reach for the set, or null if none is known.

    When no weight is negative, a topic scores no less than what one word gives it.  The
    best weights of a word in different parts of the topics belong to different topics.
    """
    part = F.pmod("topic_id", F.lit(2 * top_k)).alias("part")
    weight = F.coalesce("weight", F.lit(0.0))
    parts = post.groupBy("word", part).agg(F.max(weight).alias("most"), F.min(weight).alias("low"))
    known = parts.groupBy("word").agg(
        F.get(F.sort_array(F.collect_list("most"), asc=False), F.lit(top_k - 1)).alias("reached"), F.min("low").alias("low")
    )
    words = sets.rows.select(*SET_KEY, F.explode("words").alias("word"))
    return words.join(known, "word").groupBy(*SET_KEY).agg(F.when(F.min("low") >= 0, F.max("reached")).alias("least"))


def _best_scores(sets: WordSets, post: DataFrame, n_postings: int, precision: int, top_k: int) -> DataFrame:
    """``set key, topic_id, score``: the ``top_k`` best topics of each group of topics for each set.

    With several groups, those that can't be among the best of all are left out.  So the
    rows that are shuffled to rank them grow with the sets, not with sets times groups.
    """
    set_groups, topic_groups = task_groups(sets, n_postings, post.sparkSession.sparkContext.defaultParallelism)
    postings = (
        post.where("word IS NOT NULL")
        .select("word", "topic_id", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        .groupBy(F.pmod("topic_id", F.lit(topic_groups)).alias("topic_group"), "word")
        .agg(F.collect_list(F.struct("topic_id", "weight")).alias("postings"))
        .withColumn("set_group", F.explode(F.sequence(F.lit(0), F.lit(set_groups - 1))))
    )
    packs = set_groups * -(-sets.n_sets // (set_groups * SETS_PER_ROW))
    if topic_groups > 1:
        rows = sets.rows.join(least_scores(sets, post, top_k), SET_KEY, "left")
    else:
        rows = sets.rows.withColumn("least", F.lit(None).cast("double"))
    word_sets = (
        rows.groupBy(F.pmod("set_h1", F.lit(max(packs, 1))).alias("pack"))
        .agg(F.collect_list(F.struct(*SET_KEY, "words", "least")).alias("word_sets"))
        .select(F.pmod("pack", F.lit(set_groups)).cast("int").alias("set_group"), "word_sets")
        .withColumn("topic_group", F.explode(F.sequence(F.lit(0), F.lit(topic_groups - 1))))
    )
    return (
        postings.unionByName(word_sets, allowMissingColumns=True)
        .repartitionById(set_groups * topic_groups, F.col("set_group") * topic_groups + F.col("topic_group"))
        .select("word", "postings", "word_sets")
        .sortWithinPartitions(F.col("word_sets").isNotNull())
        .mapInArrow(_scorer(top_k, precision), "set_h1 long, set_h2 long, topic_id int, score double")
    )


def set_postings(sets: WordSets, model: TopicModel) -> DataFrame:
    """``set key, word, topic, tf, idf``: every posting of every word of each set."""
    if _small(model):
        return sets.words().join(F.broadcast(model.postings.select("word", "topic", "tf", "idf")), "word")
    post = model.postings.select("word", "topic_id", "topic", "tf", "idf")
    return _in_blocks(sets, post, model.n_postings, model.n_topics).drop(*BLOCK, "topic_id")


def set_scores(
    sets: WordSets, model: TopicModel, weighting: str = "tfidf", precision: int = 12, top_k: int | None = None
) -> DataFrame:
    """``set key, topic_id, score`` per candidate topic.

    A set with no candidate keeps one row with a null ``topic_id``, so that no
    set is lost and no join back is needed to report it; others may have such a
    row too.  With ``top_k``, candidates that can't be among the best so many may
    be left out.
    """
    post = _weighted_postings(model, weighting)
    if _small(model) and (top_k is None or sets.fanout <= MAX_FANOUT_ROWS):
        joined = sets.words().join(F.broadcast(post), "word", "left")
        return joined.groupBy(*SET_KEY, "topic_id").agg(F.sum("weight").alias("score"))
    if top_k is None:
        met = _in_blocks(sets, post, model.n_postings, model.n_topics)
        scores = met.groupBy(*BLOCK, *SET_KEY, "topic_id").agg(F.sum("weight").alias("score")).drop(*BLOCK)
    else:
        scores = _best_scores(sets, post, model.n_postings, precision, top_k)
    none = sets.rows.select(*SET_KEY, F.lit(None).cast("int").alias("topic_id"), F.lit(None).cast("double").alias("score"))
    return scores.unionByName(none)


def posting_counts(sets: WordSets, model: TopicModel) -> DataFrame:
    """``set key, n_postings``: how many postings each set meets; sets that meet none are left out."""
    if _small(model):
        found = sets.words().join(F.broadcast(model.word_df), "word")
        return found.groupBy(*SET_KEY).agg(F.sum("df").alias("n_postings"))
    words = model.word_df.select("word", F.lit(0).alias("topic_id"), "df")
    found = _in_blocks(sets, words, sets.n_words, 1)
    return found.groupBy(*BLOCK, *SET_KEY).agg(F.sum("df").alias("n_postings")).drop(*BLOCK)


def score_key(score: Column, precision: int) -> Column:
    """Score rounded half up to ``precision`` decimals, as a long, for ranking ties.

    Scores are sums of at most a few thousand products below ``ln(N)``, far
    inside the range where the scaled value fits in a long.
    """
    return F.floor(score * F.lit(10.0**precision) + F.lit(0.5))


def rank_sets(scores: DataFrame, precision: int = 12, top_k: int | None = None) -> DataFrame:
    """Add ``rank`` per set: score descending (ties at ``precision`` decimals), then topic.

    The null-topic row of a set without candidates comes last.  With
    ``top_k``, rows beyond it are dropped (the window is limited per group).
    """
    order = Window.partitionBy(*SET_KEY).orderBy(
        F.col("topic_id").isNull(), score_key(F.col("score"), precision).desc(), F.col("topic_id").asc()
    )
    ranked = scores.withColumn("rank", F.row_number().over(order))
    if top_k is not None:
        ranked = ranked.where(F.col("rank") <= top_k)
    return ranked


def _with_totals(ranked: DataFrame, model: TopicModel) -> DataFrame:
    topics = model.topics.select("topic_id", "topic", "total")
    if model.n_topics <= training.MAX_BROADCAST_TOPICS:
        topics = F.broadcast(topics)
    return ranked.join(topics, "topic_id", "left")


def label_sets(ranked: DataFrame, model: TopicModel, top_k: int = 10, min_total: float = 0) -> DataFrame:
    """``set key, topic, score, status`` from ranked candidates (ranks up to ``top_k``)."""
    top = _with_totals(ranked.where(F.col("rank") <= top_k), model)
    eligible = F.col("topic_id").isNotNull() & (F.col("total") > F.lit(min_total))
    pick = F.when(eligible, F.col("rank"))
    agg = top.groupBy(*SET_KEY).agg(
        F.max(F.col("topic_id").isNotNull()).alias("has_candidates"),
        F.min_by("topic", pick).alias("topic"),
        F.min_by("score", pick).alias("score"),
        F.min(pick).alias("best_rank"),
    )
    status = (
        F.when(~F.col("has_candidates"), F.lit("no_candidates"))
        .when(F.col("best_rank").isNotNull(), F.lit("matched"))
        .otherwise(F.lit("below_threshold"))
    )
    matched = F.col("best_rank").isNotNull()
    return agg.select(
        *SET_KEY,
        F.when(matched, F.col("topic")).alias("topic"),
        F.when(matched, F.col("score")).alias("score"),
        status.alias("status"),
    )


def join_back(messages: DataFrame, sets: WordSets, per_set: DataFrame, keep: list[str], rows_per_set: float = 1) -> DataFrame:
    """Attach per-set rows to every scorable message (inner join on the set key).

    ``rows_per_set`` is about how many rows ``per_set`` has for one set.  A set whose
    records would make more than ``JOIN_BACK_ROWS`` rows is heavy: its records are
    dealt out over several parts, and each part gets the set's rows.  There is at most
    one heavy set for every ``JOIN_BACK_ROWS`` result rows, so their table is small.
    """
    records = messages.where(scorable(messages)).select(*keep, *set_key_columns())
    if sets.most_records * rows_per_set <= JOIN_BACK_ROWS:
        return records.join(per_set, SET_KEY).drop(*SET_KEY)
    parts = F.ceil(F.col("n_records") * F.lit(rows_per_set / JOIN_BACK_ROWS))
    heavy = F.broadcast(sets.rows.select(*SET_KEY, parts.cast("long").alias("set_parts")).where("set_parts > 1"))
    parts = F.coalesce("set_parts", F.lit(1))
    dealt = records.withColumn("record_no", F.monotonically_increasing_id()).join(heavy, SET_KEY, "left")
    copied = per_set.join(heavy, SET_KEY, "left").withColumn("set_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return (
        dealt.withColumn("set_part", F.pmod("record_no", parts))
        .drop("record_no", "set_parts")
        .join(copied.drop("set_parts"), [*SET_KEY, "set_part"])
        .drop(*SET_KEY, "set_part")
    )


def _candidates_per_set(sets: WordSets) -> float:
    """About how many result rows a set has when all its postings or candidates are kept."""
    return max(1.0, sets.fanout / max(sets.n_sets, 1))


def set_labels(
    sets: WordSets, model: TopicModel, top_k: int = 10, min_total: float = 0, weighting: str = "tfidf", precision: int = 12
) -> DataFrame:
    """``set key, topic, score, status`` for every word set."""
    ranked = rank_sets(set_scores(sets, model, weighting, precision, top_k), precision, top_k)
    return label_sets(ranked, model, top_k, min_total)


def classify(
    messages: DataFrame,
    model: TopicModel,
    keep: list[str],
    top_k: int = 10,
    min_total: float = 0,
    weighting: str = "tfidf",
    precision: int = 12,
    count_postings: bool = False,
) -> DataFrame:
    """Exactly one outcome per input row: ``keep`` columns, ``topic, score, status``.

    ``messages`` needs a boolean ``valid`` and an array ``words`` (see
    ``lexitide.functions.message_words``); it is read three times, so it
    should be materialized (``lexitide.plans.messages.materialize``).  Only
    matched rows have a topic and a score.  Rows are never de-duplicated:
    repeated messages keep their rows.  ``count_postings`` adds ``n_postings``,
    the number of (word, topic) pairs of the model that the row's words meet.
    """
    sets = distinct_sets(messages, model)
    labels = set_labels(sets, model, top_k, min_total, weighting, precision)
    columns = ["topic", "score", "status"]
    if count_postings:
        labels = labels.join(posting_counts(sets, model), SET_KEY, "left").fillna(0, ["n_postings"])
        columns.append("n_postings")
    scored = join_back(messages, sets, labels, keep)
    rest = messages.where(~scorable(messages)).select(
        *keep,
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("double").alias("score"),
        F.when(~F.col("valid"), F.lit("invalid")).otherwise(F.lit("no_tokens")).alias("status"),
        F.lit(0).cast("long").alias("n_postings"),
    )
    return scored.select(*keep, *columns).unionByName(rest.select(*keep, *columns))


def best_topic(messages: DataFrame, model: TopicModel, keep: list[str], precision: int = 12) -> DataFrame:
    """Rank-1 topic and score per valid row with no size gate; nulls when no candidate."""
    sets = distinct_sets(messages, model)
    ranked = rank_sets(set_scores(sets, model, "tfidf", precision, 1), precision, top_k=1)
    best = _with_totals(ranked, model).select(*SET_KEY, "topic", "score")
    scored = join_back(messages, sets, best, keep)
    rest = messages.where(F.col("valid") & (F.size("words") == 0)).select(
        *keep, F.lit(None).cast("string").alias("topic"), F.lit(None).cast("double").alias("score")
    )
    return scored.select(*keep, "topic", "score").unionByName(rest)


def candidate_scores(messages: DataFrame, model: TopicModel, keep: list[str], weighting: str = "tfidf") -> DataFrame:
    """``keep, topic, score`` for every candidate topic of every valid row."""
    sets = distinct_sets(messages, model)
    scores = set_scores(sets, model, weighting).where(F.col("topic_id").isNotNull())
    named = _with_totals(scores, model).select(*SET_KEY, "topic", "score")
    return join_back(messages, sets, named, keep, _candidates_per_set(sets))


def top_candidates(messages: DataFrame, model: TopicModel, keep: list[str], top_k: int = 10, precision: int = 12) -> DataFrame:
    """``keep, rank, topic, score, total`` for ranks 1 to ``top_k``, before any gate."""
    sets = distinct_sets(messages, model)
    ranked = rank_sets(set_scores(sets, model, "tfidf", precision, top_k), precision, top_k)
    ranked = _with_totals(ranked.where(F.col("topic_id").isNotNull()), model).select(
        *SET_KEY, F.col("rank").cast("int").alias("rank"), "topic", "score", "total"
    )
    return join_back(messages, sets, ranked, keep, top_k)


def rule_outcomes(
    messages: DataFrame, model: TopicModel, truth: str, top_ks: list[int], min_totals: list[int], precision: int = 12
) -> DataFrame:
    """How each setting of the label rule does on rows whose topic is known, from one scoring.

    ``truth`` names the column with the true topic.  One row for each pair of
    ``top_ks`` and ``min_totals``: ``top_k, min_total, n_rows, n_matched, n_correct``
    and ``best``, true for the pair with the most correct labels (the smaller settings
    of equal ones).  The best-ranked topic above a size doesn't depend on ``top_k``; its
    rank says for which values it is the label.
    """
    deepest = max(top_ks)
    sets = distinct_sets(messages, model)
    ranked = _with_totals(rank_sets(set_scores(sets, model, "tfidf", precision, deepest), precision, deepest), model)
    first = {t: F.min(F.when(F.col("total") > t, F.struct("rank", "topic"))).alias(f"above_{t}") for t in min_totals}
    per_set = ranked.groupBy(*SET_KEY).agg(*first.values())
    # Rows that have the same words and the same topic are one row with a number.
    known = messages.groupBy(*set_key_columns(), F.col(truth).alias("truth")).agg(F.count("*").alias("n"))
    rows = known.join(per_set, SET_KEY, "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    def outcome(top_k: int, min_total: int) -> Column:
        label = F.col(f"above_{min_total}")
        matched = label["rank"] <= top_k
        return F.struct(
            F.lit(top_k).alias("top_k"),
            F.lit(min_total).cast("long").alias("min_total"),
            total(F.lit(True)).alias("n_rows"),
            total(matched).alias("n_matched"),
            total(matched & (label["topic"] == F.col("truth"))).alias("n_correct"),
        )

    results = rows.agg(F.array(*(outcome(k, t) for k in top_ks for t in min_totals)).alias("results")).select(F.inline("results"))
    order = Window.orderBy(F.desc("n_correct"), "top_k", "min_total")  # one row a setting
    return results.withColumn("best", F.row_number().over(order) == 1)


def label_words(messages: DataFrame, model: TopicModel, k: int = 10, precision: int = 12) -> DataFrame:
    """``topic, rank, word, n_messages, weight``: the words that did most to give messages their label.

    ``n_messages`` is the number of messages with this label that have the word, and
    ``weight`` what the word adds to their scores, per message with this label.
    """
    sets = distinct_sets(messages, model)
    labels = set_labels(sets, model).where("status = 'matched'").select(*SET_KEY, "topic")
    labelled = stash(sets.rows.join(labels, SET_KEY).select("topic", "words", "n_records"), "labelled-sets")
    sizes = labelled.groupBy("topic").agg(F.sum("n_records").alias("of"))
    used = labelled.select("topic", F.explode("words").alias("word"), "n_records").groupBy("topic", "word")
    found = (
        used.agg(F.sum("n_records").alias("n_messages"))
        .join(model.postings.select("topic", "word", "tf", "idf"), ["topic", "word"])
        .join(sizes, "topic")
        .withColumn("weight", F.col("tf") * F.col("idf") * F.col("n_messages") / F.col("of"))
    )
    order = Window.partitionBy("topic").orderBy(score_key(F.col("weight"), precision).desc(), "word")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("topic", "rank", "word", "n_messages", "weight")


def message_postings(messages: DataFrame, model: TopicModel, keep: list[str]) -> DataFrame:
    """``keep, word, topic, tf, idf``: each word of each valid row paired with its postings."""
    sets = distinct_sets(messages, model)
    return join_back(messages, sets, set_postings(sets, model), keep, _candidates_per_set(sets))

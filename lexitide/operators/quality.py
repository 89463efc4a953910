"""Data-quality reports for the corpus and the stored model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.functions.text import WORD_PATTERN, distinct_non_stop, word_runs
from lexitide.sources.corpus import COMMENT_COLUMNS
from lexitide.sources.model_store import decode_index

CORPUS_ISSUES = [
    "null_subreddit",
    "null_body",
    "empty_body",
    "deleted_body",
    "no_tokens",
    "repeated_row",
    "repeated_id",
]


def corpus_validation(comments: DataFrame, stop_words: Sequence[str], pattern: str = WORD_PATTERN) -> DataFrame:
    """``issue, n_rows`` for the seven corpus problems that training handles.

    Row-level issues come from one aggregation pass.  Repeated rows are, per
    group of rows equal in all seventeen columns, the copies minus one; repeated
    ids likewise per id.  Both are exact grouped counts with map-side partial
    aggregation, so a heavily repeated row collapses before the shuffle.
    """
    kept = distinct_non_stop(word_runs("body", pattern), stop_words)

    def n(cond):
        return F.count(F.when(cond, True))

    row_issues = CORPUS_ISSUES[:5]
    flags = comments.agg(
        n(F.col("subreddit").isNull()).alias("null_subreddit"),
        n(F.col("body").isNull()).alias("null_body"),
        n(F.col("body") == "").alias("empty_body"),
        n(F.col("body").isin("[deleted]", "[removed]")).alias("deleted_body"),
        n(F.col("subreddit").isNotNull() & (F.size(kept) == 0)).alias("no_tokens"),
    ).unpivot([], row_issues, "issue", "n_rows")

    def copies(cols: list[str], issue: str) -> DataFrame:
        groups = comments.groupBy(*cols).agg(F.count("*").alias("c"))
        return groups.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("n_rows")).select(
            F.lit(issue).alias("issue"), "n_rows"
        )

    return (
        flags.unionByName(copies(COMMENT_COLUMNS, "repeated_row"))
        .unionByName(copies(["id"], "repeated_id"))
        .select("issue", F.col("n_rows").cast("bigint"))
    )


def stored_model_check(stored_totals: DataFrame, stored_index: DataFrame) -> DataFrame:
    """``topic, issue, n_words`` for topics on which the totals and the index disagree.

    ``not_in_totals``: the topic appears in some word's counts but has no
    totals row.  ``no_postings``: a totals topic that no word's counts names.
    """
    per_topic = decode_index(stored_index).groupBy("topic").agg(F.count("*").cast("bigint").alias("n_words"))
    totals = stored_totals.select(F.col("subreddit").alias("topic"))
    missing = per_topic.join(totals, "topic", "left_anti").select(
        "topic", F.lit("not_in_totals").alias("issue"), "n_words"
    )
    empty = totals.join(per_topic, "topic", "left_anti").select(
        "topic", F.lit("no_postings").alias("issue"), F.lit(0).cast("bigint").alias("n_words")
    )
    return missing.unionByName(empty)

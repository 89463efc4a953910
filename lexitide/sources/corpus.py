"""The labelled comment corpus.

A comment dump is JSON lines with seventeen fields.  Training uses only the
topic (``subreddit``) and the text (``body``); the other fields are carried for
validation reports.  The schema is always given explicitly: inference would
cost a full extra pass over the corpus and can change types between dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("edited", T.BooleanType()),
        T.StructField("stickied", T.BooleanType()),
        T.StructField("body", T.StringType()),
        T.StructField("subreddit", T.StringType()),
    ]
)

COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]


def read_corpus_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines comment dump with the explicit comment schema.

    Bodies may hold raw newlines inside JSON strings; each record is still one
    line, so the splittable line-based reader is used (``multiLine`` off).
    """
    return (
        spark.read.schema(COMMENT_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("multiLine", "false")
        .json(path)
    )


def training_texts(comments: DataFrame, topic: str = "subreddit", text: str = "body") -> DataFrame:
    """``topic, text`` of the rows that have a topic; a null text is empty."""
    return comments.where(F.col(topic).isNotNull()).select(
        F.col(topic).alias("topic"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )


def corpus_project(comments: DataFrame, topic: str = "subreddit", text: str = "body") -> DataFrame:
    """Keep ``id, topic, text`` of the rows that have a topic.

    A null text becomes the empty string; bodies such as ``[deleted]`` stay and
    count like any other text.
    """
    return comments.where(F.col(topic).isNotNull()).select(
        F.col("id"),
        F.col(topic).alias("topic"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )

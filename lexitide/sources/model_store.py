"""The stored model: a topic totals table and an inverted index table.

Stored layout, one table each:

* totals: ``subreddit string, word_count bigint``, one row per topic.
* index:  ``word string, counts string``, ``counts`` being a JSON object that
  maps each topic containing the word to its term frequency.

A model folder holds versions.  ``publish_model`` writes both tables of a fit
into a folder of their own and then puts one marker; ``read_model`` takes the
newest version that has its marker.  So a reader sees both tables of one fit,
whole, whatever is being written, and may go on with its version for as long as
it likes.  Versions are never deleted here; give the folder a retention policy.

    <model>/versions/<id>/totals, index
    <model>/published/<number>-<id>      an empty file

Single tables are replaced as a whole (``mode("overwrite")``), so a refit leaves
no row of an earlier fit.  The index is range-partitioned and sorted by word, so
Parquet row-group statistics let a lookup of a few words skip most files.
Any Spark data source can hold the tables (``fmt`` and ``options``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitide.session import matching_paths, put_marker

TOTALS_SCHEMA = T.StructType(
    [T.StructField("subreddit", T.StringType()), T.StructField("word_count", T.LongType())]
)
INDEX_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("counts", T.StringType())]
)


def _writer(df: DataFrame, fmt: str, options: dict | None):
    w = df.write.format(fmt).mode("overwrite")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def write_totals(totals: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the stored totals with ``totals`` (``topic, total``)."""
    out = totals.select(F.col("topic").alias("subreddit"), F.col("total").cast("bigint").alias("word_count"))
    _writer(out, fmt, options).save(path)


def write_index(index: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the stored index with ``index`` (``word, counts``), sorted by word."""
    out = index.select("word", "counts").repartitionByRange("word").sortWithinPartitions("word")
    _writer(out, fmt, options).save(path)


def read_totals(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read stored totals as ``subreddit, word_count``."""
    return spark.read.format(fmt).schema(TOTALS_SCHEMA).options(**(options or {})).load(path)


def read_index(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read the stored index as ``word, counts``."""
    return spark.read.format(fmt).schema(INDEX_SCHEMA).options(**(options or {})).load(path)


def versions(spark: SparkSession, model_dir: str) -> list[str]:
    """Names of the published versions, oldest first."""
    return [path.rsplit("/", 1)[1] for path in matching_paths(spark, f"{model_dir}/published/*-*")]


def current_version(spark: SparkSession, model_dir: str) -> str:
    published = versions(spark, model_dir)
    if not published:
        raise FileNotFoundError(f"no published model in {model_dir}")
    return published[-1]


def publish_model(totals: DataFrame, index: DataFrame, model_dir: str) -> str:
    """Store ``totals`` (``topic, total``) and ``index`` (``word, counts``) as the current model; return its version."""
    spark, key = totals.sparkSession, uuid.uuid4().hex
    write_totals(totals, f"{model_dir}/versions/{key}/totals")
    write_index(index, f"{model_dir}/versions/{key}/index")
    earlier = versions(spark, model_dir)
    number = int(earlier[-1].split("-")[0]) + 1 if earlier else 1
    put_marker(spark, f"{model_dir}/published/{number:08d}-{key}")
    return f"{number:08d}-{key}"


def read_model(spark: SparkSession, model_dir: str, version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Totals and index of a published version, by default the current one."""
    key = (version or current_version(spark, model_dir)).split("-")[1]
    folder = f"{model_dir}/versions/{key}"
    return read_totals(spark, f"{folder}/totals"), read_index(spark, f"{folder}/index")


def decode_index(index: DataFrame) -> DataFrame:
    """``word, topic, tf, df``: one row per entry of each word's ``counts`` map.

    ``df`` is the number of entries of the word's map, taken before the map is
    exploded, so it needs no second pass.
    """
    m = F.from_json("counts", "map<string,double>")
    return (
        index.select("word", m.alias("m"))
        .select("word", F.size("m").cast("bigint").alias("df"), F.explode("m").alias("topic", "tf"))
        .select("word", "topic", "tf", "df")
    )


def lookup_index(index: DataFrame, words: DataFrame) -> DataFrame:
    """Postings of the distinct ``word`` values in ``words``; unknown words give nothing."""
    wanted = words.select("word").distinct()
    return decode_index(index.join(wanted, "word", "left_semi")).select("word", "topic", "tf")

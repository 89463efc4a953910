"""From raw documents to token ids: quality rules, copies, near copies, source mix, encoding.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it
has kept. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.llm import content_sort, mixing, ngram_join, prefix_bpe, quality_ledger
from lexitide.session import stash, table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_number``: the id, or a large number made of the text, so that documents without an id are told apart."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    return docs.withColumn("_number", F.coalesce("doc_id", by_text))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return quality_ledger.accepted(docs, F.col("text"), "prose-1")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id; one without an id only if no other has the text."""
    return content_sort.without_copies(docs, "doc_id", F.col("text"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its 5-word shingles, one with an id if there is any."""
    numbered = _numbered(docs)
    links = ngram_join.linked_texts(numbered, "_number", "text", words=5, percent=80)
    kept = links.where("component_id = _number").select("_number").distinct()
    return numbered.join(kept, "_number", "left_semi").select(*(f"`{c}`" for c in docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring document forms, languages and sources to their weights; no document is used twice."""
    levels = {"domain": mixing.document_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    tokens = mixing.estimated_tokens(F.col("text"))
    mixed = mixing.mix(_numbered(docs), "_number", levels, tokens, mixing.DOCUMENT_WEIGHTS, budget_share=0.9, max_epochs=1, seed=17)
    return mixed.select(*(f"`{c}`" for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document: ``doc_id, lang, source, n_tokens, ids`` and whether decoding gives the text again."""
    encoded = prefix_bpe.encode_rows(docs.select("doc_id", "lang", "source", "text"), "text", prefix_bpe.read_rank_file(None))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("reversible"),
    )


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing what each one keeps."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Quality rules as a ledger: measure once, store the failures as bits, apply policies later.

``stored_ledger`` writes the ledger of a corpus. Verdicts of any policy and the effect of
each rule are then read from it, and no text is measured again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.session import stash, table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Each rule's bit is its position here. A rule says, from the measures, whether a document fails.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}

# A policy names the rules that reject. Policies only ever get new versions.
POLICIES = {
    "base-1": ["few_words", "repeated_windows"],
    "prose-1": ["few_words", "repeated_windows", "symbols", "repeated_lines", "short_words", "long_words"],
}

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """Measures of one text, in the order of ``MEASURES``."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if len(words) > 3:
        codes = np.fromiter(map(hash, words), np.int64, len(words))
        windows = (codes[:-2] * 0x9E3779B97F4A7C1 + codes[1:-1]) * 0x2545F4914F6CDD1D + codes[2:]
        order = np.argsort(windows, kind="stable")
        ranked = windows[order]
        same = ranked[1:] == ranked[:-1]
        if same.any():
            twice = np.zeros(len(words), bool)
            at = order[np.append(same, False) | np.append(False, same)]
            for shift in range(3):
                twice[at + shift] = True
            repeated = int(twice.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


def measures(text: Column) -> Column:
    """All measures of a text as a struct; a null text counts as empty."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([measure(t or "") for t in batch], columns=names, dtype="int64")

    return F.pandas_udf(measured, MEASURES)(text)


def mask(rules: list[str]) -> int:
    """The bits of these rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def failures(measured: Column) -> Column:
    """A bit for each rule that these measures fail."""
    bits = [F.when(fails(measured), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def ledger(rows: DataFrame, key: str, text: Column) -> DataFrame:
    """``key``, all measures and ``failures`` of every row.

    A null text counts as empty, which fails ``few_words`` only. Repeated rows
    get equal entries, and an empty table gives an empty ledger.
    """
    return rows.select(F.col(key), measures(text).alias("_m")).select(key, "_m.*", failures(F.col("_m")).alias("failures"))


def stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents, written once under the checkpoint folder; ``inputFiles()`` tells where."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return stash(ledger(docs, "doc_id", F.col("text")), "quality-ledger")


def passes(failed: Column, policy: str) -> Column:
    """Whether failure bits pass a policy."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def accepted(rows: DataFrame, text: Column, policy: str) -> DataFrame:
    """The rows that pass a policy, with all their columns; names that start with an underscore are reserved."""
    return rows.withColumn("_measures", measures(text)).where(passes(failures(F.col("_measures")), policy)).drop("_measures")


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule, rejected, rejected_alone, rejected_without``.

    Counts of entries that fail the rule, that fail no other rule of the policy,
    and that the policy would reject without it. Entries are first counted by
    their bits, of which there are few, and never measured again.
    """
    all_rules = mask(POLICIES[policy])
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(all_rules).cast("long")).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy])))
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("count"))), F.lit(0))
    return (
        counts.withColumn("_r", rules)
        .select("bits", "count", "_r.*")
        .groupBy("rule")
        .agg(
            total(fails).alias("rejected"),
            total(F.col("bits") == F.col("bit")).alias("rejected_alone"),
            total(F.col("bits").bitwiseAND(F.lit(all_rules) - F.col("bit")) != 0).alias("rejected_without"),
        )
    )


def document_quality(spark: SparkSession, tables_dir: str, policy: str = "prose-1") -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the measures, ``base_failed, kept, failures``."""
    entries = stored_ledger(spark, tables_dir)
    passed = lambda name: passes(F.col("failures"), name)
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passed("base-1")).alias("base_failed"),
        (passed("base-1") & passed(policy)).alias("kept"),
        "failures",
    )


def rule_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule does in each policy, over all documents: ``policy, rule, rejected, rejected_alone, rejected_without``."""
    entries = stored_ledger(spark, tables_dir)
    found = [ablation(entries, policy).select(F.lit(policy).alias("policy"), "*") for policy in POLICIES]
    return reduce(DataFrame.unionByName, found)

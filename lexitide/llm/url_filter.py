"""Judge URLs by rules and, where no rule fits, by two character language models.

The rules label a part of the URLs. A smoothed variable-order Markov model is
counted for the accepted and one for the rejected ones. A URL without a rule is
accepted when its mean log-likelihood ratio for each character reaches a
threshold that is calibrated on labelled URLs the models haven't seen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.session import stash, table_path

# Host and path prefix, and the verdict on the URLs under it; the longest that fits wins.
SITE_RULES = {
    "org/": "allow",
    "com/fr/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/de/": "block",
}

ORDER = 3  # characters of context at most
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_~"  # 0 stands for all digits, ~ for all other characters
SMOOTHING = 4.0  # weight of the shorter context's estimate, in characters seen
LEAST_CONTEXT = 8  # rarer contexts fall back to shorter ones
HELD_OUT = 5  # one labelled URL in so many calibrates the threshold


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, lower), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host, or a parent domain of it, and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _characters(rows: DataFrame, text: str) -> DataFrame:
    """One row for each character, with ``_gram``: the character and up to ``ORDER`` before it."""
    padded = F.concat(F.lit("/" * ORDER), text)
    return rows.withColumn("_at", F.explode_outer(F.sequence(F.lit(1), F.nullif(F.char_length(text), F.lit(0))))).select(
        "*", padded.substr(F.col("_at"), F.lit(ORDER + 1)).alias("_gram")
    )


def fit_ratio(labelled: DataFrame, text: str, accepted: str) -> list[DataFrame]:
    """Log-likelihood ratio of each character in its context: one table ``gram, ratio`` for each context length.

    Every context seen ``LEAST_CONTEXT`` times has a row for all symbols, so a
    longer context, where it is there, always decides. A table of length ``k``
    has ``32 ** (k + 1)`` rows at most.
    """
    grams = stash(
        _characters(labelled, text)
        .where("_gram is not null")
        .groupBy("_gram")
        .agg(F.count_if(accepted).alias("yes"), F.count_if(~F.col(accepted)).alias("no")),
        "url-grams",
    )
    models: list[DataFrame] = []
    shorter = None
    for k in range(ORDER + 1):
        gram = F.substring("_gram", ORDER + 1 - k, k + 1)
        seen = grams.groupBy(gram.alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        context = F.substring("gram", 1, k)
        contexts = (
            seen.groupBy(context.alias("context"))
            .agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
            .where(F.col("all_yes") + F.col("all_no") >= LEAST_CONTEXT)
        )
        every = contexts.withColumn("symbol", F.explode(F.split(F.lit(SYMBOLS), ""))).select(
            F.concat("context", "symbol").alias("gram"), "all_yes", "all_no"
        )
        rows = every.join(seen, "gram", "left").fillna(0, ["yes", "no"])
        if shorter is None:
            rows = rows.withColumn("base_yes", F.lit(1 / len(SYMBOLS))).withColumn("base_no", F.lit(1 / len(SYMBOLS)))
        else:
            base = shorter.select(F.col("gram").alias("base"), F.col("p_yes").alias("base_yes"), F.col("p_no").alias("base_no"))
            rows = rows.join(base, F.substring(rows["gram"], 2, k) == base["base"])
        estimate = lambda n: (F.col(n) + SMOOTHING * F.col(f"base_{n}")) / (F.col(f"all_{n}") + SMOOTHING)
        shorter = stash(rows.select("gram", estimate("yes").alias("p_yes"), estimate("no").alias("p_no")), "url-model")
        models.append(shorter.select("gram", (F.ln("p_yes") - F.ln("p_no")).alias("ratio")))
    return models


def mean_ratio(rows: DataFrame, text: str, models: list[DataFrame], keep: list[str]) -> DataFrame:
    """Add ``score``: the mean log-likelihood ratio over the characters of ``text``; null without characters.

    Returns ``keep`` and the score, with a row for each row given, repeated ones too.
    """
    scored = _characters(rows.withColumn("_row", F.monotonically_increasing_id()), text)
    ratio = F.lit(0.0)
    for k, model in enumerate(models):
        own = model.select(F.col("gram").alias(f"_gram{k}"), F.col("ratio").alias(f"_ratio{k}"))
        gram = F.substring("_gram", ORDER + 1 - k, k + 1)
        scored = scored.join(F.broadcast(own), gram == F.col(f"_gram{k}"), "left")
        ratio = F.coalesce(F.col(f"_ratio{k}"), ratio)
    per_character = F.when(F.col("_gram").isNotNull(), ratio)
    return scored.groupBy("_row", *keep).agg(F.avg(per_character).alias("score")).drop("_row")


def calibrated_threshold(scored: DataFrame, accepted: str) -> float:
    """The score from which on to accept, for the best mean of both classes' accuracy; 0 if a class is missing."""
    step = 0.01
    bins = (
        scored.where("score is not null")
        .groupBy(F.round(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), "score")) / step).cast("int").alias("bin"))
        .agg(F.count_if(accepted).alias("yes"), F.count_if(~F.col(accepted)).alias("no"))
        .orderBy("bin")
        .collect()  # 1,001 bins at most
    )
    yes, no = sum(b["yes"] for b in bins), sum(b["no"] for b in bins)
    if not yes or not no:
        return 0.0
    best, threshold, below_yes, below_no, previous = -1.0, 0.0, 0, 0, bins[0]["bin"] - 1
    for b in bins:
        accuracy = (yes - below_yes) / yes + below_no / no
        if accuracy > best:
            best, threshold = accuracy, (previous + b["bin"]) / 2 * step  # the middle of the gap
        previous, below_yes, below_no = b["bin"], below_yes + b["yes"], below_no + b["no"]
    return threshold


def named_parts(rules: dict[str, str]) -> str:
    """A pattern of the host labels and path segments that rules name.

    The models see no URL's text with these parts, or they would only learn the rules again.
    """
    parts = sorted({part for rule in rules for part in re.split("[./]", rule) if part})
    return f"(?<![a-z0-9-])({'|'.join(map(re.escape, parts))})(?![a-z0-9-])" if parts else "(?!)"


def judge_urls(pages: DataFrame, key: str, url: str, rules: dict[str, str]) -> DataFrame:
    """Verdict on every URL. Returns ``key, host, path, rule, verdict, score``.

    ``verdict`` is the longest fitting rule's, else that of the character models.
    A URL that is null or empty has no score and is blocked unless a rule fits.
    Repeated rows are judged one by one, and an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url))
    address = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""))
    text = F.regexp_replace(F.regexp_replace(address, named_parts(rules), ""), "[0-9]", "0")
    parsed = (
        pages.select(F.col(key), host.alias("host"), path.alias("path"), F.regexp_replace(text, "[^a-z0./_-]", "~").alias("_text"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_accepted", F.col("rule").isin([r for r, v in rules.items() if v == "allow"]))
    )
    labelled = parsed.where("rule is not null")
    held_out = F.pmod(F.xxhash64("_text"), F.lit(HELD_OUT)) == 0
    models = fit_ratio(labelled.where(~held_out), "_text", "_accepted")
    threshold = calibrated_threshold(mean_ratio(labelled.where(held_out), "_text", models, ["_accepted"]), "_accepted")
    by_rule = F.when(F.col("_accepted"), "allow").when(~F.col("_accepted"), "block")
    by_score = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return mean_ratio(parsed, "_text", models, [key, "host", "path", "rule", "_accepted"]).select(
        key, "host", "path", "rule", F.coalesce(by_rule, by_score).alias("verdict"), "score"
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page: ``page_id, host, path, rule, verdict, score``."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return judge_urls(pages, "page_id", "url", SITE_RULES)

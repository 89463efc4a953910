"""Mix sources to target weights by budgets handed down a domain, language, source tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.llm.names import free_name
from lexitide.llm.ordering import running_total
from lexitide.session import stash, table_path

# Share of each document form, of each language within a form; what is not listed weighs 1.
DOCUMENT_WEIGHTS = {
    ("note",): 1.0,
    ("article",): 5.0,
    ("long read",): 4.0,
    ("note", "en"): 4.0,
    ("article", "en"): 4.0,
    ("long read", "en"): 4.0,
}


def document_form(text: Column) -> Column:
    """The domain of a document without further labels: its form, by length in characters."""
    n = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(n < 1_000, "note").when(n < 10_000, "article").otherwise("long read")


def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 bytes, rounded up: about what a byte-level BPE makes of prose."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _shared(children: DataFrame, parent: list[str]) -> DataFrame:
    """Give each child its part of the parent's budget ``_budget``: by weight, up to its capacity.

    What full children can't take goes to their siblings by weight. With the
    children sorted by capacity for each unit of weight, those that get full come
    first; the level of the first other child, which is the highest, holds for all the rest.
    """
    order = [F.col("_capacity") / F.col("_weight"), *(F.col(c) for c in children.columns if c.startswith("_level"))]
    by_need = Window.partitionBy(*parent).orderBy(*order)
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    later = by_need.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(*parent)
    level = (F.col("_budget") - F.coalesce(F.sum("_capacity").over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    full = F.col("_capacity") <= F.col("_weight") * F.col("_fill")
    return (
        children.withColumn("_fill", level)
        .withColumn("_rest", F.max(F.when(~full, F.col("_fill"))).over(everyone))
        .withColumn("_budget", F.when(full, F.col("_capacity")).otherwise(F.col("_weight") * F.col("_rest")))
        .drop("_fill", "_rest", "_weight", "_capacity")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: float, max_epochs: int
) -> DataFrame:
    """Budget of every leaf of the tree, from ``leaves`` with the columns ``levels`` and ``tokens``.

    ``weights`` maps a path from the root to its weight among its siblings (above
    0; 1 where it is not listed). A leaf takes ``max_epochs`` times its tokens at
    most. A shortage goes to siblings first, and to the siblings of an ancestor
    only when that ancestor's whole subtree is full. Returns ``levels, tokens,
    budget``; all budgets together are ``budget``, or all that there is.
    """
    nodes = leaves.select(*(F.col(c).alias(f"_level{i}") for i, c in enumerate(levels)), "tokens")
    keys = [f"_level{i}" for i in range(len(levels))]
    shares = None
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("\x1f", *keys[:depth])
        listed = {"\x1f".join(p): w for p, w in weights.items() if len(p) == depth}
        weight = F.lit(1.0)
        for key, value in listed.items():
            weight = F.when(path == key, float(value)).otherwise(weight)
        children = (
            nodes.groupBy(*keys[:depth])
            .agg((F.sum("tokens") * float(max_epochs)).alias("_capacity"))
            .withColumn("_weight", weight)
        )
        if shares is None:
            shares = _shared(children.withColumn("_budget", F.lit(float(budget))), [])
        else:
            shares = _shared(children.join(shares, keys[: depth - 1]), keys[: depth - 1])
    return nodes.join(shares, keys).select(
        *(F.col(k).alias(c) for k, c in zip(keys, levels)), "tokens", F.col("_budget").alias("budget")
    )


def mix(
    rows: DataFrame,
    key: str,
    levels: dict[str, Column],
    tokens: Column,
    weights: dict[tuple[str, ...], float],
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Choose rows until every leaf of the tree has its budget; add ``epoch`` and ``mix_tokens``.

    The whole budget is ``budget_share`` of all tokens. A leaf gives all its rows
    for each whole epoch that its budget holds. For the rest it gives the prefix
    that comes closest to it, of its rows in an order drawn from ``seed``, the epoch
    and ``key``. So a larger budget only adds rows, and a leaf misses its budget by
    half a row at most. Each leaf's prefix is kept as
    its last draw, and the rows themselves are never shuffled.

    Null level values form a branch named ``unknown``. Rows without tokens cost
    nothing. Rows with the same key stay or go together. An empty table gives an
    empty result. All columns of ``rows`` are kept; if one has the name of an added
    column, the added one gets an underscore behind its name.
    """
    names = [f"_l{i}" for i in range(len(levels))]
    placed = rows.select(
        F.struct("*").alias("_own"),
        F.col(key).alias("_key"),
        *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values())),
        tokens.alias("mix_tokens"),
    )
    slim = stash(placed.select("_key", *names, "mix_tokens"), "mix-rows")
    leaves = stash(slim.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, weights, total * budget_share, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    plan = stash(
        budgets.withColumn("_whole", whole)
        .withColumn("_left", F.col("budget") - F.col("_whole") * F.col("tokens"))
        .select(*names, "_whole", "_left", F.concat_ws("\x1f", *names).alias("_leaf")),
        "mix-budgets",
    )
    draw = lambda of: F.xxhash64(F.lit(seed), F.col("_whole"), F.col(of))
    drawn = (
        slim.join(plan.where("_left >= 1"), names)
        .groupBy("_leaf", draw("_key").alias("_draw"), "_left")
        .agg(F.sum("mix_tokens").alias("_tokens"))
    )
    last = (
        running_total(drawn, "_leaf", ["_draw"], "_tokens", "_before")
        .where(F.col("_before") + F.col("_tokens") / 2 <= F.col("_left"))  # the row that crosses the budget too, if that is closer
        .groupBy("_leaf")
        .agg(F.max("_draw").alias("_last"))
    )
    epochs = F.col("_whole") + (F.col("_last").isNotNull() & (draw("_key") <= F.col("_last"))).cast("int")
    return (
        placed.join(stash(plan.join(last, "_leaf", "left"), "mix-plan"), names)
        .withColumn("_epochs", epochs)
        .where("_epochs > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)))
        .select(
            "_own.*",
            F.col("_epoch").alias(free_name("epoch", rows.columns)),
            F.col("mix_tokens").alias(free_name("mix_tokens", rows.columns)),
        )
    )


def mixed_documents(
    spark: SparkSession, tables_dir: str, budget_share: float = 0.8, max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """The training mix of all documents: one row for each document and epoch in which it is read.

    Returns ``doc_id, domain, lang, source, epoch, mix_tokens``.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id",
        document_form(F.col("text")).alias("domain"),
        "lang",
        "source",
        estimated_tokens(F.col("text")).alias("_tokens"),
    )
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    return mix(docs, "doc_id", levels, F.col("_tokens"), DOCUMENT_WEIGHTS, budget_share, max_epochs, seed).drop("_tokens")

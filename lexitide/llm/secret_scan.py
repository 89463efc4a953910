"""Find secrets in texts, and tell live credentials from examples that everybody copies.

A key that stands in the texts of many owners is an example from some manual.
One that a single owner has may be live. So candidates are counted by owner over
the whole corpus, by their hashes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.session import stash, table_path

# Kind, pattern, the group that holds the secret, and its least length; a shorter match is dropped.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
]
# Other long strings of letters and digits; secrets only where the corpus says that one owner has them.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20)
KINDS = [*(kind for kind, *_ in PATTERNS), "live"]
WIDELY_COPIED = 3  # owners from which on a secret is an example


def _matches(text: Column, order: int, pattern: str, group: int) -> Column:
    """Every match as (kind's number, match's number, characters since the last match, match's length, secret)."""
    whole, secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
    found = F.transform(
        F.arrays_zip(F.sequence(F.lit(1), F.size(whole)).alias("at"), whole.alias("whole"), secrets.alias("secret"), gaps.alias("gap")),
        lambda m: F.struct(
            F.lit(order).alias("kind"),
            m["at"].alias("at"),
            m["gap"].alias("gap"),
            F.char_length(m["whole"]).alias("length"),
            m["secret"].alias("secret"),
        ),
    )
    kind = "array<struct<kind:int,at:int,gap:int,length:int,secret:string>>"
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["secret"].isNotNull())).otherwise(F.array()).cast(kind)


def secret_places(rows: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """One row for each match in a text, and one without ``kind`` for a text that has none.

    Returns ``_row`` (a number for the row given), ``keep, kind`` (its place in
    ``KINDS``), ``start, end`` (code points, of the match) and ``hash`` (of the secret).
    """
    full = F.coalesce(text, F.lit(""))
    patterns = [*PATTERNS, OPAQUE]
    found = F.concat(*(_matches(F.col("_text"), i, pattern, group) for i, (_, pattern, group, _) in enumerate(patterns)))
    matches = (
        rows.select(F.monotonically_increasing_id().alias("_row"), *keep, full.alias("_text"))
        .select("_row", *keep, F.explode_outer(found).alias("_m"))
        .select("_row", *keep, "_m.*")
    )
    upto = Window.partitionBy("_row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(upto)
    least = F.element_at(F.array(*(F.lit(n) for *_, n in patterns)), F.col("kind") + 1)
    kept = F.char_length("secret") >= least
    return matches.select(
        "_row",
        *keep,
        F.when(kept, F.col("kind")).alias("kind"),
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        F.when(kept, F.sha2("secret", 256)).alias("hash"),
    )


def ownership(places: DataFrame, owner: str) -> DataFrame:
    """``hash, owners, copies`` of every secret: distinct owners, and all places. A null owner is one owner."""
    return (
        places.where("hash is not null")
        .groupBy("hash", F.coalesce(owner, F.lit("")).alias("_owner"))
        .agg(F.count("*").alias("_n"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("_n").alias("copies"))
    )


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(text, ",")


def scan_secrets(rows: DataFrame, key: str, text: Column, owner: str) -> DataFrame:
    """Secrets of every text: ``key, n_assign, n_access, n_hex, base_sha256, spans, n_live``.

    The first three patterns always count. ``live`` spans are added for all
    secrets, short passwords too, that fewer than ``WIDELY_COPIED`` owners have.
    ``spans`` lists ``kind:start:end`` by start, and ``base_sha256`` digests that
    list without the live ones. A null text counts as empty; repeated rows are
    scanned one by one and don't add owners.
    """
    places = stash(secret_places(rows, text, list(dict.fromkeys([key, owner]))), "secret-places")
    # texts without a secret have no hash; joined, they would all meet in one task
    owned = places.join(ownership(places, owner), "hash").unionByName(places.where("hash is null"), allowMissingColumns=True)
    base = F.col("kind") < len(PATTERNS)
    live = F.col("owners") < WIDELY_COPIED
    span = lambda kind: F.struct("start", kind.alias("kind"), "end")
    grouped = owned.groupBy("_row", key).agg(
        *(F.count_if(F.col("kind") == i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(PATTERNS)),
        F.array_sort(F.collect_list(F.when(base, span(F.col("kind"))))).alias("_base"),
        F.collect_set(F.when(live, span(F.lit(len(PATTERNS))))).alias("_live"),
    )
    return grouped.select(
        key,
        *(f"n_{kind}" for kind, *_ in PATTERNS),
        F.sha2(_joined(F.col("_base")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("_base", "_live"))).alias("spans"),
        F.size("_live").cast("long").alias("n_live"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, whose owners are their sources."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return scan_secrets(docs, "doc_id", F.col("text"), "source")

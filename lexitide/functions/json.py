"""Decoding of JSON messages.

A message is a JSON object of which only ``id``, ``text`` and ``lang`` matter.
``from_json`` reads just those three keys, each as a ``variant`` so that the
JSON type of the value is kept, and skips the rest of the object without
building it.  Malformed input and JSON that is not an object land in the
corrupt-record column.

Type rules: ``text`` and ``lang`` count only when they are JSON strings, ``id``
only when it is a JSON integer that fits in a bigint.  A missing key is SQL
null; an explicit JSON ``null`` is a variant whose type is ``VOID``.

Decoding is written as successive projections: the parsed struct is its own
column, so the optimizer keeps one ``from_json`` per row instead of inlining
the parse into every field that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT_COLUMN = "_corrupt_record"

# The keys of a message that the classifier reads, kept as variants.
MESSAGE_FIELDS_DDL = f"id variant, text variant, lang variant, {CORRUPT_COLUMN} string"

# White space that JSON allows around a value.
JSON_WHITESPACE = " \t\n\r"

# Escapes of half a surrogate pair, which stand for no character.  A backslash
# before them that is itself escaped is kept.
HIGH, LOW = r"\\u[dD][89abAB][0-9a-fA-F]{2}", r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
LONE_SURROGATE = rf"(?<!\\)((?:\\\\)*)(?:{HIGH}(?!{LOW})|(?<!{HIGH}){LOW})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_string(v: Column) -> Column:
    """The value of a variant when it holds a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def variant_bigint(v: Column) -> Column:
    """The value of a variant when it holds a JSON integer, else null."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def author_id(text: Column | str) -> Column:
    """The ``id`` of the object under ``user`` in a JSON object, when it is an integer of 64 bits, else null."""
    t = _col(text)
    user = F.from_json(F.regexp_replace(t, LONE_SURROGATE, "$1"), "user variant")["user"]
    return variant_bigint(F.try_variant_get(user, "$.id", "variant"))


def utf8_text(payload: Column | str) -> Column:
    """Decode a binary payload as UTF-8; null when the bytes are not UTF-8."""
    p = _col(payload)
    return F.when(F.is_valid_utf8(p), p.cast("string"))


def one_value(text: Column | str) -> Column:
    """Whether nothing but one JSON value is in the text; null or false if not.

    The parsers stop after the first value.  Text behind it shows when the whole
    is put into an array, which then has another length or no end, and into an
    object, which then has another number of keys.
    """
    t = _col(text)
    in_array = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return in_array & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1)


def decode_messages(df: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, ``_msg`` (the text) and the decoded message fields.

    * ``is_object``: the whole text is one JSON object (see ``one_value``).
      Half surrogate pairs in its strings are dropped.
    * ``has_text`` / ``has_lang``: the key is present, whatever its value.
    * ``id``, ``text``, ``lang``: typed values, null on a type mismatch.
    * ``is_json``: for non-objects, whether the text is valid JSON at all
      (only evaluated for the rare rows that are not objects).

    All fields but ``is_object`` are null when ``is_object`` is false.
    """
    keep = list(keep)
    staged = df.select(*keep, text.alias("_msg"))
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}
    clean = F.when(F.col("_msg").rlike(LONE_SURROGATE), F.regexp_replace("_msg", LONE_SURROGATE, "$1")).otherwise(F.col("_msg"))
    parsed = staged.select(
        *keep,
        "_msg",
        F.from_json(clean, MESSAGE_FIELDS_DDL, opts).alias("_j"),
        F.btrim("_msg", F.lit(JSON_WHITESPACE)).alias("_bare"),
    )
    j = F.col("_j")
    bare = F.col("_bare")
    is_object = F.coalesce(
        j.isNotNull() & j[CORRUPT_COLUMN].isNull() & bare.startswith("{") & bare.endswith("}") & one_value("_msg"),
        F.lit(False),
    )
    flagged = parsed.select(*keep, "_msg", "_j", "_bare", is_object.alias("is_object"))
    obj = F.col("is_object")
    return flagged.select(
        *keep,
        "_msg",
        "is_object",
        F.when(obj, j["text"].isNotNull()).alias("has_text"),
        F.when(obj, variant_bigint(j["id"])).alias("id"),
        F.when(obj, variant_string(j["text"])).alias("text"),
        F.when(obj, j["lang"].isNotNull()).alias("has_lang"),
        F.when(obj, variant_string(j["lang"])).alias("lang"),
        F.when(
            ~obj,
            ~F.coalesce(bare.startswith("{"), F.lit(False))
            & F.try_parse_json("_msg").isNotNull()
            & F.coalesce(one_value("_msg"), F.lit(False)),
        ).alias("is_json"),
    )

from __future__ import annotations

from fixtures import ANALYZER_CASES, STOP_WORDS
from pyspark.sql import functions as F

from lexitide.functions import (
    document_tokens,
    message_words,
    strip_non_printable,
    token_count,
    trim_line,
)


def _texts(spark):
    return spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(ANALYZER_CASES)], "i int, text string")


def test_document_tokens_keep_order_and_repeats(spark):
    rows = _texts(spark).select("i", document_tokens("text", STOP_WORDS).alias("t")).collect()
    got = {r.i: r.t for r in rows}
    for i, (_, tokens, _) in enumerate(ANALYZER_CASES):
        assert got[i] == tokens, ANALYZER_CASES[i]


def test_message_words_are_sorted_distinct_ascii(spark):
    rows = _texts(spark).select("i", message_words("text", STOP_WORDS).alias("w")).collect()
    got = {r.i: r.w for r in rows}
    for i, (_, _, words) in enumerate(ANALYZER_CASES):
        assert got[i] == words, ANALYZER_CASES[i]


def test_token_count_counts_repeats(spark):
    rows = _texts(spark).select("i", token_count(document_tokens("text", STOP_WORDS)).alias("n")).collect()
    got = {r.i: r.n for r in rows}
    for i, (_, tokens, _) in enumerate(ANALYZER_CASES):
        assert got[i] == len(tokens)


def test_strip_non_printable_keeps_ascii_whitespace(spark):
    text = "a\tb\nc\x0bd\x0ce\rf g\u200bh \u00e9\U0001F600"
    got = spark.range(1).select(strip_non_printable(F.lit(text)).alias("s")).first().s
    assert got == "a\tb\nc\x0bd\x0ce\rf gh "


def test_trim_line_removes_only_ascii_whitespace(spark):
    got = spark.range(1).select(trim_line(F.lit(" \t\r\n\x0b\x0c x y\u00a0 \r")).alias("s")).first().s
    assert got == "x y\u00a0"


def test_empty_stop_list_keeps_everything(spark):
    got = spark.range(1).select(document_tokens(F.lit("the cat"), []).alias("t")).first().t
    assert got == ["the", "cat"]

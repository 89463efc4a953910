"""Turn message sources into the ``valid, words`` rows that classification reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.functions.json import decode_messages, utf8_text
from lexitide.functions.text import WORD_PATTERN, message_words
from lexitide.session import stash


def log_messages(
    log: DataFrame, stop_words: Sequence[str], pattern: str = WORD_PATTERN, keep: Sequence[str] = ("shard", "seq")
) -> DataFrame:
    """``shard, seq, valid, words`` for message-log records; ``keep`` may name other columns of the log.

    ``valid`` says the payload is a UTF-8 JSON object; the words come from its
    ``text`` string, or from the empty string when there is none.
    """
    decoded = decode_messages(log, utf8_text("payload"), keep)
    return decoded.select(
        *keep,
        F.col("is_object").alias("valid"),
        message_words(F.coalesce(F.col("text"), F.lit("")), stop_words, pattern).alias("words"),
    )


def record_messages(records: DataFrame, stop_words: Sequence[str], pattern: str = WORD_PATTERN) -> DataFrame:
    """``valid, words`` for published records with a ``value`` column (text or binary)."""
    value = F.col("value")
    text = utf8_text(value) if dict(records.dtypes)["value"] == "binary" else value
    decoded = decode_messages(records, text, [])
    return decoded.select(
        F.col("is_object").alias("valid"),
        message_words(F.coalesce(F.col("text"), F.lit("")), stop_words, pattern).alias("words"),
    )


def materialize(messages: DataFrame) -> DataFrame:
    """Write prepared messages once to the shared checkpoint folder and read them from there.

    Classification reads its messages in several branches (distinct word sets,
    the join back, the rows without words); materializing them means each
    payload is parsed and tokenized once, and a lost executor does not
    re-parse them.
    """
    return stash(messages, "messages")


def text_messages(df: DataFrame, text: str, stop_words: Sequence[str], pattern: str = WORD_PATTERN) -> DataFrame:
    """Add ``valid`` (always true) and ``words`` for rows whose text is a plain column."""
    return df.withColumn("valid", F.lit(True)).withColumn(
        "words", message_words(F.coalesce(F.col(text), F.lit("")), stop_words, pattern)
    )

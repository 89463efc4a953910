"""Column expressions: text analyzers and JSON decoding."""

from lexitide.functions.json import decode_messages, utf8_text, variant_bigint, variant_string
from lexitide.functions.text import (
    LINE_WHITESPACE,
    NON_PRINTABLE_PATTERN,
    WORD_PATTERN,
    distinct_non_stop,
    document_tokens,
    drop_stop_words,
    message_words,
    strip_non_printable,
    token_count,
    trim_line,
    unless_stop_word,
    word_runs,
)

__all__ = [
    "LINE_WHITESPACE",
    "NON_PRINTABLE_PATTERN",
    "WORD_PATTERN",
    "distinct_non_stop",
    "document_tokens",
    "drop_stop_words",
    "message_words",
    "decode_messages",
    "strip_non_printable",
    "token_count",
    "trim_line",
    "unless_stop_word",
    "utf8_text",
    "variant_bigint",
    "variant_string",
    "word_runs",
]

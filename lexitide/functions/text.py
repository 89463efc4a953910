"""Column expressions for the two text analyzers.

Both analyzers are single ``Column`` expressions built from Spark's own
functions, so they run inside whole-stage code generation and never leave the
JVM.

* ``document_tokens`` turns a training document into its tokens: lower-case,
  maximal runs of ``[a-z0-9_]``, stop words dropped, order and repeats kept.
* ``message_words`` turns a message into its scoring words: first every
  character outside printable ASCII and the six ASCII white-space characters is
  deleted (so neighbours join: ``bre😀ad`` becomes ``bread``), then the text is
  tokenized as a document, and finally repeats are dropped and the words are
  sorted.

The stop-word test is ``word IN (...)``, which Catalyst turns into an
``INSET`` hash lookup, so the cost per token does not grow with the list.
Where order and repeats matter (``document_tokens``) it runs inside a
``filter`` lambda; the hot paths avoid the lambda: training tests exploded
tokens one per row (``unless_stop_word``) and messages, which need distinct
words anyway, use ``array_except`` (``distinct_non_stop``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of these characters are the words of a lower-cased text.
WORD_PATTERN = "[a-z0-9_]+"

# Characters kept in a message before tokenizing: printable ASCII 0x20-0x7E
# plus tab, line feed, vertical tab, form feed and carriage return.  Everything
# else is deleted.
NON_PRINTABLE_PATTERN = "[^\\x20-\\x7E\\t\\n\\x0B\\f\\r]"

# The white space removed from both ends of a raw message line: space, tab,
# line feed, vertical tab, form feed and carriage return.
LINE_WHITESPACE = " \t\n\x0b\x0c\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_runs(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case ``text`` and return its maximal runs of word characters.

    A null text gives an empty array, never null.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


def drop_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove every token listed in ``stop_words``, keeping order and repeats."""
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~w.isin(words))


def document_tokens(
    text: Column | str, stop_words: Sequence[str], pattern: str = WORD_PATTERN
) -> Column:
    """Training analyzer: lower-case word runs without stop words, in order."""
    return drop_stop_words(word_runs(text, pattern), stop_words)


def unless_stop_word(word: Column | str, stop_words: Sequence[str]) -> Column:
    """The word itself, or null when it is a stop word.

    Used on exploded tokens, where the test is an ordinary generated
    expression rather than a lambda evaluated element by element.
    """
    w = _col(word)
    words = sorted(set(stop_words))
    if not words:
        return w
    return F.when(w.isin(words), F.lit(None).cast("string")).otherwise(w)


def distinct_non_stop(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Distinct tokens that are not stop words (order not kept)."""
    words = sorted(set(stop_words))
    if not words:
        return F.array_distinct(_col(tokens))
    return F.array_except(_col(tokens), F.array(*[F.lit(w) for w in words]))


def token_count(tokens: Column | str) -> Column:
    """Number of tokens, repeats included, as a bigint."""
    return F.size(_col(tokens)).cast("bigint")


def strip_non_printable(text: Column | str) -> Column:
    """Delete characters outside printable ASCII and ASCII white space.

    A null text gives the empty string.
    """
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), NON_PRINTABLE_PATTERN, "")


def message_words(
    text: Column | str,
    stop_words: Sequence[str],
    pattern: str = WORD_PATTERN,
    strip: bool = True,
) -> Column:
    """Message analyzer: the sorted set of a message's scoring words.

    ``strip=False`` skips the deletion of non-printable characters, which makes
    the message analyzer equal to the training analyzer up to de-duplication.
    """
    source = strip_non_printable(text) if strip else _col(text)
    return F.array_sort(distinct_non_stop(word_runs(source, pattern), stop_words))


def trim_line(line: Column | str) -> Column:
    """Remove ASCII white space (see ``LINE_WHITESPACE``) from both ends."""
    return F.btrim(_col(line), F.lit(LINE_WHITESPACE))

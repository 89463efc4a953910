"""Stop-word lists.

The analyzers need the list as a literal set so the filter compiles into a
hash lookup inside the tokenizer.  The list is a small table that does not grow
with the data, so it is read to the driver once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Return the distinct, non-null words of a stop-word table, sorted."""
    words = stop_words.select(F.col(column).alias("w")).where(F.col("w").isNotNull()).distinct()
    return sorted(r.w for r in words.collect())

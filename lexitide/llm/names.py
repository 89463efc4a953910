"""Names for columns that operators add to tables of any columns."""

from __future__ import annotations


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores behind it if the table has such a column already, in whichever case."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name

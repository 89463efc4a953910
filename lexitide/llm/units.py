"""Cut texts into short units that a byte-level BPE encodes independently, and encode each unit once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How byte-level BPE vocabularies cut texts into pieces, each of which is encoded by itself.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_IN_GAP = re.compile(r"\s (?!\S)")


def word_units(text: str) -> list[str]:
    """Cut before every space that precedes another character than white space.

    The split patterns of byte-level BPE vocabularies put such a space in front
    of the next word, so they always cut there too. Joined, the units are the text.
    """
    if _SPACE_IN_GAP.search(text):
        return re.split(r"(?= \S)", text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class UnitCache(dict):
    """Maps a unit to what ``encode`` makes of it. Holds the last ``limit`` to ``2 * limit`` units."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 75_000):
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, unit: str) -> bytes:
        made = self.older.get(unit)
        if made is None:
            made = self.encode(unit)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[unit] = made
        return made

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, word_units(text)))

    def texts(self, texts: Iterable[str]) -> list[bytes]:
        """As ``text`` for each of them, but every distinct unit of them all is looked up only once."""
        firsts, rests = [], []
        for text in texts:
            first, space, rest = text.partition(" ")
            gap = _SPACE_IN_GAP.search(text)
            firsts.append(self.text(text) if gap else self[first])
            rests.append(rest if space and not gap else None)
        words = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        known = words.flatten().dictionary_encode()
        units = pa.array([self[" " + word] for word in known.dictionary.to_pylist()], pa.large_binary())
        made = units.take(known.indices)
        lengths = np.append(0, np.cumsum(pc.binary_length(made).to_numpy(zero_copy_only=False)))
        ends = lengths[np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy(zero_copy_only=False))].tolist()
        data = memoryview(made.buffers()[2] or b"")
        return [first + data[start:end] for first, start, end in zip(firsts, [0, *ends], ends)]

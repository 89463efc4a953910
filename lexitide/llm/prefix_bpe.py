"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece there is exactly one token that its encoding ends
with. Storing that token for each prefix gives the encoding of all prefixes at
once. Appending bytes then leaves what is stored as it is, and an edit needs new
entries only from its place to where the stored tokens agree again.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.llm.units import PIECES, UnitCache
from lexitide.session import table_path

CACHED = 150_000  # entries of each cache in a task
UNITS = 300_000  # pieces and words that a task keeps encoded, and up to as many older ones
SHORT_PIECE = 64  # bytes; longer pieces are rare and don't share their prefixes


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PrefixBpe:
    """Encoder and decoder of a vocabulary of byte strings that merge in order of rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._adjacent: dict[tuple[bytes, bytes], bool] = {}
        self._last: dict[bytes, bytes] = {b"": b""}

    def _merged(self, data: bytes) -> list[bytes]:
        """Merge the pair of lowest rank until none is left; for a few bytes only."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, 1 << 62) for a, b in zip(parts, parts[1:])]
            best = min(pairs)
            if best == 1 << 62:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens can stand side by side; with an empty left, whether the right is ever made."""
        key = left, right
        known = self._adjacent.get(key)
        if known is None:
            if len(self._adjacent) >= CACHED:
                self._adjacent.clear()
            known = self._adjacent[key] = self._merged(left + right) == [t for t in key if t]
        return known

    def last_token(self, prefix: bytes) -> bytes:
        """The last token of a short prefix's encoding. Pieces that begin alike share what is stored."""
        found = self._last.get(prefix)
        if found is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                found = prefix[start:]
                if found in self.ranks and self.may_follow(self.last_token(prefix[:start]), found):
                    break
            found = self._last[prefix] = self.tokens[self.ranks[found]]
        return found

    def last_tokens(self, data: bytes, known: list[bytes], stop: Callable[[list[bytes]], bool] | None = None) -> list[bytes]:
        """The last token of every prefix of ``data``, given those of its first ``len(known)`` prefixes."""
        last, ranks = list(known), self.ranks
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in ranks and self.may_follow(last[start - 1] if start else b"", token):
                    last.append(token)
                    break
            if stop and stop(last):
                break
        return last

    def edited(self, data: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:end]`` by ``new``; return the new bytes and their last tokens.

        The old tokens hold again once as many in a row agree as the longest token has bytes.
        """
        made, shift = data[:start] + new + data[end:], len(new) - (end - start)
        settled = start + len(new) + self.longest

        def agrees(now: list[bytes]) -> bool:
            n = len(now)
            return n >= settled and now[n - self.longest :] == last[n - self.longest - shift : n - shift]

        fresh = self.last_tokens(made, last[:start], agrees)
        return made, fresh + last[len(fresh) - shift :]

    def walk(self, last: list[bytes]) -> list[bytes]:
        """The tokens of an encoding, from the last tokens of all prefixes."""
        tokens, at = [], len(last)
        while at:
            tokens.append(last[at - 1])
            at -= len(tokens[-1])
        return tokens[::-1]

    def encode_piece(self, data: bytes) -> list[bytes]:
        """Tokens of one piece. A piece that is a token as a whole is that token."""
        if data in self.ranks:
            return [data]
        if len(data) > SHORT_PIECE:
            return self.walk(self.last_tokens(data, []))
        if len(self._last) >= CACHED:
            self._last = {b"": b""}
        tokens = []
        while data:
            tokens.append(self.last_token(data))
            data = data[: -len(tokens[-1])]
        return tokens[::-1]

    def text_encoder(self) -> UnitCache:
        """Encodes texts to ids as little-endian unsigned 32-bit integers."""
        import regex

        pieces = regex.compile(PIECES)
        packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        done = UnitCache(lambda piece: b"".join(map(packed.__getitem__, self.encode_piece(piece.encode()))), UNITS)
        return UnitCache(lambda unit: b"".join(map(done.__getitem__, pieces.findall(unit))), UNITS)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def round_trip(spark: SparkSession, rank_lines: bytes) -> Callable[[Column], Column]:
    """A column function that encodes text and decodes the ids again: ``ids, decoded``, both binary.

    An id takes 4 bytes. A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("ids binary, decoded binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = PrefixBpe(read_ranks(shared.value))
        encoder = vocabulary.text_encoder()
        for batch in texts:
            ids = encoder.texts(t or "" for t in batch)
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series([vocabulary.decode(i) for i in ids], dtype=object)})

    return encode


def read_rank_file(tokenizers: str | None) -> bytes:
    """The multilingual rank file in ``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_rows(rows: DataFrame, text: str, rank_lines: bytes) -> DataFrame:
    """Add ``ids`` and ``decoded`` (both binary) to every row; all other columns stay as they are."""
    both = f"both_{uuid.uuid4().hex}"  # a name that no column of the rows has
    made = rows.withColumn(both, round_trip(rows.sparkSession, rank_lines)(text))
    return made.withColumns({"ids": F.col(f"{both}.ids"), "decoded": F.col(f"{both}.decoded")}).drop(both)


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_rows(docs, "text", read_rank_file(tokenizers)).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

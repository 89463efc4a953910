"""Token ids on disk as wavelet matrices: one compressed file a shard, readable at any position.

A shard's file holds the bit-planes of its token ids. With a small table of bit
counts they answer which token stands at a position, how often a token occurs
before a position, and where its k-th occurrence is, without unpacking the rest.
"""

from __future__ import annotations

import codecs
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.llm.units import PIECES, UnitCache
from lexitide.session import new_run_dir, table_path

SHARD_TOKENS = 1 << 22  # a shard is closed when it has so many; a document is never split
STRIDE = 4096  # bits between two stored counts
CACHED = 400_000  # units that a task keeps encoded, and up to as many older ones


class WaveletMatrix:
    """Bit-planes of a sequence of ids below ``2 ** len(planes)``, most significant bit first.

    Each plane holds one bit of every id, the ids being sorted stably by the bit
    of the plane before. ``zeros`` counts a plane's zero bits, and ``counts`` has
    the ones before every ``STRIDE``-th bit.
    """

    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray, counts: np.ndarray):
        self.length, self.zeros, self.planes, self.counts = length, zeros, planes, counts

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-len(rest) // STRIDE) * STRIDE // 8
        zeros, planes = np.zeros(bits, np.int64), np.zeros((bits, width), np.uint8)
        for plane in range(bits):
            one = (rest & rest.dtype.type(1 << (bits - 1 - plane))) != 0
            packed = np.packbits(one)
            planes[plane, : len(packed)] = packed
            low = np.compress(~one, rest)
            zeros[plane] = len(low)
            rest = np.concatenate([low, np.compress(one, rest)])
        ones = np.bitwise_count(planes).reshape(bits, -1, STRIDE // 8).sum(axis=2, dtype=np.int64)
        counts = np.concatenate([np.zeros((bits, 1), np.int64), np.cumsum(ones, axis=1)], axis=1).astype("<u4")
        return cls(len(ids), zeros, planes, counts)

    def _ones(self, plane: int, before: int) -> int:
        block = before // STRIDE
        total = int(self.counts[plane, block])
        row, start, whole = self.planes[plane], block * STRIDE // 8, before // 8
        total += int(np.bitwise_count(row[start:whole]).sum(dtype=np.int64))
        return total + (int(row[whole]) >> (8 - before % 8)).bit_count() if before % 8 else total

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        found = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.planes[plane, at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(plane, at)
            found, at = found << 1 | bit, int(zeros) + ones if bit else at - ones
        return found

    def _range(self, token: int, before: int) -> tuple[int, int]:
        """Where the token's occurrences before a position stand after the last plane."""
        start, end = 0, before
        for plane, zeros in enumerate(self.zeros):
            low, high = self._ones(plane, start), self._ones(plane, end)
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            start, end = (int(zeros) + low, int(zeros) + high) if bit else (start - low, end - high)
        return start, end

    def rank(self, token: int, before: int) -> int:
        """How often the token occurs before a position."""
        start, end = self._range(token, before)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The position of the token's occurrence number ``k``, from 0."""
        start, end = self._range(token, self.length)
        if not 0 <= k < end - start:
            raise IndexError(k)
        at = start + k
        for plane in reversed(range(len(self.zeros))):
            zeros = int(self.zeros[plane])
            bit = at >= zeros
            wanted, low, high = (at - zeros if bit else at) + 1, 0, self.length
            while low < high:  # the least prefix with so many of these bits
                middle = (low + high) // 2
                ones = self._ones(plane, middle)
                low, high = (middle + 1, high) if (ones if bit else middle - ones) < wanted else (low, middle)
            at = low - 1
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        bits = len(self.zeros)
        rest = np.zeros(self.length, np.uint16 if bits <= 16 else np.uint32)
        for plane in reversed(range(bits)):
            one = np.unpackbits(self.planes[plane], count=self.length).view(bool)
            zeros = int(self.zeros[plane])
            rest[zeros:] |= rest.dtype.type(1 << (bits - 1 - plane))
            before = np.empty_like(rest)
            before[np.flatnonzero(~one)] = rest[:zeros]
            before[np.flatnonzero(one)] = rest[zeros:]
            rest = before
        return rest

    def to_row(self) -> dict:
        return {"length": self.length, "zeros": self.zeros.tolist(), "planes": self.planes.tobytes(), "counts": self.counts.tobytes()}

    @classmethod
    def from_row(cls, row: dict) -> WaveletMatrix:
        bits = len(row["zeros"])
        planes = np.frombuffer(row["planes"], np.uint8).reshape(bits, -1)
        return cls(row["length"], np.array(row["zeros"]), planes, np.frombuffer(row["counts"], "<u4").reshape(bits, -1))


def unit_encoder(tokenizer_json: str, bytes_of: np.dtype) -> UnitCache:
    """Encode units with a byte-level BPE of the tokenizers library, given as JSON text."""
    import regex
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer_json).model  # without special tokens: their names in a text are ordinary text
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    letters = "".join(chr(b if b in printable else 0x100 + others.index(b)) for b in range(256))
    pieces = regex.compile(PIECES)

    def encode(unit: str) -> bytes:
        word = unit.rstrip(string.punctuation)
        if word.lstrip(" ").isalpha():  # most units are a word, or a word and a piece of signs
            if len(word) < len(unit):
                return known[word] + known[unit[len(word) :]]
        elif len(parts := pieces.findall(unit)) != 1:
            return b"".join(map(known.__getitem__, parts))
        written, _ = codecs.charmap_decode(unit.encode(), "strict", letters)
        return array(bytes_of.char, [t.id for t in model.tokenize(written)]).tobytes()

    known = UnitCache(encode, CACHED)
    return known


SHARD_SCHEMA = (
    "part int, shard int, doc_ids array<long>, lengths array<long>, "
    "length long, zeros array<long>, planes binary, counts binary"
)


def write_shards(
    rows: DataFrame, key: str, text: str, tokenizer_json: str, end_id: int, path: str, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending order of ``key``.

    ``path`` gets one Parquet file for each shard, with the keys and lengths of its
    documents and their wavelet matrix. Null texts count as empty. ``key`` is a
    long; a null one comes first. Repeated rows are written one by one, and an
    empty table gives no shard.
    """
    broadcast = rows.sparkSession.sparkContext.broadcast(tokenizer_json)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(broadcast.value, np.dtype("<u2"))
        end, part, number = np.array([end_id], "<u2").tobytes(), 0, 0
        keys: list[int] = []
        made: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(made), "<u2"), 16)
            row = {"part": part, "shard": number, "doc_ids": keys, "lengths": [len(m) // 2 for m in made], **matrix.to_row()}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for i, ids in zip(batch.column("key").to_pylist(), encoder.texts(batch.column("text").to_pylist())):
                made.append(ids + end)
                keys.append(i)
                size += len(made[-1]) // 2
                if size >= shard_tokens:
                    yield closed()
                    keys, made, size, number = [], [], 0, number + 1
        if keys:
            yield closed()

    longs = pa.list_(pa.int64())
    arrow = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", longs), ("lengths", longs)]
        + [("length", pa.int64()), ("zeros", longs), ("planes", pa.binary()), ("counts", pa.binary())]
    )
    (
        rows.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(shards, SHARD_SCHEMA)
        .write.option("compression", "zstd")
        .option("maxRecordsPerFile", 1)
        .parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix.from_row(row).ids().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            n = len(ends)
            columns = [[row["part"]] * n, [row["shard"]] * n, row["doc_ids"], starts, row["lengths"], checks]
            types = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"],
            )


def shard_index(shards: DataFrame) -> DataFrame:
    """``part, shard, first``: the ids in all shards before each one. Reads the shards' lengths only."""
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("part", "shard", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("first"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to shards, and describe them from what the files hold.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json``, by default the one that
    the environment variable ``TOKENIZER_DIR`` names; only the driver reads it.
    Returns ``doc_id, start, n_tokens, ids_crc32`` and the ``part`` and ``shard``
    that hold the document.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_dir(spark, "token-shards")
    write_shards(spark.read.parquet(table_path(tables_dir, "documents")), "doc_id", "text", tokenizer, 2, path)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return (
        shards.mapInArrow(_documents, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(shard_index(shards)), ["part", "shard"])
        .select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "part", "shard")
    )

"""Token files and encoders against the public tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest

from lexitide.llm import prefix_bpe, wavelet_tokens
from lexitide.llm.units import UnitCache

TOKENIZERS = os.environ["TOKENIZER_DIR"]

# Made up: pieces of text on which splitters disagree.
PARTS = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "é", "'s", "'S", "1", "٣", "!", "<|endoftext|>", "\U0001d4b3", "the", " The", "ing", "中文", "\r\n"]


def odd_texts(n):
    draw = random.Random(1)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return prefix_bpe.PrefixBpe(prefix_bpe.read_ranks(prefix_bpe.read_rank_file(TOKENIZERS)))


def test_texts_are_encoded_together_as_one_by_one():
    looked_up = []

    class Units(UnitCache):
        def __getitem__(self, unit):
            looked_up.append(unit)
            return super().__getitem__(unit)

    texts = [*odd_texts(2_000), "", " ", "a ", " a", "a  b", "a   b"]
    assert UnitCache(str.encode).texts(texts) == [t.encode() for t in texts]
    assert Units(str.encode).texts(["x a a b", "x b a"]) == [b"x a a b", b"x b a"]
    assert sorted(looked_up) == [" a", " b", "x", "x"]


def test_wavelet_matrix_answers_like_the_sequence():
    draw = np.random.default_rng(3)
    for n in (0, 1, 7, 4096, 9_001):
        ids = draw.zipf(1.5, n).clip(0, 50_000).astype(np.uint16)
        matrix = wavelet_tokens.WaveletMatrix.from_row(wavelet_tokens.WaveletMatrix.build(ids, 16).to_row())
        assert (matrix.ids() == ids).all()
        for at in draw.integers(0, n, 30) if n else []:
            token = int(ids[at])
            assert matrix.access(int(at)) == token
            assert matrix.rank(token, int(at)) == (ids[:at] == token).sum()
            assert matrix.select(token, int((ids[:at] == token).sum())) == at
        assert matrix.rank(50_001, n) == 0
        with pytest.raises(IndexError):
            matrix.select(50_001, 0)


def test_token_files_hold_what_the_library_encodes(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [*odd_texts(400), None, "x" * 50_000]
    rows = spark.createDataFrame([(i * 7 % 409, t) for i, t in enumerate(texts)], "k long, t string")
    with open(path, encoding="utf-8") as file:
        wavelet_tokens.write_shards(rows.repartition(5), "k", "t", file.read(), 2, f"{scratch}/shards", shard_tokens=500)
    files = [f for f in os.listdir(f"{scratch}/shards") if f.endswith(".parquet")]
    shards = spark.read.schema(wavelet_tokens.SHARD_SCHEMA).parquet(f"{scratch}/shards").orderBy("part", "shard").collect()
    assert len(shards) > 3 and len(files) >= len(shards)
    read = [(k, n) for s in shards for k, n in zip(s.doc_ids, s.lengths)]
    ids = np.concatenate([wavelet_tokens.WaveletMatrix.from_row(s.asDict()).ids() for s in shards])
    start = 0
    for (key, length), (expected, text) in zip(read, sorted((r.k, r.t or "") for r in rows.collect()), strict=True):
        assert key == expected
        assert ids[start : start + length].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        start += length


def test_no_documents_make_no_shards(spark, scratch):
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        wavelet_tokens.write_shards(spark.createDataFrame([], "k long, t string"), "k", "t", file.read(), 2, f"{scratch}/none")
    assert spark.read.schema(wavelet_tokens.SHARD_SCHEMA).parquet(f"{scratch}/none").count() == 0


def test_prefix_encoding_equals_the_library(vocabulary):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=prefix_bpe.PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoder = vocabulary.text_encoder()
    for text in [*odd_texts(3_000), "abc" * 3_000, "中" * 500, " " * 300]:
        ids = encoder.text(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_appends_and_edits_keep_the_encoding_exact(vocabulary):
    draw = random.Random(8)
    letters = b"theandingrstionaeiou"
    text = bytes(draw.choices(letters, k=300))
    last = vocabulary.last_tokens(text, [])
    longer = vocabulary.last_tokens(text + b"tion", last)
    assert longer[:300] == last and longer == vocabulary.last_tokens(text + b"tion", [])
    for _ in range(60):
        start = draw.randrange(len(text) + 1)
        end = min(len(text), start + draw.randrange(5))
        new = bytes(draw.choices(letters, k=draw.randrange(5)))
        text, last = vocabulary.edited(text, last, start, end, new)
        assert last == vocabulary.last_tokens(text, [])
        assert b"".join(vocabulary.walk(last)) == text


def test_encoded_rows_keep_their_columns(spark):
    rows = spark.createDataFrame([(1, "the cat", "x"), (2, None, "y"), (2, None, "y"), (3, "", None)], "k long, t string, tokens string")
    got = prefix_bpe.encode_rows(rows, "t", prefix_bpe.read_rank_file(TOKENIZERS)).collect()
    assert [(r.k, r.tokens, bytes(r.decoded)) for r in got] == [(1, "x", b"the cat"), (2, "y", b""), (2, "y", b""), (3, None, b"")]


def test_rank_lines():
    line = base64.b64encode(b"ab") + b" 7\n"
    assert prefix_bpe.read_ranks(line) == {b"ab": 7}
    assert zlib.crc32(np.array([1, 2], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0\x02\0\0\0")

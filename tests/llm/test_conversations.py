"""The prefix tree of conversations against plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from lexitide.llm import conversation_trie
from lexitide.llm.conversation_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, node int, path string"


def brute_force(rows, more=()):
    talks = defaultdict(list)
    for i, turn, role, text in rows:
        if i is not None:
            talks[i].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [(r, t) for _, _, r, t in sorted(talks[i])] for i in {*talks, *more}}
    members, children = defaultdict(list), defaultdict(set)
    for i, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(i)
            if d:
                children[tuple(said[: d - 1])].add(tuple(said[:d]))
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in below)
        out.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def check(spark, rows, more=None):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    extra = None if more is None else spark.createDataFrame([(i,) for i in more], "conv_id long")
    ids = {r[0] for r in rows if r[0] is not None}
    got = sorted((tuple(r) for r in prefix_nodes(table, extra).collect()), key=repr)
    assert got == brute_force(rows, ids if more is None else more)


# Made up for the test: null ids, turns, roles and texts, a repeated row, equal turns, one text within another.
ODD = [(1, None, "user", "hi"), (1, 0, "user", "hi"), (1, 1, None, None), (2, 0, "user", "hi"), (2, 0, "user", "hi"), (3, 0, "", ""), (None, 0, "user", "hi")]
ODD += [(4, 5, "userh", "i"), (4, 5, "user", "hi"), (-7, 0, "user", "ü" * 300), (-7, 1, "user", "x" * 100_000), (5, 0, "user", "hi")]


@pytest.mark.parametrize("seed", range(4))
def test_nodes_are_those_of_plain_dictionaries(spark, monkeypatch, seed):
    monkeypatch.setattr(conversation_trie, "ENDS", 7)
    draw, rows = random.Random(seed), list(ODD)
    for i in range(10, 10 + 40 * seed):
        length = draw.choice([1, 2, 3, 9])
        rows += [(i, t, "user" if t % 2 else "bot", "hot" if draw.random() < 0.8 else f"t{draw.randrange(4)}") for t in range(length)]
    rows += [(1000 + i, t, "user", "same") for i in range(30 * seed) for t in range(3)]  # one conversation many times
    rows += [(5000, t, "user", "same") for t in range(120)]
    check(spark, rows, more=[*{r[0] for r in rows if r[0] is not None}, 7000, 7001, 7000])


def test_only_copies_and_no_rows_at_all(spark):
    check(spark, [(i, 0, "user", "same") for i in range(50)])
    check(spark, [])


def test_double_array_finds_what_was_put_in_and_nothing_else():
    draw = random.Random(3)
    paths = sorted({tuple(draw.randrange(12) for _ in range(draw.randrange(6))) for _ in range(400)})
    codes, lengths = np.array([c for p in paths for c in p], np.int64), np.array([len(p) for p in paths])
    trie, known = DoubleArray(codes, lengths, 12), {p[:d] for p in paths for d in range(len(p) + 1)}
    for path in [*paths, *(tuple(draw.randrange(-1, 14) for _ in range(5)) for _ in range(400))]:
        node, depth = np.array([0]), 0
        while depth < len(path) and (after := trie.child(node, np.array([path[depth]])))[0] >= 0:
            node, depth = after, depth + 1
        assert path[:depth] in known and path[: depth + 1] not in known - {path}

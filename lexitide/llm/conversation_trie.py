"""The prefix tree of conversations: which ones begin alike, and what sharing those beginnings saves.

Conversations are sorted by their turns and cut into ranges.  Each range is packed
into a double-array trie over dense turn numbers and walked by all its
conversations at once.  Neighbouring ranges share only the nodes on the path
between them; the sums of these are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitide.session import stash

TURN = 20  # bytes that stand for a turn: the MD5 digest of role and text, and the text's length
RANGE_BYTES = 1 << 25  # of turns in one range, about
ENDS = 2_000  # conversation ids in one piece of a long list
NOTHING = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie in two arrays: the child of ``node`` by ``code`` is ``base[node] + code`` if ``check`` there is ``node``.

    It is built from sorted, distinct paths, one level after the other.  ``codes`` has the
    codes of all paths in a row and ``lengths`` how many are each path's.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, n_codes: int):
        room = len(codes) + n_codes + 2
        self.base, self.check = np.zeros(room, np.int64), np.full(room, -1, np.int64)
        self.check[0] = 0  # the root
        self._free = 1  # all slots below are taken
        for paths, code, nodes in self._levels(codes, lengths):
            new = np.append(True, (nodes[1:] != nodes[:-1]) | (code[1:] != code[:-1]))
            self._place(nodes[new], code[new])

    def _levels(self, codes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth the paths that go on, their codes there, and the nodes that they come from."""
        starts, at, alive = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64), np.arange(len(lengths))
        for depth in range(int(lengths.max(initial=0))):
            alive = alive[lengths[alive] > depth]
            code = codes[starts[alive] + depth]
            yield alive, code, at[alive]
            at[alive] = self.child(at[alive], code)

    def walk(self, codes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Follow all paths at once: for each depth the paths that go on, their codes, and the nodes that they reach."""
        for paths, code, nodes in self._levels(codes, lengths):
            yield paths, code, self.child(nodes, code)

    def child(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of nodes, or -1 where there is none."""
        slots = self.base[nodes] + codes
        inside = (slots > 0) & (slots < len(self.check)) & (codes >= 0)
        slots = np.where(inside, slots, 0)
        return np.where(inside & (self.check[slots] == nodes), slots, -1)

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give all new nodes of a level a slot; those of one parent stand together in the input."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = codes[start : start + size]
            low = self._free - int(own.min())
            self._grow(int(own.max()) + low + 1)
            while (self.check[own + low] >= 0).any():
                low += 1
                self._grow(int(own.max()) + low + 1)
            self.base[parents[start]] = low
            self.check[own + low] = parents[start]
            while self._free < len(self.check) and self.check[self._free] >= 0:
                self._free += 1
        single = starts[sizes == 1]  # an only child fits into any free slot
        self._grow(self._free + len(single) + 1 + int((self.check[self._free :] >= 0).sum()))
        slots = self._free + np.flatnonzero(self.check[self._free :] < 0)[: len(single)]
        self.base[parents[single]] = slots - codes[single]
        self.check[slots] = parents[single]
        if len(slots):
            self._free = int(slots[-1]) + 1


def _shared_turns(one: bytes, two: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n = min(len(one), len(two)) // TURN
    a, b = (np.frombuffer(p, np.uint8, n * TURN).reshape(n, TURN) for p in (one, two))
    differ = np.flatnonzero((a != b).any(axis=1))
    return int(differ[0]) if len(differ) else n


NODES = (
    "range int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long, ends string, ends_sha256 string"
)
ARROW = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
ARROW_NODES = pa.schema([(name, ARROW[kind]) for name, kind in (column.split() for column in NODES.split(", "))])


def _range_nodes(table: pa.Table) -> pa.Table:
    """All nodes of one range of conversations.

    ``side`` is 0 for conversations, -1 for the last path before the range and 1 for the
    first one behind it.  What a node has in common with its neighbours is counted so
    that the parts of all ranges add up: its own bytes in the first range that has it,
    and the leaf in the last.  Such nodes get a name in ``node``, for their parts to meet.
    """
    number = table["range"][0].as_py()
    side = table["side"].to_numpy()
    before, after = (table.filter(pa.array(side == s))["path"].to_pylist() for s in (-1, 1))
    own = table.filter(pa.array(side == 0)).sort_by([("path", "ascending"), ("conv_id", "ascending")])
    rows, ids = own["path"].to_pylist(), own["conv_id"].to_numpy()
    starts = np.array([i for i, path in enumerate(rows) if not i or path != rows[i - 1]])
    paths, counts = [rows[i] for i in starts], np.diff(np.append(starts, len(rows)))

    lengths = np.array([len(path) // TURN for path in paths])
    turns, codes = np.unique(np.frombuffer(b"".join(paths), f"V{TURN}"), return_inverse=True)
    turn_bytes = np.frombuffer(turns.tobytes(), ">u4").reshape(-1, TURN // 4)[:, -1].astype(np.int64)
    trie = DoubleArray(codes, lengths, len(turns))

    size = len(trie.check)
    convs, bytes_, depths, children, leaves, first = (np.zeros(size, np.int64) for _ in range(6))
    first[:], ends = np.iinfo(np.int64).max, np.zeros(len(paths), np.int64)
    convs[0], first[0] = len(rows), ids.min()
    levels = [np.zeros(1, np.int64)]
    edges = {0: [0], len(paths) - 1: [0]}  # the nodes along the first and the last path
    for depth, (going, code, nodes) in enumerate(trie.walk(codes, lengths), 1):
        np.add.at(convs, nodes, counts[going])
        np.minimum.at(first, nodes, np.minimum.reduceat(ids, starts)[going])
        bytes_[nodes], depths[nodes], ends[going] = turn_bytes[code], depth, nodes
        levels.append(nodes[np.append(True, nodes[1:] != nodes[:-1])])
        for path, along in edges.items():
            along += nodes[going == path].tolist()

    old, names = np.zeros(size, bool), {}
    for other, path in [(before, 0), (after, len(paths) - 1)]:
        if other:
            common, digest = _shared_turns(other[0], paths[path]), hashlib.md5()
            for depth, node in enumerate(edges[path][: common + 1]):
                digest.update(paths[path][(depth - 1) * TURN : depth * TURN] if depth else b"")
                names[node] = digest.digest()
                old[node] |= other is before
    leaves[ends] = 1
    for nodes in levels[1:]:
        leaves[trie.check[nodes]] = 0
        np.add.at(children, trie.check[nodes], ~old[nodes])
    if after and after[0].startswith(paths[-1]):
        leaves[ends[-1]] = 0
    saved = (convs - ~old) * bytes_
    for nodes in reversed(levels[1:]):
        np.add.at(leaves, trie.check[nodes], leaves[nodes])
        np.add.at(saved, trie.check[nodes], saved[nodes])

    found = np.concatenate(levels)
    above = trie.check[found]  # the root's own entry is the root
    hashes, pieces = dict.fromkeys(found.tolist(), NOTHING), []
    for node, start, count in zip(ends.tolist(), starts.tolist(), counts.tolist()):
        members = ids[start : start + count].tolist()
        if node in names:
            for i in range(0, count, ENDS):
                pieces.append({"range": number, "node": names[node], "conv_id": members[i], "ends": ",".join(map(str, members[i : i + ENDS]))})
        else:
            hashes[node] = hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()
    columns = [
        pa.array(np.full(len(found), number, np.int32)),
        pa.array([names.get(node) for node in found.tolist()], pa.binary()),
        pa.array([names.get(node) if i else None for i, node in enumerate(above.tolist())], pa.binary()),
        *(pa.array(c) for c in (first[found], depths[found])),
        pa.array(first[above], mask=found == 0),
        *(pa.array(c[found]) for c in (convs, children, leaves, saved)),
        pa.nulls(len(found), pa.string()),
        pa.array([None if node in names else hashes[node] for node in found.tolist()], pa.string()),
    ]
    return pa.concat_tables([pa.Table.from_arrays(columns, schema=ARROW_NODES), pa.Table.from_pylist(pieces, schema=ARROW_NODES)])


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of ids, which come in order, joined by commas."""
    node, digest = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                if node is not None:
                    yield closed()
                node, digest = name, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if node is not None:
        yield closed()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path``: the turns of every conversation in order, each as ``TURN`` bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    symbol = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    # What follows the turn only makes the order of equal turns independent of the order of the rows.
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("text"), symbol.alias("symbol")).alias("said"))
    return (
        said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("said")).alias("said"))
        .select("conv_id", F.unhex(F.array_join("said.symbol", "")).alias("path"))
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``.  ``conversations`` (``conv_id``) may add
    some that have no turn.  Conversations are members of all nodes that they begin with.
    Returns ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id`` (null
    at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children at or below), ``saved_bytes`` (of text that need not be stored or encoded
    again at or below, as it is shared) and ``ends_sha256`` (of the ascending ids, joined
    by commas, of the members that have no further turn).

    Null roles and texts are empty; null turns come first.  Rows of one conversation with
    the same turn are put in order of role and text (its first 64 characters); repeated rows are repeated turns.
    Rows without a conversation id are left out.  An empty table has no node.

    A conversation's turns, ``TURN`` bytes each, are held by one task; texts never are.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    ids = ids.where("conv_id is not null").distinct()
    paths = stash(conversation_paths(turns.where("conv_id is not null"), ids), "conversation-paths")
    volume = paths.agg(F.sum(F.octet_length("path") + TURN)).first()[0] or 0
    cores = paths.sparkSession.sparkContext.defaultParallelism
    dealt = paths.repartitionByRange(max(cores, -(-volume // RANGE_BYTES)), "path", "conv_id")
    ranges = stash(dealt.withColumn("range", F.spark_partition_id()), "conversation-ranges")

    edges, ordered = ranges.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high")), Window.orderBy("range")
    edges = edges.select("range", F.lag("high").over(ordered).alias("before"), F.lead("low").over(ordered).alias("after"))
    sides = [edges.select("range", F.col(c).alias("path"), F.lit(s).alias("side")).where("path is not null") for s, c in ((-1, "before"), (1, "after"))]
    rows = ranges.withColumn("side", F.lit(0)).unionByName(sides[0].unionByName(sides[1]), allowMissingColumns=True)
    found = stash(rows.groupBy("range").applyInArrow(_range_nodes, NODES), "conversation-nodes")

    sums = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    shared = found.where("node is not null")
    pieces = shared.where("ends is not null").select("node", "conv_id", "ends")
    hashes = pieces.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_hashes, "node binary, ends_sha256 string")
    merged = shared.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), *(F.sum(c).alias(c) for c in sums))
    merged = stash(merged.join(hashes, "node", "left").fillna(NOTHING, ["ends_sha256"]), "shared-nodes")

    firsts = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("first"))
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    single = found.where("node is null")
    # Each range asks for its own few shared parents, as the root alone may have very many children.
    known = shared.select("range", F.col("node").alias("parent")).distinct().join(firsts, "parent")
    below = single.where("parent is not null").join(known, ["range", "parent"]).withColumn("parent_conv_id", F.col("first"))
    upper = merged.join(firsts, "parent", "left").withColumn("parent_conv_id", F.col("first"))
    return single.where("parent is null").select(*columns).unionByName(below.select(*columns)).unionByName(upper.select(*columns))

"""Link texts whose sets of word n-grams are alike, without comparing all pairs.

The n-grams (shingles) of a text are hashed into groups, and the counts by group
make the text a point. Two texts share at most the sum of their points' smaller
coordinates, so an R-tree over the points finds all partners that could be alike
enough. The sets themselves are compared only for these. Once most texts are linked,
points with many more coordinates rule out nearly all pairs that aren't alike.

A tree is built for each block of texts that have one of their rarest shingles in
common, which alike texts always do. Texts that are linked already need no
further comparison, so a large group of copies takes few comparisons a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.llm.components import connected_components
from lexitide.session import stash, table_path

GROUPS = 32  # coordinates of a point
FINE_GROUPS = 512  # coordinates of the finer points
FANOUT = 32  # children of a tree node
SMALL_BLOCK = 16  # blocks up to this size are compared pair by pair
SLICES = 4  # by hash, in which sets are compared one after the other, so that less of them is on disk at once
CHUNK = 20_000  # texts of a larger block are spread over chunks of about this size
FREQUENT = 8  # texts of a batch that must share a shingle for it to be reported as frequent
FREQUENT_KEPT = 500_000  # the most frequent shingles are put last; the number only affects speed

SLICE_NAMES = [f"shingles_{i}" for i in range(SLICES)]


@dataclass(frozen=True)
class Rule:
    """Texts link when ``100 * shared >= percent * united`` of their shingles of ``words`` words."""

    words: int
    percent: int

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Shared shingles times ``100 + percent`` that two texts with so many together need."""
        return self.percent * sizes

    def prefix(self, n: int) -> int:
        """Two linked texts share one of their first so many shingles, in any common order."""
        return n + (-self.percent * n // 100) + 1


class Shingler:
    """Sorted 64-bit hashes of a text's distinct shingles of so many words.

    Fewer words make one shingle, none make none. All words of a text are hashed at
    once: each byte has a random code, weighted by a power for its position, and a
    word is the difference of two running sums, moved back to position 0.
    """

    def __init__(self, words: int):
        self.words = words
        self.codes = self._mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.blank = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        factor = 0x2545F4914F6CDD1B
        powers = lambda x: np.multiply.accumulate(np.append(np.uint64(1), np.full(n, x, np.uint64)))
        self.up, self.down = powers(factor), powers(pow(factor, -1, 1 << 64))

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)  # lower() touches ASCII only
        if len(data) > len(self.up):
            self._grow(2 * len(data))
        blank = np.ones(len(data) + 2, bool)
        blank[1:-1] = self.blank[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        words = self._mixed((sums[ends] - sums[starts]) * self.down[starts])
        length = min(self.words, len(words))
        found = np.full(len(words) - length + 1, length, np.uint64)
        for i in range(length):
            found = self._mixed(found * np.uint64(3) + words[i : len(words) - length + 1 + i])
        found.sort()
        return found[np.append(True, found[1:] != found[:-1])]


def _points(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's size, digest and point; and the shingles that many texts of a batch share."""
    import xxhash

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(rule.words)
        for batch in batches:
            seen, sizes, digests, points, fine = {}, [], [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py())
                digest = xxhash.xxh3_128_digest(own.tobytes())
                sizes.append(len(own))
                digests.append(digest)
                points.append(np.bincount((own % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes())
                counts = np.bincount((own % np.uint64(FINE_GROUPS)).astype(np.int64), minlength=FINE_GROUPS)
                fine.append(counts.astype(np.uint8).tobytes() if counts.max() < 256 else None)
                seen[digest] = own
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(points, pa.binary()), pa.array(fine, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())],
                ["id", "n", "digest", "point", "fine", "shingle", "texts"],
            )
            hashes, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *seen.values()]), return_counts=True)
            often = counts >= FREQUENT
            k = int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()), *[pa.nulls(k, pa.binary())] * 3, pa.array(hashes[often].view(np.int64)), pa.array(counts[often], pa.int64())],
                ["id", "n", "digest", "point", "fine", "shingle", "texts"],
            )

    return measure


def _signatures(rule: Rule, frequent: np.ndarray, texts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of every text, the frequent ones being last in order; copies in a partition once."""

    low = np.uint64((1 << 20) - 1)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, seen = Shingler(rule.words), set()
        maybe = np.zeros(1 << 20, bool)  # rules most of the others out at once
        maybe[frequent & low] = True
        for batch in batches:
            ids, found, spread = [], [], []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                own = shingles(text.as_py())
                if not len(own) or key is None or (digest := hash(own.tobytes())) in seen:
                    continue
                seen.add(digest)
                often = np.zeros(len(own), np.int64)
                if len(check := np.flatnonzero(maybe[own & low])):
                    at = np.minimum(np.searchsorted(frequent, own[check]), len(frequent) - 1)
                    often[check] = np.where(frequent[at] == own[check], texts[at], 0)
                first = np.argsort(often, kind="stable")[: rule.prefix(len(own))]
                found.append(own[first])
                spread.append(often[first] // CHUNK + 1)
                ids.append(np.full(len(first), key, np.int64))
            if ids:
                columns = [np.concatenate(found).view(np.int64), np.concatenate(spread), np.concatenate(ids)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "chunks", "id"])

    return emit


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by shingle and chunk, cut between blocks only, and the size of every block."""
    held: list[pa.RecordBatch] = []
    for batch in _with_end(batches):
        if batch is not None:
            held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks() if held else None
        if table is None or not table.num_rows:
            held = []
            continue
        shingle, chunk = table["shingle"].to_numpy(), table["chunk"].to_numpy()
        starts = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (chunk[1:] != chunk[:-1])))
        end = table.num_rows if batch is None else int(starts[-1])  # the last block may go on
        held = table.slice(end).to_batches()
        if end:
            yield table.slice(0, end), np.diff(np.append(starts[starts < end], end))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that aren't alone in their block, or whose block has several chunks."""
    for table, sizes in _whole_blocks(batches):
        keep = (np.repeat(sizes, sizes) > 1) | (table["chunks"].to_numpy() > 1)
        yield from table.filter(pa.array(keep)).to_batches()


def _several_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a block once, and only blocks that have several nodes or chunks."""
    for table, sizes in _whole_blocks(batches):
        block, node = np.repeat(np.arange(len(sizes)), sizes), table["node"].to_numpy()
        new = np.append(True, (block[1:] != block[:-1]) | (node[1:] != node[:-1]))
        several = np.bincount(block, weights=new)[block] > 1
        yield from table.filter(pa.array(new & (several | (table["chunks"].to_numpy() > 1)))).to_batches()


class CountTree:
    """R-tree over points of non-negative counts. A node keeps its largest coordinates and smallest size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        slab = np.argsort(np.argsort(sizes, kind="stable"), kind="stable") // (FANOUT * FANOUT)
        widest = np.ptp(points, axis=0).argmax()
        self.order = np.lexsort((points[:, widest], slab))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def partners(self, point: np.ndarray, size: int, rule: Rule) -> np.ndarray:
        """Positions of all points that may share enough with this one."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in reversed(range(len(self.levels))):
            corners, least = self.levels[depth]
            bound = np.minimum(corners[nodes], point).sum(axis=1) * (100 + rule.percent)
            nodes = nodes[bound >= rule.needed(least[nodes] + size)]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


class FinePoints:
    """Points with many coordinates, where there are any. Texts without one may be alike to all."""

    def __init__(self, column: pa.ChunkedArray | None):
        rows = column.to_pylist() if column is not None else []
        self.known = np.array([r is not None for r in rows], bool)
        self.rows = np.frombuffer(b"".join(r or bytes(FINE_GROUPS) for r in rows), np.uint8).reshape(-1, FINE_GROUPS)

    def fit(self, a: np.ndarray, b: np.ndarray, n: np.ndarray, rule: Rule) -> np.ndarray:
        """Which of the pairs of positions ``a`` and ``b`` may share enough."""
        fits = np.ones(len(a), bool)
        for start in range(0, len(a) if len(self.rows) else 0, 4096):
            one, two = a[start : start + 4096], b[start : start + 4096]
            shared = np.minimum(self.rows[one], self.rows[two]).sum(axis=1, dtype=np.int64) * (100 + rule.percent)
            fits[start : start + 4096] = (shared >= rule.needed(n[one] + n[two])) | ~self.known[one] | ~self.known[two]
        return fits


def _block_pairs(ids: np.ndarray, root: np.ndarray, sizes: np.ndarray, points: np.ndarray, fine: FinePoints, start: int, rule: Rule, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Candidate partners in one large block, ``most`` a text; and whether there may be more.

    ``sizes`` and ``fine`` are those of the whole table, in which the block begins at ``start``.
    """
    n = sizes[start : start + len(ids)]
    if (root == root[0]).all():
        return
    todo = np.arange(len(ids))
    if most == 1:  # the edited copies of a text are more like it than like each other, and it is in their middle
        first = np.abs(points - np.median(points, axis=0)).sum(axis=1).argmin()
        like = np.minimum(points, points[first]).sum(axis=1) * (100 + rule.percent) >= rule.needed(n + n[first])
        like &= root != root[first]
        yield np.full(int(like.sum()), ids[first]), ids[like], True
        todo = np.flatnonzero(~like & (root != root[first]))
    tree = CountTree(points, n)
    for i in todo:
        near = tree.partners(points[i], n[i], rule)
        near = near[root[near] != root[i]]
        near = near[fine.fit(near + start, np.full(len(near), i + start), sizes, rule)]
        likeness = np.minimum(points[near], points[i]).sum(axis=1) / (n[near] + n[i])
        near = ids[near[np.lexsort((ids[near], -likeness))]]  # the most promising first
        if len(near):
            yield near[:most], np.full(min(most, len(near)), ids[i]), len(near) > most


def _candidates(rule: Rule, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of not yet linked texts that may be alike, from rows sorted by shingle and chunk."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, sizes in _whole_blocks(batches):
            ids, root, n = (table[c].to_numpy() for c in ("node", "root", "n"))
            points = np.frombuffer(b"".join(table["point"].to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            block, size = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes, sizes)
            fine = FinePoints(table["fine"] if "fine" in table.column_names else None)
            lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for step in range(1, min(SMALL_BLOCK, int(sizes.max()))):
                a = np.flatnonzero((size[:-step] <= SMALL_BLOCK) & (block[:-step] == block[step:]) & (root[:-step] != root[step:]))
                b = a + step
                fits = np.minimum(points[a], points[b]).sum(axis=1) * (100 + rule.percent) >= rule.needed(n[a] + n[b])
                lefts.append(a[fits])
                rights.append(b[fits])
            a, b = np.concatenate(lefts), np.concatenate(rights)
            fits = fine.fit(a, b, n, rule)
            a, b = a[fits], b[fits]
            left, right, more = [], [], []
            for one, two in ((a, b), (b, a)):  # every text names its first partners on either side
                order = np.lexsort((two, one))
                one, two = one[order], two[order]
                place = np.arange(len(one)) - np.searchsorted(one, one)
                left.append(ids[one[place < most]])
                right.append(ids[two[place < most]])
                more.append((np.searchsorted(one, one, "right") - np.searchsorted(one, one) > most)[place < most])
            for k in np.flatnonzero(sizes > SMALL_BLOCK):
                own = slice(starts[k], starts[k] + sizes[k])
                for a, b, rest in _block_pairs(ids[own], root[own], n, points[own], fine, int(starts[k]), rule, most):
                    left.append(a)
                    right.append(b)
                    more.append(np.full(len(a), rest))
            a, b = np.concatenate(left), np.concatenate(right)
            if len(a):
                pairs, at = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0, return_inverse=True)
                rest = np.zeros(len(pairs), bool)
                np.logical_or.at(rest, at.ravel(), np.concatenate(more))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(rest)], ["a", "b", "more"])

    return find


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _sets(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of every node once, from texts that may belong to it."""
    import xxhash

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, seen = Shingler(rule.words), set()
        for batch in batches:
            nodes, sets = [], []
            for node, digest, text in zip(batch.column("node").to_pylist(), batch.column("digest").to_pylist(), batch.column("text")):
                if node in seen:
                    continue
                own = shingles(text.as_py())
                if xxhash.xxh3_128_digest(own.tobytes()) == digest:  # else another text with the same id
                    seen.add(node)
                    nodes.append(node)
                    sets.append(own)
            slices = [[s[s % np.uint64(SLICES) == i].view(np.int64) for s in sets] for i in range(SLICES)]
            columns = [pa.array(s, pa.list_(pa.int64())) for s in slices]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), *columns], ["node", *SLICE_NAMES])

    return read


def _blocks(texts: DataFrame, measured: DataFrame, standing: DataFrame, rule: Rule) -> DataFrame:
    """``shingle, chunks, chunk, node``: the nodes that have one of their first shingles in common."""
    frequent = (
        measured.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .orderBy(F.desc("texts"), "shingle")
        .limit(FREQUENT_KEPT)
        .toPandas()
        .sort_values("shingle", key=lambda s: s.to_numpy(np.int64).view(np.uint64))
    )
    hashes, counts = frequent["shingle"].to_numpy(np.int64).view(np.uint64), frequent["texts"].to_numpy(np.int64)
    chunk = F.pmod(F.xxhash64("id", "shingle"), F.col("chunks"))
    return stash(
        texts.mapInArrow(_signatures(rule, hashes, counts), "shingle long, chunks long, id long")
        .withColumn("chunk", chunk)
        .repartition("shingle", "chunk")
        .sortWithinPartitions("shingle", "chunk")
        .mapInArrow(_shared, "shingle long, chunks long, id long, chunk long")
        .join(standing, "id")
        .select("shingle", "chunks", "chunk", "node")
        .repartition("shingle", "chunk")
        .sortWithinPartitions("shingle", "chunk", "node")
        .mapInArrow(_several_nodes, "shingle long, chunks long, chunk long, node long"),
        "ngram-blocks",
    )


def _untested_pairs(blocks: DataFrame, nodes: DataFrame, fine: DataFrame, tested: DataFrame | None, rule: Rule, most: int) -> DataFrame:
    """``a, b, more``: pairs to compare. Known ones show as nulls, for they may say that there are more."""
    if tested is not None:  # chunks of a large block meet in pairs once most of it is linked
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
        both = F.least("chunk", "_other") * F.col("chunks") + F.greatest("chunk", "_other")
        blocks = blocks.withColumn("_other", other).withColumn("chunk", both).drop("_other")
    if tested is None:
        rows = blocks.join(nodes, "node")
    else:  # blocks whose texts are all linked are done; the others get the points, and finer ones too
        rows = blocks.join(nodes.select("node", "root"), "node")
        roots = rows.groupBy("shingle", "chunk").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        points = nodes.select("node", "n", "point").join(fine, "node")
        rows = rows.join(roots.where("low < high"), ["shingle", "chunk"], "left_semi").join(points, "node")
    pairs = (
        rows.repartition("shingle", "chunk")
        .sortWithinPartitions("shingle", "chunk", "node")
        .mapInArrow(_candidates(rule, most), "a long, b long, more boolean")
        .groupBy("a", "b")
        .agg(F.max("more").alias("more"))
    )
    if tested is not None:
        new = F.col("_old").isNull()
        pairs = pairs.join(tested.withColumn("_old", F.lit(True)), ["a", "b"], "left").select(
            F.when(new, F.col("a")).alias("a"), F.when(new, F.col("b")).alias("b"), "more"
        )
    return stash(pairs, "ngram-pairs")


def _shingle_sets(texts: DataFrame, classes: DataFrame, wanted: DataFrame, rule: Rule) -> DataFrame:
    """``node`` and the slices of its shingles, for the wanted nodes.

    The sets are larger than the texts, so only the texts are shuffled. All rows with
    the same id are in one partition, which makes each set once.
    """
    ids = classes.join(wanted.distinct(), "node", "left_semi").select("node", "digest", F.col("first").alias("id"))
    own = texts.where("id is not null").repartition("id").join(ids, "id").select("node", "digest", "text")
    return stash(own.mapInArrow(_sets(rule), ", ".join(["node long", *(f"{s} array<long>" for s in SLICE_NAMES)])), "ngram-sets")


def _alike(pairs: DataFrame, sets: DataFrame, nodes: DataFrame, rule: Rule) -> DataFrame:
    """``a, b``: the components of the pairs that link by their whole sets."""
    parts = []
    for name in SLICE_NAMES:
        one, two = sets.select("node", name).toDF("a", "one"), sets.select("node", name).toDF("b", "two")
        both = pairs.join(one, "a").join(two, "b").select("a", "b", F.size(F.array_intersect("one", "two")).alias("shared"))
        parts.append(stash(both, "ngram-shared"))
    shared = reduce(DataFrame.unionByName, parts).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    known = nodes.select("node", "n", "root")
    return (
        shared.join(known.toDF("a", "n_a", "root_a"), "a")
        .join(known.toDF("b", "n_b", "root_b"), "b")
        .where(F.col("shared") * (100 + rule.percent) >= rule.percent * (F.col("n_a") + F.col("n_b")))
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    )


def linked_texts(rows: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts that are linked by alike n-gram sets: ``key, n_shingles, component_id``.

    Two texts link when their sets of distinct ``words``-word shingles, in lower
    case (A-Z), share at least ``percent`` percent of their union. A text with
    fewer words is one shingle as a whole. One without words has an empty set and
    links with nothing. ``component_id`` is the smallest key that links reach.

    No link is missed: blocks only leave out pairs that can't be alike, and rounds
    go on until every pair of texts in a block is linked, compared or ruled out.
    ``key`` is a long; a row with a null key links only with equal texts. Repeated
    rows are listed each. An empty table gives an empty result.
    """
    rule = Rule(words, percent)
    texts = rows.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    kinds = "id long, n long, digest binary, point binary, fine binary, shingle long, texts long"
    measured = stash(texts.mapInArrow(_points(rule), kinds), "ngram-points")
    points = measured.where("n is not null").select("id", "n", "digest", "point", "fine")
    # Texts with equal sets are one node.
    classes = stash(
        points.where("n > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("point").alias("point"), F.first("fine").alias("fine"))
        .withColumn("node", F.monotonically_increasing_id()),
        "ngram-classes",
    )
    blocks = _blocks(texts, measured, points.select("id", "digest").join(classes.select("digest", "node"), "digest"), rule)
    nodes = classes.select("node", "n", "point", F.col("node").alias("root"))
    sets = tested = None
    most = 1
    while True:
        pairs = _untested_pairs(blocks, nodes, classes.select("node", "fine"), tested, rule, most)
        new, more = pairs.agg(F.count("a"), F.max("more")).first()
        last = not more and (tested is not None or blocks.where("chunks > 1").isEmpty())  # these are all pairs there are
        if new:
            fresh = pairs.where("a is not null").select("a", "b")
            if sets is None:  # every text that has a candidate at all is in a pair of the first round
                ends = fresh.select(F.col("a").alias("node")).union(fresh.select("b"))
                sets = _shingle_sets(texts, classes, ends.union(blocks.where("chunks > 1").select("node")), rule)
            merged = connected_components(_alike(fresh, sets, nodes, rule)).toDF("root", "new_root")
            nodes = stash(
                nodes.join(merged, "root", "left").select("node", "n", "point", F.coalesce("new_root", "root").alias("root")),
                "ngram-nodes",
            )
            tested = fresh if tested is None else tested.union(fresh)
        elif not more and not last:
            tested = pairs.select("a", "b").where("a is not null")  # none, but now the chunks must meet
        if last:
            break
        most *= 64
    members = classes.select("digest", "node", "first").join(nodes.select("node", "root"), "node")
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return points.join(members.join(smallest, "root").select("digest", "component_id"), "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, by sets of 4-word shingles that share 85 percent."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return linked_texts(docs, "doc_id", "text", words=4, percent=85)

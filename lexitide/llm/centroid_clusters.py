"""Cluster vectors around centroids with exact integers, by updating stored dot products.

Every vector is stored with its dot product with each centroid.  When centroids
move, only the components that have changed are multiplied again; the nearest
centroid then follows from the stored products and the lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.session import delete_made, new_run_dir, table_path

LARGEST = 1 << 27  # component up to which all distances fit in 64 bits
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _whole_numbers(dims: int, scale: int) -> Batches:
    """Keys and scaled, floored vectors; those that can't be compared are left out."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), dims), False)
            batch = batch.filter(fits)
            values = batch.column("vector").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
            with np.errstate(invalid="ignore", over="ignore"):
                scaled = np.floor(values * scale)
                good = (np.abs(scaled) <= LARGEST).all(axis=1)  # false for nulls, which are NaN here, and infinity
            yield _batch(key=batch.column("key").filter(pa.array(good)), vector=_lists(scaled[good].astype(np.int32)))

    return convert


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(np.int64)


def _moved(change: np.ndarray, centroids: np.ndarray, last: bool) -> Batches:
    """Bring the stored products up to date and choose the nearest centroid; the lower number of equal ones."""
    k, dims = centroids.shape
    lengths = (centroids * centroids).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), dims)
            known = "products" in batch.schema.names
            products = _matrix(batch.column("products"), k) if known else np.zeros((len(vectors), k), np.int64)
            for j in np.flatnonzero(change.any(axis=1)):
                parts = np.flatnonzero(change[j])
                products[:, j] += vectors[:, parts] @ change[j, parts]
            apart = lengths - 2 * products
            cluster = apart.argmin(axis=1)
            distance = apart[np.arange(len(vectors)), cluster] + (vectors * vectors).sum(axis=1)
            found = {"key": batch.column("key"), "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)}
            yield _batch(**found) if last else _batch(**found, vector=batch.column("vector"), products=_lists(products))

    return update


def _sums(dims: int) -> Batches:
    """Component sums of each cluster's vectors in a batch, with their number at the end."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = _matrix(batch.column("vector"), dims), batch.column("cluster").to_numpy()
            present = np.unique(cluster)
            sums = [np.append(own.sum(axis=0), len(own)) for own in (vectors[cluster == j] for j in present)]
            yield _batch(cluster=pa.array(present), sums=_lists(np.array(sums, np.int64).reshape(-1, dims + 1)))

    return add


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored means of all clusters; one without vectors keeps its centroid."""
    k, dims = centroids.shape
    parts = state.select("vector", "cluster").mapInArrow(_sums(dims), "cluster int, sums array<long>")
    rows = parts.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("part").alias("total"))
    sums = np.zeros((k, dims + 1), np.int64)
    for cluster, at, total in rows.collect():  # k * (dims + 1) numbers
        sums[cluster, at] = total
    filled = sums[:, -1] > 0
    means = centroids.copy()
    means[filled] = sums[filled, :-1] // sums[filled, -1:]
    return means


def clusters(
    rows: DataFrame, key: str, vector: str, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2"
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids: ``key, cluster, distance``; and the centroids.

    Components become ``floor(scale * x)``; all else is exact.  The first centroids
    are the vectors whose ``<seed>:<key>`` has the smallest SHA-256.  Each round
    assigns all vectors to the nearest centroid (squared distance, ties to the lower
    number) and moves the centroids to the floored means; then all are assigned once
    more.  Rounds end early once no centroid moves, which changes nothing.

    Left out are vectors that are null, that don't have ``dims`` components, or that
    have one which is null, not finite, or beyond 2 ** 27 after scaling (distances
    would not fit in a long).  Repeated rows count each time.  With fewer than ``k``
    vectors there are fewer centroids; an empty table gives an empty result.

    The products are written once a round, and the round before is deleted then.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "centroid-products")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    ids = dict(rows.select(F.col(key).alias("key")).dtypes)["key"]
    pairs = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    state = written(pairs.mapInArrow(_whole_numbers(dims, scale), f"key {ids}, vector array<int>"), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = state.orderBy(draw, "vector").limit(k).collect()
    if not first:
        return state.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).withColumnRenamed("key", key), np.zeros((0, dims), np.int64)
    centroids = np.array([r.vector for r in first], np.int64)
    change, name = centroids, "vectors"
    for number in range(rounds):
        now = f"key {ids}, cluster int, distance long, vector array<int>, products array<long>"
        state = written(state.mapInArrow(_moved(change, centroids, False), now), f"round-{number}")
        delete_made(spark, f"{folder}/{name}")
        name = f"round-{number}"
        means = _means(state, centroids)
        change, centroids = means - centroids, means
        if not change.any():
            break
    nearest = written(state.mapInArrow(_moved(change, centroids, True), f"key {ids}, cluster int, distance long"), "nearest")
    delete_made(spark, f"{folder}/{name}")
    return nearest.withColumnRenamed("key", key), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings.

    Returns ``vec_id, cluster, distance``, the summed distance of the cluster and of
    all (null if beyond 64 bits), and the SHA-256 of the cluster's centroid.
    """
    found, centroids = clusters(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id", "embedding")
    sums = dict(found.groupBy("cluster").agg(F.try_sum("distance")).collect())  # one number a centroid
    total = None if None in sums.values() else sum(sums.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = total if total is not None and total < 1 << 63 else None
    table = spark.createDataFrame(
        [(j, sums.get(j), total, digest) for j, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

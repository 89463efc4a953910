"""Session helpers: where jobs keep their durable intermediate data.

Model checkpoints, stream checkpoints and snapshots must live on storage that
every executor and a restarted driver can reach.  The cluster names that folder
in ``spark.checkpoint.dir``; jobs read it from the session. Only a session that runs
in a single process, where every folder is shared, may leave it unset.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Session settings these jobs are tuned for.  Adaptive execution stays on
# (runtime join strategy, skew splitting); its target partition size is kept
# small because several stages shuffle a few megabytes of partial aggregates
# into CPU-heavy reducers, which one coalesced task would serialize.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.session.timeZone": "UTC",
}

_made = threading.local()  # the tables that each open ``temporary_tables`` block has to delete

DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkDirUnset(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The SparkContext checkpoint folder is set from it as well, so that
    ``DataFrame.checkpoint()`` writes to the same storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", sc.master):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexitide-"))
            return sc.getCheckpointDir()
        raise WorkDirUnset(
            "set spark.checkpoint.dir to a folder on shared storage before running this job"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lexitide/{job}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever it is that Spark reads there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    place, files = _located(spark, path)
    return files.getFileStatus(place).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _located(spark, path)
    return files.exists(place)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that a glob pattern fits, in order of their names."""
    place, files = _located(spark, pattern)
    return sorted(found.getPath().toString() for found in files.globStatus(place) or [])


def put_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file. It is there at once or not at all, on every file system."""
    place, files = _located(spark, path)
    files.create(place, True).close()


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for what the caller has written itself in this run."""
    place, files = _located(spark, path)
    files.delete(place, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stash`` writes inside the block when the block ends.

    For steps whose result is written elsewhere by then: nothing that outlives the
    block may read these tables.  Blocks nest, and each thread has its own.
    """
    outer, own = getattr(_made, "paths", None), []
    _made.paths = own
    try:
        yield
    finally:
        _made.paths = outer
        for path in own:
            delete_made(spark, path)


def stash(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the checkpoint root and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()``, in one job, and the
    result is an ordinary Parquet table: columns are pruned on read and the
    optimizer sees its real size.  What the job has shuffled is dropped from the
    executors' disks as soon as the table is written, for nothing reads it again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    if getattr(_made, "paths", None) is not None:
        _made.paths.append(path)
    before = spark.conf.get(DROP_SHUFFLED, "false")
    spark.conf.set(DROP_SHUFFLED, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    return spark.read.parquet(path)

"""Session settings and the shared working folder.

Intermediate tables and stores go under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), so that
lineage can be cut with reliable checkpoints and executors can be lost at any
time.  Only when the setting is absent, as in a local test session, is a
fresh local folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, partitions: int | None = None, app: str = "helixbatch") -> SparkSession:
    """A session with the settings above (an existing session is reused)."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; registers a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="helixbatch-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint root and read it back.

    Used for intermediates that several later steps read (parsed reads,
    mapped placements): each step then scans only the columns it needs, the
    work is not repeated per consumer, and lineage is cut so that a lost
    executor does not force a recomputation from the raw inputs.
    """
    path = work_path(df.sparkSession, name)
    if _open_blocks:
        _open_blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Paths written by `materialise` in each open block of `temporary_tables`.
_open_blocks: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `materialise` writes inside the block when it ends, also after an error.

    What leaves the block must not read them: store it or cut its lineage first.
    """
    _open_blocks.append([])
    try:
        yield
    finally:
        for path in _open_blocks.pop():
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

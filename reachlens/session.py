"""Session settings the jobs rely on: the shared work folder and sensible defaults."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders named by new_work_dir in this run, the only ones that may be removed, and those among them named in the current scratch block.
_own_folders: set[str] = set()
_scratch_folders: ContextVar[list[str] | None] = ContextVar("scratch_folders", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write tables or cut lineage put their output under it, so the
    files live on storage every executor can reach and survive executor loss.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run of one job."""
    path = f"{checkpoint_root(spark)}/reachlens/{purpose}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(path)
    scratch_folders = _scratch_folders.get()
    if scratch_folders is not None:
        scratch_folders.append(path)
    return path


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a work folder of this run, or a folder in one; leave any other alone. Tells whether it was this run's own."""
    if ".." in path.split("/") or not any(f"{path}/".startswith(f"{own}/") for own in _own_folders):
        return False
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)
    return True


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made within the block when it ends. What is read from them can't be used afterwards."""
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in folders:
            remove_own(spark, path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used for intermediates that one job refers to many times: the plan
    runs once, later references read the files, and the lineage is cut, so a
    lost executor re-reads files instead of recomputing from the raw scan.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def recommended_conf(shuffle_partitions: int = 200) -> dict:
    """Settings the report jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    ones and turns joins against small measured sides into broadcasts. The
    contact streams keep per-debtor state without a watermark (late lines
    always count), so state lives in RocksDB on local disk rather than in
    executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }

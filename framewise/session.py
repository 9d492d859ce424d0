"""Session settings and shared work folders.

Jobs that write (loads, merges, streams, exports) place their output under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent, on a local master, is a private folder created for the run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at run time, UTC keeps stamps stable.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Frames run from a few hundred KB to several MB; bound Arrow batches by bytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# On a cluster: streams remember every detection id they have seen, and
# RocksDB keeps that state on executor disk (with checkpointed snapshots)
# instead of the heap.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# For a single machine writing to local disk: skip checksum side files, commit
# task output directly and list many small folders with few tasks.  Cluster
# file systems keep their own settings.
LOCAL_DISK_CONF: dict[str, str] = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def build_session(master: str | None = None, app_name: str = "framewise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create a session with the settings the jobs expect, or return the active one as it is.

    Local or cluster settings follow the effective master: the one given, or
    the one ``spark-submit`` put in the configuration.
    """
    from pyspark import SparkConf

    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    conf = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
    effective = master or SparkConf().get("spark.master", "local[*]")
    if effective.startswith("local"):
        conf.update(LOCAL_DISK_CONF)
    else:
        conf.update(CLUSTER_CONF)
    for key, value in {**conf, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session.  On a local master without
    it (tests, a laptop), a private folder is made and registered once.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="framewise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/framewise/{job}/run-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and return it.

    Used inside iterative jobs so each round starts from stored data rather than
    an ever longer plan; a lost executor then recomputes from the checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(root: str, name: str) -> str:
    """Location of a Parquet table named ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


_SHIPPED: set[str] = set()


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with Arrow UDFs call this; the package is zipped on the driver and
    handed to ``addPyFile``, which distributes it with the application.  As
    these jobs move frames, Arrow batches are also capped at 64 MB when the
    session sets no byte limit of its own.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) in (None, "", str(2**31 - 1)):
        spark.conf.set(ARROW_BATCH_BYTES, str(64 * 1024 * 1024))
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="framewise-pkg-")) / "framewise.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("framewise") / path.relative_to(package))
    sc.addPyFile(str(archive))
    _SHIPPED.add(app)

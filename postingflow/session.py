"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "postingflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    Timestamps are read and bucketed in UTC (calendar days, hours and
    5-second windows are all UTC, and the reports do not depend on it
    anyway). Adaptive execution coalesces small shuffle partitions towards
    128 MB and splits skewed join partitions. Streaming state lives in
    RocksDB, so window and dedup state can exceed executor memory. For a
    large cluster pass ``shuffle_partitions`` of about total shuffle bytes /
    200 MB; adaptive execution shrinks it where stages are smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 << 20))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", str(256 << 20))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster names it. Only a local
    session without that setting gets a fresh private folder, because a
    machine-local folder is not visible to executors of a real cluster.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; streaming jobs and "
                "lineage cuts need storage that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="postingflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """An unused path below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_file(spark: SparkSession, target: str, blocks: Iterable[bytes]) -> None:
    """Writes one file through the Hadoop file system (local, HDFS or object store alike)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        for block in blocks:
            out.write(bytearray(block))
    finally:
        out.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in executor Python workers.

    Python UDFs refer to their helper modules by name, so executors need the
    package. Once per application it is zipped in memory, written to the
    shared folder and added with ``addPyFile``, like ``--py-files`` at submit
    time.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{shared_dir(spark)}/pyfiles-{uuid.uuid4().hex[:12]}/postingflow.zip"
    write_file(spark, target, [buf.getvalue()])
    sc.addPyFile(target)
    _SHIPPED.add(app)

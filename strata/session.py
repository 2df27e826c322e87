"""Session helpers: shared scratch folders and the session settings the jobs rely on."""

from __future__ import annotations

import io
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (dedupe keys inside the watermark, per-device windows) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "strata", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``strata`` importable in the session's Python workers (once per application, from any thread).

    Pandas UDFs and grouped-map functions defined in this package are pickled
    by reference, so executors must be able to import it; the package's source
    files are zipped and added with ``addPyFile``, as ``--py-files`` would. In
    local mode the archive goes to a temporary folder; on a cluster it is
    written below the shared checkpoint folder.
    """
    key = spark.sparkContext.applicationId
    with _SHIPPING:
        if key not in _SHIPPED:
            spark.sparkContext.addPyFile(_packed(spark))
            _SHIPPED.add(key)


def _packed(spark: SparkSession) -> str:
    """Write the package's source files to one archive and return its path."""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    if spark.sparkContext.master.startswith("local"):
        archive = os.path.join(tempfile.mkdtemp(prefix="strata-code-"), "strata.zip")
        with open(archive, "wb") as out:
            out.write(buffer.getvalue())
    else:
        archive = f"{checkpoint_root(spark)}/strata-code-{uuid.uuid4().hex}/strata.zip"
        write_bytes(spark, archive, buffer.getvalue())
    return archive


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to any Hadoop-supported path (shared storage on a cluster)."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def latest_version(spark: SparkSession, folder: str, prefix: str) -> int:
    """The highest n for which ``<folder>/<prefix><n>`` was written in full; 0 without any."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{prefix}*/_SUCCESS")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern)
    names = [f.getPath().getParent().getName() for f in found or []]
    return max((int(n[len(prefix):]) for n in names if n[len(prefix):].isdigit()), default=0)

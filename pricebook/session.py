"""Session settings and the shared working folder.

Jobs that write tables (new price versions, quarantine side tables, streaming
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a real cluster. Only a local session without that
setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "pricebook", **conf) -> SparkSession:
    """A session with the settings the library assumes: UTC, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Large scans: 256 MB input splits and post-shuffle partitions keep task
        # counts manageable on big tables; adaptive execution shrinks them for
        # small ones. Shuffle partitions should be set per cluster (for example
        # a few times the total core count).
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        # State of streaming queries, where they keep any, on disk instead of the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    then also set as its checkpoint folder. Any other session must set it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "table versions and streaming checkpoints are written below it"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="pricebook-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, below the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), "pricebook", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable by the session's Python workers.

    Zips the package folder once per session and adds it with ``addPyFile``,
    the runtime form of ``--py-files``; a package already importable there
    is harmless to ship again.
    """
    import zipfile

    root = os.path.dirname(os.path.abspath(package.__file__))
    key = (id(spark.sparkContext), root)
    if key in _SHIPPED:
        return
    parent = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="pricebook-pyfiles-"), f"{os.path.basename(root)}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)

"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe arithmetic is written explicitly in
# the operators, timestamps are interpreted in UTC, and adaptive execution is
# on so that shuffle partition counts, join strategies and skewed partitions
# are re-planned at run time from real sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints written to share an intermediate are removed once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "finlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[*]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that their Python can import it without an installation."""
    app, here = spark.sparkContext.applicationId, os.path.dirname(os.path.abspath(__file__))
    if app in _shipped or not os.path.isdir(here):
        return
    archive = os.path.join(tempfile.mkdtemp(), f"{os.path.basename(here)}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(here):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(here)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    It is named by ``spark.checkpoint.dir``; without that setting a job that
    needs it fails at once instead of writing to a machine-local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the shared checkpoint root; Spark creates it when something is written there."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def spread_by(df, *keys):
    """Hash-partition by ``keys`` into ``spark.sql.shuffle.partitions`` tasks
    before CPU-heavy per-key work (series windows, grouped Arrow passes).

    Adaptive execution merges partitions that are small in bytes, which would
    squeeze a small table that is expensive per row into one task; a stated
    number keeps the cluster's setting.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the
    written copy.

    Used where several branches of one job read the same expensive
    intermediate: they then share one computation instead of recomputing it
    (and its shuffles) per branch, and a lost executor recovers from the
    written copy rather than the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def input_stamp(spark: SparkSession, path: str) -> str:
    """Identity of an input for cache keys: the name, length and modification
    time of each of its files, asked of whatever file system holds it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return "\n".join(sorted(found))

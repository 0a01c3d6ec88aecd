"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting a side only when its measured size is under the threshold) and
# splits skewed shuffle partitions; the UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, so tests run anywhere;
    on a cluster the setting must name shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Tasks that run Python (per-tree forest growth, Arrow-batched scoring)
    unpickle functions from this package; the package is zipped and added
    with ``addPyFile``, which is harmless where it is already installed.
    """
    sc = spark.sparkContext
    if getattr(sc, "_ledgerlens_shipped", False):
        return
    import shutil

    import ledgerlens
    pkg_dir = os.path.dirname(os.path.abspath(ledgerlens.__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-pkg-"), "ledgerlens")
    archive = shutil.make_archive(base, "zip", os.path.dirname(pkg_dir), "ledgerlens")
    sc.addPyFile(archive)
    sc._ledgerlens_shipped = True


def output_path(spark: SparkSession, name: str) -> str:
    """A folder for a named output below the shared working folder."""
    return os.path.join(work_dir(spark), "tables", name)

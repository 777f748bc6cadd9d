"""Session helpers.

Reports never depend on session settings for their results: divisions use
``try_divide``, casts use ``try_cast``. The settings here are for throughput
(adaptive execution, skew-join splitting) and for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`. Adaptive execution re-plans joins
#: and coalesces shuffle partitions at run time; skew-join handling splits the
#: partitions of hot buyer keys (one wholesale account holds ~10% of lines).
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "mercata",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's performance settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in PERFORMANCE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, or one in the warehouse if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, S3, ...)
    that survives executor loss; it is read from the session and never
    overridden. When nothing is configured, a folder in the warehouse is
    taken, which executors share as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        try:
            spark.conf.set("spark.checkpoint.dir", configured)
        except AnalysisException:
            # Some sessions refuse runtime changes to core settings; the
            # context's checkpoint folder set below is then the record.
            pass
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint location for job state.

    Used for serving copies, staged CSV and stream checkpoints when a job is
    run without an explicit target location.
    """
    root = ensure_checkpoint_dir(spark)
    return root.rstrip("/") + "/" + name if "://" in root else os.path.join(root, name)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files are removed as soon as the query ends.

    By default they stay until the garbage collector finds them unused, so a job of many queries
    could hold the files of all of them at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def ship_library(spark: SparkSession) -> None:
    """Give Python tasks this library, also where the executors don't have it installed.

    The package's source is zipped once per Spark application and handed to Spark, which serves it
    to the executors.
    """
    context = spark.sparkContext
    if getattr(context, "_mercata_shipped", False):
        return
    package = os.path.dirname(os.path.realpath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="mercata-lib-")), "mercata.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._mercata_shipped = True

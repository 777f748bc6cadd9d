"""Publishing results as versioned Parquet tables with an append-only log.

A publish writes the rows into a new folder ``<target>/data/v=<version>`` and
then appends one row to ``<target>/_log``. The log append is the commit: a
reader resolves the current version from the log, so it never sees a partial
result, and a job stopped mid-write leaves the previous content in force.
Nothing is deleted; superseded versions are left for a retention job.

Modes follow the serving database's: ``replace`` (the new rows become the
content), ``append`` (they are added to it) and ``fail`` (raise if the table
exists).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODES = ("replace", "append", "fail")

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("mode", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("written_at", T.TimestampNTZType())])


class TableExistsError(RuntimeError):
    """Raised by a ``fail``-mode publish onto an existing table."""


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def read_log(spark: SparkSession, target: str) -> list:
    """The commit log of a published table, oldest first (empty when absent)."""
    try:
        rows = spark.read.schema(_LOG_SCHEMA).parquet(_join(target, "_log")).collect()
    except AnalysisException:
        return []
    return sorted(rows, key=lambda r: r.version)


def exists(spark: SparkSession, target: str) -> bool:
    return bool(read_log(spark, target))


def current_versions(log: list) -> list[str]:
    versions: list[str] = []
    for row in log:
        versions = [row.version] if row.mode == "replace" else versions + [row.version]
    return versions


def read_published(spark: SparkSession, target: str, schema: T.StructType | None = None
                   ) -> DataFrame | None:
    """Current content of a published table, or None when it does not exist."""
    versions = current_versions(read_log(spark, target))
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[_join(target, "data", f"v={v}") for v in versions])


def publish(df: DataFrame, target: str, mode: str = "replace") -> int:
    """Write ``df`` as a new version of ``target`` and commit it; returns rows written."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    spark = df.sparkSession
    log = read_log(spark, target)
    if mode == "fail" and log:
        raise TableExistsError(f"table {target} already exists")
    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + \
        uuid.uuid4().hex[:8]
    folder = _join(target, "data", f"v={version}")
    df.write.mode("errorifexists").parquet(folder)
    rows = spark.read.parquet(folder).count()
    entry = spark.createDataFrame(
        [(version, "replace" if mode == "fail" else mode, rows,
          _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_join(target, "_log"))
    return rows


def with_new_days(rows: DataFrame, target: str, summarise: Callable[[DataFrame], DataFrame]
                  ) -> DataFrame:
    """Summaries of all days of ``rows``, kept at ``target``; only days not yet there are read.

    ``summarise`` must keep the column ``dt``. New days are added in one commit, so a stopped run adds
    none of them.
    """
    spark = rows.sparkSession
    stored = read_published(spark, target)
    done = [] if stored is None else [day.dt for day in stored.select("dt").distinct().collect()]
    new = rows.where(~F.col("dt").isin(done))
    if stored is not None and new.isEmpty():
        return stored
    publish(summarise(new), target, "append")
    return read_published(spark, target)

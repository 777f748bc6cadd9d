"""Scans over the warehouse's snapshot tables.

Snapshot tables carry a ``dt`` column: each ``dt`` holds the whole table as of
that day, so a report pins one ``dt`` or rows multiply. Every filter here keeps
``dt`` bare so that Parquet partition pruning / row-group skipping applies.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import work_dir

DateLike = _dt.date | str


def as_date(value: DateLike) -> _dt.date:
    """Accept ``date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_before(as_of: DateLike) -> _dt.date:
    """D-1: the snapshot a daily run reads."""
    return as_date(as_of) - _dt.timedelta(days=1)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    base = root.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a Parquet folder (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def scan_snapshot(df: DataFrame, dt: DateLike, col: str = "dt") -> DataFrame:
    """Keep one snapshot day (partition-pruned equality on ``dt``)."""
    return df.where(F.col(col) == F.lit(as_date(dt)))


def scan_latest_snapshot(df: DataFrame, as_of: DateLike, lookback_days: int = 3,
                         col: str = "dt") -> DataFrame:
    """Newest snapshot with ``dt >= as_of - lookback_days``; empty when none.

    The newest day is found with a scalar aggregate over the (pruned) ``dt``
    column only and then applied as an equality filter, so the big scan is
    partition-pruned to one day.
    """
    floor = as_date(as_of) - _dt.timedelta(days=lookback_days)
    recent = df.where(F.col(col) >= F.lit(floor))
    newest = recent.agg(F.max(col).alias("_newest"))
    return recent.join(newest, F.col(col) == F.col("_newest"), "left_semi")


def in_small_parts(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows with equal keys together, in the session's number of shuffle partitions.

    Adaptive execution merges the partitions of other shuffles by their size on disk. Where the next
    step holds several copies of each row, such a merged partition takes too much memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def is_distinct(df: DataFrame, key: str) -> bool:
    """Whether :func:`distinct_snapshots` wrote the rows, so that none repeats."""
    return bool(df.schema[key].metadata.get("distinct"))


def dedupe_snapshot(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Drop exact repeats of rows within a snapshot.

    When the table promises that rows equal in ``key`` are copies, the repeat
    is found on that key alone. Rows that :func:`distinct_snapshots` wrote
    have none left and pass as they are, without a shuffle.
    """
    if key and is_distinct(df, key[0]):
        return df
    return df.dropDuplicates(key) if key else df.dropDuplicates()


def distinct_snapshots(df: DataFrame, days: list[DateLike], key: str) -> DataFrame:
    """Some days of a snapshot table without repeats, marked so that readers need not look again.

    The mark is part of the schema, so it is stored with the rows.
    """
    wanted = df.where(F.col("dt").isin([as_date(day) for day in days]))
    return wanted.dropDuplicates(["dt", key]).withMetadata(key, {"distinct": True})


class TableSet:
    """Loads the warehouse tables of one folder by name, caching the readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> TableSet:
        """The same tables, but for those given by name."""
        other = TableSet(self.spark, self.root)
        other._cache = self._cache | tables
        return other

    def state_dir(self, name: str) -> str:
        """Where a job keeps what it carries from one run over these tables to the next."""
        return work_dir(self.spark, f"{name}-{hashlib.sha256(self.root.encode()).hexdigest()[:16]}")

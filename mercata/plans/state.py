"""Keyed current-state table of order lines, merged snapshot by snapshot.

Each full snapshot is applied in ascending ``dt`` order: the merged state is
published as a new version and the snapshot's ``dt`` is then recorded in the
job's ledger. A restart resumes after the last recorded snapshot, and
re-applying one writes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercata.plans.quality import merge_snapshot_into_state
from mercata.sources.store import publish, read_published
from mercata.sources.tables import scan_snapshot

_LEDGER_SCHEMA = T.StructType([T.StructField("dt", T.DateType())])


def applied_snapshots(spark: SparkSession, target: str) -> set:
    try:
        return {r.dt for r in spark.read.schema(_LEDGER_SCHEMA)
                .parquet(target.rstrip("/") + "/_applied").collect()}
    except AnalysisException:
        return set()


def apply_snapshot(spark: SparkSession, order_lines: DataFrame, target: str, dt) -> bool:
    """Merge snapshot ``dt`` into the state at ``target``; False when already applied."""
    if dt in applied_snapshots(spark, target):
        return False
    state = read_published(spark, target)
    merged = merge_snapshot_into_state(state, scan_snapshot(order_lines, dt))
    publish(merged, target, "replace")
    spark.createDataFrame([(dt,)], _LEDGER_SCHEMA).write.mode("append") \
        .parquet(target.rstrip("/") + "/_applied")
    return True


def apply_snapshots_job(spark: SparkSession, order_lines: DataFrame, target: str) -> DataFrame:
    """Apply every snapshot not yet applied, also those that arrive late; return the state."""
    done = applied_snapshots(spark, target)
    days = sorted(r.dt for r in order_lines.select("dt").distinct().collect())
    for dt in days:
        if dt not in done:
            apply_snapshot(spark, order_lines, target, dt)
    return read_published(spark, target)

"""Daily ingest: one day of each source table through its checks into clean and quarantined rows.

A load writes all rows of the day into a new folder and then adds one line to the table's list of
days, which puts that folder in force for the day. Clean and quarantined rows change together in that
moment, other days never do, and a load that stops before it leaves everything as it was.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.plans import quality
from mercata.session import work_dir
from mercata.sources.tables import DateLike, TableSet, as_date, scan_snapshot

LOG = logging.getLogger(__name__)

DAYS = "dt date, folder string, loaded_at timestamp"
STATUS = ("table_name string, status string, rows_read bigint, rows_dropped bigint, "
          "rows_quarantined bigint, rows_written bigint")

Checks = Callable[[TableSet, DateLike], DataFrame]


def _day(tables: TableSet, name: str, schema, dt: DateLike) -> DataFrame:
    return scan_snapshot(quality.read_declared(tables.spark, tables.root, name, schema), dt)


#: Each table's rows of a day with the ``reason`` for which they are quarantined, null if clean.
LOADS: dict[str, Checks] = {
    "order_lines": lambda t, dt: quality.order_line_checks(
        t["order_lines"], t["brands"], t["goods"], dt),
    "members": lambda t, dt: quality.member_snapshot_checks(
        _day(t, "members", quality.MEMBERS_SCHEMA, dt), dt),
    "product_visits": lambda t, dt: quality.product_visit_checks(
        _day(t, "product_visits", quality.PRODUCT_VISITS_SCHEMA, dt)),
    "platform_visits": lambda t, dt: quality.platform_visit_checks(
        _day(t, "platform_visits", quality.PLATFORM_VISITS_SCHEMA, dt)),
}


def load_day(checked: DataFrame, target: str, dt: DateLike) -> DataFrame:
    """Put the checked rows in force as day ``dt`` of the table at ``target``; returns them."""
    spark = checked.sparkSession
    folder = f"{as_date(dt)}-{uuid.uuid4().hex}"
    path = f"{target}/rows/{folder}"
    checked.write.parquet(path)
    written = spark.read.schema(checked.schema).parquet(path)
    written.count()  # Read once before the day is switched over.
    day = spark.range(1).select(F.lit(as_date(dt)).alias("dt"), F.lit(folder).alias("folder"),
                                F.current_timestamp().alias("loaded_at"))
    day.coalesce(1).write.mode("append").parquet(f"{target}/days")
    return written


def read_days(spark: SparkSession, target: str) -> DataFrame | None:
    """All days in force of the table at ``target``, with ``reason``; None before the first load."""
    try:
        days = spark.read.schema(DAYS).parquet(f"{target}/days")
    except AnalysisException:
        return None
    newest = days.groupBy("dt").agg(F.max_by("folder", F.struct("loaded_at", "folder"))
                                    .alias("folder"))
    return spark.read.parquet(*[f"{target}/rows/{day.folder}" for day in newest.collect()])


def daily_ingest_batch(tables: TableSet, target: str, dt: DateLike = quality.LATEST_SNAPSHOT,
                       loads: dict[str, Checks] | None = None) -> DataFrame:
    """Load day ``dt`` of every table; one row of counts per load.

    ``rows_dropped`` counts further copies of repeated rows; those of order lines are quarantined
    instead. The error of a failed load is logged, and the others go on.
    """
    status = []
    for name, checks in (loads or LOADS).items():
        try:
            read = scan_snapshot(tables[name], dt).count()
            reasons = load_day(checks(tables, dt), f"{target}/{name}", dt).agg(
                F.count(F.lit(1)), F.count("reason")).first()
            status.append((name, "done", read, read - reasons[0], reasons[1],
                           reasons[0] - reasons[1]))
        except Exception:
            LOG.exception("load of %s for %s failed", name, dt)
            status.append((name, "failed", None, None, None, None))
    return tables.spark.createDataFrame(status, STATUS)


def run_daily_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    return daily_ingest_batch(TableSet(spark, root),
                              work_dir(spark, f"daily-ingest-{uuid.uuid4().hex}"))

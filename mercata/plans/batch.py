"""Daily entry point: refresh stale dimensions, build every report, publish and stage each.

Every job's outcome is appended to a ledger keyed by run date. A rerun for
the same run date skips jobs the ledger already records as done, so a batch
stopped midway resumes where it stopped. Reports are published through the
versioned store (a report is visible only once fully written) and then
staged as CSV from the published copy, so each report is computed once.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata import DEFAULT_AS_OF
from mercata.plans import (attribution, baskets, cohorts, complaints, cubes, forecast, funnels,
                           marts, members, promotions, quality, rfm, sales, scorecard)
from mercata.session import dropping_shuffles
from mercata.sources.files import export_csv
from mercata.sources.serving import refresh_if_stale
from mercata.sources.store import publish, read_published
from mercata.sources.tables import DateLike, TableSet, as_date, day_before, distinct_snapshots

STATUS_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType())])
_LEDGER_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("job", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("finished_at", T.TimestampNTZType())])

#: Dimension refreshes run first, each gated on freshness.
DIMENSION_JOBS = {
    "refresh_brand_dimension": "brands",
    "refresh_barcode_dimension": "goods",
    "refresh_sku_dimension": "sku",
}

LOG = logging.getLogger(__name__)


def last_quarter(day: _dt.date) -> tuple[int, int]:
    """Year and number of the last quarter that had ended before ``day``."""
    quarter = (day.month - 1) // 3
    return (day.year, quarter) if quarter else (day.year - 1, 4)


Report = Callable[[TableSet, _dt.date], DataFrame]

#: Reports built for a run date, by name.
REPORTS: dict[str, Report] = {
    "barcode_mtd_ytd_sales": lambda t, d: sales.barcode_mtd_ytd_sales(t["order_lines"], d),
    "platform_mtd_ytd_sales": lambda t, d: sales.platform_mtd_ytd_sales(t["order_lines"], d),
    "brand_buyer_months": lambda t, d: cohorts.brand_buyer_months(t["order_lines"], d),
    "barcode_buyer_months": lambda t, d: cohorts.barcode_buyer_months(t["order_lines"], d),
    "brand_repurchase_cohort": lambda t, d: cohorts.brand_repurchase_cohort(t["order_lines"], d),
    "barcode_repurchase_cohort":
        lambda t, d: cohorts.barcode_repurchase_cohort(t["order_lines"], d),
    "brand_level_gift_cohort": lambda t, d: cohorts.brand_level_gift_cohort(t["order_lines"], d),
    "barcode_repurchase_gap": lambda t, d: rfm.barcode_repurchase_gap(t["order_lines"], d),
    "barcode_buyer_rfm_profile": lambda t, d: rfm.barcode_buyer_rfm_profile(t["order_lines"], d),
    "order_cube": lambda t, d: cubes.order_cube(t["order_lines"], t["first_payments"],
                                                t["members"], d),
    "visitor_cube": lambda t, d: cubes.visitor_cube(t["product_visits"], t["platform_visits"],
                                                    t["brands"], d),
    "brand_complaints": lambda t, d: complaints.brand_complaints(t["tickets"], t["sku"], d),
    "barcode_quality_complaints":
        lambda t, d: complaints.barcode_quality_complaints(t["tickets"], d),
    "brand_complaint_rate":
        lambda t, d: complaints.brand_complaint_rate(t["tickets"], t["order_lines"],
                                                     day_before(d)),
    "member_headcount": lambda t, d: members.member_headcount(t["members"]),
    "member_level_transitions":
        lambda t, d: members.member_level_transitions(t["level_changes"], t["members"], d),
    "member_attribute_history": lambda t, d: members.current_member_history(t),
    "rolling_forecast": lambda t, d: forecast.rolling_forecast(t["forecast"]),
    "nearest_forecast_per_issue": lambda t, d: forecast.nearest_forecast_per_issue(t["forecast"]),
    "brand_forecast_accuracy":
        lambda t, d: forecast.brand_forecast_accuracy(t["forecast"], t["order_lines"],
                                                      day_before(d)),
    "brand_quarter_sales_kpis": lambda t, d: scorecard.brand_quarter_sales_kpis(
        t["order_lines"], t["product_visits"], t["forecast"], last_quarter(d)),
    "barcode_gmv_bands": lambda t, d: scorecard.barcode_gmv_bands(t["order_lines"],
                                                                  last_quarter(d)),
    "brand_scorecard": lambda t, d: scorecard.brand_scorecard(
        t["order_lines"], t["product_visits"], t["forecast"], last_quarter(d)),
    "brand_browse_attribution": lambda t, d: attribution.brand_browse_attribution(
        t["order_lines"], t["product_visits"], d),
    "promotion_performance": lambda t, d: promotions.promotion_performance(
        t["promotions"], t["platform_activities"], t["order_lines"], d),
    "barcodes_bought_together":
        lambda t, d: baskets.barcodes_bought_together(t["order_lines"], d),
    "first_payment_reconciliation": lambda t, d: quality.first_payment_reconciliation(
        t["first_payments"], t["order_lines"], d),
    "brand_traffic_funnel":
        lambda t, d: funnels.brand_traffic_funnel(t["brand_visit_funnel"], t["brands"], d),
    "brand_traffic_funnel_summed":
        lambda t, d: funnels.brand_traffic_funnel_summed(t["brand_visit_funnel"], t["brands"], d),
    **marts.BATCH_REPORTS,
}


def _ledger_path(store_root: str) -> str:
    return store_root.rstrip("/") + "/_batch_ledger"


def finished_jobs(spark: SparkSession, store_root: str, run_date: _dt.date) -> dict:
    """Jobs already finished for ``run_date``: name -> (status, rows_written)."""
    try:
        rows = spark.read.schema(_LEDGER_SCHEMA).parquet(_ledger_path(store_root)) \
            .where(F.col("run_date") == F.lit(run_date)).collect()
    except AnalysisException:
        return {}
    return {r.job: (r.status, r.rows_written) for r in rows if r.status in ("done", "skipped")}


def _record(spark: SparkSession, store_root: str, run_date, job, status, rows) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(run_date, job, status, rows, now)], _LEDGER_SCHEMA) \
        .write.mode("append").parquet(_ledger_path(store_root))


def with_distinct_lines(tables: TableSet, target: str, run: _dt.date) -> TableSet:
    """The tables with order lines from a copy without repeats, made once for all reports.

    It holds the snapshots that the reports of a run date read: D-1 and the last quarter's end.
    """
    year, quarter = last_quarter(run)
    end = scorecard.quarter_bounds((year, quarter))[1] - _dt.timedelta(days=1)
    publish(distinct_snapshots(tables["order_lines"], [day_before(run), end], "order_goods_id"),
            target, "replace")
    return tables.replaced(order_lines=read_published(tables.spark, target))


def daily_report_batch(spark: SparkSession, tables: TableSet, store_root: str,
                       as_of: DateLike = DEFAULT_AS_OF,
                       reports: dict[str, Report] | None = None) -> DataFrame:
    """Run the day's jobs into ``store_root``; one status row per job.

    Layout: ``dim/<table>`` serving copies, ``reports/<name>`` published
    reports, ``staging/<run date>/reports.<name>`` CSV copies and
    ``_batch_ledger`` (the resume record).
    """
    with dropping_shuffles(spark):
        return _run_jobs(spark, tables, store_root, as_date(as_of), reports)


def _run_jobs(spark: SparkSession, tables: TableSet, store_root: str, run: _dt.date,
              reports: dict[str, Report] | None) -> DataFrame:
    done = finished_jobs(spark, store_root, run)
    root = store_root.rstrip("/")
    reports = REPORTS if reports is None else reports
    pending = set(reports) - set(done)
    status = []
    for job, table in DIMENSION_JOBS.items():
        if job in done:
            status.append((job, *done[job]))
            continue
        try:
            outcome = refresh_if_stale(tables[table], f"{root}/dim/{table}", run)
            if outcome == "skipped":
                row = (job, "skipped", None)
            else:
                row = (job, "done", read_published(spark, f"{root}/dim/{table}").count())
        except Exception:  # recorded as failed; the batch goes on
            LOG.exception("job %s of %s failed", job, run)
            row = (job, "failed", None)
        if row[1] != "failed":
            _record(spark, root, run, *row)
        status.append(row)
    tables = with_distinct_lines(tables, f"{root}/inputs/order_lines", run) if pending else tables
    for job, build in reports.items():
        if job in done:
            status.append((job, *done[job]))
            continue
        try:
            target = f"{root}/reports/{job}"
            rows = publish(build(tables, run), target, "replace")
            export_csv(read_published(spark, target), f"{root}/staging", run, f"reports.{job}")
            row = (job, "done", rows)
            _record(spark, root, run, *row)
        except Exception:  # recorded as failed; the batch goes on
            LOG.exception("job %s of %s failed", job, run)
            row = (job, "failed", None)
        status.append(row)
    return spark.createDataFrame(status, STATUS_SCHEMA)


def run_daily_report_batch(spark: SparkSession, root: str) -> DataFrame:
    import uuid
    from mercata.session import work_dir
    store = work_dir(spark, f"daily-batch-{uuid.uuid4().hex}")
    return daily_report_batch(spark, TableSet(spark, root), store, DEFAULT_AS_OF)

"""Why a month's sales differ between two snapshots of the order lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.filters import is_valid_line
from mercata.plans.quality import LATEST_SNAPSHOT, PREVIOUS_SNAPSHOT
from mercata.sources.store import publish, read_published
from mercata.sources.tables import DateLike, TableSet, as_date


def sales_restatements(order_lines: DataFrame, old_dt: DateLike = PREVIOUS_SNAPSHOT,
                       new_dt: DateLike = LATEST_SNAPSHOT) -> DataFrame:
    """GMV per month and brand in both snapshots, and the four causes that explain the difference.

    ``late_gmv``: lines that the older snapshot lacked; ``activated_gmv``: lines that became valid,
    mostly by a later payment; ``dropped_gmv``: lines no longer valid or no longer there (negative);
    ``revalued_gmv``: changed amounts of lines valid in both. The four add up to the difference.

    Both versions of a line meet in one aggregation, which also takes repeated rows once.
    """
    old_day, new_day = as_date(old_dt), as_date(new_dt)
    next_month = (old_day.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    content = F.struct(is_valid_line().alias("valid"), "gmv",
                       (F.col("is_buy_refund_same_month") == "Y").alias("refund"))
    month = F.trunc("created_at", "MM")
    lines = order_lines.where(F.col("dt").isin(old_day, new_day) & (month < F.lit(next_month)))
    versions = lines.groupBy("order_goods_id", month.alias("month"), "brand_id").agg(
        F.max(F.when(F.col("dt") == F.lit(old_day), content)).alias("old"),
        F.max(F.when(F.col("dt") == F.lit(new_day), content)).alias("new"))
    was, now = (F.coalesce(F.col(f"{side}.valid"), F.lit(False)) for side in ("old", "new"))

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(F.lit(0))).cast("decimal(28,2)")

    old, new = F.col("old.gmv"), F.col("new.gmv")
    return versions.where(was | now).groupBy(
        F.date_format("month", "yyyy-MM").alias("month"), "brand_id").agg(
        total(was, old).alias("gmv_old"), total(now, new).alias("gmv_new"),
        total(was & F.col("old.refund"), old).alias("refund_gmv_old"),
        total(now & F.col("new.refund"), new).alias("refund_gmv_new"),
        total(now & F.col("old").isNull(), new).alias("late_gmv"),
        total(now & F.col("old").isNotNull() & ~was, new).alias("activated_gmv"),
        total(was & ~now, -old).alias("dropped_gmv"),
        total(was & now, new - old).alias("revalued_gmv"))


def run_sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored report and return it."""
    tables = TableSet(spark, root)
    target = tables.state_dir("sales-restatements")
    publish(sales_restatements(tables["order_lines"]), target, "replace")
    return read_published(spark, target)


#: DuckDB statement of the report for the snapshots of 2021-03-31 and 2021-06-30.
SALES_RESTATEMENTS_SQL = """
WITH l AS (SELECT DISTINCT *, strftime(created_at, '%Y-%m') AS month,
             paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N' AS valid
           FROM order_lines),
o AS (SELECT * FROM l WHERE dt = DATE '2021-03-31'),
n AS (SELECT * FROM l WHERE dt = DATE '2021-06-30'),
j AS (SELECT coalesce(n.month, o.month) AS month, coalesce(n.brand_id, o.brand_id) AS brand_id,
        o.order_goods_id IS NOT NULL AS known, coalesce(o.valid, false) AS was,
        coalesce(n.valid, false) AS now, o.gmv AS og, n.gmv AS ng,
        o.is_buy_refund_same_month = 'Y' AS orf, n.is_buy_refund_same_month = 'Y' AS nrf
      FROM o FULL JOIN n ON o.order_goods_id = n.order_goods_id AND o.month = n.month
        AND o.brand_id IS NOT DISTINCT FROM n.brand_id)
SELECT month, brand_id, coalesce(sum(og) FILTER (was), 0), coalesce(sum(ng) FILTER (now), 0),
  coalesce(sum(og) FILTER (was AND orf), 0), coalesce(sum(ng) FILTER (now AND nrf), 0),
  coalesce(sum(ng) FILTER (now AND NOT known), 0),
  coalesce(sum(ng) FILTER (now AND known AND NOT was), 0),
  coalesce(sum(-og) FILTER (was AND NOT now), 0), coalesce(sum(ng - og) FILTER (was AND now), 0)
FROM j WHERE (was OR now) AND month <= '2021-03' GROUP BY 1, 2
"""

"""Inputs shared by the order-line reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.operators.filters import is_valid_line
from mercata.sources.tables import (DateLike, as_date, dedupe_snapshot, in_small_parts,
                                    is_distinct, scan_snapshot)


def order_lines_at(order_lines: DataFrame, dt: DateLike) -> DataFrame:
    """One order-line snapshot with exact repeats removed.

    Rows equal in ``order_goods_id`` within a snapshot are copies, so the
    repeat is found by hashing that single key. Rows are shuffled by it first, as
    few repeat: looking for repeats before would hold a whole scan's rows in memory.
    """
    lines = scan_snapshot(order_lines, dt)
    if not is_distinct(lines, "order_goods_id"):
        lines = in_small_parts(lines, "order_goods_id")
    return dedupe_snapshot(lines, ["order_goods_id"])


def valid_lines(lines: DataFrame, exclude_brands=(), brand_type: int | None = None,
                require_brand: bool = False) -> DataFrame:
    """Paid, non-free, non-zero lines; optional brand exclusion (``NOT IN``) and brand type."""
    cond = is_valid_line()
    if exclude_brands or require_brand:
        cond = cond & F.col("brand_id").isNotNull()
    if exclude_brands:
        cond = cond & ~F.col("brand_id").isin(list(exclude_brands))
    if brand_type is not None:
        cond = cond & (F.col("brand_type") == F.lit(brand_type))
    return lines.where(cond)


def valid_order_lines_at(order_lines: DataFrame, dt: DateLike, exclude_brands=(),
                         brand_type: int | None = None, require_brand: bool = False,
                         created_from: DateLike | None = None,
                         created_before: DateLike | None = None) -> DataFrame:
    """Valid lines of one snapshot created from one midnight until before another, repeats removed.

    The line filters are applied before the de-duplication (repeats are exact
    copies, so the result is the same); that way they reach the Parquet scan
    as pushed filters and rejected lines are never shuffled.
    """
    lines = valid_lines(order_lines, exclude_brands, brand_type, require_brand)
    if created_from is not None:
        lines = lines.where(F.col("created_at") >= midnight(created_from))
    if created_before is not None:
        lines = lines.where(F.col("created_at") < midnight(created_before))
    return order_lines_at(lines, dt)


def midnight(day: DateLike) -> Column:
    """The start of a day as the tables store times: without a time zone, whatever the session's."""
    return F.lit(f"{as_date(day)} 00:00:00").cast("timestamp_ntz")


def hour_start(time: str) -> Column:
    """The full hour that a time without time zone lies in."""
    parts = (part(time) for part in (F.year, F.month, F.dayofmonth, F.hour))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def d_minus_1(as_of: DateLike):
    return as_date(as_of) - _dt.timedelta(days=1)

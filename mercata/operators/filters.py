"""Row predicates used across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.sources.tables import DateLike, as_date


def is_valid_line() -> Column:
    """Paid, not a free item, not a zero-amount line."""
    return (F.col("paid_at").isNotNull()
            & (F.col("is_free_goods") == F.lit("N"))
            & (F.col("is_zero_amount") == F.lit("N")))


def period_to_date_flags(ts: str | Column, as_of: DateLike) -> tuple[Column, Column]:
    """Year-to-date and month-to-date flags, like for like in every year.

    A row is YTD when its (month, day) precedes that of ``as_of`` and MTD when
    it is YTD and in ``as_of``'s month, whatever its year. On the 1st of a
    month nothing is MTD; on 1 January nothing is YTD.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    run = as_date(as_of)
    month_day = F.month(c) * 100 + F.dayofmonth(c)
    ytd = month_day < F.lit(run.month * 100 + run.day)
    mtd = ytd & (F.month(c) == F.lit(run.month))
    return ytd, mtd


def not_in(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not in the one column of ``listed``, by the rules of SQL's NOT IN.

    A NULL in the list leaves no row, and a row without a value stays only if the list is empty. Both
    are looked up once; the rest is a plain anti join, which needs no broadcast.
    """
    listed = listed.toDF(column)
    nulls = listed.agg(F.count_if(F.col(column).isNull())).scalar()
    size = listed.agg(F.count(F.lit(1))).scalar()
    return (rows.where((nulls == 0) & (F.col(column).isNotNull() | (size == 0)))
            .join(listed, column, "left_anti"))

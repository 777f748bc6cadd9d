"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Member regions as the source system spells them, and their report labels.
REGION_LABELS = {"澳新区": "ANZ", "中国区": "CN"}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_index(col: str | Column) -> Column:
    """Months since year 0, so that "next calendar month" is ``+ 1``."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c) - 1


def stripped(col: str | Column) -> Column:
    """Text without white space of any kind (also wide and no-break spaces) around it."""
    return F.trim(F.col(col) if isinstance(col, str) else col,
                  F.lit(" \t\n\x0b\x0c\r\x85\xa0\u2028\u2029\u3000"))


def safe_int(col: str | Column, type_: str = "int") -> Column:
    """Text read as an integer: surrounding blanks trimmed; blank or junk gives NULL."""
    return F.trim(_c(col)).try_cast(type_)


def region_label(col: str | Column = "user_area") -> Column:
    """Exact-match region recode: ANZ, CN, else Other (NULL and padded text included)."""
    c = _c(col)
    expr = F.when(c == F.lit("澳新区"), F.lit("ANZ")).when(c == F.lit("中国区"), F.lit("CN"))
    return expr.otherwise(F.lit("Other"))


def sharer_label(col: str | Column = "is_sharer") -> Column:
    """``sharer`` for 1, else ``buyer`` (NULL included)."""
    return F.when(_c(col) == F.lit(1), F.lit("sharer")).otherwise(F.lit("buyer"))


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> Column:
    """Equality on every key where two NULLs match (``<=>``)."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond

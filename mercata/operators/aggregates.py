"""Aggregation helpers: conditional sums, filtered distinct counts, ratios, priority picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def conditional_sum(value: str | Column, cond: Column, zero=0) -> Column:
    """``sum(if(cond, value, 0))``: an empty subset sums to 0, not NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, v).otherwise(F.lit(zero)))


def count_distinct_where(col: str, cond_sql: str | None = None) -> Column:
    """Exact distinct count of non-NULL ``col`` among rows meeting ``cond_sql``.

    Written as ``count(DISTINCT c) FILTER (WHERE ...)``: distinct aggregates on
    the same column share one Expand projection whatever their filters, so
    three period flags over ``user_id`` cost one extra copy of a row, not three.
    """
    if cond_sql is None:
        return F.expr(f"count(DISTINCT {col})")
    return F.expr(f"count(DISTINCT {col}) FILTER (WHERE {cond_sql})")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL for a zero or NULL divisor, never an error."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def priority_pick(value: str | Column, order: Sequence[int], default: int = 0) -> Column:
    """Aggregate: the value ranked highest in ``order`` (first = highest).

    Values outside ``order`` (and NULL) count as ``default``. Encodes each
    value as its rank, takes ``max`` (a partial-aggregation-friendly
    reduction) and decodes.
    """
    v = F.col(value) if isinstance(value, str) else value
    n = len(order)
    enc = None
    for pos, code in enumerate(order):
        rank = n - pos
        enc = (F.when(v == F.lit(code), F.lit(rank)) if enc is None
               else enc.when(v == F.lit(code), F.lit(rank)))
    default_rank = n - list(order).index(default) if default in order else 0
    enc = enc.otherwise(F.lit(default_rank))
    best = F.max(enc)
    dec = None
    for pos, code in enumerate(order):
        rank = n - pos
        dec = (F.when(best == F.lit(rank), F.lit(code)) if dec is None
               else dec.when(best == F.lit(rank), F.lit(code)))
    return dec.otherwise(F.lit(default))

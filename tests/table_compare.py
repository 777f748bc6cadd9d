"""Helpers that compare Spark results with DuckDB, and build small tables."""

from __future__ import annotations

import decimal
import math
import time


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, min_rows=1):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) >= min_rows, "result is empty"
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


ORDER_LINE_DDL = (
    "order_goods_id bigint, dt date, order_id bigint, user_id bigint, id_code string, "
    "grow_or_sup_id_code_bo string, bar_code string, brand_id int, brand_name string, "
    "brand_type int, level_by_order_new int, upgrade_gift_type int, created_at timestamp_ntz, "
    "paid_at timestamp_ntz, gmv decimal(18,2), order_goods_amount decimal(18,2), "
    "count_coll bigint, is_free_goods string, is_zero_amount string, "
    "is_buy_refund_same_month string, is_first_order string")


def make_lines(spark, rows, dt="2021-06-30"):
    """Order lines from short tuples (id, order, user, brand, brand_type, created, gmv, bar_code)."""
    import datetime as _dt
    from decimal import Decimal
    snap = _dt.date.fromisoformat(dt)
    out = []
    for gid, oid, user, brand, btype, created, gmv, code in rows:
        ts = _dt.datetime.fromisoformat(created)
        out.append((gid, snap, oid, user, None if user is None else f"U{user}", None, code,
                    brand, "b", btype, 1, 0, ts, ts, Decimal(str(gmv)), Decimal(str(gmv)), 1,
                    "N", "N", "N", "N"))
    return spark.createDataFrame(out, ORDER_LINE_DDL)


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that the session has on disk."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    names = env.blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
    return {name for name in names if "/shuffle_" in name}


def assert_no_new_shuffle_files(spark, before: set[str]) -> None:
    """Files are removed in the background, so they get some seconds to go."""
    end = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left

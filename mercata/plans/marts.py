"""Mart-level reports built from the detail tables.

The source warehouse serves these reports from pre-aggregated marts; here the
marts' figures are computed directly from order lines, visits and member
snapshots, and each report then takes its slice. Buyer-level figures are
built from buyer x item x month rows (partially aggregated before any
shuffle); look-back and look-ahead windows are RANGE frames over a month
index inside one buyer partitioning, never self-joins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata import DEFAULT_AS_OF
from mercata.functions.columns import month_index
from mercata.operators.aggregates import ratio
from mercata.operators.filters import not_in
from mercata.plans.common import d_minus_1, valid_order_lines_at
from mercata.plans.forecast import rolling_forecast
from mercata.plans.funnels import OWN_BRAND_DESC
from mercata.plans.sales_mart import (current_sales_mart, slice_of, with_first_month,
                                      with_goods_type)
from mercata.sources.tables import DateLike, TableSet, as_date, dedupe_snapshot, scan_snapshot

#: Repurchase cycles in months and their labels.
CYCLES = {1: (1, "monthly"), 2: (3, "quarterly"), 3: (6, "half-yearly"), 4: (12, "yearly")}
#: Member level used for "all levels" rows of the level-split marts.
TOTAL_LEVEL = 99
#: Goods types of gift packs, which don't bring buyers back.
GIFT_PACKS = (21, 22, 23)
#: Member tiers of the recruitment targets, by member level.
TIER_LEVELS = {"vip_target": 1, "svip_target": 2, "vvip_target": 3, "hk_target": 4}
#: Months of approvals averaged into a recruitment target.
TARGET_HISTORY_MONTHS = 3
#: First months of the mart reports.
FROM_2019 = _dt.date(2019, 1, 1)
FROM_2020 = _dt.date(2020, 1, 1)
FROM_2021 = _dt.date(2021, 1, 1)


def _lines(order_lines: DataFrame, as_of: DateLike) -> DataFrame:
    """Valid lines of the D-1 snapshot with day, month and month index."""
    lines = valid_order_lines_at(order_lines, d_minus_1(as_of))
    return lines.withColumns({
        "day": F.to_date("created_at"),
        "month": F.trunc("created_at", "MM"),
        "mi": month_index("created_at"),
    })


def _own(df: DataFrame) -> DataFrame:
    return df.where(F.col("brand_type") == 1)


# ----------------------------------------------------------------------------- penetration

def brand_penetration_monthly(order_lines: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Brand buyers over platform buyers, on each month's last available day, from 2019.

    The last available day is chosen globally per month (the newest order
    day in it), so every brand of a month reports the same day; the counts are
    the month-to-date distinct buyers up to that day, i.e. the month's.
    ``level`` is the member level of the line, with 99 for all levels.
    """
    lines = _lines(order_lines, as_of).where(F.col("month") >= F.lit(FROM_2019))
    last_day = lines.groupBy("month").agg(F.max("day").alias("date"))
    lv = F.coalesce(F.col("level_by_order_new"), F.lit(-1))
    base = lines.select("month", "brand_id", "user_id", lv.alias("lv"))
    platform = base.groupingSets([[F.col("month"), F.col("lv")], [F.col("month")]],
                                 F.col("month"), F.col("lv")).agg(
        F.grouping("lv").alias("_all"), F.count_distinct("user_id").alias("user_count"))
    brand = base.groupingSets([[F.col("month"), F.col("brand_id"), F.col("lv")],
                               [F.col("month"), F.col("brand_id")]],
                              F.col("month"), F.col("brand_id"), F.col("lv")).agg(
        F.grouping("lv").alias("_all"), F.count_distinct("user_id").alias("payment_user_count"))
    keys = ["month", "_all", "lv"]
    j = brand.join(platform, [brand[k].eqNullSafe(platform[k]) for k in keys]).select(
        brand["month"], "brand_id", brand["_all"], brand["lv"], "user_count", "payment_user_count")
    j = j.join(last_day, "month")
    level = F.when(F.col("_all") == 1, F.lit(TOTAL_LEVEL)).when(F.col("lv") >= 0, F.col("lv"))
    return j.select(F.date_format("month", "yyyy-MM").alias("month"), "date", "brand_id",
                    level.cast("int").alias("level"), F.col("user_count").cast("bigint"),
                    F.col("payment_user_count").cast("bigint"),
                    ratio("payment_user_count", "user_count").alias("pene_rate"))


def barcode_penetration_month_end(order_lines: DataFrame,
                                  as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Barcode penetration on calendar month-end days that have sales.

    Month-to-date buyers of the barcode over month-to-date platform buyers,
    reported only on days whose next day is the 1st; blank barcodes and
    zero rates are left out.
    """
    lines = _lines(order_lines, as_of)
    days = lines.select("month", "day").distinct().where(F.col("day") == F.last_day("day"))
    platform = lines.groupBy("month").agg(F.count_distinct("user_id").alias("total_user_cnt"))
    coded = lines.where(F.col("bar_code").isNotNull() & (F.trim("bar_code") != ""))
    reach = coded.groupBy("month", "bar_code").agg(
        F.count_distinct("user_id").alias("user_reach"))
    j = reach.join(platform, "month").join(days, "month")
    out = j.select(F.col("day").alias("date"), "bar_code", F.lit(0).alias("level"),
                   F.col("total_user_cnt").cast("bigint"), F.col("user_reach").cast("bigint"),
                   ratio("user_reach", "total_user_cnt").alias("pene_rate"))
    return out.where(F.col("pene_rate") > 0)


# ----------------------------------------------------------------------------- repurchase

def _buyer_brand_months(lines: DataFrame) -> DataFrame:
    """Own-brand (user, brand, month) rows: orders, GMV and the month's lowest level."""
    own = _own(lines).where(F.col("user_id").isNotNull() & F.col("brand_id").isNotNull())
    return own.groupBy("user_id", "brand_id", "mi", "month").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("gmv").alias("gmv"),
        F.min("level_by_order_new").alias("level_by_order"))


def brand_repurchase_by_cycle(order_lines: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per month, cycle and own brand: buyers, those who buy the brand again within the cycle.

    A month's buyer repurchases in cycle N when they buy the brand again in
    the N following months. rp_order_count and rp_gmv are the repurchasers'
    orders and GMV of the brand in that window; the ``_per`` shares divide
    them by all of the brand's orders and GMV in the window.

    All four cycles are evaluated in one pass: the look-ahead frames share
    one (buyer, brand) partitioning and ordering, the per-month sums are one
    aggregate, and ``stack`` turns the cycle columns into rows.
    """
    rows = _buyer_brand_months(_lines(order_lines, as_of))
    pair = Window.partitionBy("user_id", "brand_id").orderBy("mi")
    looks = []
    for _, (months, _) in CYCLES.items():
        ahead = pair.rangeBetween(1, months)
        n = F.count(F.lit(1)).over(ahead)
        looks += [F.when(n > 0, 1).otherwise(0).alias(f"rp_{months}"),
                  F.when(n > 0, F.sum("orders").over(ahead)).alias(f"o_{months}"),
                  F.when(n > 0, F.sum("gmv").over(ahead)).alias(f"g_{months}")]
    per = rows.select("brand_id", "mi", "month", *looks).groupBy("brand_id", "mi", "month").agg(
        F.count(F.lit(1)).alias("payment_user_count"),
        *[F.sum(f"{k}_{m}").alias(f"{k}_{m}") for m, _ in CYCLES.values()
          for k in ("rp", "o", "g")])
    brand_month = rows.groupBy("brand_id", "mi").agg(
        F.sum("orders").alias("b_orders"), F.sum("gmv").alias("b_gmv"))
    per_brand = Window.partitionBy("brand_id").orderBy("mi")
    totals = brand_month.select(
        "brand_id", "mi",
        *[F.sum("b_orders").over(per_brand.rangeBetween(1, m)).alias(f"wo_{m}")
          for m, _ in CYCLES.values()],
        *[F.sum("b_gmv").over(per_brand.rangeBetween(1, m)).alias(f"wg_{m}")
          for m, _ in CYCLES.values()])
    wide = per.join(totals, ["brand_id", "mi"], "left").where(F.col("month") >= F.lit(FROM_2020))
    pieces = ", ".join(
        f"{t}, '{label}', rp_{m}, o_{m}, g_{m}, wo_{m}, wg_{m}"
        for t, (m, label) in CYCLES.items())
    long = wide.select(
        "brand_id", "month", "payment_user_count",
        F.expr(f"stack({len(CYCLES)}, {pieces}) AS (rp_type, cycle, rp_user_count, "
               "rp_order_count, rp_gmv, w_orders, w_gmv)"))
    return long.select(
        F.date_format("month", "yyyy-MM").alias("month_code"), F.col("rp_type").cast("int"),
        "cycle", "brand_id", F.col("payment_user_count").cast("bigint"),
        F.col("rp_user_count").cast("bigint"),
        ratio("rp_user_count", "payment_user_count").alias("rp_rate"),
        F.coalesce(F.col("rp_order_count"), F.lit(0)).cast("bigint").alias("rp_order_count"),
        ratio("rp_order_count", "w_orders").alias("rp_order_per"),
        F.coalesce(F.col("rp_gmv"), F.lit(0)).cast("decimal(28,2)").alias("rp_gmv"),
        ratio("rp_gmv", "w_gmv").alias("rp_gmv_per"))


def brand_repurchase_rates(order_lines: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Share of a month's own-brand buyers who also bought the brand in the 1/3/6/12 months before.

    Split by the buyer-month's lowest member level, with level 99 for all
    levels together.
    """
    rows = _buyer_brand_months(_lines(order_lines, as_of)).repartition("user_id")
    flags = [F.when(F.count(F.lit(1)).over(
        Window.partitionBy("user_id", "brand_id").orderBy("mi").rangeBetween(-n, -1)) > 0, 1)
        .otherwise(0).alias(f"rp{n}") for n, _ in CYCLES.values()]
    r = rows.select("brand_id", "month", F.coalesce("level_by_order", F.lit(-1)).alias("lv"),
                    *flags)
    agg = r.groupingSets([[F.col("month"), F.col("brand_id"), F.col("lv")],
                          [F.col("month"), F.col("brand_id")]],
                         F.col("month"), F.col("brand_id"), F.col("lv")).agg(
        F.grouping("lv").alias("_all"), F.count(F.lit(1)).alias("user_cnt"),
        *[F.sum(f"rp{n}").alias(f"rp{n}") for n, _ in CYCLES.values()])
    names = {1: "m", 3: "q", 6: "hy", 12: "y"}
    level = F.when(F.col("_all") == 1, F.lit(TOTAL_LEVEL)).when(F.col("lv") >= 0, F.col("lv"))
    return agg.where(F.col("month") >= F.lit(FROM_2020)).select(
        F.col("month").alias("date"), "brand_id", level.cast("int").alias("level_by_order"),
        F.col("user_cnt").cast("bigint"),
        *[F.col(f"rp{n}").cast("bigint").alias(f"{names[n]}_rep_user_cnt")
          for n, _ in CYCLES.values()],
        *[ratio(f"rp{n}", "user_cnt").alias(f"{names[n]}_rep_rate") for n, _ in CYCLES.values()])


def brand_returning_users(order_lines: DataFrame, details: DataFrame,
                          as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Own-brand buyer pool of the N months before each month and how many of it return.

    Lines of gift packs or of unknown goods type don't count. A buyer is in a brand's
    month-m pool of cycle N when they bought the brand in months m-N .. m-1.
    ``ret_user_cnt``: pool buyers who buy the brand in m; ``ret_user_cnt_all``:
    pool buyers who buy anything on the platform in m.

    Plan: each buyer-brand's pool membership is a set of disjoint month
    intervals ``[r + 1, min(next purchase, r + N)]`` (``lead`` over the
    buyer's purchase months). Pool sizes come from a difference array
    (+1 at an interval's start, -1 after its end) summed per brand and month
    and accumulated over each brand's month series; returning buyers are
    purchases whose gap to the previous one is at most N (``lag``); platform
    returns join the intervals to the buyer's active months on the buyer key.
    No buyer-month row is copied once per pool month.
    """
    lines = with_goods_type(_lines(order_lines, as_of), details).where(
        ~F.col("goods_type").isin(*GIFT_PACKS))
    rows = _buyer_brand_months(lines).select("user_id", "brand_id", "mi")
    active = lines.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("mi").alias("a")).distinct()
    per_pair = Window.partitionBy("user_id", "brand_id").orderBy("mi")
    cycles = F.array(*[F.struct(F.lit(t).alias("cycle"), F.lit(m).alias("n"),
                                F.lit(label).alias("cycle_name"))
                       for t, (m, label) in CYCLES.items()])
    # One row per buyer-brand purchase month and cycle (a constant four copies).
    linked = rows.select("user_id", "brand_id", "mi", F.lead("mi").over(per_pair).alias("nxt"),
                         F.lag("mi").over(per_pair).alias("prv"))
    iv = linked.select("*", F.explode(cycles).alias("c")).select(
        "user_id", "brand_id", "mi", "prv", "c.cycle", "c.n", "c.cycle_name",
        (F.col("mi") + 1).alias("s"),
        F.least(F.col("mi") + F.col("c.n"), F.coalesce(F.col("nxt"), F.col("mi") + F.col("c.n")))
        .alias("e"))
    keys = ["cycle", "cycle_name", "brand_id"]
    deltas = (iv.select(*keys, F.col("s").alias("m"), F.lit(1).alias("d"))
              .unionByName(iv.select(*keys, (F.col("e") + 1).alias("m"), F.lit(-1).alias("d")))
              .groupBy(*keys, "m").agg(F.sum("d").alias("d")))
    span = deltas.groupBy(*keys).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    series = span.select(*keys, F.explode(F.sequence("lo", "hi")).alias("m"))
    pool = (series.join(deltas, [*keys, "m"], "left")
            .select(*keys, "m", F.sum(F.coalesce("d", F.lit(0))).over(
                Window.partitionBy(*keys).orderBy("m")
                .rowsBetween(Window.unboundedPreceding, 0)).alias("user_pool"))
            .where(F.col("user_pool") > 0))
    ret = (iv.where(F.col("prv").isNotNull() & (F.col("mi") - F.col("prv") <= F.col("n")))
           .groupBy(*keys, F.col("mi").alias("m")).agg(F.count(F.lit(1)).alias("ret_user_cnt")))
    ret_all = (iv.join(active, "user_id")
               .where((F.col("a") >= F.col("s")) & (F.col("a") <= F.col("e")))
               .groupBy(*keys, F.col("a").alias("m"))
               .agg(F.count(F.lit(1)).alias("ret_user_cnt_all")))
    last = month_index(F.lit(d_minus_1(as_of)))
    first = month_index(F.lit(FROM_2020))
    out = (pool.join(ret, [*keys, "m"], "left").join(ret_all, [*keys, "m"], "left")
           .where((F.col("m") >= first) & (F.col("m") <= last))
           .fillna(0, ["ret_user_cnt", "ret_user_cnt_all"]))
    return out.select(
        F.make_date((F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("date"),
        "brand_id", F.col("cycle").cast("int"), "cycle_name", F.col("user_pool").cast("bigint"),
        F.col("ret_user_cnt").cast("bigint"), ratio("ret_user_cnt", "user_pool").alias("ret_rate"),
        F.col("ret_user_cnt_all").cast("bigint"),
        ratio("ret_user_cnt_all", "user_pool").alias("ret_rate_all"))


# ------------------------------------------------------------------------------- sales

def barcode_monthly_sales(mart: DataFrame) -> DataFrame:
    """Own-brand barcode sales per month, buyer novelty, level and goods type, from 2020.

    Read from the sales mart; buyers are new (1) in the month of their first purchase, else 2.
    """
    cells = slice_of(mart, "month", "barcode").where(
        (F.col("brand_type") == 1) & (F.col("period") >= F.lit(FROM_2020)) & (F.col("gmv") > 0))
    return cells.select(
        F.col("period").alias("month_date"), F.col("is_new").alias("is_month_new_buy"),
        F.col("level").alias("level_by_order"), "goods_type", "brand_id",
        F.col("bar_code").alias("barcode"), "gmv", "refund_gmv",
        F.col("buyer_cnt").alias("user_cnt"), "order_cnt", "quantity",
        F.round(F.try_divide(F.col("gmv"), F.col("buyer_cnt")), 2).alias("acs"),
        F.round(F.try_divide(F.col("gmv"), F.col("order_cnt")), 2).alias("aco"))


def brand_new_old_sales(order_lines: DataFrame, details: DataFrame,
                        as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Brand sales by month, new-to-brand or returning buyer, member level and goods type."""
    lines = valid_order_lines_at(order_lines, d_minus_1(as_of), require_brand=True)
    lines = with_goods_type(with_first_month(lines, "user_id", "brand_id"), details)
    refunded = F.when(F.col("is_buy_refund_same_month") == "Y", F.col("gmv")).otherwise(F.lit(0))
    return lines.groupBy(F.col("month").alias("date"), "brand_id",
                         F.col("first_day").isNotNull().cast("int").alias("is_new"),
                         F.col("goods_type").alias("goods_type_id"),
                         F.col("level_by_order_new").alias("level_by_order")).agg(
        F.sum("gmv").alias("gmv"), F.sum(refunded).alias("refund_gmv"),
        F.sum("count_coll").cast("bigint").alias("unit_sold"),
        F.count_distinct("user_id").alias("customer_cnt"),
        F.count_distinct("order_id").alias("order_cnt"),
        F.count_distinct("bar_code").alias("sku_cnt"))


def platform_new_old_sales(mart: DataFrame) -> DataFrame:
    """Platform sales by month, new (1) or returning (2) buyer, member level and goods type."""
    return slice_of(mart, "month", "platform").select(
        F.col("period").alias("month_date"), "is_new", F.col("level").alias("level_by_order"),
        "goods_type", "gmv", "refund_gmv", F.col("buyer_cnt").alias("user_cnt"), "order_cnt",
        "quantity")


def watchlist_daily_sales(order_lines: DataFrame, details: DataFrame, goods: DataFrame,
                          as_of: DateLike = DEFAULT_AS_OF,
                          watchlist: DataFrame | None = None) -> DataFrame:
    """This year's daily sales of watched own-brand barcodes with week and product names.

    ``watchlist`` is a one-column DataFrame of barcodes (``bar_code``); by
    default it is every own-brand barcode first sold this year (new launches).
    Buyers are 'New' on the day of their first platform purchase, else
    'Repurchase'. Product names come from the undeleted D-1 goods rows
    (inner join), so barcodes unknown to the goods dimension drop out.
    """
    run = as_date(as_of)
    year_start = _dt.date(d_minus_1(run).year, 1, 1)
    lines = _lines(order_lines, run)
    if watchlist is None:
        launch = _own(lines).groupBy("bar_code").agg(F.min("day").alias("launch"))
        watchlist = launch.where(F.col("launch") >= F.lit(year_start)).select("bar_code")
    names = dedupe_snapshot(scan_snapshot(goods, d_minus_1(run)), ["goods_code"]).where(
        F.col("del_flag") != 1).select(F.col("goods_code").alias("bar_code"),
                                       F.col("goods_name").alias("product"),
                                       F.col("english_name").alias("product_en"))
    sel = with_goods_type(_own(with_first_month(lines)).where(F.col("day") >= F.lit(year_start))
                          .join(watchlist, "bar_code", "left_semi"), details)
    customer = F.when(F.col("first_day") == F.col("day"), F.lit("New")).otherwise(F.lit("Repurchase"))
    agg = sel.groupBy("day", "brand_id", "bar_code", "goods_type",
                      F.col("level_by_order_new").alias("level"),
                      customer.alias("customer_type")).agg(
        F.max("brand_name").alias("brand_name"), F.sum("gmv").alias("gmv"),
        F.sum("count_coll").cast("bigint").alias("unit_sold"),
        F.count_distinct("user_id").alias("customer_cnt"),
        F.count_distinct("order_id").alias("order_cnt"))
    out = agg.join(names, "bar_code")
    week = F.concat(F.year(F.date_trunc("week", "day")).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear("day").cast("string"), 2, "0"))
    return out.select(
        F.col("day").alias("date"), week.alias("week"), "brand_id", "brand_name",
        F.col("bar_code").alias("barcode"), "product", "product_en", "goods_type", "level",
        "customer_type", "gmv", "unit_sold", F.col("unit_sold").alias("sku_cnt"),
        "customer_cnt", "order_cnt",
        F.round(F.try_divide(F.col("gmv"), F.col("customer_cnt")), 2).alias("ACS"),
        F.round(F.try_divide(F.col("gmv"), F.col("order_cnt")), 2).alias("ACO"),
        F.round(F.try_divide(F.col("unit_sold"), F.col("customer_cnt")), 2).alias("AUS"),
        F.round(F.try_divide(F.col("unit_sold"), F.col("order_cnt")), 2).alias("AOV"),
        F.round(F.try_divide(F.col("gmv"), F.col("unit_sold")), 2).alias("AGV"))


# --------------------------------------------------------------------------------- targets

def brand_month_targets(forecast: DataFrame, brands: DataFrame,
                        as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Monthly GMV target per brand: the finance one-month-ahead forecast, from 2021-01."""
    fc = rolling_forecast(forecast).where(
        F.col("brand_id").isNotNull() & (F.col("brand_id") != 0))
    names = dedupe_snapshot(scan_snapshot(brands, d_minus_1(as_of)), ["brand_id"]).select(
        F.col("brand_id").cast("bigint").alias("brand_id"), "brand_name")
    out = fc.join(names, "brand_id", "left").select(
        F.col("predict_month").alias("month"), F.col("brand_id").cast("int"), "brand_name",
        F.col("predicted_gmv").alias("target_gmv"),
        F.to_date(F.concat(F.col("predict_month"), F.lit("-01"))).alias("start_time"))
    return out.where(F.col("start_time") >= F.lit(FROM_2021))


def platform_recruitment(members: DataFrame, level_changes: DataFrame,
                         as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per member-snapshot day and level: month-to-date new members and all members, newest first.

    New members are approved registrations (change type 0) audited from the
    1st of the month up to that day, by their granted level.
    """
    days = members.select("dt").distinct()
    regs = dedupe_snapshot(scan_snapshot(level_changes, d_minus_1(as_of)), ["apply_id"]).where(
        (F.col("status") == 1) & (F.col("type") == 0) & F.col("audit_at").isNotNull())
    regs = regs.select(F.to_date("audit_at").alias("audit_day"),
                       F.col("applay_level").alias("level"))
    per_day = regs.groupBy("audit_day", "level").agg(F.count(F.lit(1)).alias("n"))
    mtd = (days.withColumn("m", F.trunc("dt", "MM"))
           .join(per_day.withColumn("m", F.trunc("audit_day", "MM")), "m")
           .where(F.col("audit_day") <= F.col("dt"))
           .groupBy("dt", "level").agg(F.sum("n").alias("mtd_new_member_cnt")))
    cum = members.dropDuplicates(["dt", "id_code"]).groupBy("dt", "level").agg(
        F.count(F.lit(1)).alias("cumulative_member_cnt"))
    out = cum.join(mtd, ["dt", "level"], "full")
    return out.select(F.col("dt").alias("date"), "level",
                      F.coalesce("mtd_new_member_cnt", F.lit(0)).cast("bigint")
                      .alias("mtd_new_member_cnt"),
                      F.coalesce("cumulative_member_cnt", F.lit(0)).cast("bigint")
                      .alias("cumulative_member_cnt")).orderBy(F.desc("date"), "level")


def platform_recruitment_targets(level_changes: DataFrame,
                                 as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Monthly recruitment target per member tier: mean approvals into it over 3 prior months."""
    apps = dedupe_snapshot(scan_snapshot(level_changes, d_minus_1(as_of)), ["apply_id"]).where(
        (F.col("status") == 1) & F.col("audit_at").isNotNull()
        & (F.col("applay_level") > F.col("old_level")))
    monthly = apps.groupBy(month_index("audit_at").alias("mi"), "applay_level").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("applay_level").orderBy("mi").rangeBetween(-TARGET_HISTORY_MONTHS, -1)
    # Each tier's month series, from its first approval to the month after its last.
    span = monthly.groupBy("applay_level").agg(F.min("mi").alias("lo"), F.max("mi").alias("hi"))
    grid = span.select("applay_level",
                       F.explode(F.sequence("lo", F.col("hi") + 1)).alias("mi"))
    series = grid.join(monthly, ["mi", "applay_level"], "left").fillna(0, ["n"])
    tgt = series.select("mi", "applay_level",
                        F.ceil(F.sum("n").over(w) / F.lit(TARGET_HISTORY_MONTHS)).alias("t"))
    piv = tgt.groupBy("mi").pivot("applay_level", list(TIER_LEVELS.values())).agg(F.first("t"))
    date = F.make_date((F.col("mi") / 12).cast("int"), F.col("mi") % 12 + 1, F.lit(1))
    return piv.select(date.alias("date"), *[F.coalesce(F.col(str(lv)), F.lit(0)).cast("bigint")
                                            .alias(name) for name, lv in TIER_LEVELS.items()])


# --------------------------------------------------------------------------------- referrals

def brand_sharer_metrics(order_lines: DataFrame, details: DataFrame, brands: DataFrame,
                         as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Monthly referral metrics per brand, without brands listed as not own on D-1.

    A sale is referred when the line carries a referring seller code; the seller's income is the
    commission of these lines. Brands absent from the dimension stay; lines without a brand drop out.
    """
    details = details.select("order_goods_id", "goods_type", "sharer_commission")
    lines = _lines(order_lines, as_of).join(details, "order_goods_id", "left")
    not_own = scan_snapshot(brands, d_minus_1(as_of)).where(
        F.col("brand_type_desc") != F.lit(OWN_BRAND_DESC)).select("brand_id")
    lines = not_in(lines.where(F.col("brand_id").isNotNull()), "brand_id", not_own)
    referred = lines.where(F.col("grow_or_sup_id_code_bo").isNotNull()
                           & (F.col("grow_or_sup_id_code_bo") != ""))
    per = referred.groupBy("mi", "month", "brand_id", "goods_type").agg(
        F.count_distinct("grow_or_sup_id_code_bo").alias("active_sharer"),
        F.count_distinct("user_id").alias("success_shared"),
        F.sum("gmv").alias("success_shared_gmv"),
        F.count_distinct("order_id").alias("success_shared_ords"),
        F.sum("sharer_commission").alias("sharer_income"))
    # Cumulative sharers per month: new sharers counted at their first referral month,
    # summed over the month series (one row per calendar month, a tiny table).
    first_ref = referred.groupBy("grow_or_sup_id_code_bo").agg(F.min("mi").alias("mi"))
    new = first_ref.groupBy("mi").agg(F.count(F.lit(1)).alias("new_sharers"))
    months = per.select("mi").unionByName(new.select("mi")).distinct()
    running = Window.orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    tot = months.join(new, "mi", "left").select(
        "mi", F.sum(F.coalesce("new_sharers", F.lit(0))).over(running).alias("total_sharer"))
    out = per.join(tot, "mi", "left")
    return out.select(
        F.col("month"), "brand_id", F.col("goods_type").alias("sale_goods_type"),
        F.col("total_sharer").cast("bigint"), F.col("active_sharer").cast("bigint"),
        F.col("success_shared").cast("bigint"), "success_shared_gmv",
        F.col("success_shared_ords").cast("bigint"),
        ratio("active_sharer", "total_sharer").alias("active_sharer_ratio"),
        ratio("success_shared", "active_sharer").alias("avg_success_shared"), "sharer_income",
        ratio("sharer_income", "active_sharer").alias("sharer_avg_income"))


# ----------------------------------------------------------------------------- platform funnels

#: Funnel steps and the events that count as them; any event is a visit.
_FUNNEL_STEPS = {"goods": ["Browse"], "addcart_user_cnt": ["AddCart"],
                 "addbuy_user_cnt": ["AddCart", "BuyNow"], "buynow_user_cnt": ["BuyNow"],
                 "pay_suc_cnt": ["Pay"]}


def _platform_funnel(visit_log: DataFrame, split: str) -> DataFrame:
    """Distinct visitors per step, day, platform and ``split``, with totals over these two.

    A visitor can use several platforms a day, so each visitor's steps are first gathered for every
    total, and visitors are counted after that. ``all_platform`` and ``all_split`` mark totals.
    """
    events = visit_log.where(F.col("user_id").isNotNull()).select(
        F.to_date("event_time").alias("date"), "user_id", "platform", F.col(split).alias("split"),
        "event_type")
    keys = ["date", "user_id", "platform", "split"]
    sets = [keys, keys[:3], ["date", "user_id", "split"], keys[:2]]
    visitors = events.groupingSets([[F.col(key) for key in some] for some in sets],
                                   *[F.col(key) for key in keys]).agg(
        F.grouping("platform").alias("all_platform"), F.grouping("split").alias("all_split"),
        *[F.max(F.col("event_type").isin(kinds).cast("int")).alias(step)
          for step, kinds in _FUNNEL_STEPS.items()])
    return visitors.groupBy("date", "all_platform", "platform", "all_split", "split").agg(
        F.count(F.lit(1)).alias("visitors"), *[F.sum(step).alias(step) for step in _FUNNEL_STEPS]
    ).withColumn("platform", F.when(F.col("all_platform") == 1, "all").otherwise(F.col("platform")))


def platform_funnel_by_login(visit_log: DataFrame) -> DataFrame:
    """Daily funnel by platform and by new or returning visitor, each with totals.

    Login types are shown as the funnel reports do: '0' is the total, '1' new and '2' returning
    ('0' in the log).
    """
    is_new = (F.when(F.col("all_split") == 1, "0").when(F.col("split") == "0", "2")
              .otherwise(F.col("split")))
    return _platform_funnel(visit_log, "login_type").select(
        "date", "platform", is_new.alias("is_new"), F.col("visitors").alias("user_visit_cnt"),
        F.col("goods").alias("goods_user_visit_uv"), *list(_FUNNEL_STEPS)[1:])


def platform_funnel_by_level(visit_log: DataFrame) -> DataFrame:
    """Daily funnel by platform and member level, each with totals; level 0 is the total."""
    level = F.when(F.col("all_split") == 1, 0).otherwise(F.col("split"))
    return _platform_funnel(visit_log, "level").select(
        "date", "platform", level.alias("level"), F.col("visitors").alias("uv"),
        F.col("goods").alias("goods_uv"), *list(_FUNNEL_STEPS)[1:])


# ------------------------------------------------------------------------------ job wrappers

def run_brand_penetration_monthly(spark: SparkSession, root: str) -> DataFrame:
    return brand_penetration_monthly(TableSet(spark, root)["order_lines"])


def run_barcode_penetration_month_end(spark: SparkSession, root: str) -> DataFrame:
    return barcode_penetration_month_end(TableSet(spark, root)["order_lines"])


def run_brand_repurchase_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    return brand_repurchase_by_cycle(TableSet(spark, root)["order_lines"])


def run_brand_repurchase_rates(spark: SparkSession, root: str) -> DataFrame:
    return brand_repurchase_rates(TableSet(spark, root)["order_lines"])


def run_brand_returning_users(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return brand_returning_users(t["order_lines"], t["order_line_details"])


def run_barcode_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return barcode_monthly_sales(current_sales_mart(TableSet(spark, root)))


def run_brand_new_old_sales(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return brand_new_old_sales(t["order_lines"], t["order_line_details"])


def run_platform_new_old_sales(spark: SparkSession, root: str) -> DataFrame:
    return platform_new_old_sales(current_sales_mart(TableSet(spark, root)))


def run_watchlist_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return watchlist_daily_sales(t["order_lines"], t["order_line_details"], t["goods"])


def run_brand_month_targets(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return brand_month_targets(t["forecast"], t["brands"])


def run_platform_recruitment(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return platform_recruitment(t["members"], t["level_changes"])


def run_platform_recruitment_targets(spark: SparkSession, root: str) -> DataFrame:
    return platform_recruitment_targets(TableSet(spark, root)["level_changes"])


def run_brand_sharer_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return brand_sharer_metrics(t["order_lines"], t["order_line_details"], t["brands"])


def run_platform_funnel_by_login(spark: SparkSession, root: str) -> DataFrame:
    return platform_funnel_by_login(TableSet(spark, root)["visit_log"])


def run_platform_funnel_by_level(spark: SparkSession, root: str) -> DataFrame:
    return platform_funnel_by_level(TableSet(spark, root)["visit_log"])


#: Mart reports built by the daily batch.
BATCH_REPORTS = {
    "brand_penetration_monthly": lambda t, d: brand_penetration_monthly(t["order_lines"], d),
    "barcode_penetration_month_end":
        lambda t, d: barcode_penetration_month_end(t["order_lines"], d),
    "brand_repurchase_by_cycle": lambda t, d: brand_repurchase_by_cycle(t["order_lines"], d),
    "brand_repurchase_rates": lambda t, d: brand_repurchase_rates(t["order_lines"], d),
    "brand_returning_users": lambda t, d: brand_returning_users(
        t["order_lines"], t["order_line_details"], d),
    "barcode_monthly_sales": lambda t, d: barcode_monthly_sales(current_sales_mart(t, d)),
    "brand_new_old_sales": lambda t, d: brand_new_old_sales(
        t["order_lines"], t["order_line_details"], d),
    "platform_new_old_sales": lambda t, d: platform_new_old_sales(current_sales_mart(t, d)),
    "watchlist_daily_sales": lambda t, d: watchlist_daily_sales(
        t["order_lines"], t["order_line_details"], t["goods"], d),
    "brand_month_targets": lambda t, d: brand_month_targets(t["forecast"], t["brands"], d),
    "platform_recruitment": lambda t, d: platform_recruitment(t["members"], t["level_changes"], d),
    "platform_recruitment_targets":
        lambda t, d: platform_recruitment_targets(t["level_changes"], d),
    "brand_sharer_metrics": lambda t, d: brand_sharer_metrics(
        t["order_lines"], t["order_line_details"], t["brands"], d),
    "platform_funnel_by_login": lambda t, d: platform_funnel_by_login(t["visit_log"]),
    "platform_funnel_by_level": lambda t, d: platform_funnel_by_level(t["visit_log"]),
}


# DuckDB statements of some mart-level reports at the default run date.

_VALID_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE dt = DATE '2021-06-30'),
k AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month,
        CAST(created_at AS DATE) AS day,
        nullif(goods_type, 0) AS goods_type
      FROM l LEFT JOIN order_line_details USING (order_goods_id) WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N')
"""

BRAND_PENETRATION_MONTHLY_SQL = _VALID_SQL + """,
y AS (SELECT * FROM k WHERE month >= DATE '2019-01-01'),
d AS (SELECT month, max(day) AS date FROM y GROUP BY month),
pl AS (SELECT month, level_by_order_new AS lv, count(DISTINCT user_id) AS u FROM y GROUP BY 1, 2
       UNION ALL SELECT month, 99, count(DISTINCT user_id) FROM y GROUP BY 1),
br AS (SELECT month, brand_id, level_by_order_new AS lv, count(DISTINCT user_id) AS p FROM y
       GROUP BY 1, 2, 3
       UNION ALL SELECT month, brand_id, 99, count(DISTINCT user_id) FROM y GROUP BY 1, 2)
SELECT strftime(br.month, '%Y-%m'), d.date, br.brand_id, br.lv, pl.u, br.p,
  CASE WHEN pl.u > 0 THEN br.p / pl.u END
FROM br JOIN pl ON pl.month = br.month AND pl.lv IS NOT DISTINCT FROM br.lv
JOIN d ON d.month = br.month
"""

BARCODE_PENETRATION_MONTH_END_SQL = _VALID_SQL + """,
e AS (SELECT DISTINCT month, day FROM k WHERE day = last_day(day)),
pl AS (SELECT month, count(DISTINCT user_id) AS u FROM k GROUP BY 1),
br AS (SELECT month, bar_code, count(DISTINCT user_id) AS r FROM k
       WHERE bar_code IS NOT NULL AND trim(bar_code) <> '' GROUP BY 1, 2)
SELECT e.day, br.bar_code, 0, pl.u, br.r, br.r / pl.u
FROM br JOIN pl USING (month) JOIN e USING (month)
WHERE br.r / pl.u > 0
"""

PLATFORM_NEW_OLD_SALES_SQL = _VALID_SQL + """,
f AS (SELECT user_id, min(month) AS first_month FROM k GROUP BY user_id)
SELECT k.month, CASE WHEN f.first_month = k.month THEN 1 ELSE 2 END AS is_new,
  level_by_order_new, goods_type, sum(gmv),
  sum(CASE WHEN is_buy_refund_same_month = 'Y' THEN gmv ELSE 0 END),
  count(DISTINCT k.user_id), count(DISTINCT order_id), CAST(sum(count_coll) AS BIGINT)
FROM k LEFT JOIN f ON f.user_id = k.user_id
GROUP BY ALL
"""

BRAND_MONTH_TARGETS_SQL = """
WITH f AS (SELECT CASE WHEN regexp_full_match(trim(brand_id), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(brand_id) AS BIGINT) END AS b,
             strftime(predict_time, '%Y-%m') AS pm, sum(gmv) AS g
           FROM forecast WHERE dt = date_trunc('month', predict_time) - INTERVAL 1 MONTH
           GROUP BY 1, 2),
n AS (SELECT DISTINCT brand_id, brand_name FROM brands WHERE dt = DATE '2021-06-30')
SELECT f.pm, f.b, n.brand_name, f.g, CAST(f.pm || '-01' AS DATE)
FROM f LEFT JOIN n ON n.brand_id = f.b
WHERE f.b IS NOT NULL AND f.b <> 0 AND f.pm >= '2021-01'
"""

BRAND_NEW_OLD_SALES_SQL = _VALID_SQL + """,
b AS (SELECT * FROM k WHERE brand_id IS NOT NULL),
f AS (SELECT user_id, brand_id, min(month) AS first_month FROM b GROUP BY 1, 2)
SELECT b.month, b.brand_id, coalesce(CAST(f.first_month = b.month AS INT), 0), goods_type,
  level_by_order_new, sum(gmv), sum(CASE WHEN is_buy_refund_same_month = 'Y' THEN gmv ELSE 0 END),
  CAST(sum(count_coll) AS BIGINT), count(DISTINCT b.user_id), count(DISTINCT order_id),
  count(DISTINCT bar_code)
FROM b LEFT JOIN f ON f.user_id = b.user_id AND f.brand_id = b.brand_id
GROUP BY ALL
"""


def _half_up_sql(num: str, den: str) -> str:
    """Exact half-up rounding of a money ratio to 2 places (DuckDB divides decimals in double)."""
    return (f"CASE WHEN {den} > 0 THEN ((CAST({num} * 100 AS HUGEINT) * 2 + {den}) "
            f"// (2 * {den})) / 100 END")


BARCODE_MONTHLY_SALES_SQL = _VALID_SQL + f""",
f AS (SELECT user_id, min(month) AS first_month FROM k GROUP BY user_id),
a AS (SELECT k.month, CASE WHEN f.first_month = k.month THEN 1 ELSE 2 END AS n, level_by_order_new AS lv,
        goods_type, brand_id, bar_code, sum(gmv) AS gmv,
        sum(CASE WHEN is_buy_refund_same_month = 'Y' THEN gmv ELSE 0 END) AS refund,
        count(DISTINCT k.user_id) AS u, count(DISTINCT order_id) AS o,
        CAST(sum(count_coll) AS BIGINT) AS q
      FROM k LEFT JOIN f ON f.user_id = k.user_id
      WHERE brand_type = 1 AND k.month >= DATE '2020-01-01'
      GROUP BY ALL)
SELECT month, n, lv, goods_type, brand_id, bar_code, gmv, refund, u, o, q,
  {_half_up_sql("gmv", "u")}, {_half_up_sql("gmv", "o")}
FROM a WHERE gmv > 0
"""

WATCHLIST_DAILY_SALES_SQL = _VALID_SQL + f""",
w AS (SELECT bar_code FROM k WHERE brand_type = 1 GROUP BY bar_code
      HAVING min(day) >= DATE '2021-01-01'),
fd AS (SELECT user_id, min(day) AS first_day FROM k GROUP BY user_id),
g AS (SELECT DISTINCT goods_code, goods_name, english_name FROM goods
      WHERE dt = DATE '2021-06-30' AND del_flag <> 1),
a AS (SELECT k.day, k.brand_id, k.bar_code,
        goods_type AS gt,
        level_by_order_new AS lv,
        CASE WHEN fd.first_day = k.day THEN 'New' ELSE 'Repurchase' END AS ct,
        max(brand_name) AS bn, sum(gmv) AS gmv, CAST(sum(count_coll) AS BIGINT) AS units,
        count(DISTINCT k.user_id) AS cu, count(DISTINCT order_id) AS o
      FROM k JOIN w ON w.bar_code = k.bar_code LEFT JOIN fd ON fd.user_id = k.user_id
      WHERE k.brand_type = 1 AND k.day >= DATE '2021-01-01'
      GROUP BY ALL)
SELECT a.day, CAST(year(date_trunc('week', a.day)) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(a.day) AS VARCHAR), 2, '0'),
  a.brand_id, a.bn, a.bar_code, g.goods_name, g.english_name, a.gt, a.lv, a.ct, a.gmv, a.units,
  a.units, a.cu, a.o, {_half_up_sql("a.gmv", "a.cu")}, {_half_up_sql("a.gmv", "a.o")},
  round(a.units / a.cu, 2), round(a.units / a.o, 2), {_half_up_sql("a.gmv", "a.units")}
FROM a JOIN g ON g.goods_code = a.bar_code
"""



def _funnel_sql(label: str, total: str) -> str:
    def visitors(kinds: str) -> str:
        return f"count(DISTINCT user_id) FILTER (event_type IN ({kinds}))"

    counts = ", ".join(["count(DISTINCT user_id)", *map(visitors, (
        "'Browse'", "'AddCart'", "'AddCart', 'BuyNow'", "'BuyNow'", "'Pay'"))])
    source = "FROM visit_log WHERE user_id IS NOT NULL GROUP BY ALL"
    return " UNION ALL ".join(
        f"SELECT CAST(event_time AS DATE), {platform}, {part}, {counts} {source}"
        for platform in ("platform", "'all'") for part in (label, total))


PLATFORM_FUNNEL_BY_LOGIN_SQL = _funnel_sql(
    "CASE login_type WHEN '0' THEN '2' ELSE login_type END", "'0'")
PLATFORM_FUNNEL_BY_LEVEL_SQL = _funnel_sql("level", "0")

BRAND_REPURCHASE_RATES_SQL = _VALID_SQL + """,
b AS (SELECT user_id, brand_id, month, min(level_by_order_new) AS lv
      FROM k WHERE brand_type = 1 AND user_id IS NOT NULL AND brand_id IS NOT NULL
      GROUP BY 1, 2, 3),
f AS (SELECT b.*,
        EXISTS (SELECT 1 FROM b p WHERE p.user_id = b.user_id AND p.brand_id = b.brand_id
                AND p.month < b.month AND p.month >= b.month - INTERVAL 1 MONTH)::INT AS r1,
        EXISTS (SELECT 1 FROM b p WHERE p.user_id = b.user_id AND p.brand_id = b.brand_id
                AND p.month < b.month AND p.month >= b.month - INTERVAL 3 MONTH)::INT AS r3,
        EXISTS (SELECT 1 FROM b p WHERE p.user_id = b.user_id AND p.brand_id = b.brand_id
                AND p.month < b.month AND p.month >= b.month - INTERVAL 6 MONTH)::INT AS r6,
        EXISTS (SELECT 1 FROM b p WHERE p.user_id = b.user_id AND p.brand_id = b.brand_id
                AND p.month < b.month AND p.month >= b.month - INTERVAL 12 MONTH)::INT AS r12
      FROM b WHERE b.month >= DATE '2020-01-01'),
g AS (SELECT month, brand_id, lv, count(*) AS u, sum(r1) AS s1, sum(r3) AS s3, sum(r6) AS s6,
        sum(r12) AS s12 FROM f GROUP BY 1, 2, 3
      UNION ALL
      SELECT month, brand_id, 99, count(*), sum(r1), sum(r3), sum(r6), sum(r12) FROM f GROUP BY 1, 2)
SELECT month, brand_id, lv, u, s1, s3, s6, s12, s1 / u, s3 / u, s6 / u, s12 / u FROM g
"""

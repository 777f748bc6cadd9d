import pytest
from table_compare import rows_of_duck, rows_of_spark

from mercata.plans import marts

ALL = [n for n in dir(marts) if n.startswith("run_")]


@pytest.mark.parametrize("name", ALL)
def test_mart_report_runs_and_is_not_empty(spark, root, name):
    df = getattr(marts, name)(spark, root)
    assert df.count() > 0


def test_penetration_matches_brute_force(spark, root, duck):
    df = marts.run_brand_penetration_monthly(spark, root).where("level = 99").select(
        "month", "date", "brand_id", "user_count", "payment_user_count")
    sql = """
    WITH l AS (SELECT DISTINCT * FROM order_lines WHERE dt = DATE '2021-06-30'),
    k AS (SELECT * FROM l WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
          AND created_at >= TIMESTAMP '2019-01-01'),
    m AS (SELECT strftime(created_at, '%Y-%m') AS month, max(CAST(created_at AS DATE)) AS d,
            count(DISTINCT user_id) AS u FROM k GROUP BY 1)
    SELECT m.month, m.d, k.brand_id, m.u, count(DISTINCT k.user_id)
    FROM k JOIN m ON m.month = strftime(k.created_at, '%Y-%m') GROUP BY ALL
    """
    assert rows_of_spark(df) == rows_of_duck(duck, sql)


def test_repurchase_cycles_are_nested(spark, root):
    df = marts.run_brand_repurchase_by_cycle(spark, root)
    wide = df.groupBy("month_code", "brand_id").pivot("rp_type", [1, 2, 3, 4]).sum("rp_user_count")
    assert wide.where("`1` > `2` or `2` > `3` or `3` > `4`").count() == 0
    assert df.where("rp_user_count > payment_user_count or rp_gmv_per > 1.000001").count() == 0


def test_repurchase_rates_match_brute_force(spark, root, duck):
    df = marts.run_brand_repurchase_rates(spark, root).where("level_by_order = 99").select(
        "date", "brand_id", "user_cnt", "m_rep_user_cnt", "y_rep_user_cnt")
    sql = """
    WITH l AS (SELECT DISTINCT * FROM order_lines WHERE dt = DATE '2021-06-30'),
    b AS (SELECT DISTINCT user_id, brand_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM l
          WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N' AND brand_type = 1
            AND user_id IS NOT NULL AND brand_id IS NOT NULL)
    SELECT b.m, b.brand_id, count(*),
      count(*) FILTER (WHERE EXISTS (SELECT 1 FROM b p WHERE p.user_id = b.user_id AND p.brand_id = b.brand_id
                                     AND p.m = b.m - INTERVAL 1 MONTH)),
      count(*) FILTER (WHERE EXISTS (SELECT 1 FROM b p WHERE p.user_id = b.user_id AND p.brand_id = b.brand_id
                                     AND p.m < b.m AND p.m >= b.m - INTERVAL 12 MONTH))
    FROM b WHERE b.m >= DATE '2020-01-01' GROUP BY 1, 2
    """
    assert rows_of_spark(df) == rows_of_duck(duck, sql)


def test_returning_users_bounded_by_pool(spark, root):
    df = marts.run_brand_returning_users(spark, root)
    assert df.where("ret_user_cnt > ret_user_cnt_all or ret_user_cnt_all > user_pool").count() == 0


def test_new_old_sales_add_up(spark, root):
    from pyspark.sql import functions as F
    p = marts.run_platform_new_old_sales(spark, root).agg(F.sum("gmv")).first()[0]
    b = marts.run_brand_new_old_sales(spark, root).agg(F.sum("gmv")).first()[0]
    assert 0 < b <= p  # brand rows leave out lines without a brand


def test_recruitment_newest_first(spark, root):
    dates = [r.date for r in marts.run_platform_recruitment(spark, root).collect()]
    assert dates == sorted(dates, reverse=True)


def test_returning_users_match_brute_force(spark, root, duck):
    df = marts.run_brand_returning_users(spark, root).select(
        "date", "brand_id", "cycle", "user_pool", "ret_user_cnt", "ret_user_cnt_all")
    sql = """
    WITH l AS (SELECT DISTINCT * FROM order_lines WHERE dt = DATE '2021-06-30'),
    k AS (SELECT l.* FROM l JOIN order_line_details USING (order_goods_id)
          WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
          AND goods_type NOT IN (0, 21, 22, 23)),
    b AS (SELECT DISTINCT user_id, brand_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM k
          WHERE brand_type = 1 AND user_id IS NOT NULL AND brand_id IS NOT NULL),
    a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM k
          WHERE user_id IS NOT NULL),
    c AS (SELECT * FROM (VALUES (1, 1), (2, 3), (3, 6), (4, 12)) t(cycle, n)),
    pool AS (SELECT DISTINCT CAST(b.m + to_months(r.i) AS DATE) AS pm, c.cycle, b.user_id, b.brand_id
             FROM b CROSS JOIN c CROSS JOIN range(1, 13) r(i) WHERE r.i <= c.n)
    SELECT p.pm, p.brand_id, p.cycle, count(*),
      count(*) FILTER (WHERE EXISTS (SELECT 1 FROM b x WHERE x.user_id = p.user_id
                                     AND x.brand_id = p.brand_id AND x.m = p.pm)),
      count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a x WHERE x.user_id = p.user_id AND x.m = p.pm))
    FROM pool p WHERE p.pm >= DATE '2020-01-01' AND p.pm <= DATE '2021-06-01'
    GROUP BY 1, 2, 3
    """
    assert rows_of_spark(df) == rows_of_duck(duck, sql)


def test_repurchase_by_cycle_matches_brute_force(spark, root, duck):
    df = marts.run_brand_repurchase_by_cycle(spark, root).select(
        "month_code", "rp_type", "brand_id", "payment_user_count", "rp_user_count",
        "rp_order_count", "rp_gmv")
    sql = """
    WITH l AS (SELECT DISTINCT * FROM order_lines WHERE dt = DATE '2021-06-30'),
    b AS (SELECT user_id, brand_id, CAST(date_trunc('month', created_at) AS DATE) AS m,
            count(DISTINCT order_id) AS o, sum(gmv) AS g
          FROM l WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
            AND brand_type = 1 AND user_id IS NOT NULL AND brand_id IS NOT NULL GROUP BY 1, 2, 3),
    c AS (SELECT * FROM (VALUES (1, 1), (2, 3), (3, 6), (4, 12)) t(rp_type, n)),
    x AS (SELECT b.user_id, b.brand_id, b.m, c.rp_type,
            (SELECT count(*) FROM b f WHERE f.user_id = b.user_id AND f.brand_id = b.brand_id
               AND f.m > b.m AND f.m <= b.m + to_months(c.n)) AS k,
            (SELECT sum(o) FROM b f WHERE f.user_id = b.user_id AND f.brand_id = b.brand_id
               AND f.m > b.m AND f.m <= b.m + to_months(c.n)) AS fo,
            (SELECT sum(g) FROM b f WHERE f.user_id = b.user_id AND f.brand_id = b.brand_id
               AND f.m > b.m AND f.m <= b.m + to_months(c.n)) AS fg
          FROM b, c)
    SELECT strftime(m, '%Y-%m'), rp_type, brand_id, count(*), count(*) FILTER (WHERE k > 0),
      CAST(coalesce(sum(fo), 0) AS BIGINT), coalesce(sum(fg), 0)
    FROM x WHERE m >= DATE '2020-01-01' GROUP BY 1, 2, 3
    """
    assert rows_of_spark(df) == rows_of_duck(duck, sql)


@pytest.mark.parametrize("run,sql", [
    (marts.run_brand_penetration_monthly, marts.BRAND_PENETRATION_MONTHLY_SQL),
    (marts.run_barcode_penetration_month_end, marts.BARCODE_PENETRATION_MONTH_END_SQL),
    (marts.run_platform_new_old_sales, marts.PLATFORM_NEW_OLD_SALES_SQL),
    (marts.run_brand_month_targets, marts.BRAND_MONTH_TARGETS_SQL),
    (marts.run_brand_new_old_sales, marts.BRAND_NEW_OLD_SALES_SQL),
    (marts.run_barcode_monthly_sales, marts.BARCODE_MONTHLY_SALES_SQL),
    (marts.run_watchlist_daily_sales, marts.WATCHLIST_DAILY_SALES_SQL),
    (marts.run_platform_funnel_by_login, marts.PLATFORM_FUNNEL_BY_LOGIN_SQL),
    (marts.run_platform_funnel_by_level, marts.PLATFORM_FUNNEL_BY_LEVEL_SQL),
    (marts.run_brand_repurchase_rates, marts.BRAND_REPURCHASE_RATES_SQL),
], ids=["penetration", "barcode_penetration", "platform_new_old", "targets", "brand_new_old",
        "barcode_monthly", "watchlist", "funnel_by_login", "funnel_by_level", "repurchase_rates"])
def test_mart_reports_match_sql(spark, root, duck, run, sql):
    from table_compare import assert_same
    assert_same(run(spark, root), duck, sql)

"""Rolling visitors, sessions and the stored sketches behind them."""

from table_compare import assert_same, rows_of_duck

from mercata.plans import visitors
from mercata.sources.store import with_new_days


def test_sessions_match_their_statement(spark, root, duck):
    assert_same(visitors.run_visit_sessions(spark, root), duck, visitors.VISIT_SESSIONS_SQL)


def test_active_visitors_are_close_also_after_new_days(spark, root, duck, tmp_path):
    visits = spark.read.parquet(f"{root}/platform_visits.parquet")
    visitors.active_visitors_rolling(visits.where("dt < date'2021-06-01'"), str(tmp_path)).count()
    got = {r.date: r for r in visitors.active_visitors_rolling(visits, str(tmp_path)).collect()}
    exact = rows_of_duck(duck, visitors.ACTIVE_VISITORS_SQL)
    assert len(exact) == len(got)
    for date, *counts in exact:
        for estimate, count in zip(got[date][1:4], counts):
            assert abs(estimate - count) <= 0.05 * count + 2


def test_only_new_days_are_summarised(spark, tmp_path):
    rows = spark.createDataFrame([("2021-01-01", 1), ("2021-01-02", 2)], "day string, n int") \
        .selectExpr("cast(day AS date) AS dt", "n")
    seen = []

    def summarise(new):
        seen.append(sorted(r.n for r in new.collect()))
        return new

    for days in (rows.limit(0), rows.where("n = 1"), rows, rows):
        with_new_days(days, str(tmp_path / "days"), summarise)
    assert seen == [[], [1], [2]]

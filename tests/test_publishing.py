import datetime as dt

import pytest
from table_compare import rows_of_spark

from mercata.plans import publishing as pub
from mercata.plans import sqljobs
from mercata.sources import  store


def test_refresh_created_then_skipped_then_refreshed(spark, root, tmp_path):
    brands = spark.read.parquet(f"{root}/brands.parquet")
    target = str(tmp_path / "brands")
    s1, c1 = pub.refresh_dimension(spark, brands, target, as_of="2021-06-30")
    s2, c2 = pub.refresh_dimension(spark, brands, target, as_of="2021-06-30")
    assert (s1, s2) == ("created", "skipped")
    assert rows_of_spark(c1) == rows_of_spark(c2)
    assert [r.dt for r in c1.select("dt").distinct().collect()] == [dt.date(2021, 6, 29)]
    # The next run date finds the copy behind and replaces it with that day's rows.
    s3, c3 = pub.refresh_dimension(spark, brands, target, as_of="2021-07-01")
    assert s3 == "refreshed"
    assert [r.dt for r in c3.select("dt").distinct().collect()] == [dt.date(2021, 6, 30)]
    assert c3.count() == brands.where("dt = date'2021-06-30'").count()


def test_sql_jobs_reject_duplicates_and_isolate_failures(spark, root, tmp_path):
    tables = {"order_lines": spark.read.parquet(f"{root}/order_lines.parquet")}
    jobs = [sqljobs.SqlJob("a", "SELECT count(*) AS n FROM {order_lines}", "r.a", "replace"),
            sqljobs.SqlJob("b", "SELECT 1 AS n", "r.a", "replace"),
            sqljobs.SqlJob("c", "SELECT no_such_column FROM {order_lines}", "r.c", "replace"),
            sqljobs.SqlJob("d", "SELECT 1 AS n", "r.d", "append")]
    out = {r.job: r for r in sqljobs.materialize_sql_jobs(
        spark, jobs, tables, str(tmp_path)).collect()}
    assert out["a"].status == "ok" and out["a"].rows_written == 1
    assert out["b"].status == "rejected" and out["b"].error
    assert out["c"].status == "failed" and out["c"].rows_written is None
    assert store.read_published(spark, str(tmp_path / "r.c")) is None
    sqljobs.materialize_sql_jobs(spark, jobs[3:], tables, str(tmp_path))
    assert store.read_published(spark, str(tmp_path / "r.d")).count() == 2


def test_default_sql_folder_runs(spark, root):
    out = sqljobs.run_materialize_sql_jobs(spark, root).collect()
    assert out and all(r.status == "ok" and r.rows_written > 0 for r in out)

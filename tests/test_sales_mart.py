"""The stored mart against its statement, and its refresh after late and changed lines."""

import pytest
from table_compare import ( make_lines
                           )

from mercata.operators.filters import not_in
from mercata.plans.common import order_lines_at


def test_not_in_follows_sql(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    for listed, want in (([2], [1]), ([2, None], []), ([], [1, 2, 2, None]), ([2, 2], [1])):
        table = spark.createDataFrame([(i,) for i in listed], "other int")
        assert [r.id for r in not_in(rows, "id", table).collect()] == want


def test_repeats_are_looked_for_after_the_shuffle(spark):
    """Few lines repeat, so looking within each scan first would hold nearly all its lines in memory."""
    lines = order_lines_at(make_lines(spark, [(1, 1, 5, 7, 1, "2021-05-03", 20, "a")]), "2021-06-30")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert "Aggregate" not in plan.split("REPARTITION_BY_NUM")[1]

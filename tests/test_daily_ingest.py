"""The daily ingest's counts, reruns and failed loads, and whole-table copies."""

import datetime as dt

import pytest
from table_compare import rows_of_spark

from mercata.plans import ingest
from mercata.sources.tables import TableSet

LAST, BEFORE = dt.date(2021, 6, 30), dt.date(2021, 6, 29)


def stored(spark, target):
    return {name: rows_of_spark(ingest.read_days(spark, f"{target}/{name}"))
            for name in ingest.LOADS}


def test_a_load_that_fails_midway_changes_nothing(spark, root, tmp_path):
    tables, target = TableSet(spark, root), str(tmp_path)
    only = ("members", "platform_visits")
    loads = {name: ingest.LOADS[name] for name in only}
    ingest.daily_ingest_batch(tables, target, BEFORE, loads)
    ingest.daily_ingest_batch(tables, target, LAST, loads)
    before = [rows_of_spark(ingest.read_days(spark, f"{target}/{name}")) for name in only]

    def broken(tables, day):
        good = ingest.LOADS["members"](tables, day)
        return good.selectExpr("* EXCEPT (level)", "if(level > 2, raise_error('broken'), 0) level")

    rows = ingest.daily_ingest_batch(tables, target, LAST, loads | {"members": broken}).collect()
    assert tuple(rows[0]) == ("members", "failed", None, None, None, None)
    assert rows[1].status == "done"
    assert [rows_of_spark(ingest.read_days(spark, f"{target}/{name}")) for name in only] == before

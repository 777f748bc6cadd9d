"""Rules that one small made-up table each pins down."""

import datetime as dt

from table_compare import make_lines

from mercata.plans import batch, state


def test_snapshots_applied_in_any_order_give_one_state(spark, tmp_path):
    older = make_lines(spark, [(1, 1, 7, 5, 1, "2021-01-02", 10, "a")], dt="2021-03-31")
    newer = make_lines(spark, [(2, 2, 7, 5, 1, "2021-05-02", 20, "a")], dt="2021-06-30")
    late, ordered = str(tmp_path / "late"), str(tmp_path / "ordered")
    state.apply_snapshots_job(spark, newer, late)
    got = state.apply_snapshots_job(spark, older.union(newer), late)
    want = state.apply_snapshots_job(spark, older.union(newer), ordered)
    assert got.count() == 2
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_last_finished_quarter():
    assert batch.last_quarter(dt.date(2021, 7, 1)) == (2021, 2)
    assert batch.last_quarter(dt.date(2021, 2, 1)) == (2020, 4)

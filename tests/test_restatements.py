from table_compare import assert_same, make_lines

from mercata.plans import restatements


def test_restatements_match_their_statement_and_add_up(spark, root, duck):
    got = restatements.run_sales_restatements(spark, root)
    assert_same(got, duck, restatements.SALES_RESTATEMENTS_SQL)
    assert got.where("gmv_new - gmv_old != late_gmv + activated_gmv + dropped_gmv + revalued_gmv") \
        .isEmpty()


def test_each_cause_of_a_change(spark):
    def lines(day, *rows):
        return make_lines(spark, [(i, i, 1, brand, 1, "2021-02-03", gmv, "a")
                                  for i, brand, gmv in rows], dt=day)

    unpaid = lines("2021-03-31", (2, 7, 20)).selectExpr("* EXCEPT (paid_at)",
                                                        "cast(null AS timestamp_ntz) AS paid_at")
    old = lines("2021-03-31", (1, 7, 10), (1, 7, 10), (3, 7, 30), (5, None, 50)).unionByName(unpaid)
    new = lines("2021-06-30", (1, 7, 11), (2, 7, 20), (4, 7, 40), (5, None, 50))
    rows = {r.brand_id: tuple(r)[2:] for r in
            restatements.sales_restatements(old.unionByName(new)).collect()}
    assert rows == {7: (40, 71, 0, 0, 40, 20, -30, 1), None: (50, 50, 0, 0, 0, 0, 0, 0)}

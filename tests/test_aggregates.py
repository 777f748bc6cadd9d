from pyspark.sql import functions as F

from mercata.operators.aggregates import (conditional_sum, count_distinct_where, priority_pick,
                                          ratio)


def test_priority_pick_prefers_listed_order(spark):
    # Gift codes 5 and 2 in one group pick 2; unknown 9 and NULL count as 0.
    df = spark.createDataFrame([(1, 5), (1, 2), (2, 9), (2, None), (3, 4), (3, 1)], "g int, v int")
    out = {r.g: r.p for r in df.groupBy("g").agg(
        priority_pick("v", (3, 2, 5, 4, 1, 0)).alias("p")).collect()}
    assert out == {1: 2, 2: 0, 3: 4}


def test_conditional_and_filtered_aggregates(spark):
    df = spark.createDataFrame([(1, 10, True), (1, 10, False), (2, 5, False)], "u int, x int, f boolean")
    row = df.agg(conditional_sum("x", F.col("f")).alias("s"),
                 count_distinct_where("u", "f").alias("c"),
                 count_distinct_where("u").alias("all")).first()
    assert (row.s, row.c, row.all) == (10, 1, 2)
    assert df.select(ratio(F.lit(1), F.lit(0)).alias("r")).first().r is None

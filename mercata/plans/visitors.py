"""Visitor activity over time: rolling active visitors and visit sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.operators.aggregates import ratio
from mercata.sources.store import publish, read_published, with_new_days
from mercata.sources.tables import TableSet

#: Days of the windows over which active visitors are counted.
WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
#: Steps towards payment, nearest last.
STEPS = ["Visit", "Browse", "AddCart", "BuyNow", "Pay"]


def active_visitors_rolling(platform_visits: DataFrame, target: str) -> DataFrame:
    """Active visitors of 1, 7 and 30 days for every day, from one stored sketch per day.

    The sketches (within 2 percent) are kept at ``target``, so a later run reads only the visits of
    new days. A day's sketch is handed to each of the 30 days that it counts for and merged there.
    """
    days = with_new_days(platform_visits.where(F.col("dt").isNotNull()), target,
                         lambda visits: visits.groupBy("dt").agg(
                             F.hll_sketch_agg("user_id", 14).alias("visitors")))
    last = days.agg(F.max("dt")).scalar()
    ahead = F.sequence(F.lit(0), F.lit(max(WINDOWS.values()) - 1))
    counted = days.select("dt", "visitors", F.explode(ahead).alias("age")).select(
        F.date_add("dt", F.col("age")).alias("date"), "age", "visitors").where(F.col("date") <= last)
    found = counted.groupBy("date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < length, F.col("visitors"))))
        .alias(name) for name, length in WINDOWS.items()])
    span = days.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).where("first IS NOT NULL")
    return (span.select(F.explode(F.sequence("first", "last")).alias("date"))
            .join(found, "date", "left").fillna(0, list(WINDOWS))
            .select("date", *WINDOWS, ratio("dau", "mau").alias("stickiness")))


def visit_sessions(visit_log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each visitor: events at most ``gap`` apart, in the order they happened.

    Repeated rows count once, and late ones fall where they belong. ``last_step`` is the furthest step
    towards payment; the platform is that of the earliest event with one.
    """
    events = visit_log.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).distinct()
    order = Window.partitionBy("user_id").orderBy("event_time")
    starts = F.col("event_time") > F.lag("event_time").over(order) + F.expr(f"INTERVAL '{gap}'")
    numbered = events.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("long")) \
        .withColumn("session", F.sum("starts").over(order))
    step = F.nullif(F.array_position(F.array(*map(F.lit, STEPS)), F.col("event_type")), F.lit(0))
    first = F.when(F.col("platform").isNotNull(), F.struct("event_time", "platform"))
    return numbered.groupBy("user_id", "session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.min(first)["platform"].alias("platform"),
        F.get(F.array(*map(F.lit, STEPS)), (F.max(step) - 1).cast("int")).alias("last_step")
    ).drop("session")


def run_active_visitors_rolling(spark: SparkSession, root: str) -> DataFrame:
    tables = TableSet(spark, root)
    return active_visitors_rolling(tables["platform_visits"], tables.state_dir("daily-visitors"))


def run_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored sessions and return them."""
    tables = TableSet(spark, root)
    target = tables.state_dir("visit-sessions")
    publish(visit_sessions(tables["visit_log"]), target, "replace")
    return read_published(spark, target)


#: DuckDB statement of the sessions.
VISIT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM visit_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, CASE WHEN event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END
        AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time) AS session,
        list_position(['Visit', 'Browse', 'AddCart', 'BuyNow', 'Pay'], event_type) AS step FROM s)
SELECT user_id, min(event_time), max(event_time), count(*),
       arg_min(platform, (event_time, platform)) FILTER (platform IS NOT NULL),
       ['Visit', 'Browse', 'AddCart', 'BuyNow', 'Pay'][max(nullif(step, 0))]
FROM n GROUP BY user_id, session
"""

#: Exact numbers of active visitors, for DuckDB.
ACTIVE_VISITORS_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS date
           FROM platform_visits)
SELECT date, count(DISTINCT user_id) FILTER (dt = date),
       count(DISTINCT user_id) FILTER (dt > date - 7), count(DISTINCT user_id)
FROM d LEFT JOIN platform_visits ON dt <= date AND dt > date - 30 GROUP BY date
"""

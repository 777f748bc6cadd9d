"""Streaming jobs: daily paid sales and hourly brand visitors, exact under late and repeated rows.

Both jobs use Structured Streaming with ``foreachBatch``. Each micro-batch

1. drops rows already seen: a left-anti join against a store of distinct
   rows, pruned to the partitions (days or hours) the batch touches;
2. appends only the unseen rows to that store;
3. recomputes the result for just the touched partitions from the store and
   overwrites those partitions of the result table (dynamic overwrite).

Steps 1-3 are idempotent, so a batch replayed after a failure (Spark
re-runs the last uncommitted batch from its checkpoint) neither loses nor
double-counts rows. Distinct counts stay exact because they are recomputed
from the stored distinct rows, and rows however late simply touch their own
day or hour again. State lives in files, not in executor memory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.columns import safe_int
from mercata.plans.common import hour_start, valid_lines
from mercata.plans.cubes import brand_lookup
from mercata.session import work_dir
from mercata.sources.tables import DateLike, as_date, table_path

LATEST_SNAPSHOT = "2021-06-30"
#: What makes an event: two rows that agree in all of these are repeats.
EVENT_COLUMNS = ["dt", "event_time", "user_id", "brand_id", "event_type"]
#: Files, and so tasks, that one day's new rows are spread over.
FILES_PER_DAY = 4


def stream_source(root: str, name: str) -> str:
    """Path of a table for a file stream: the folder, or a glob matching the single file."""
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _unseen(batch: DataFrame, store_path: str, part_col: str, key: str, parts: list) -> DataFrame:
    seen = _read_or_none(batch.sparkSession, store_path)
    if seen is None:
        return batch
    seen = seen.where(F.col(part_col).isin(parts)).select(part_col, key)
    return batch.join(seen, [part_col, key], "left_anti")


def _spread(df: DataFrame, part_col: str, key: str) -> DataFrame:
    """Deal rows by day and a bucket of their key, so no task gets a whole busy day."""
    return df.repartition(part_col, F.pmod(F.xxhash64(key), F.lit(FILES_PER_DAY)))


def _overwrite_parts(df: DataFrame, path: str, part_col: str) -> None:
    df.repartition(part_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(part_col).parquet(path)


# ------------------------------------------------------------------- paid orders per day

def paid_orders_daily(lines: DataFrame) -> DataFrame:
    """Batch form: paid sales per pay day and brand type from distinct valid lines."""
    return lines.groupBy(F.to_date("paid_at").alias("pay_date"), "brand_type").agg(
        F.sum("gmv").alias("gmv"), F.sum("order_goods_amount").alias("paid_amount"),
        F.count_distinct("user_id").alias("buyer_cnt"),
        F.count_distinct("order_id").alias("order_cnt"))


def start_paid_orders_daily_stream(spark: SparkSession, source: str, target: str,
                                   dt: DateLike = LATEST_SNAPSHOT,
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True):
    """Start the stream; results land in ``<target>/result`` partitioned by pay_date."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = valid_lines(reader.parquet(source).where(F.col("dt") == F.lit(as_date(dt))))
    stream = stream.select("order_goods_id", F.to_date("paid_at").alias("pay_date"), "paid_at",
                           "brand_type", "gmv", "order_goods_amount", "user_id", "order_id")
    store, result = f"{target}/lines", f"{target}/result"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["order_goods_id"]).persist()
        days = [r.pay_date for r in batch.select("pay_date").distinct().collect()]
        if days:
            new = _unseen(batch, store, "pay_date", "order_goods_id", days)
            _spread(new, "pay_date", "order_goods_id").write.mode("append").partitionBy("pay_date").parquet(store)
            touched = batch.sparkSession.read.parquet(store).where(F.col("pay_date").isin(days))
            _overwrite_parts(paid_orders_daily(touched), result, "pay_date")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{target}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_paid_orders_daily(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/result").select(
        "pay_date", F.col("brand_type").cast("int"), "gmv", "paid_amount",
        F.col("buyer_cnt").cast("bigint"), F.col("order_cnt").cast("bigint"))


def run_paid_orders_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    target = work_dir(spark, f"paid-orders-stream-{uuid.uuid4().hex}")
    start_paid_orders_daily_stream(spark, stream_source(root, "order_lines"), target) \
        .awaitTermination()
    return read_paid_orders_daily(spark, target)


# --------------------------------------------------------------- hourly brand visitors

def hourly_brand_uv(events: DataFrame) -> DataFrame:
    """Batch form over distinct event rows carrying ``day``, ``hour`` and ``brand``."""
    return events.groupBy("day", "hour", "brand").agg(
        F.count_distinct("user_id").alias("uv"), F.count(F.lit(1)).alias("events"))


def _event_rows(visits: DataFrame, known: DataFrame) -> DataFrame:
    rows = visits.where(F.col("brand_id").isNotNull()).select(
        hour_start("event_time").alias("hour"),
        safe_int("brand_id").alias("_num"), "user_id",
        F.to_json(F.array(*[F.col(c).cast("string") for c in EVENT_COLUMNS])).alias("row_key"))
    rows = rows.join(known, rows["_num"] == known["_known_brand"], "left")
    return rows.select(F.to_date("hour").alias("day"), "hour",
                       F.col("_known_brand").alias("brand"), "user_id", "row_key")


def start_hourly_brand_uv_stream(spark: SparkSession, source: str, brands: DataFrame,
                                 target: str, as_of: DateLike = "2021-07-01",
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True):
    """Start the stream; results land in ``<target>/result`` partitioned by event day.

    Exact repeats are recognised by the event's own columns, kept as one text
    with the stored distinct events.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = _event_rows(reader.parquet(source), brand_lookup(brands, as_of))
    store, result = f"{target}/events", f"{target}/result"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["day", "row_key"]).persist()
        days = [r.day for r in batch.select("day").distinct().collect()]
        if days:
            new = _unseen(batch, store, "day", "row_key", days)
            _spread(new, "day", "row_key").write.mode("append").partitionBy("day").parquet(store)
            touched = batch.sparkSession.read.parquet(store).where(F.col("day").isin(days))
            _overwrite_parts(hourly_brand_uv(touched), result, "day")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{target}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_brand_uv(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/result").select(
        F.col("hour").cast("timestamp_ntz").alias("hour"), F.col("brand").cast("int")
        .alias("brand_id"), F.col("uv").cast("bigint"), F.col("events").cast("bigint"))


def run_hourly_brand_uv_stream(spark: SparkSession, root: str) -> DataFrame:
    target = work_dir(spark, f"hourly-uv-stream-{uuid.uuid4().hex}")
    brands = spark.read.parquet(table_path(root, "brands"))
    start_hourly_brand_uv_stream(spark, stream_source(root, "product_visits"), brands,
                                 target).awaitTermination()
    return read_hourly_brand_uv(spark, target)


#: DuckDB statement of the paid-orders stream's final result (the batch computation).
PAID_ORDERS_DAILY_STREAM_SQL = """
SELECT CAST(paid_at AS DATE), brand_type, sum(gmv), sum(order_goods_amount), count(DISTINCT user_id),
  count(DISTINCT order_id)
FROM (SELECT DISTINCT * FROM order_lines WHERE dt = DATE '2021-06-30')
WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
GROUP BY 1, 2
"""

#: DuckDB statement of the hourly brand visitor stream's final result.
HOURLY_BRAND_UV_STREAM_SQL = """
WITH b AS (SELECT DISTINCT brand_id FROM brands WHERE dt = DATE '2021-06-30'),
e AS (SELECT DISTINCT * FROM product_visits WHERE brand_id IS NOT NULL)
SELECT date_trunc('hour', event_time), b.brand_id, count(DISTINCT user_id), count(*)
FROM e LEFT JOIN b ON b.brand_id = CASE WHEN regexp_full_match(trim(e.brand_id), '[+-]?[0-9]+')
                                       THEN TRY_CAST(trim(e.brand_id) AS INTEGER) END
GROUP BY 1, 2
"""

import os

from table_compare import rows_of_duck, rows_of_spark

from mercata.plans import streams


def test_paid_orders_stream_equals_batch(spark, root, duck):
    assert rows_of_spark(streams.run_paid_orders_daily_stream(spark, root)) == \
        rows_of_duck(duck, streams.PAID_ORDERS_DAILY_STREAM_SQL)


def test_hourly_uv_stream_equals_batch(spark, root, duck):
    assert rows_of_spark(streams.run_hourly_brand_uv_stream(spark, root)) == \
        rows_of_duck(duck, streams.HOURLY_BRAND_UV_STREAM_SQL)


def test_stream_restart_with_repeats_and_late_files(spark, root, duck, tmp_path):
    # Split the snapshot into shuffled files, replay one of them (repeated rows)
    # and restart the stream between arrivals.
    lines = spark.read.parquet(f"{root}/order_lines.parquet").where("dt = date'2021-06-30'")
    src = str(tmp_path / "src")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=7)
    target = str(tmp_path / "out")
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{src}/p{i}")
    os.makedirs(f"{src}", exist_ok=True)
    glob = f"{src}/*"
    streams.start_paid_orders_daily_stream(spark, glob, target, max_files_per_trigger=1) \
        .awaitTermination()
    parts[2].write.parquet(f"{src}/p2")
    parts[0].write.parquet(f"{src}/p3")
    streams.start_paid_orders_daily_stream(spark, glob, target, max_files_per_trigger=1) \
        .awaitTermination()
    assert rows_of_spark(streams.read_paid_orders_daily(spark, target)) == \
        rows_of_duck(duck, streams.PAID_ORDERS_DAILY_STREAM_SQL)

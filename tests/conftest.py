"""Shared fixtures: a local Spark session and a DuckDB connection over the same tables."""

from __future__ import annotations

import os

import pytest

TABLES = ["order_lines", "first_payments", "members", "level_changes", "product_visits",
          "platform_visits", "tickets", "sku", "goods", "brands", "forecast",
          "brand_visit_funnel", "order_line_details", "visit_log", "promotions",
          "platform_activities"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from mercata.session import build_session
    ckpt = str(tmp_path_factory.mktemp("ckpt"))
    session = build_session(master="local[4]", app_name="mercata-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.maxMetadataStringLength": "100000",
                                   "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("wh"))})
    yield session


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con

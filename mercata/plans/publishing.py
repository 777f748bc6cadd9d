"""Publishing jobs: dimension refreshes, freshness report, create-if-missing, CSV staging
and serving-database loads.

Each ``run_*`` job writes under a fresh folder (or catalog database) below the
session's checkpoint location and returns the target's content after the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercata import DEFAULT_AS_OF
from mercata.plans.common import d_minus_1
from mercata.plans.members import member_headcount
from mercata.session import work_dir
from mercata.sources.files import export_csv, read_csv
from mercata.sources.serving import (load_if_missing, load_serving_table, refresh_if_stale,
                                     replicate_table, table_freshness)
from mercata.sources.store import read_published
from mercata.sources.tables import DateLike, TableSet, scan_snapshot

#: Dimension snapshots whose freshness is reported by default.
DIMENSIONS = ("brands", "goods", "sku")
#: Catalog database of serving tables created by these jobs.
SERVING_DATABASE = "mercata_serving"

CATEGORY_COLUMNS = ["cate_id", "cate_name", "cate_level1_id", "cate_level1_name"]
SPU_COLUMNS = ["spu_id", "goods_name", "goods_name_en", "brand_id", "brand_name", "brand_type",
               "cate_id", "cate_name", "cate_level1_id", "cate_level1_name"]


def category_dimension(sku: DataFrame) -> DataFrame:
    """Goods categories per snapshot day, derived from the SKU catalogue."""
    return sku.select("dt", *CATEGORY_COLUMNS).distinct()


def spu_dimension(sku: DataFrame) -> DataFrame:
    """Products (SPU) with brand and category per snapshot day, from the SKU catalogue."""
    return sku.select("dt", *SPU_COLUMNS).distinct()


def refresh_dimension(spark: SparkSession, source: DataFrame, target: str,
                      as_of: DateLike = DEFAULT_AS_OF) -> tuple[str, DataFrame]:
    """Refresh one serving copy if stale; returns (status, content after the run)."""
    status = refresh_if_stale(source, target, as_of)
    return status, read_published(spark, target, source.schema)


def _fresh_target(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"serving-{name}-{uuid.uuid4().hex}")


def _refresh(spark: SparkSession, source: DataFrame, name: str) -> DataFrame:
    _, content = refresh_dimension(spark, source, _fresh_target(spark, name))
    return content


def run_refresh_brand_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, TableSet(spark, root)["brands"], "brands")


def run_refresh_barcode_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, TableSet(spark, root)["goods"], "goods")


def run_refresh_sku_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, TableSet(spark, root)["sku"], "sku")


def run_refresh_category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, category_dimension(TableSet(spark, root)["sku"]), "category")


def run_refresh_spu_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, spu_dimension(TableSet(spark, root)["sku"]), "spu")


def _replicate(spark: SparkSession, root: str, name: str) -> DataFrame:
    target = _fresh_target(spark, name)
    source = TableSet(spark, root)[name]
    replicate_table(source, target)
    return read_published(spark, target, source.schema)


def run_replicate_platform_activities(spark: SparkSession, root: str) -> DataFrame:
    return _replicate(spark, root, "platform_activities")


def run_replicate_promotions(spark: SparkSession, root: str) -> DataFrame:
    return _replicate(spark, root, "promotions")


def run_table_freshness(spark: SparkSession, root: str) -> DataFrame:
    return table_freshness(spark, root, DIMENSIONS, DEFAULT_AS_OF)


def _serving_table(spark: SparkSession, name: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SERVING_DATABASE}")
    return f"{SERVING_DATABASE}.{name}_{uuid.uuid4().hex[:12]}"


def run_load_if_missing(spark: SparkSession, root: str) -> DataFrame:
    result = scan_snapshot(TableSet(spark, root)["brands"], d_minus_1(DEFAULT_AS_OF))
    table = _serving_table(spark, "brands")
    load_if_missing(result, table)
    return spark.table(table)


def run_report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    goods = scan_snapshot(TableSet(spark, root)["goods"], d_minus_1(DEFAULT_AS_OF))
    staging = work_dir(spark, f"staging-{uuid.uuid4().hex}")
    path = export_csv(goods, staging, DEFAULT_AS_OF, "dim.goods")
    return read_csv(spark, path, goods.schema)


def run_load_serving_table(spark: SparkSession, root: str) -> DataFrame:
    result = member_headcount(TableSet(spark, root)["members"])
    return load_serving_table(result, _serving_table(spark, "member_headcount"), "replace")


"""Shards documents with jump consistent hashing, without a ring or lookup table.

A key starts in shard 0 and jumps to ever higher shards; each jump's length comes from a hash of
the key and the shard it leaves. The shard of a key is the last one it reaches below the shard
count, so adding a shard moves only the keys that jump into it, about ``1 / (shards + 1)`` of all.

Defined results: rows with the same key share a shard, also rows whose key is null; a null text
counts as empty; repeated rows each get a slot of their own; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercata.sources.tables import read_table

#: Slots are numbered within this many key ranges of each shard, so no task sorts a whole shard.
SLOT_RANGES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, in which ``key`` ends; every jump gains at least one shard."""
    def jump(at: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + F.lit(1)
        further = F.floor((at["next"] + 1) * F.lit(float(1 << 31)) / draw).cast("long")
        done = at["next"] >= shards
        return F.named_struct(
            F.lit("shard"), F.when(done, at["shard"]).otherwise(at["next"]),
            F.lit("next"), F.when(done, at["next"]).otherwise(further))

    zero = F.lit(0).cast("long")
    start = F.named_struct(F.lit("shard"), zero, F.lit("next"), zero)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump,
                       lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, shard, slot, and its shard with one more shard.

    ``size`` is the text's UTF-8 length plus one; slots count from 0 without gaps in each shard.
    Equal rows are counted before they are numbered, so many copies never meet in one sort.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"),
                       (F.octet_length(content).cast("long") + 1).alias("size"),
                       F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"))
    distinct = (rows.groupBy("key", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("shard", jump_shard(F.col("key"), shards))
                .withColumn("range", F.pmod(F.xxhash64("key", "size", "text_crc32"),
                                            F.lit(SLOT_RANGES))))
    within = Window.partitionBy("shard").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = (distinct.groupBy("shard", "range").agg(F.sum("copies").alias("rows"))
              .select("shard", "range", F.coalesce(F.sum("rows").over(within), F.lit(0))
                      .alias("before_range")))
    earlier = Window.partitionBy("shard", "range").orderBy("key", "size", "text_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    first = F.col("before_range") + F.coalesce(F.sum("copies").over(earlier), F.lit(0))
    return (distinct.join(ranges, ["shard", "range"])
            .withColumn("first", first)
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    F.explode(F.sequence("first", F.col("first") + F.col("copies") - 1))
                    .alias("slot"),
                    jump_shard(F.col("key"), shards + 1).alias("grown_shard")))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id",
                 files_per_shard: int = 8) -> None:
    """Write whole documents to ``path``, one folder per shard of ``files_per_shard`` files."""
    part = F.pmod(F.xxhash64(*[F.col(c) for c in docs.columns]), F.lit(files_per_shard))
    (docs.withColumn("shard", jump_shard(F.col(key), shards))
     .repartition(shards * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over 16 shards by doc_id."""
    placed = assign_shards(read_table(spark, sf_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         "slot", "grown_shard")

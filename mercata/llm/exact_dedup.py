"""Finds equal texts by merging sorted runs of digests as a tree.

Every document gives a digest. Digests are dealt into runs; a run holds each digest once, with the
largest doc_id and the number of rows seen so far. Each round merges several neighbouring runs
into one, until one run per digest range is left. Partial results shrink before every exchange,
so a group that holds a third of all rows reaches a merge as a handful of rows.

Defined results: a null text equals an empty one; among equal texts the largest doc_id stays, a
null doc_id only when there is no other; of repeated rows (same doc_id, same text) one stays; an
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercata.sources.tables import read_table

#: A merge joins rows that agree in all of these, so a digest is verified by length and checksum.
DIGEST = ["text_sha256", "text_bytes", "text_crc32"]


def with_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the digest columns of the text's UTF-8 bytes."""
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    return docs.withColumns({"text_sha256": F.unhex(F.sha2(content, 256)),
                             "text_bytes": F.octet_length(content),
                             "text_crc32": F.crc32(content)})


def merge_runs(members: DataFrame, runs: int = 64, ways: int = 8) -> DataFrame:
    """Digest, keep_id and group_size from rows of digest, doc_id and copies.

    ``runs`` runs are merged ``ways`` at a time; each level keeps the largest doc_id per digest.
    """
    level = members.select(*DIGEST, F.col("doc_id").alias("keep_id"),
                           F.col("copies").alias("group_size"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"))
    while runs > 1:
        runs = -(-runs // ways)
        level = (level.withColumn("run", F.floor(F.col("run") / ways))
                 .groupBy(*DIGEST, "run")
                 .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return level.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 (binary)."""
    members = (with_digest(docs.select("doc_id", "text")).groupBy(*DIGEST, "doc_id")
               .agg(F.count(F.lit(1)).alias("copies")))
    return (members.join(merge_runs(members), DIGEST)
            .select("doc_id", "keep_id", "group_size", "text_sha256",
                    F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
                        & (F.col("copy") == 1))
            .drop("copy"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    members = (with_digest(docs.select("doc_id", "text")).groupBy(*DIGEST, "doc_id")
               .agg(F.count(F.lit(1)).alias("copies")))
    stays = merge_runs(members).select(
        F.col("text_sha256").alias("_digest"), F.coalesce("keep_id", F.lit(-1)).alias("_id"),
        F.col("keep_id").isNull().alias("_no_id"))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"),
                        F.unhex(F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256))
                        .alias("_digest"),
                        F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                        F.col("doc_id").isNull().alias("_no_id"))
    keys = ["_digest", "_id", "_no_id"]
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    return (keyed.join(stays, keys, "left_semi").withColumn("_copy", copy)
            .where("_copy = 1").select("_row.*"))


def find_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = exact_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("text_sha256")).alias("text_sha256"))


#: The same result for tables without repeated rows, for DuckDB.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

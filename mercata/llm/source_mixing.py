"""Mixes sources to target weights by weighted sampling without replacement.

Sources share a budget of words by weight. No source gives more than ``most_epochs`` times what it
has; what it can't give is shared among the others by weight. A source first gives whole epochs of
all its documents; the rest of its target is filled in the order of Efraimidis-Spirakis keys
``u ** (1 / quality)``, largest first, with ``u`` drawn by hashing the document's id, until the
running sum of words reaches the budget. The last document gives only the words still missing.

Defined results: a null or blank text has no words and is never short of its (empty) share; a null
source is a source, ordered last; repeated rows are documents of their own; reruns agree; an empty
table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercata.session import ensure_checkpoint_dir
from mercata.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Keys are summed within this many key ranges of each source, so no task sorts a whole source.
KEY_RANGES = 1024


def ordinary_length(text: Column, words: Column) -> Column:
    """Quality weight of a text: 2 when its words have 3 to 12 characters on average, else 1."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(mean.between(4, 13), F.lit(2.0)).otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Weights go to sources in code-point order, null last, and repeat. Capped sources are those with
    the smallest ratio of cap to weight, so one pass over the sources in that order finds the
    common rate at which the others are served: the largest rate seen.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    capped = (sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1)))
              .withColumn("cap", most_epochs * F.col("source_size").cast("double")))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = (F.sum("source_size").over(everywhere) * share
            - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
    still = F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing))
    return (capped.withColumn("rate", left / still)
            .withColumn("target", F.least("cap", F.max("rate").over(everywhere) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, most_epochs: int = 2,
                whole_documents: bool = False, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, text_key, source, size, source_size, target, epochs and part.

    The mix reads a document ``epochs`` times in full and then ``part`` of its words. With
    ``whole_documents`` the last document of a source is taken in full or not at all, whichever
    comes closer to the target. ``text_key`` hashes the text, to find the row where ids repeat.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.regexp_count("text", F.lit(WORD)).cast("long")
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    sized = (docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).alias("size"),
                         F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "source", "size", F.xxhash64("text").alias("text_key"),
                     F.pow(u, 1 / ordinary_length(F.col("text"), F.col("size"))).alias("key"))
             .withColumn("range", F.floor((1 - F.col("key")) * KEY_RANGES))
             .checkpoint())
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source")
                             .agg(F.sum("range_size").alias("source_size")),
                             weights, share, most_epochs)
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(up_to),
                                                           F.lit(0)))
              .join(targets.withColumnRenamed("source", "_source"),
                    F.col("source").eqNullSafe(F.col("_source")))
              .select("_source", F.col("range").alias("_range"), "before_range", "source_size",
                      "target"))
    earlier = (Window.partitionBy("source", "range")
               .orderBy(F.desc("key"), "doc_id", "text_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    room = (F.round("target").cast("long") - F.col("epochs") * F.col("source_size")
            - F.col("before_range") - F.col("before"))
    part = F.greatest(F.lit(0).cast("long"), F.least("size", room))
    if whole_documents:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(F.lit(0).cast("long"))
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("range") == F.col("_range")))
            .withColumn("epochs", epochs)
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "epochs",
                    part.alias("part")))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.0,
                    most_epochs: int = 1) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix reads it.

    Documents are taken whole. Repeated rows are all taken as often as the most taken of them.
    """
    mix = mix_sources(docs, weights, share, most_epochs, whole_documents=True)
    times = F.col("epochs") + (F.col("part") > 0).cast("long")
    mix = (mix.groupBy(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_key").alias("_text"))
           .agg(F.max(times).alias("_times")).where("_times > 0"))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"),
                        F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"))
    return (keyed.join(mix, ["_id", "_text"])
            .select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "_times")))
            .select("_row.*"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed at weights 3, 1, 2 to one and a half times their words."""
    mix = mix_sources(read_table(spark, sf_dir, "documents"), [3, 1, 2], share=1.5)
    taken = F.col("epochs") * F.col("size") + F.col("part")
    return mix.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                      "source")

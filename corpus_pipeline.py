"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that its predecessor kept, reread from the Parquet files written for
them, so a failure costs one stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from mercata.llm.exact_dedup import drop_exact_duplicates
from mercata.llm.jaccard_join import drop_similar_documents
from mercata.llm.sentence_pieces import encode_documents
from mercata.llm.source_mixing import mixed_documents
from mercata.llm.toxicity import learn, score_documents
from mercata.session import work_dir
from mercata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier learned from ``labels`` doesn't find toxic."""
    model = learn(docs, read_table(spark, sf_dir, "labels"))
    scored = score_documents(docs.withColumnRenamed("score", "_own_score"), model)
    return (scored.where("score < 0.5").drop("score").withColumnRenamed("_own_score", "score")
            .select(docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return drop_similar_documents(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half times all words, sources weighed 3, 1, 2 and so on.

    A document comes as often as the mix reads it: at most twice.
    """
    return mixed_documents(docs, weights=[3, 1, 2], share=1.5, most_epochs=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model_file).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage but the last is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for place, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return STAGES[-1][1](spark, docs, sf_dir)

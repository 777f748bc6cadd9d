"""Scores texts for toxicity with a classifier learned from positive and unlabelled texts.

Only confirmed toxic examples are labelled; every other text is unlabelled and may be toxic. The
non-negative risk estimator takes the toxic share ``prior`` out of the unlabelled texts' loss:
``prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])``. The share is that
of toxic rows among the labels, which must be a fair sample in this respect. The classifier is
linear over the distinct words of a text; words enter it when they are clearly more or less common
among the toxic examples. It is fitted with numpy on a bounded sample and then scores all texts
inside Spark tasks.

Defined results: a null or empty text scores by the bias alone; a document is confirmed toxic when
any of its label rows says so; without any toxic example every score is 0; scores lie in 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.text_arrays import chunks, split_words
from mercata.session import ship_library
from mercata.sources.tables import read_table

#: Expected sizes of the training sample, whatever the corpus holds.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3_000, 9_000
#: Smallest z score of the difference in a word's frequency for the word to be used.
LEAST_Z = 4.0

#: ASCII bytes other than letters and digits separate words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class ToxicityModel:
    """Word hashes in ascending order, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        found = split_words(texts, lower=True, separators=SEPARATORS)
        total = np.full(len(texts), self.bias)
        if len(self.words) and len(found.hashes):
            at = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == found.hashes)
            pairs = np.unique(found.row_of_word()[hit] * len(self.words) + at[hit])
            total += np.bincount(pairs // len(self.words),
                                 weights=self.weights[pairs % len(self.words)],
                                 minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> ToxicityModel:
    """Minimise the non-negative risk by gradient descent over texts given as distinct words."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -500.0)
    texts, n_pos, n_unl = [*toxic, *unlabelled], len(toxic), len(unlabelled)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, word = np.unique(np.concatenate(texts), return_inverse=True)
    in_pos = np.bincount(word[text < n_pos], minlength=len(words))
    in_unl = np.bincount(word[text >= n_pos], minlength=len(words))
    share = (in_pos + in_unl) / len(texts)
    spread = np.sqrt(share * (1 - share) * (1 / n_pos + 1 / n_unl)) + 1e-12
    clear = np.abs(in_pos / n_pos - in_unl / n_unl) / spread >= LEAST_Z
    clear &= in_pos + in_unl >= 5
    keep = clear[word]
    text, word = text[keep], (np.cumsum(clear) - 1)[word[keep]]
    words = words[clear]

    theta = np.zeros(len(words) + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(text, weights=theta[word], minlength=len(texts))
        p = 1 / (1 + np.exp(-z))
        negative = np.logaddexp(0, z)
        rest = negative[n_pos:].mean() - prior * negative[:n_pos].mean()
        slope = np.empty(len(texts))
        slope[:n_pos] = prior * (p[:n_pos] - 1) / n_pos
        if rest >= 0:
            slope[:n_pos] -= prior * p[:n_pos] / n_pos
            slope[n_pos:] = p[n_pos:] / n_unl
        else:  # overfitted: climb back on the part that went negative
            slope[:n_pos] = prior * p[:n_pos] / n_pos
            slope[n_pos:] = -p[n_pos:] / n_unl
        gradient = np.append(np.bincount(word, weights=slope[text], minlength=len(words)),
                             slope.sum())
        gradient[:-1] += decay * theta[:-1] * prior
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(words, theta[:-1], float(theta[-1]))


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``toxic`` and the distinct word hashes of each text."""
    for batch in chunks(batches):
        found = split_words(batch.column("text"), lower=True, separators=SEPARATORS)
        rows = [np.unique(found.hashes[a:b]).view(np.int64)
                for a, b in zip(found.rows[:-1], found.rows[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"),
                                          pa.array(rows, pa.list_(pa.int64()))],
                                         ["toxic", "words"])


def learn(docs: DataFrame, labels: DataFrame, fold: Column | None = None) -> ToxicityModel:
    """Learn from the documents and labels in ``fold`` (a condition on doc_id; default: all)."""
    ship_library(docs.sparkSession)
    fold = F.lit(True) if fold is None else fold
    known = (labels.where(fold & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    seen = known.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    texts = docs.where(fold).select("doc_id", "text")
    total = texts.count()

    def sample(size: int, of: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) < int(
            1e6 * min(1.0, size / max(of, 1)))

    toxic = known.where((F.col("toxic") == 1) & sample(TOXIC_SAMPLE, seen[1])).select("doc_id")
    rows = (texts.join(F.broadcast(toxic), "doc_id", "left_semi").select(F.lit(True).alias("toxic"),
                                                                         "text")
            .union(texts.where(sample(UNLABELLED_SAMPLE, total)).select(F.lit(False), "text"))
            .mapInArrow(distinct_words, "toxic boolean, words array<long>").toArrow())
    words = [np.asarray(w.values, dtype=np.int64).view(np.uint64) for w in rows.column("words")]
    is_toxic = rows.column("toxic").to_pylist()
    return fit([w for w, t in zip(words, is_toxic) if t],
               [w for w, t in zip(words, is_toxic) if not t],
               min(max(seen[1] / max(seen[0], 1), 1e-4), 0.5))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the estimated probability that a text is toxic."""
    ship_library(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sent.value.score(batch.column("text")))],
                [*batch.schema.names, "score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields,
                                                T.StructField("score", T.DoubleType())]))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; one fold in five is held out from learning."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                          F.lit(False))
    model = learn(docs, read_table(spark, sf_dir, "labels"), ~held_out)
    scored = score_documents(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Removes passages that repeat anywhere in a corpus: seed and extend.

Seeds are winnowed: of the eight-word grams in a window of ``WINDOW`` words the one with the
smallest hash is the window's anchor, so equal windows have equal anchors at equal places. Joining
all texts on their anchors finds where repeats can be. From an anchor the match is extended both
ways over the whole stretch of windows that share it. Where all occurrences agree on the whole
stretch, it is one repeat; elsewhere a repeat begins or ends, and there single windows are
compared. Together these spans cover exactly the maximal repeats of at least ``WINDOW`` words.

Spans are compared by 128 bits. Documents enter as fingerprints of fixed size per span, and
fixed-size bitmaps of repeated anchors keep all unrepeated text out of the exchange.

Defined results: a null text has no words; case and punctuation count; repeats may overlap and lie
in one text; both (all) copies are removed; repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.bit_filter import BitFilter
from mercata.llm.text_arrays import SpanHashes, chunks, split_words
from mercata.session import ensure_checkpoint_dir, ship_library
from mercata.sources.tables import read_table

WINDOW, GRAM = 35, 8
KEY = ["text_key", "text_check"]


class Stretches:
    """Runs of windows with a common anchor: first and last window, and the anchor's hash."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_words(texts)
        count, width = len(words.hashes), WINDOW - GRAM + 1
        self.hashes = SpanHashes(words.hashes), SpanHashes(words.hashes ^ (words.hashes >> 17), 1)
        row_end = np.repeat(words.rows[1:], np.diff(words.rows))
        starts = np.flatnonzero(np.arange(count) + WINDOW <= row_end)
        if not len(starts):
            self.first = self.last = starts
            self.anchors = np.zeros(0, dtype=np.int64)
            return
        at = np.arange(count - GRAM + 1)
        grams = self.hashes[0].of(at, at + GRAM)
        low = np.uint64((1 << 30) - 1)
        least, reach = (grams & ~low) | at.astype(np.uint64), 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        rest = width - reach
        least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
        place = (least[starts] & low).astype(np.int64)
        opens = np.ones(len(starts), dtype=bool)
        opens[1:] = (np.diff(place) != 0) | (np.diff(starts) != 1)
        first = np.flatnonzero(opens)
        self.first = starts[first]
        self.last = starts[np.append(first[1:], len(starts)) - 1]
        self.anchors = grams[place[first]].view(np.int64)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        return [h.of(starts, ends).view(np.int64) for h in self.hashes]


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with the hash of its whole stretch."""
    for batch in chunks(batches):
        found = Stretches(batch.column("text"))
        whole = found.span_hashes(found.first, found.last + WINDOW)[0]
        yield pa.RecordBatch.from_arrays([pa.array(found.anchors), pa.array(whole)],
                                         ["anchor", "stretch"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per distinct text (columns ``KEY``): its repeated spans as an array of (start, words)."""
    spark = docs.sparkSession
    ship_library(spark)
    ensure_checkpoint_dir(spark)
    seeds = (docs.select("text").mapInArrow(anchors, "anchor long, stretch long")
             .groupBy("anchor").agg(F.count(F.lit(1)).alias("times"),
                                    (F.min("stretch") != F.max("stretch")).alias("differs"))
             .where("times > 1").select("anchor", "differs").checkpoint())
    sent = spark.sparkContext.broadcast((BitFilter(seeds, "anchor"),
                                         BitFilter(seeds.where("differs"), "anchor")))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differs = sent.value
        for batch in chunks(batches):
            found = Stretches(batch.column("text"))
            seeded = repeated.may_hold(found.anchors)
            single = seeded & differs.may_hold(found.anchors)
            whole = seeded & ~single
            each = (found.last - found.first + 1)[single]
            step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            starts = np.concatenate([found.first[whole], np.repeat(found.first[single], each) + step])
            ends = np.concatenate([found.last[whole], starts[whole.sum():]]) + WINDOW
            row = found.words.row_of_word()[starts]
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(h) for h in found.span_hashes(starts, ends)],
                 *[batch.column(k).take(take) for k in KEY],
                 pa.array((starts - found.words.rows[row]).astype(np.int32)),
                 pa.array((ends - starts).astype(np.int32))],
                ["span", "span_check", *KEY, "start", "words"])

    found = docs.select("text", *KEY).mapInArrow(
        spans, "span long, span_check long, text_key long, text_check long, start int, words int")
    same = ["span", "span_check"]
    repeats = found.groupBy(*same).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return (found.join(repeats, same, "left_semi").groupBy(*KEY)
            .agg(F.collect_set(F.struct("start", "words")).alias("spans")).checkpoint())


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: number of words, number removed, and the kept words joined by single spaces."""
    for batch in chunks(batches):
        words = split_words(batch.column("text"))
        spans = batch.column("spans")
        lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        starts, length = (part.to_numpy() for part in spans.flatten().flatten())
        starts = starts + np.repeat(words.rows[:-1], lengths)
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        first, size = words.starts[kept], (words.ends - words.starts)[kept] + 1
        ends = np.concatenate([[0], np.cumsum(size)])
        data = np.append(words.data, np.uint8(32))[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        data[ends[1:] - 1] = 32
        rows = np.concatenate([[0], np.cumsum(kept)])[words.rows]
        text = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.rows)),
             pa.array(np.diff(words.rows) - np.diff(rows)),
             pa.array([text[a:b - 1] if b > a else b"" for a, b in
                       zip(ends[rows[:-1]], ends[rows[1:]])]).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the text without repeated passages."""
    content = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long"), content.alias("text"),
                        F.xxhash64(content).alias(KEY[0]),
                        F.xxhash64(F.lit(1), content).alias(KEY[1]))
    return (keyed.join(repeated_spans(keyed), KEY, "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of 35 or more words that occur twice or more."""
    cleaned = remove_repeats(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256)
                          .alias("kept_sha256"))

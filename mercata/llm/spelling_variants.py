"""Groups spelling variants: words one edit apart, the rarer pointing to the far more frequent one.

Words that differ in one letter agree in their first or in their last half, so only words that
share a half are compared. There, a bit-sliced index holds for every position and letter one bitset
of the words with that letter at that position. A word runs over its own letters and narrows three
sets of words at once: those without an error so far, those with one replaced letter, and, with
positions shifted by one, those with one letter more.

Halves that thousands of words share are dealt into parts, and each pair of parts is a group of its
own; the number of words compared in one place is bounded, and no pair is lost.

Defined results: a null text has no words; A-Z count as a-z, other letters as they are; repeated
rows count again; ties go to the word first in code-point order; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.session import ensure_checkpoint_dir, ship_library

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of one half that are compared in one group, about.
PART = 1024
#: Words and letters that are indexed together.
BLOCK_WORDS, BLOCK_LETTERS = 2048, 1 << 20


def lower_ascii(word: Column) -> Column:
    return F.when(word.rlike("[A-Z]"), F.translate(word, UPPER, LOWER)).otherwise(word)


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2, text: str = "text"
                ) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts."""
    run = F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)))
    return (docs.select(run.alias("run")).where(F.char_length("run") >= shortest)
            .groupBy(lower_ascii(F.col("run")).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def bits(table: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit sets."""
    return np.packbits(table, axis=1, bitorder="little").view(np.uint64)


def near_pairs(words: list[str], group: np.ndarray, asks: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words``: an asking word and one of its group with one error.

    The error is a replaced letter or an added one; a missing one is found from the other side.
    """
    lengths = np.array([len(word) for word in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    distinct, codes = np.unique(letters, return_inverse=True)
    letter_at = np.zeros((lengths.max() + 2, len(words)), dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    letter_at[np.arange(len(codes)) - (np.cumsum(lengths) - lengths)[owner], owner] = codes + 1
    room = -(-len(words) // 64) * 64
    everyone = np.arange(len(words))

    def index(position: int) -> np.ndarray:
        table = np.zeros((len(distinct) + 1, room), dtype=bool)
        table[letter_at[position], everyone] = True
        return bits(table)

    def words_where(flags: np.ndarray) -> np.ndarray:
        return bits(np.pad(flags, (0, room - len(words)))[None, :])[0]

    members = np.zeros((group.max() + 1, room), dtype=bool)
    members[group, everyone] = True
    members = bits(members)
    found = []
    for length in np.unique(lengths[asks]).tolist():
        asking = np.flatnonzero(asks & (lengths == length))
        same = members[group[asking]] & words_where((lengths == length) | (lengths == length + 1))
        replaced, added = np.zeros_like(same), np.zeros_like(same)
        here = index(0)
        for position in range(length):
            ahead, letter = index(position + 1), letter_at[position, asking]
            agrees = here[letter]
            replaced = (replaced & agrees) | (same & ~agrees)
            added = (added | same) & ahead[letter]
            same &= agrees
            here = ahead
        near = (replaced & words_where(lengths == length)
                | (added | same) & words_where(lengths == length + 1))
        row, column = np.nonzero(near)
        hit, bit = np.nonzero(np.unpackbits(near[row, column].view(np.uint8).reshape(-1, 8),
                                            axis=1, bitorder="little"))
        found.append((asking[row[hit]], column[hit] * 64 + bit))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def compare_groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words among sorted whole groups, several groups at a time."""
    key = rows["list"].to_numpy()
    group = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
    several = np.bincount(group)[group] > 1
    rows, group = rows.filter(pa.array(several)), group[several]
    letters = np.cumsum(rows["size"].to_numpy())
    begin, ends = 0, np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
    for end, after in zip(ends, np.append(ends[1:], 0)):
        if end > begin and (not after or after - begin > BLOCK_WORDS
                            or letters[after - 1] - letters[begin] > BLOCK_LETTERS):
            block = rows.slice(begin, end - begin)
            word = block["word"].combine_chunks()
            left, right = near_pairs(word.to_pylist(), group[begin:end] - group[begin],
                                     block["asks"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [word.take(pa.array(left)), word.take(pa.array(right))], ["word", "near"])
            begin = end


def compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for a stream of rows, whose last group may go on in the next batch."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*rest, batch])
        changes = np.flatnonzero(np.diff(rows["list"].to_numpy()))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield from compare_groups(rows.slice(0, cut))
        rest = rows.slice(cut).to_batches()
    if rest:
        yield from compare_groups(pa.Table.from_batches(rest))


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all words that differ by one letter: put in, left out or replaced.

    A word is listed under its halves, and again as if it had one letter less, to meet the words
    that do.
    """
    ship_library(words.sparkSession)
    half = F.explode(F.expr("""array(
        xxhash64(shorter, 'first', left(word, shorter div 2)),
        xxhash64(shorter, 'last', right(word, shorter - shorter div 2)))"""))
    listed = (words.select("word", F.char_length("word").alias("size"))
              .select("*", F.explode(F.expr("array(size - 1, size)")).alias("shorter"))
              .select("word", "size", "shorter", half.alias("half")))
    long_lists = (listed.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
                  .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("word"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    lists = (listed.join(long_lists, "half", "left")
             .select("word", "size", "shorter", "half", part.alias("part"), other.alias("other"))
             .select("word", "size", "shorter", (F.col("size") == F.col("shorter")).alias("asks"),
                     F.xxhash64("half", F.least("part", "other"), F.greatest("part", "other"))
                     .alias("list")))
    found = (lists.repartition("list").sortWithinPartitions("shorter", "list")
             .mapInArrow(compare_lists, "word string, near string"))
    return (found.select(F.explode(F.array(F.struct("word", "near"),
                                           F.struct(F.col("near").alias("word"),
                                                    F.col("word").alias("near")))).alias("pair"))
            .select("pair.*").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to; each pass doubles the steps taken.

    A form is more frequent than its word, so the steps end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onwards = roots.toDF("root", "next")
        roots = (roots.join(onwards, "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint())
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def variant_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for distinct words with their numbers ``n``.

    The form is the most frequent near word if it comes ``factor`` times as often.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its word")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    near = (near_words(words).join(words.withColumnRenamed("word", "near"), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    has_form = -F.col("best.n") >= factor * F.col("n")
    known = (words.join(near, "word", "left")
             .select("word", F.when(has_form, F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(has_form, -F.col("best.n")).alias("form_n")).checkpoint())
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Scores texts with a class-based bigram model.

Words fall into classes. A text's probability is the product over its tokens of the chance that the
token's class follows the class before it and of the chance of the token within its class. Every
word that occurs ``LEAST_TOKENS`` times is assigned to a class by exchange clustering: it moves to
the class that makes the training text likeliest. The most frequent words are exchanged first, one
after the other; then, in rounds over the whole training text, each word moves by the classes
counted on both sides of it. Rarer words, which stand for the unseen ones too, belong to classes by
their form (letters beyond ASCII, digits, closing punctuation).

Word counts cover the whole training text. Counts of frequent words (at most ``HEAD_WORDS``) go to
every task; the rest are joined by word. Classes are kept in a table of at most ``SLOTS`` bytes with
a slot for each word by its hash; the few words that share a slot share the class.

Defined results: a null text is an empty one, which still has its end token; every text ends with
one end token; A-Z count as a-z; repeated rows are scored, and learned from, each on their own;
without training text all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text_arrays import Words, chunks, split_words
from mercata.session import ship_library
from mercata.sources.tables import read_table

HEAD_WORDS = 1 << 19
#: So many words are exchanged one by one before all others follow.
FIRST_WORDS = 1024
LEAST_TOKENS = 5
CLASSES = 48
#: Forms of words outside the clusters: three yes-no properties.
FORMS = 8
#: All classes: learned ones, one for each form, and the end of a text.
END_CLASS = CLASSES + FORMS
ALL_CLASSES = END_CLASS + 1
#: Rounds in which all words are exchanged.
ROUNDS = 2
#: Size of the largest table of classes; others have at least 32 slots for each clustered word.
SLOTS = 1 << 26
#: Slots of words that are to be clustered but have no class yet, and of words by form.
UNDECIDED, BY_FORM = 254, 255
#: A task's word counts are merged when this many have gathered.
GATHERED = 2_000_000

NOT_ASCII = np.arange(256) >= 128
DIGIT = np.array([48 <= b <= 57 for b in range(256)])
CLOSING = np.isin(np.arange(256), np.frombuffer(b".,;:!?)", dtype=np.uint8))


def word_forms(words: Words) -> np.ndarray:
    """Number from 0 to 7 for each word, by what characters it has."""
    def has(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[words.data], dtype=np.int32)])
        return sums[words.ends] > sums[words.starts]

    if not len(words.starts):
        return np.zeros(0, dtype=np.int64)
    return has(NOT_ASCII) + 2 * has(DIGIT) + 4 * CLOSING[words.data[words.ends - 1]].astype(int)


def count_keys(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their counts."""
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)


def gathered(found: Iterator[tuple[np.ndarray, np.ndarray]]
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of a task with repeated keys merged, as far as memory allows."""
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    for more, times in found:
        keys.append(more)
        counts.append(times)
        if sum(map(len, keys)) > GATHERED:
            merged = count_keys(keys, counts)
            keys, counts = [merged[0]], [merged[1]]
            if len(keys[0]) > GATHERED // 2:
                yield merged
                keys, counts = [], []
    if keys:
        yield count_keys(keys, counts)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, form, tokens) of a task's texts; the form takes the place of the hash's low bits."""
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in chunks(batches):
            keys = word_keys(split_words(part.column("text"), lower=True))
            yield keys, np.ones(len(keys))

    for keys, counts in gathered(found()):
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array((keys & 7).astype(np.int32)), pa.array(counts)],
            ["word", "form", "tokens"])


def word_keys(words: Words) -> np.ndarray:
    """Signed 64-bit key of each word: 61 bits of its hash and its form."""
    return ((words.hashes & ~np.uint64(7)) | word_forms(words).astype(np.uint64)).view(np.int64)


@dataclass
class Units:
    """The first words (ascending keys) and their numbers; others are numbered by form."""

    words: np.ndarray
    numbers: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        form = FIRST_WORDS + (keys & (FORMS - 1))
        if not len(self.words):
            return form
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, self.numbers[at], form)


END = FIRST_WORDS + FORMS
UNITS = END + 1


def with_ends(values: np.ndarray, rows: np.ndarray, end: int) -> np.ndarray:
    """Values of all texts in a row, with ``end`` before the first and after each text."""
    return np.insert(values, np.concatenate([[0], rows[1:]]), end)


def pair_counter(units: Units):
    """Counts neighbouring units: at most ``UNITS ** 2`` pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, dtype=np.int64)
        for part in chunks(batches):
            words = split_words(part.column("text"), lower=True)
            line = with_ends(units.of(word_keys(words)), words.rows, END)
            total += np.bincount(line[:-1] * UNITS + line[1:], minlength=UNITS * UNITS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])],
                                         ["pair", "tokens"])

    return count


def weight(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange_clusters(pairs: np.ndarray, words: int, classes: int, rounds: int = 8) -> np.ndarray:
    """Class of each unit; the first ``words`` units are exchanged, the others have their own.

    ``pairs[a, b]`` counts unit a before unit b. A move is judged by the change of
    ``sum n(c, d) log n(c, d) - sum n(c.) log n(c.) - sum n(.c) log n(.c)``.
    """
    units = len(pairs)
    of_unit = np.concatenate([np.arange(words) % classes,
                              classes + np.arange(units - words)]).astype(np.int64)
    size = classes + units - words
    member = np.zeros((units, size))
    member[np.arange(units), of_unit] = 1
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after

    for _ in range(rounds):
        moved = 0
        for word in range(words):
            old, own = of_unit[word], pairs[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns = table[:classes], table[:, :classes].T
            first, second = table.sum(axis=1)[:classes], table.sum(axis=0)[:classes]
            gain = (weight(rows + right) - weight(rows) + weight(columns + left)
                    - weight(columns)).sum(axis=1)
            corner = np.arange(classes)
            here = table[corner, corner]
            gain += (weight(here + right[corner] + left[corner] + own) + weight(here)
                     - weight(here + right[corner]) - weight(here + left[corner]))
            tokens_right, tokens_left = right.sum() + own, left.sum() + own
            gain -= (weight(first + tokens_right) - weight(first)
                     + weight(second + tokens_left) - weight(second))
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of_unit[word] = new
                after[:, old] -= pairs[:, word]
                after[:, new] += pairs[:, word]
                before[:, old] -= pairs[word]
                before[:, new] += pairs[word]
        if not moved:
            break
    return of_unit


def slots_of(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(3)).astype(np.int64) & (len(table) - 1)


def classes_of(keys: np.ndarray, decided: np.ndarray) -> np.ndarray:
    """Class of each word, by its form where its slot has none."""
    return np.where(decided < CLASSES, decided, CLASSES + (keys & (FORMS - 1)))


def neighbour_counter(table, exchange: bool):
    """Counts the classes beside each clustered word, and which class follows which.

    ``unit`` is a word's slot, and ``side`` the class after it or ``ALL_CLASSES`` plus the class
    before it. Unit ``-1 - c`` counts the classes after class c. Without ``exchange`` only these
    are counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follow = np.zeros(ALL_CLASSES ** 2, dtype=np.int64)

        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part in chunks(batches):
                words = split_words(part.column("text"), lower=True)
                keys = word_keys(words)
                slots = slots_of(keys, table.value)
                decided = table.value[slots]
                line = with_ends(classes_of(keys, decided), words.rows, END_CLASS)
                follow[:] += np.bincount(line[:-1] * ALL_CLASSES + line[1:],
                                         minlength=len(follow))
                if exchange:
                    place = np.arange(len(keys)) + words.row_of_word() + 1
                    moves = decided != BY_FORM
                    unit, place = slots[moves] << 7, place[moves]
                    sides = np.concatenate([unit + line[place + 1],
                                            unit + ALL_CLASSES + line[place - 1]])
                    yield np.unique(sides, return_counts=True)

        def rows(unit: np.ndarray, side: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(unit.astype(np.int32)), pa.array(side.astype(np.int32)),
                 pa.array(tokens)], ["unit", "side", "tokens"])

        for keys, counts in gathered(found()):
            yield rows(keys >> 7, keys & 127, counts)
        seen = np.flatnonzero(follow)
        yield rows(-1 - seen // ALL_CLASSES, seen % ALL_CLASSES, follow[seen])

    return count


def likelihood(follow: np.ndarray) -> float:
    """What the classes add to the log probability of the training text."""
    return float(weight(follow).sum() - weight(follow.sum(axis=0)).sum()
                 - weight(follow.sum(axis=1)).sum())


def best_classes(old: np.ndarray, starts: np.ndarray, side: np.ndarray, tokens: np.ndarray,
                 follow: np.ndarray) -> np.ndarray:
    """The likeliest class of each word while all others stay.

    Word i has the neighbours ``side`` and ``tokens`` from ``starts[i]`` on.
    """
    beside = np.concatenate([follow[:CLASSES].T, follow[:, :CLASSES]])
    member = old[:, None] == np.arange(CLASSES)
    word = np.repeat(np.arange(len(old)), np.diff(np.append(starts, len(side))))
    without = beside[side] - member[word] * tokens[:, None]
    gain = np.add.reduceat(weight(without + tokens[:, None]) - weight(without), starts)
    after = side < ALL_CLASSES
    for is_side, total in ((after, follow.sum(axis=1)), (~after, follow.sum(axis=0))):
        own = np.bincount(word, weights=tokens * is_side, minlength=len(old))[:, None]
        rest = total[:CLASSES] - member * own
        gain -= weight(rest + own) - weight(rest)
    return np.argmax(gain + 1e-6 * member, axis=1)


def exchange_all(texts: DataFrame, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table of classes after all words were exchanged, and how often class follows class."""
    context = texts.sparkSession.sparkContext
    best = None
    for turn in range(ROUNDS + 1):
        sent = context.broadcast(table)
        beside = (texts.mapInArrow(neighbour_counter(sent, turn < ROUNDS),
                                   "unit int, side int, tokens long")
                  .repartition("unit").groupBy("unit", "side").agg(F.sum("tokens").alias("tokens"))
                  .groupBy("unit").agg(F.collect_list(F.struct("side", "tokens")).alias("beside"))
                  .checkpoint())
        follow = np.zeros((ALL_CLASSES, ALL_CLASSES))
        for r in beside.where("unit < 0").collect():
            for side, tokens in r["beside"]:
                follow[-1 - r["unit"], side] = tokens
        # Words move at the same time, so a round can also make the text less likely.
        if best and likelihood(follow) <= likelihood(best[1]):
            break
        best = table, follow
        if turn == ROUNDS:
            break

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    part = batch.slice(first, 500)
                    unit, lists = part.column("unit").to_numpy(), part.column("beside")
                    side, tokens = (v.to_numpy() for v in lists.flatten().flatten())
                    ends = np.cumsum(lists.value_lengths().to_numpy())
                    new = best_classes(sent.value[unit], np.append(0, ends[:-1]), side, tokens,
                                       follow)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(unit), pa.array(new.astype(np.int32))], ["unit", "class"])

        moved = beside.where("unit >= 0").mapInArrow(move, "unit int, class int").toArrow()
        table = table.copy()
        table[moved["unit"].to_numpy()] = moved["class"].to_numpy()
        sent.destroy()
    return best


@dataclass
class ClassModel:
    """What every task needs to score texts; its size is bounded by ``SLOTS`` and ``HEAD_WORDS``."""

    table: np.ndarray
    log_next: np.ndarray
    head: np.ndarray
    head_count: np.ndarray
    class_size: np.ndarray
    tokens: int
    vocabulary: int
    texts: int

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((np.maximum(count, 0) + 1) / (self.tokens + self.vocabulary + 1))

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: tokens, known tokens, base and model score, and words outside the head.

        The model score lacks only the counts of the words outside.
        """
        words = split_words(texts, lower=True)
        keys, row = word_keys(words), words.row_of_word()
        of_word = classes_of(keys, self.table[slots_of(keys, self.table)])
        count = np.full(len(keys), -1, dtype=np.int64)
        if len(self.head):
            at = np.minimum(np.searchsorted(self.head, keys), len(self.head) - 1)
            count = np.where(self.head[at] == keys, self.head_count[at], -1)
        rare = count < 0
        emit = np.log10((np.maximum(count, 0) + 1) / self.class_size[of_word])

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, weights=values, minlength=len(texts))

        line = with_ends(of_word, words.rows, END_CLASS)
        steps = np.concatenate([[0], np.cumsum(self.log_next[line[:-1], line[1:]])])
        ends = words.rows + np.arange(len(texts) + 1)
        tokens = np.diff(words.rows) + 1
        known = per_text(count > 0).astype(np.int64) + (self.texts > 0)
        base = per_text(np.where(rare, 0, self.base(count))) + self.base(np.array(self.texts))
        score = per_text(emit) + np.diff(steps[ends])
        outside = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(rare)])[words.rows], pa.int32()),
            pa.array(keys[rare]))
        return [pa.array(tokens), pa.array(known), pa.array(base), pa.array(score), outside]


def train(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """A model of the column ``text``, and the counts (word, tokens) of words outside its head."""
    ship_library(texts.sparkSession)
    texts = texts.select("text")
    counts = (texts.mapInArrow(word_counts, "word long, form int, tokens long")
              .groupBy("word", "form").agg(F.sum("tokens").alias("tokens")).checkpoint())
    documents = texts.count()

    size = F.least("tokens", F.lit(100_000)).alias("size")
    most, least = 0, 1
    for r in sorted(counts.groupBy(size).count().collect(), reverse=True):
        most += r["count"]
        if most > HEAD_WORDS:
            least = r["size"] + 1
            break
    head = counts.where(F.col("tokens") >= least).select("word", "tokens").toArrow()
    words, tokens = head["word"].to_numpy(), head["tokens"].to_numpy()
    order = np.argsort(words)
    words, tokens = words[order], tokens[order]
    top = np.sort(np.argsort(-tokens, kind="stable")[:FIRST_WORDS])
    units = Units(words[top], np.arange(len(top)))

    pairs = np.zeros(UNITS * UNITS)
    found = (texts.mapInArrow(pair_counter(units), "pair long, tokens long")
             .groupBy("pair").agg(F.sum("tokens").alias("tokens")).toArrow())
    pairs[found["pair"].to_numpy()] = found["tokens"].to_numpy()
    first = exchange_clusters(pairs.reshape(UNITS, UNITS), FIRST_WORDS, CLASSES)

    clustered = counts.where(F.col("tokens") >= LEAST_TOKENS)
    table = np.full(min(SLOTS, 1 << (32 * max(clustered.count(), len(top), 1)).bit_length()),
                    BY_FORM, dtype=np.uint8)
    slot = F.shiftrightunsigned("word", 3).bitwiseAND(F.lit(len(table) - 1)).cast("int")
    table[clustered.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = UNDECIDED
    table[slots_of(words[top], table)] = first[:len(top)]
    table, follow = exchange_all(texts, table)

    share = (follow.sum(axis=0) + 1) / (follow.sum() + ALL_CLASSES)
    log_next = np.log10((follow + ALL_CLASSES * share)
                        / (follow.sum(axis=1, keepdims=True) + ALL_CLASSES))
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, ALL_CLASSES))
        for batch in batches:
            keys = batch.column("word").to_numpy()
            of_word = classes_of(keys, sent.value[slots_of(keys, sent.value)])
            total[0] += np.bincount(of_word, batch.column("tokens").to_numpy(), ALL_CLASSES)
            total[1] += np.bincount(of_word, minlength=ALL_CLASSES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(ALL_CLASSES)), *map(pa.array, total.astype(np.int64))],
            ["class", "tokens", "words"])

    in_class = np.zeros((2, ALL_CLASSES), dtype=np.int64)
    for r in (counts.mapInArrow(sizes, "class long, tokens long, words long").groupBy("class")
              .agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect()):
        in_class[:, r["class"]] = r["tokens"], r["words"]
    sent.destroy()
    all_tokens, vocabulary = in_class.sum(axis=1).tolist()
    model = ClassModel(table, log_next, words, tokens, in_class.sum(axis=0) + 1,
                       all_tokens + documents, vocabulary + (documents > 0), documents)
    return model, counts.where(F.col("tokens") < least).select("word", "tokens")


def score_texts(docs: DataFrame, model: ClassModel, rest: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of every document."""
    ship_library(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "outside"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), *sent.value.score(part.column("text"))],
                names)

    scored = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, "
               "outside array<long>").withColumn("row", F.monotonically_increasing_id())
    first = F.coalesce("place", F.lit(0)) == 0
    tokens = (scored.select("row", *names[:-1], F.posexplode_outer("outside")
                            .alias("place", "word"))
              .select("row", "word", *[F.when(first, F.col(c)).alias(c) for c in names[:-1]]))
    count = F.coalesce("tokens", F.lit(0))
    is_word = F.col("word").isNotNull()

    def total(name: str, more: Column) -> Column:
        return F.sum(F.coalesce(name, F.lit(0)) + F.when(is_word, more).otherwise(0)).alias(name)

    return (tokens.join(rest, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        total("n_known", (count > 0).cast("long")),
        total("base_score", F.log10((count + 1) / float(model.tokens + model.vocabulary + 1))),
        total("score", F.log10(count + 1.0))).drop("row"))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents scored by a model of six of seven folds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2,
                          F.lit(False))
    model, rest = train(docs.where(~held_out))
    return score_texts(docs, model, rest).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")

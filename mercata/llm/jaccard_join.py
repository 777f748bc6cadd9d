"""Joins texts whose sets of word n-grams are similar, exactly: groups of texts, and all links.

Each distinct set is sorted by hash. Two sets that differ in at most ``d`` elements agree in two
neighbouring elements among the first ``2 * (d + 1)`` of both, so an index of neighbouring pairs in
those prefixes meets every similar pair of sets. The relations between sets keep the work small:

* Index lists are ordered by set size. An entry leaves the list's comparison for good at the first
  partner that is too large, and a partner is skipped when the positions of the shared elements or
  a 512-bit sketch of the sets already prove too many differences.
* Groups come first. At first a set is compared with only one likely partner in each long list;
  afterwards only those entries of a long list are compared that are still in different groups.
* Answers are derived, not searched again. A set is kept as its difference from one set of its
  group. Two such differences give the exact number of elements in which their sets differ, so the
  partners of every set in a group follow from the short differences alone, block by block.
* Equal sets are one set from the start. A pair found in several lists is compared in one.

While groups are searched, remaining pairs are judged on finer sketches, then on complete sets.

Defined results: A-Z count as a-z; a text with fewer words than ``width`` is one n-gram; a null or
blank text has an empty set and no partner; repeated rows are equal sets and partners of each other; a group is named by its
smallest doc_id, a null doc_id only when it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercata.llm.bit_filter import BitFilter
from mercata.llm.components import connected_components
from mercata.llm.text_arrays import SpanHashes, chunks, mix, split_words
from mercata.session import ensure_checkpoint_dir, ship_library
from mercata.sources.tables import read_table

SKETCH = 512
#: A pair of sets is judged in the list of its first common entry among so many.
HEADS = 6
#: Lists of more entries are compared in full only after groups are known.
LONG_LIST = 32
#: A group's sets are compared in blocks of about so many, each pair of blocks in a task of its own.
BLOCK = 64
#: Elements that a block's comparison counts at a time.
COLUMNS = 1 << 16


class ShingleSets:
    """The distinct n-gram hashes of each text, ascending, and a 128-bit name of each set."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(texts, lower=True)
        spans = SpanHashes(words.hashes)
        size = np.diff(words.rows)
        count = np.where(size > 0, np.maximum(size - width + 1, 1), 0)
        begin = np.cumsum(count) - count
        starts = np.arange(count.sum()) + np.repeat(words.rows[:-1] - begin, count)
        ends = np.minimum(starts + width, np.repeat(words.rows[1:], count))
        hashes = spans.of(starts, ends)
        for first, last in zip(begin.tolist(), (begin + count).tolist()):
            hashes[first:last].sort()
        row = np.repeat(np.arange(len(count)), count)
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        self.hashes = hashes[new]
        self.sizes = np.bincount(row[new], minlength=len(count)).astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])
        self.keys = self.sums(mix(self.hashes))

    def sums(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def names(self) -> list[bytes]:
        check = self.sums(mix(self.hashes ^ np.uint64(0x5851F42D4C957F2D)))
        return [n.tobytes() for n in np.stack([self.keys, check], axis=1).astype(">u8")]

    def members(self, row: int) -> np.ndarray:
        return self.hashes[self.starts[row]:self.starts[row + 1]]

    def entries(self, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index entries of all sets: row, place, and hash of two neighbours in the prefix."""
        size = self.sizes.astype(np.int64)
        count = np.minimum(size, 2 * (size * (100 - percent) // percent + 1)) - (size > 0)
        row = np.repeat(np.arange(len(size)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = self.starts[row] + place
        entry = mix(self.hashes[at] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + 1])
        return row, place, entry.view(np.int64)


def arrow_fields(fields: dict[str, list | np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v, pa.Array) else pa.array(v) for v in fields.values()], list(fields))


def key_of(name: str):
    """The first 64 bits of a set's name as a signed number."""
    return F.conv(F.hex(F.substring(name, 1, 8)), 16, -10).cast("long")


def whole_set(members: np.ndarray) -> bytes:
    return members.tobytes()


def sets_match(x: bytes, y: bytes, percent: int) -> bool:
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def outline(members: np.ndarray) -> bytes:
    """The set's size and the parity of its members in at least four bits for each."""
    bits = 1 << max(9, (4 * len(members)).bit_length())
    parity = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return (np.int64(len(members)).tobytes()
            + np.packbits(parity.astype(np.uint8), bitorder="little").tobytes())


def outlines_allow(x: bytes, y: bytes, percent: int) -> bool:
    """False when two outlines differ in more places than similar sets can."""
    x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
    most = (100 - percent) * int(x[0] + y[0]) // (100 + percent)
    x, y = x[1:], y[1:]
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum()) <= most


def matching(sets: DataFrame, pairs: DataFrame, match, percent: int) -> DataFrame:
    """Pairs (a, b) of set names for whose data in ``sets`` ``match`` holds."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("a_set").to_pylist(), batch.column("b_set").to_pylist())
            yield batch.select(["a", "b"]).filter(
                pa.array([match(x, y, percent) for x, y in both], pa.bool_()))

    return (pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
            .mapInArrow(judge, "a binary, b binary"))


def list_pairs(percent: int, longest: int | None):
    """Possible pairs of each index list; one partner per entry in lists of over ``longest``."""
    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        entry, size, place = (rows[c].to_numpy() for c in ("entry", "size", "place"))
        group = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        name = rows["name"].combine_chunks()
        is_new = np.ones(len(entry), dtype=bool)
        is_new[1:] = entry[1:] != entry[:-1]
        code = name.dictionary_encode().indices.to_numpy()
        is_new[1:] |= code[1:] != code[:-1]
        if not is_new.all():
            yield from compare(rows.filter(pa.array(is_new)))
            return
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(entry),
                                                                                        -1)
        heads = np.frombuffer(b"".join(rows["heads"].to_pylist()), np.int64).reshape(len(entry), -1)
        end = np.searchsorted(entry, entry, side="right")
        short = end - np.searchsorted(entry, entry) <= (longest or len(entry))
        left, lag = np.arange(len(entry)), 0
        partner = np.full(len(entry), -1)
        while True:
            lag += 1
            left = left[left + lag < end[left]]
            left = left[100 * size[left] >= percent * size[left + lag]]
            if not len(left):
                break
            a, b = left, left + lag
            most = (100 - percent) * (size[a] + size[b]) // (100 + percent)
            before = np.abs(place[a] - place[b])
            after = np.abs((size[a] - place[a]) - (size[b] - place[b]))
            near = (before + after <= most) & (group[a] != group[b])
            a, b, most = a[near], b[near], most[near]
            near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64) <= most
            a, b = a[near], b[near]
            if len(a):
                shared = (heads[a][:, :, None] == heads[b][:, None, :]).any(axis=2)
                first = heads[a][np.arange(len(a)), np.argmax(shared, axis=1)]
                here = ~shared.any(axis=1) | (first == entry[a])
                a, b = a[here], b[here]
            full = short[a]
            if full.any():
                yield arrow_fields({"a": name.take(pa.array(a[full])),
                                    "b": name.take(pa.array(b[full]))})
            partner[b[~full]] = a[~full]
        b = np.flatnonzero(partner >= 0)
        yield arrow_fields({"a": name.take(pa.array(partner[b])), "b": name.take(pa.array(b))})

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            entry = batch.column("entry").to_numpy()
            if not len(entry):
                continue
            cut = int(np.searchsorted(entry, entry[-1]))
            if cut or (held and held[-1].column("entry")[-1].as_py() != entry[-1]):
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compare(pa.Table.from_batches(held))

    return pairs


def named_sets(docs: DataFrame, names: DataFrame, width: int, form) -> DataFrame:
    """``name`` and ``members`` (as ``form`` writes them) of the sets whose ``name`` is wanted.

    A few sets that aren't wanted may come along.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(
        BitFilter(names.select(key_of("name").alias("key")), "key"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = ShingleSets(batch.column("text"), width)
            rows = np.flatnonzero(wanted.value.may_hold(found.keys) & (found.sizes > 0))
            names = found.names()
            yield arrow_fields({
                "name": pa.array([names[i] for i in rows], pa.binary()),
                "members": pa.array([form(found.members(i)) for i in rows], pa.binary())})

    return (docs.select("text").mapInArrow(sets, "name binary, members binary")
            .dropDuplicates(["name"]))


def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each set by its size and the elements that only it or its group's first set has."""
    for batch in batches:
        pairs = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in
                 zip(batch.column("members").to_pylist(), batch.column("first").to_pylist())]
        yield arrow_fields({
            "name": batch.column("name"), "component": batch.column("component"),
            "size": np.array([len(x) for x, _ in pairs], np.int64),
            "difference": pa.array([np.setxor1d(x, y, assume_unique=True).tobytes()
                                    for x, y in pairs], pa.binary())})


def similar_in_blocks(rows: pa.Table, percent: int) -> np.ndarray:
    """Which sets of two blocks of a group, or within one, are similar, from their differences."""
    size, block = (rows[c].to_numpy() for c in ("size", "block"))
    parts = [np.frombuffer(d, np.uint64) for d in rows["difference"].to_pylist()]
    count = np.array([len(p) for p in parts])
    elements, code = np.unique(np.concatenate(parts), return_inverse=True)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], np.repeat(np.arange(len(parts)), count)[order]
    common = np.zeros((len(parts), len(parts)), np.int64)
    for first in range(0, len(elements), COLUMNS):
        here = slice(*np.searchsorted(code, [first, first + COLUMNS]))
        has = np.zeros((len(parts), min(COLUMNS, len(elements) - first)), np.float32)
        has[owner[here], code[here] - first] = 1
        common += (has @ has.T).astype(np.int64)
    apart = count[:, None] + count - 2 * common
    similar = (100 - percent) * (size[:, None] + size) >= (100 + percent) * apart
    if block.min() != block.max():
        similar &= block[:, None] != block
    np.fill_diagonal(similar, False)
    return similar


def pairs_in_blocks(percent: int):
    """The similar pairs that ``similar_in_blocks`` finds, each once."""
    def judge(rows: pa.Table) -> pa.Table:
        a, b = np.nonzero(np.triu(similar_in_blocks(rows, percent)))
        name, documents = rows["name"].combine_chunks(), rows["documents"].to_numpy()
        return pa.table({"a": name.take(pa.array(a)), "b": name.take(pa.array(b)),
                         "a_documents": documents[a], "b_documents": documents[b]})

    return judge


def partners_in_blocks(percent: int):
    """For each set, the number of documents whose sets ``similar_in_blocks`` finds similar to it."""
    def judge(rows: pa.Table) -> pa.Table:
        similar = similar_in_blocks(rows, percent)
        return pa.table({"name": rows["name"], "documents": similar @ rows["documents"].to_numpy()})

    return judge


def similar_pairs(docs: DataFrame, members: DataFrame, width: int = 5,
                  percent: int = 80) -> DataFrame:
    """Every pair (a, b) of different sets that are similar, by name, each once.

    ``members`` is what ``similar_sets`` found in ``docs``. ``a_documents`` and ``b_documents`` are
    the numbers of documents with these sets.
    """
    return paired_blocks(docs, members, width).applyInArrow(
        pairs_in_blocks(percent), "a binary, b binary, a_documents long, b_documents long")


def paired_blocks(docs: DataFrame, members: DataFrame, width: int) -> GroupedData:
    """The sets of each group of several, as differences, grouped by pairs of blocks."""
    sets = (members.where("size > 0").groupBy("component", "name")
            .agg(F.count(F.lit(1)).alias("documents")))
    groups = (sets.groupBy("component").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
              .select("component", F.ceil(F.col("sets") / BLOCK).cast("int").alias("blocks")))
    sets = sets.join(groups, "component").checkpoint()
    whole = (named_sets(docs, sets, width, whole_set)
             .join(sets.select("name", "component"), "name").checkpoint())
    first = (whole.where("name = component")
             .select("component", F.col("members").alias("first")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (whole.join(first, "component")
            .mapInArrow(differences, "name binary, component binary, size long, difference binary")
            .join(sets.drop("component"), "name")
            .withColumn("block", F.pmod(F.xxhash64("name"), "blocks").cast("int"))
            .withColumn("other", other)
            .groupBy("component", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))


def similar_sets(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_key, and the name, size and component of its set for every document.

    A component is named by its smallest set; a set without a partner is a component of its own.
    """
    if not 70 <= percent <= 100:
        raise ValueError("the index finds pairs that are at least 70 percent similar")
    spark = docs.sparkSession
    ship_library(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = ShingleSets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(found.names()),
                 pa.array(found.sizes)], ["doc_id", "text_key", "name", "size"])

    def all_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = ShingleSets(batch.column("text"), width)
            row, _, entry = found.entries(percent)
            yield arrow_fields({"entry": entry, "key": found.keys[row].view(np.int64)})

    entries = (docs.mapInArrow(all_entries, "entry long, key long").groupBy("entry")
               .agg((F.min("key") != F.max("key")).alias("meets"),
                    (F.count(F.lit(1)) > LONG_LIST).alias("long"))
               .where("meets").select("entry", "long").checkpoint())

    def index(wanted: DataFrame) -> DataFrame:
        """The index entries whose lists are in ``wanted``, with what lists are compared by."""
        lists = spark.sparkContext.broadcast(BitFilter(wanted, "entry"))
        every = spark.sparkContext.broadcast(BitFilter(entries, "entry"))

        def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in chunks(batches):
                found = ShingleSets(batch.column("text"), width)
                row, place, entry = found.entries(percent)
                meets = every.value.may_hold(entry)
                row, place, entry = row[meets], place[meets], entry[meets]
                names, rows = found.names(), np.flatnonzero(lists.value.may_hold(entry))
                sketches, heads = {}, {}
                for i in np.unique(row[rows]).tolist():
                    if names[i] not in seen:
                        seen.add(names[i])
                        bits = np.bincount(found.members(i) >> np.uint64(55), minlength=SKETCH) & 1
                        sketches[i] = np.packbits(bits.astype(np.uint8)).tobytes()
                        first = np.searchsorted(row, i)
                        head = entry[first:first + HEADS][row[first:first + HEADS] == i]
                        heads[i] = np.resize(head, HEADS).tobytes()
                rows = rows[np.isin(row[rows], list(sketches))]
                of = row[rows].tolist()
                yield arrow_fields({
                    "entry": entry[rows], "size": found.sizes[row[rows]],
                    "place": place[rows].astype(np.int32),
                    "name": pa.array([names[i] for i in of], pa.binary()),
                    "sketch": pa.array([sketches[i] for i in of], pa.binary()),
                    "heads": pa.array([heads[i] for i in of], pa.binary())})

        return docs.mapInArrow(post, "entry long, size int, place int, name binary, "
                                     "sketch binary, heads binary")

    def pairs_of(postings: DataFrame, longest: int | None) -> DataFrame:
        return (postings.repartition("entry").sortWithinPartitions("entry", "size", "name")
                .mapInArrow(list_pairs(percent, longest), "a binary, b binary")
                .distinct().checkpoint())

    def matches(pairs: DataFrame, form, match) -> DataFrame:
        names = pairs.select(F.explode(F.array("a", "b")).alias("name"))
        return matching(named_sets(docs, names, width, form), pairs, match, percent).checkpoint()

    def links_of(pairs: DataFrame) -> DataFrame:
        return matches(matches(pairs, outline, outlines_allow), whole_set, sets_match)

    links = links_of(pairs_of(index(entries).withColumn("component", F.col("name")), LONG_LIST))
    known = connected_components(links).withColumnRenamed("node", "name")
    rest = (index(entries.where("long")).join(known, "name", "left")
            .withColumn("component", F.coalesce("component", "name")))
    component = connected_components(links.union(links_of(pairs_of(rest, None))))

    return (docs.mapInArrow(name_sets, "doc_id long, text_key long, name binary, size int")
            .join(component.withColumnRenamed("node", "name"), "name", "left")
            .select("doc_id", "text_key", "name", "size",
                    F.coalesce("component", "name").alias("component")).checkpoint())


def document_groups(members: DataFrame) -> DataFrame:
    """The groups of ``similar_groups`` and the name of each document's set."""
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = members.where("size > 0").groupBy("component").agg(F.min(row).alias("first"))
    return (members.join(first, "component", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id"),
                    "text_key", ((F.col("size") == 0) | (F.col("first") == row))
                    .alias("represents"), "name"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, text_key and represents for every document.

    Documents are linked when their sets share ``percent`` of their union; ``component_id`` is the
    smallest doc_id that links lead to. ``text_key`` hashes the text, to find the row again where
    ids repeat; ``represents`` marks the document that stands for its group.
    """
    return document_groups(similar_sets(docs, width, percent)).drop("name")


def count_links(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The groups of ``similar_groups`` with ``n_links``, the number of similar other documents.

    Links are added up where they are found: a group of near copies has about as many as the square
    of its size, too many for a row each.
    """
    members = similar_sets(docs, width, percent)
    others = (paired_blocks(docs, members, width)
              .applyInArrow(partners_in_blocks(percent), "name binary, documents long")
              .groupBy("name").agg(F.sum("documents").alias("others")))
    links = (members.where("size > 0").groupBy("name").agg((F.count(F.lit(1)) - 1).alias("copies"))
             .join(others, "name", "left")
             .select("name", (F.col("copies") + F.coalesce("others", F.lit(0))).alias("n_links")))
    return (document_groups(members).join(links, "name", "left").drop("name")
            .withColumn("n_links", F.coalesce("n_links", F.lit(0))))


def drop_similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, and all blank ones, with all their columns."""
    stays = (similar_groups(docs, width, percent).where("represents")
             .select(F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                     F.col("doc_id").isNull().alias("_no_id"), F.col("text_key").alias("_text")))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"),
                        F.col("doc_id").isNull().alias("_no_id"),
                        F.xxhash64("text").alias("_text"))
    keys = ["_id", "_no_id", "_text"]
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    return (keyed.join(stays, keys, "left_semi").withColumn("_copy", copy)
            .where("_copy = 1").select("_row.*"))


def join_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their links: those that share 90 percent of their three-word shingles."""
    linked = count_links(read_table(spark, sf_dir, "documents"), width=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")

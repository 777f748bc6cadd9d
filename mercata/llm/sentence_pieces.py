"""Encodes texts with a SentencePiece BPE model by vectorised merge rounds, and decodes them.

No piece of such a model holds a space mark after another character, so texts fall apart into
words that merge on their own. The distinct words of a batch lie in one flat array of symbols. Each
round looks up the rank of every adjacent pair, finds each word's smallest rank (the leftmost if
several), merges there in all words at once and compacts the array, until no word has a pair left.
Words of more than ``LONG_WORD`` characters would need as many rounds; a heap merges those.

Defined results: a null text encodes as an empty one, to no ids; characters outside the model
become byte pieces; decoding gives back the text, with space marks (U+2581) as spaces. Other
columns pass through, so clashing names are the caller's: ``ids`` and ``decoded`` are replaced.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.text_arrays import chunks
from mercata.session import ship_library
from mercata.sources.tables import read_table

MARK = "▁"
LONG_WORD = 64
#: A task forgets the words it has encoded when it knows this many.
KNOWN_WORDS = 500_000
NO_PAIR = np.int64(1) << 62


class PieceModel:
    """A model's pieces and merges as numpy arrays; small enough to send to every task."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(count)]
        plain = {names[i]: i for i in range(count) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(MARK in name[1:] and set(name) != {MARK} for name in plain):
            raise ValueError("pieces that join words are not supported")
        order = {score: rank for rank, score in
                 enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.symbols = np.full(0x110000, -1, dtype=np.int32)
        for name, i in plain.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        pairs = sorted((plain[name[:cut]] << 32 | plain[name[cut:]], order[model.get_score(i)], i)
                       for name, i in plain.items() for cut in range(1, len(name))
                       if name[:cut] in plain and name[cut:] in plain)
        self.pairs = np.array([p[0] for p in pairs], dtype=np.int64)
        self.ranks = np.array([p[1] for p in pairs], dtype=np.int64)
        self.merged = np.array([p[2] for p in pairs], dtype=np.int32)
        surface = [b""] * count
        for name, i in plain.items():
            surface[i] = name.replace(MARK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            surface[i] = bytes([byte])
        self.surface = np.frombuffer(b"".join(surface), dtype=np.uint8)
        self.surface_at = np.concatenate([[0], np.cumsum([len(s) for s in surface])])
        alone = "".join(map(re.escape, (c for c in "\t\n\x0b\x0c\r" if self.symbols[ord(c)] < 0)))
        self.word = f"{MARK}*[^{MARK}{alone}]+|{MARK}+" + (f"|[{alone}]" if alone else "")

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair's merge, -1 if it has none."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), at, -1)


def merge_rounds(model: PieceModel, symbols: np.ndarray, starts: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Merge all words at once; returns each symbol's first character and id, in order."""
    at = np.arange(len(symbols))
    merge = np.full(len(symbols), -1, dtype=np.int64)
    changed = np.ones(len(symbols), dtype=bool)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        lengths = np.diff(np.append(starts, len(symbols)))
        merge[starts + lengths - 1] = -1
        changed[starts + lengths - 1] = False
        ask = np.flatnonzero(changed)
        merge[ask] = model.look_up(symbols[ask], symbols[ask + 1])
        ranked = np.where(merge >= 0, model.ranks[merge] << 40 | np.arange(len(symbols)), NO_PAIR)
        best = np.minimum.reduceat(ranked, starts)
        open_words = best < NO_PAIR
        left = best[open_words] & ((1 << 40) - 1)
        symbols[left] = model.merged[merge[left]]
        changed[:] = False
        changed[left] = True
        changed[np.maximum(left - 1, 0)] = True
        stays = np.repeat(open_words, lengths)
        done.append((at[~stays], symbols[~stays]))
        stays[left + 1] = False
        symbols, at, merge, changed = symbols[stays], at[stays], merge[stays], changed[stays]
        starts = np.concatenate([[0], np.cumsum(lengths[open_words] - 1)[:-1]]).astype(np.int64)
    where = np.concatenate([d[0] for d in done]) if done else at
    order = np.argsort(where, kind="stable")
    return where[order], (np.concatenate([d[1] for d in done]) if done else symbols)[order]


def merge_long_word(model: PieceModel, symbols: list[int]) -> list[tuple[int, int]]:
    """The same merges for one long word, smallest rank first from a heap."""
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    merges = {}

    def pair(left: int) -> None:
        if left >= 0 and after[left] < size:
            key = (symbols[left], symbols[after[left]])
            if key not in merges:
                merges[key] = int(model.look_up(np.array([key[0]]), np.array([key[1]]))[0])
            if merges[key] >= 0:
                heapq.heappush(heap, (int(model.ranks[merges[key]]), left, after[left], *key))

    heap: list[tuple[int, int, int, int, int]] = []
    for i in range(size):
        pair(i)
    gone = [False] * size
    while heap:
        _, left, right, a, b = heapq.heappop(heap)
        if gone[left] or gone[right] or (symbols[left], symbols[right]) != (a, b) \
                or after[left] != right:
            continue
        symbols[left] = int(model.merged[merges[a, b]])
        gone[right] = True
        after[left] = after[right]
        if after[left] < size:
            before[after[left]] = left
        pair(before[left])
        pair(left)
    return [(i, s) for i, s in enumerate(symbols) if not gone[i]]


def encode_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in one array, and the offsets between the words."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    symbols = model.symbols[chars]
    short = lengths <= LONG_WORD
    in_short = np.repeat(short, lengths)
    begin = (np.cumsum(lengths * short) - lengths * short)[short]
    where, ids = merge_rounds(model, symbols[in_short], begin)
    parts_at, parts_id = [np.flatnonzero(in_short)[where]], [ids]
    for i in np.flatnonzero(~short):
        found = merge_long_word(model, symbols[starts[i]:starts[i] + lengths[i]].tolist())
        parts_at.append(np.array([starts[i] + at for at, _ in found], dtype=np.int64))
        parts_id.append(np.array([s for _, s in found], dtype=np.int32))
    where, ids = np.concatenate(parts_at), np.concatenate(parts_id)
    order = np.argsort(where, kind="stable")
    where, ids = where[order], ids[order]
    width = np.ones(len(ids), dtype=np.int64)
    for i in np.flatnonzero(ids < 0):
        width[i] = len(chr(chars[where[i]]).encode())
    out = np.repeat(ids, width)
    ends = np.cumsum(width)
    for i in np.flatnonzero(ids < 0):
        out[ends[i] - width[i]:ends[i]] = model.byte_ids[list(chr(chars[where[i]]).encode())]
    offsets = np.searchsorted(where, np.append(starts, len(chars)))
    return out, np.concatenate([[0], ends])[offsets]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans ``starts[i]`` to ``starts[i] + lengths[i]`` of ``flat``, one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]


class Encoder:
    """Encodes and decodes Arrow text; remembers the words seen so far."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.split = re.compile(model.word).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        words, counts, new, known = [], [], [], self.known
        for text in texts.to_pylist():
            row = self.split(MARK + text.replace(" ", MARK)) if text else []
            counts.append(len(row))
            words += row
        for word in set(words):
            if word not in known:
                known[word] = len(known)
                new.append(word)
        if new:
            ids, offsets = encode_words(self.model, new)
            self.offsets = np.concatenate([self.offsets, offsets[1:] + self.offsets[-1]])
            self.ids = np.concatenate([self.ids, ids])
        codes = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
        lengths = np.diff(self.offsets)[codes]
        flat = gather(self.ids, self.offsets[codes], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])
                                                         .astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids: pieces joined, without the space before the first word."""
        model, flat = self.model, ids.values.to_numpy()
        offsets = ids.offsets.to_numpy().astype(np.int64)
        lengths = (model.surface_at[1:] - model.surface_at[:-1])[flat]
        data = gather(model.surface, model.surface_at[flat], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        texts = [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array([t[1:] if t[:1] == " " else t for t in texts], pa.string())


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text that the ids stand for)."""
    ship_library(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    kept = docs.drop("ids", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in chunks(batches, text):
            ids = encoder.encode(batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, encoder.decode(ids)],
                                             [*batch.schema.names, "ids", "decoded"])

    return kept.mapInArrow(encode, schema)


def encode_with_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of its decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, model_file).drop("text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

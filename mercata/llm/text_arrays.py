"""Words of Arrow text columns as flat numpy arrays, for use inside ``mapInArrow`` tasks.

Texts are taken a few megabytes at a time, so a task's memory doesn't depend on the batch size.
Words are runs of anything but ASCII white space. Hashes are 64-bit polynomials modulo 2**64 with
mixed bits; the same words give the same hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER = SAME.copy()
LOWER[ord("A"):ord("Z") + 1] = SAME[ord("a"):ord("z") + 1]

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and base ** -i modulo 2**64, for i up to ``size`` at least."""
    if base not in _powers or len(_powers[base][0]) < size:
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if size > 4 * CHUNK_BYTES:
            return tables[0], tables[1]
        _powers[base] = (tables[0], tables[1])
    return _powers[base]


class SpanHashes:
    """Hashes any span of a sequence of integers in constant time."""

    def __init__(self, values: np.ndarray, base: int = 0):
        powers, self._inverse = _power_tables(_BASES[base], len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts]
                   + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts: text ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """Split texts at bytes marked in ``separators``; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = SpanHashes((LOWER if lower else SAME)[data]).of(starts, ends)
    return Words(data, np.searchsorted(starts, offsets), starts, ends, hashes)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``limit`` bytes of text, or a single longer one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last

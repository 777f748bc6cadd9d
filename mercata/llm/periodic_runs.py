"""Finds stretches of words that repeat with a period, and cuts them down to one period.

Baier's grouping (the first phase of his suffix sorter) gives every suffix its longest Lyndon
prefix: groups of suffixes that begin alike are taken from the highest down, and each taken group
lengthens the prefixes just before it. Done under an order of the words and under the reverse one,
this names the Lyndon root of every run. Roots that repeat are extended both ways by their longest
common extensions, which gives each run's exact bounds.

Every three neighbouring words of a run of at least four periods come at least three times in it.
Only stretches of a text that consist of such triples are grouped; no run can lie elsewhere.

Defined results: a null or blank text has no words and no runs; repeated rows give repeated rows; an
empty table gives none; columns other than ``doc_id`` and the text are left out. A task holds a few
megabytes of text at a time, or a single longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercata.llm.text_arrays import chunks
from mercata.session import ship_library

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """Each suffix's longest Lyndon prefix: its length, and a number that equal prefixes share.

    Open suffixes are linked from left to right, and each prefix reaches to the next open suffix.
    ``above`` and ``below`` link the groups in order.
    """
    size = len(text)
    after, before = list(range(1, size + 1)), list(range(-1, size))
    members: list[list[int]] = [[] for _ in set(text)]
    number = {symbol: group for group, symbol in enumerate(sorted(set(text)))}
    group = [number[symbol] for symbol in text]
    for place, of in enumerate(group):
        members[of].append(place)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    length = [0] * size
    top = len(members) - 1
    while top >= 0:
        longer: dict[tuple[int, int], list[int]] = {}
        for place in members[top]:
            if group[place] != top or (before[place] >= 0 and group[before[place]] == top):
                continue
            left, times = before[place], 0
            while place < size and group[place] == top:
                length[place] = after[place] - place
                place = after[place]
                times += 1
            before[place] = left
            if left >= 0:
                after[left] = place
                longer.setdefault((times, group[left]), []).append(left)
        for (_, old), moved in sorted(longer.items(), reverse=True):
            new = len(members)
            members.append(moved)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in moved:
                group[place] = new
        top = below[top]
    return length, group


def common_extension(codes: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words agree from ``left`` and ``right`` on, forwards (1) or backwards (-1)."""
    most = len(codes) - right if step > 0 else left + 1
    done, width = 0, 16
    while done < most:
        width = min(width, most - done)
        at = np.arange(done, done + width) * step
        differs = codes[left + at] != codes[right + at]
        if differs.any():
            return done + int(differs.argmax())
        done += width
        width *= 2
    return done


def runs_of(codes: np.ndarray, least: int, periods: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of ``least`` words and ``periods`` periods at least."""
    found = set()
    text = codes.tolist()
    for symbols in (text, [-symbol for symbol in text]):
        lengths, group = lyndon_groups(symbols)
        for start, period in enumerate(lengths):
            last = start + (periods - 2) * period
            if last >= len(text) or (start >= period and group[start - period] == group[start]) or \
                    any(group[root] != group[start] for root in range(last, start, -period)):
                continue
            left = common_extension(codes, start - 1, start + period - 1, -1)
            length = left + period + common_extension(codes, start, start + period, 1)
            if length >= max(least, periods * period):
                found.add((start - left, length, period))
    return found


def ranks(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each pair that equal pairs share, and how often each number comes."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True,
                     return_counts=True)[1:]


def stretches(codes: np.ndarray, times: int) -> list[np.ndarray]:
    """Neighbouring places of words whose triples come ``times`` times or more in their stretch."""
    where, names = np.arange(len(codes)), codes
    while len(where) > 2:
        triples, count = ranks(ranks(names[:-1], names[1:])[0][:-1], names[2:])
        begins = (count[triples] >= times) & (where[2:] - where[:-2] == 2)
        kept = np.zeros(len(where), dtype=bool)
        for shift in range(3):
            kept[shift:len(where) - 2 + shift] |= begins
        settled = kept.sum() > 0.9 * len(where)
        where = where[kept]
        part = np.cumsum(np.diff(where, prepend=-1) > 1)
        if settled:
            return np.split(where, np.flatnonzero(np.diff(part)) + 1)
        names = ranks(part, codes[where])[0]
    return []


def find_runs(texts: list[list[bytes]], least: int, periods: int
              ) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start and period."""
    codes: list[int] = []
    starts, distinct = [], 0
    for words in texts:
        code = {word: name for name, word in enumerate(dict.fromkeys(words), distinct)}
        starts.append(len(codes))
        codes += map(code.__getitem__, words)
        distinct += len(code)
    flat, found = np.array(codes, dtype=np.int64), [[] for _ in texts]
    for places in stretches(flat, periods - 1):
        for start, length, period in runs_of(flat[places], least, periods):
            start += int(places[0])
            row = int(np.searchsorted(starts, start, side="right")) - 1
            found[row].append((start - starts[row], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[place] for place in np.flatnonzero(kept)] if runs else words


def collapse_runs(docs: DataFrame, least: int = 6, periods: int = 4, text: str = "text"
                  ) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words) and the ``collapsed`` text.

    A run is a stretch with smallest period p, as long as it goes on, of at least ``least`` words
    and ``periods`` times p. The collapsed text keeps the first period of each, and joins all words
    by one space.
    """
    if not 1 < periods < least:
        raise ValueError("runs need two periods or more, and more words than periods")
    ship_library(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in chunks(batches, text):
            contents = batch.column(text).cast(pa.binary()).to_pylist()
            texts = [(content or b"").split() for content in contents]
            found = find_runs(texts, least, periods)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([[dict(zip(run.names, r)) for r in runs] for runs in found],
                         pa.list_(run)),
                pa.array([b" ".join(without_repeats(words, runs))
                          for words, runs in zip(texts, found)]).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(
        collapse, f"doc_id {id_type}, runs array<{RUN}>, collapsed string")

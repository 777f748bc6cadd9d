"""Short fingerprints of texts whose agreement estimates how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once, and its hash falls into one of 256 bins, which
keeps its smallest. An empty bin borrows from another: each bin looks through the others in a random
order of its own until it meets a filled one (optimal densification), so texts with the same filled
bins borrow alike. Four low-order bits of each bin are kept, packed into 16 numbers. Bins of
different texts agree by chance in one case of 16; the estimate is corrected for that.

A fingerprint is a column expression; nothing is shuffled. Its estimate of a Jaccard similarity has a
standard error of at most 0.034.

Defined results: a null or blank text has no shingles and the fingerprint 0; a text with fewer words
than a shingle is one shingle; equal texts have equal fingerprints and likeness 1.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256
#: Bits kept of each bin, and bins packed into one number.
BITS, PACKED = 4, 16
#: Ends the bins; a hash has 56 bits below its bin.
EMPTY = (1 << 56) - 1
#: A bin has looked at 2 ** 13 others in the end; one filled bin in 256 is found by then.
ROUNDS = 13
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingle_hashes(text: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, or of the whole sequence if it is shorter."""
    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - width, F.lit(0))
        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(
            *[F.get(words, at + place) for place in range(width)]))
        ).otherwise(F.array().cast("array<bigint>"))

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), hashes)


def smallest_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, in order of the bins; null for an empty bin."""
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                       lambda b: F.shiftleft(b.cast("bigint"), 56) + F.lit(EMPTY))

    def first(both: Column) -> Column:
        return F.filter(both, lambda h, at: (at == 0) | (
            F.shiftright(h, 56) != F.shiftright(F.get(both, at - 1), 56)))

    return F.transform(let(F.sort_array(F.concat(hashes, ends)), first), lambda h: F.when(
        h.bitwiseAND(F.lit(EMPTY)) != F.lit(EMPTY), h))


def densify(bins: Column) -> Column:
    """Fill empty bins: in each round a bin still empty looks at another one, chosen at random.

    The choice depends on the round and the bin alone. A bin filled in one round can be borrowed from
    in the next, so the number of bins looked at doubles each time.
    """
    def fill(state: Column, turn: Column) -> Column:
        return F.transform(state, lambda value, b: F.coalesce(
            value, F.get(state, F.xxhash64(turn, b).bitwiseAND(F.lit(BINS - 1)).cast("int"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), bins, fill)


def low_bits(bins: Column) -> Column:
    """Four bits of each bin; bins that share a borrowed hash still differ in them."""
    return F.transform(bins, lambda value, b: F.xxhash64(value, b).bitwiseAND(
        F.lit((1 << BITS) - 1)))


def pack(low: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // PACKED - 1)), lambda part: reduce(
        Column.bitwiseOR, (F.shiftleft(F.get(low, part * PACKED + place), 60 - BITS * place)
                           for place in range(PACKED))))


def fingerprint(text: Column, width: int = 5) -> Column:
    """A text's fingerprint: 256 bins of four bits as an array of 16 numbers."""
    blank = F.array_repeat(F.lit(0).cast("bigint"), BINS // PACKED)
    return let(shingle_hashes(text, width), lambda hashes: F.when(
        F.size(hashes) == 0, blank).otherwise(
            let(low_bits(densify(smallest_per_bin(hashes))), pack)))


def as_hex(prints: Column) -> Column:
    """A fingerprint as text, one character for each bin."""
    return F.lower(F.array_join(F.transform(prints, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from their fingerprints."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftright(bits, 2))
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    apart = F.aggregate(F.zip_with(left, right, differing), F.lit(0), lambda total, n: total + n)
    by_chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), 1 - apart / (BINS * (1 - by_chance)))

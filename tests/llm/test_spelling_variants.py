"""Words one letter apart against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from mercata.llm import spelling_variants


def one_apart(x, y):
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    short, long = sorted((x, y), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words():
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(400)}
    words |= {"a" * n for n in (7, 8, 9, 300, 301)}
    return {word: rng.choice([1, 2, 3, 40, 900]) for word in sorted(words)}


def expected(words, factor):
    rows = {}
    for word, n in words.items():
        near = [other for other in words if one_apart(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        if best is not None and words[best] < factor * n:
            best = None
        rows[word] = (best, n, len(near), words.get(best))
    for word in rows:
        root = word
        while rows[root][0] is not None:
            root = rows[root][0]
        yield (word, rows[word][0], root, *rows[word][1:])


def test_forms_match_a_comparison_of_all_pairs(spark, monkeypatch):
    words = made_up_words()
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    want = sorted(expected(words, 10), key=str)
    assert sorted(map(tuple, spelling_variants.variant_forms(table).collect()), key=str) == want
    monkeypatch.setattr(spelling_variants, "PART", 8)
    assert sorted(map(tuple, spelling_variants.variant_forms(table).collect()), key=str) == want


def test_words_are_counted_over_all_rows(spark):
    rows = [(1, "Example example2EXAMPLE"), (1, "short Ärztin-ärztinnen ärztinnen"), (2, None),
            (3, ""), (None, "example" + "x" * 9000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int")
    found = spelling_variants.count_words(docs, shortest=7, least=2)
    assert {r.word: r.n for r in found.collect()} == {"example": 3, "ärztinnen": 2}
    none = spelling_variants.count_words(docs.where(F.lit(False)))
    assert spelling_variants.variant_forms(none).count() == 0

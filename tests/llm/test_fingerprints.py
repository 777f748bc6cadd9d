"""Fingerprints against the true share of common shingles."""

import random

from pyspark.sql import functions as F

from mercata.llm.fingerprints import BINS, BITS, as_hex, fingerprint, likeness


def shingles(text, width=5):
    words = text.split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def test_likeness_estimates_the_share_of_common_shingles(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    pairs = []
    for size in (12, 60, 200, 1500, 6000):
        for _ in range(40):
            left = rng.choices(words, k=size)
            kept = rng.randint(0, size)
            pairs.append((" ".join(left), " ".join(left[:kept] + rng.choices(words, k=size - kept))))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(
        fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    errors = [r.near - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b))
              for r in rows]
    assert abs(sum(errors)) / len(errors) < 0.01
    assert sum(e * e for e in errors) / len(errors) < 0.045 ** 2


def test_prints_of_odd_texts(spark):
    texts = [None, "", " \t\n", "one", " one\n", "two", "a b c d", "é 日 😀 a b c", "x " * 5000]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, print int") \
        .select("print", as_hex(fingerprint(F.col("text"))).alias("hex")).collect()
    of = {r["print"]: r.hex for r in rows}
    assert all(len(text) == BINS * BITS // 4 for text in of.values())
    assert of[0] == of[1] == of[2] == "0" * BINS and of[3] == of[4] != of[5]
    both = spark.createDataFrame([("one", "two"), ("one", "one"), (None, ""), ("", "one")],
                                 "a string, b string")
    near = [r[0] for r in both.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))
            .collect()]
    assert near[0] < 0.2 and near[1] == near[2] == 1 and near[3] < 0.2

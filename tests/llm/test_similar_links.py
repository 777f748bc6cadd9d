"""Links of similar texts against all pairs compared directly."""

import os
import random

import numpy as np
import pyarrow as pa

from mercata.llm import jaccard_join


def shingles(text, width):
    words = (text or "").lower().split()
    return frozenset(tuple(words[a:a + width]) for a in range(max(len(words) - width + 1, 1))
                     if words)


def test_links_of_a_large_group_match_brute_force(spark, tmp_path):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    first = rng.choices(vocabulary, k=220)
    texts = []
    for i in range(200):
        # Changed near the start and the end, so that some copies are similar and others are not.
        words = list(first)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(220)] = f"new{i}" if rng.random() < 0.5 else "Other"
        texts.append(" ".join(words))
    texts += texts[:5] + [texts[0].upper()] * 3
    texts += [" ".join(rng.choices(vocabulary, k=40)) for _ in range(20)]
    texts += [None, "", " \t", "one", "ONE", "two words", "two  words"]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        os.path.join(str(tmp_path), "documents.parquet"))

    sets = [shingles(t, 3) for t in texts]
    partners = [[j for j, y in enumerate(sets)
                 if i != j and x and y and 100 * len(x & y) >= 90 * len(x | y)]
                for i, x in enumerate(sets)]
    component = list(range(len(sets)))
    for _ in sets:
        component = [min([component[i], *(component[j] for j in partners[i])])
                     for i in range(len(sets))]
    want = [(i, len(x), component[i], len(partners[i])) for i, x in enumerate(sets)]
    assert len({n for *_, n in want}) > 20
    got = jaccard_join.join_similar_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == want


def test_pairs_of_different_sets_come_once(spark):
    texts = ["a b c d e f g h i j k l m n o p q r s t u v w x y z " * 2 + end
             for end in ("one", "two", "two", "three")]
    docs = spark.createDataFrame([*enumerate(texts), (None, "alone")], "doc_id long, text string")
    members = jaccard_join.similar_sets(docs, 3, 90)
    name = {r.name: r.documents for r in members.groupBy("name").count()
            .withColumnRenamed("count", "documents").collect()}
    pairs = jaccard_join.similar_pairs(docs, members, 3, 90).collect()
    assert len({frozenset((bytes(r.a), bytes(r.b))) for r in pairs}) == len(pairs) == 3
    assert all((r.a_documents, r.b_documents) == (name[r.a], name[r.b]) for r in pairs)
    none = docs.limit(0)
    assert jaccard_join.count_links(none).count() == 0


def test_links_are_added_up_without_a_row_for_each():
    """300 near copies have 44,850 links; each set gives one row."""
    rows = pa.table({
        "name": pa.array([str(i).encode() for i in range(300)], pa.binary()),
        "size": [1000] * 300, "block": [0] * 300, "documents": [2] * 300,
        "difference": pa.array([np.array([i], np.uint64).tobytes() for i in range(300)], pa.binary())})
    counted = jaccard_join.partners_in_blocks(90)(rows)
    assert counted["name"] == rows["name"]
    assert counted["documents"].to_pylist() == [2 * 299] * 300

"""The training-data operators on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercata.llm import (class_lm, exact_dedup, jaccard_join, jump_sharding, learned_partitions,
                         repeated_passages, secret_scan, sentence_pieces, source_mixing, toxicity)

DOCS = "doc_id long, text string, source string, shard string, size int"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, repeated and long texts; the columns shard and size clash on purpose."""
    near = prose(2, 300).split()
    near[10] = "changed"
    shared = prose(9, 50)
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, prose(1, 80), "a"),
            (5, prose(1, 80), "b"), (5, prose(1, 80), "b"), (6, prose(2, 300), "b"),
            (7, " ".join(near), "c"), (8, "x " * 5000, "c"), (9, f"{prose(3, 60)} {shared}", "a"),
            (10, f"{shared} {prose(4, 60)}", "a"), (11, "one two", "b"), (None, "null id é日", "b")]
    return spark.createDataFrame([(*r, "old", 0) for r in rows], DOCS).cache()


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_shards_are_gapless_and_grow_consistently(docs):
    rows = jump_sharding.assign_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in rows)


def test_exact_duplicates_keep_the_largest_id(docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for i, text in texts(docs):
        groups.setdefault(text, []).append(i)
    assert sum(r.kept for r in rows) == len(groups)
    for r in rows:
        same = next(ids for t, ids in groups.items()
                    if hashlib.sha256(t.encode()).digest() == bytes(r.text_sha256))
        known = [i for i in same if i is not None]
        assert (r.keep_id, r.group_size) == (max(known) if known else None, len(same))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.count() == len(groups) and kept.columns == docs.columns


def test_mix_meets_targets(docs):
    rows = source_mixing.mix_sources(docs, [3, 1, 2], share=1.5).collect()
    by = {}
    for r in rows:
        taken = r.epochs * r.size + r.part
        assert taken <= 2 * r.size
        by.setdefault(r.source, [r.target, 0])[1] += taken
    assert all(abs(target - taken) <= 1 for target, taken in by.values())
    assert abs(sum(t for t, _ in by.values()) - 1.5 * sum(r.size for r in rows)) < 1


def test_secret_spans_match_a_plain_search(spark):
    # Made-up credentials.
    rng = random.Random(4)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_tokens = ["".join(rng.choices(symbols, k=48)) for _ in range(20)]
    rows = ["é password = 'hunter22' token=token:abcdefgh", "AKIA" + "A1B2" * 5, "0af3" * 8, None,
            "internationalisation/telecommunications/misunderstanding", *random_tokens]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.find_secrets(df).collect()}
    for i, text in enumerate(rows[:4]):
        want = [(m.start(), m.end()) for _, p, g, n in secret_scan.FORMS
                for m in re.finditer(p, text or "", re.A) if len(m.group(g)) >= n]
        assert sorted(want) == [(s.start, s.end) for s in found[i].known]
    assert not found[4].random
    assert sum(bool(found[i].random) for i in range(5, 25)) >= 15


def test_similar_groups_match_brute_force(docs):
    for width, percent in ((3, 90), (5, 80)):
        sets = [(i, frozenset(tuple(w[a:a + width]) for a in range(max(len(w) - width + 1, 1)))
                 if w else frozenset()) for i, w in ((i, t.lower().split()) for i, t in texts(docs))]
        group = list(range(len(sets)))
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group = [group[b] if g == group[a] else g for g in group]
        ids = [[i for (i, _), h in zip(sets, group) if h == g and i is not None] for g in group]
        want = [(i, len(s), min(g) if g else None) for (i, s), g in zip(sets, ids)]
        got = jaccard_join.similar_groups(docs, width, percent)
        assert sorted(map(str, want)) == sorted(
            str((r.doc_id, r.n_shingles, r.component_id)) for r in got.collect())


def test_repeats_match_brute_force(docs):
    rows = [(i, re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts(docs)]
    times = {}
    for _, w in rows:
        for a in range(len(w) - 34):
            times[tuple(w[a:a + 35])] = times.get(tuple(w[a:a + 35]), 0) + 1
    want = []
    for i, w in rows:
        gone = {b for a in range(len(w) - 34) if times[tuple(w[a:a + 35])] > 1
                for b in range(a, a + 35)}
        want.append((i, len(w), len(gone), " ".join(x for b, x in enumerate(w) if b not in gone)))
    got = repeated_passages.remove_repeats(docs).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_class_model_learns_what_follows():
    # Two languages that never mix: classes must tell them apart.
    rows = [" ".join(random.Random(i).choices(["ab", "cd", "ef"] if i % 2 else ["gh", "ij", "kl"],
                                              k=30)) for i in range(40)]
    pairs = np.zeros((6, 6))
    words = ["ab", "cd", "ef", "gh", "ij", "kl"]
    for row in rows:
        line = [words.index(w) for w in row.split()]
        np.add.at(pairs, (line[:-1], line[1:]), 1)
    found = class_lm.exchange_clusters(pairs, 6, 2)
    assert len(set(found[:3])) == 1 and len(set(found[3:])) == 1 and found[0] != found[3]


def test_language_scores_of_odd_rows(docs):
    model, rest = class_lm.train(docs)
    rows = class_lm.score_texts(docs, model, rest).collect()
    assert len(rows) == docs.count()
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in rows)


def test_words_beyond_the_most_frequent_have_learned_classes(spark):
    # Two made-up languages that never mix, with more words than are exchanged one by one.
    rng = random.Random(5)
    languages = [[f"{start}{''.join(chr(97 + int(d)) for d in str(i))}" for i in range(1200)]
                 for start in "xy"]
    weights = [4] * 600 + [1] * 600
    rows = [(i, " ".join(rng.choices(languages[i % 2], weights, k=100))) for i in range(800)]
    model, rest = class_lm.train(spark.createDataFrame(rows, "doc_id long, text string"))
    one, other = (words[700:760] for words in languages)
    apart = " ".join(one + other)
    mixed = " ".join(w for pair in zip(one, other) for w in pair)
    score = {r.doc_id: r.score for r in class_lm.score_texts(
        spark.createDataFrame([(0, apart), (1, mixed)], "doc_id long, text string"),
        model, rest).collect()}
    assert score[0] > score[1] + 20


def test_toxic_texts_score_higher(spark):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(WORDS, k=20) + ["awful"] * (i % 4 == 0))) for i in range(400)]
    df = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(300, None)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in
              toxicity.score_documents(df, toxicity.learn(df, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    none = toxicity.learn(df, labels.limit(0))
    assert toxicity.score_documents(df, none).agg(F.max("score")).first()[0] < 0.01


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[500:560] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [1.0])]
    df = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>")
    got = learned_partitions.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = learned_partitions.unit(vectors.astype(float))
    hits = total = 0
    for q in range(0, 600, 50):
        near = unit @ unit[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-round(near[i], 12), i))[:5]
        hits += len(set(best) & {r.vec_id for r in got if r.query_id == q})
        total += 5
    assert hits >= 0.9 * total
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [
        500, 501, 502, 503, 504]


def test_pieces_match_the_library():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = SentencePieceProcessor(model_file=path), sentence_pieces.Encoder(
        sentence_pieces.PieceModel(path))
    rng = random.Random(3)
    rows = ["", " ", "  a  b ", "a\tb\n", "<s>", "é日😀\x00", "ab" * 300, "=" * 200] + [
        "".join(rng.choices("abcdehint \n▁é日1", k=rng.randint(1, 150))) for _ in range(500)]
    ids = own.encode(pa.array(rows))
    assert ids.to_pylist() == [model.encode(t) for t in rows]
    assert own.decode(ids).to_pylist() == [model.decode(model.encode(t)) for t in rows]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jump_sharding.assign_shards(none, 4).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert source_mixing.mix_sources(none, [1]).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    model, rest = class_lm.train(none)
    assert class_lm.score_texts(docs, model, rest).count() == docs.count()

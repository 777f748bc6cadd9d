"""All stages over small made-up documents with nulls, copies and a column named like a result."""

import os
import random

import corpus_pipeline

WORDS = [f"w{i}" for i in range(400)]


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=60) + ["awful"] * (i % 4 == 0)) for i in range(200)]
    clean = {i for i in range(200) if i % 4}
    near = " ".join(rng.choices(WORDS, k=300))
    texts += [texts[1], near, near + " end", None, ""]
    rows = [(i, t, [None, "a", "b"][i % 3], float(i)) for i, t in enumerate(texts)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int") \
        .write.parquet(os.path.join(folder, "labels.parquet"))

    kept = {}
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(os.path.join(folder, str(place)))
        result = spark.read.parquet(os.path.join(folder, str(place)))
        if place < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns, name
            assert result.where("score != doc_id").count() == 0, name
        docs = result
        kept[name] = [r.doc_id for r in result.select("doc_id").collect()]
    first, exact, similar, mixed, encoded = kept.values()
    assert set(first) == clean | {200, 201, 202, 203, 204}
    assert len(exact) == len(first) - 2 and len(set(exact) & {1, 200}) == 1
    assert len(similar) == len(exact) - 1 and len(set(similar) & {201, 202}) == 1
    assert set(mixed) <= set(similar) and max(map(mixed.count, mixed)) == 2
    assert sorted(encoded) == sorted(mixed)

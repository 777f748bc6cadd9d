"""Nearest neighbours by cosine over partitions learned from a neighbour graph.

On a bounded sample, each vector is linked to its nearest neighbours and the graph is cut into
equal partitions that keep neighbours together. A softmax classifier then learns from a vector to
tell in which partitions its neighbours lie. Every vector is stored in its most probable
partition; a query visits several of the most probable ones and ranks what it finds there exactly.
How many it visits follows from the sample: enough to meet ``FOUND`` of all neighbours there.
Partitions are searched in blocks of bounded size, through which the queries stream.

Of equal vectors only those that can be an answer are searched (the smallest ids), and equal
queries are searched once, so copies cost nothing however many there are.

Defined results: vectors that are null, empty, zero, or hold a null or non-finite component take no
part, nor do those without an id or of another length than the commonest; repeated rows count once;
a query is never its own answer; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercata.session import ship_library
from mercata.sources.tables import read_table

#: Expected number of vectors that the partitions are learned from.
SAMPLE = 8_192
#: Aim of vectors per partition, and the most partitions that the sample can tell apart.
PARTITION_ROWS, MOST_PARTITIONS = 500, 256
#: Share of the sample's neighbours that the visited partitions must hold.
FOUND = 0.97
BLOCK_ROWS = 4_000


@dataclass
class Router:
    """The classifier: logits are ``unit vector @ weights + bias``. Queries make ``visits``."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int = 1

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return unit(vectors) @ self.weights + self.bias


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """Indexes of the nearest other vectors of each unit vector."""
    nearest = []
    for start in range(0, len(vectors), 1024):
        near = vectors[start:start + 1024] @ vectors.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -2
        nearest.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(nearest)


def cut_graph(graph: np.ndarray, start: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Balanced partitions: nodes join the partition of most neighbours that still has room."""
    part, room_each = start.copy(), -(-len(graph) * 21 // (20 * parts))
    for _ in range(rounds):
        votes = np.zeros((len(graph), parts))
        np.add.at(votes, (np.arange(len(graph))[:, None], part[graph]), 1)
        np.add.at(votes, (graph, part[:, None]), 1)
        votes[np.arange(len(graph)), part] += 0.5
        room, new = np.full(parts, room_each), part.copy()
        for node in np.argsort(-votes.max(axis=1), kind="stable"):
            new[node] = np.argmax(np.where(room > 0, votes[node], -1))
            room[new[node]] -= 1
        if (new == part).all():
            break
        part = new
    return part


def learn_router(vectors: np.ndarray, parts: int, links: int = 10, steps: int = 200) -> Router:
    """Partition the sample's neighbour graph and learn where a vector's neighbours lie."""
    vectors = unit(vectors.astype(np.float64))
    if parts < 2 or len(vectors) <= max(links, parts):
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(5)
    centres = vectors[rng.choice(len(vectors), parts, replace=False)]
    for _ in range(10):
        near = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = unit(sums[filled])
    graph = neighbour_graph(vectors, links)
    part = cut_graph(graph, np.argmax(vectors @ centres.T, axis=1), parts)

    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.arange(len(vectors))[:, None], part[graph]), 1 / (links + 1))
    target[np.arange(len(vectors)), part] += 1 / (links + 1)
    weights = np.zeros((vectors.shape[1] + 1, parts))
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = inputs @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        gradient = inputs.T @ (p - target) / len(vectors)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    router = Router(weights[:-1], weights[-1])
    logits = router.logits(vectors)
    stored = np.argmax(logits, axis=1)
    place = np.argsort(np.argsort(-logits, axis=1), axis=1)
    needed = place[np.arange(len(vectors))[:, None], stored[graph]] + 1
    router.visits = int(np.quantile(needed, FOUND, method="higher"))
    return router


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(
        len(column), -1)


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rank_block(queries: np.ndarray, block: np.ndarray, ids: np.ndarray, answers: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, id and cosine of the best ``answers`` rows of a block for each query."""
    near = unit(queries) @ unit(block).T
    least = np.partition(near, max(near.shape[1] - answers, 0), axis=1)[
        :, max(near.shape[1] - answers, 0)]
    query, row = np.nonzero(near >= least[:, None] - 1e-12)
    a, b = queries[query], block[row]
    cosine = np.einsum("ij,ij->i", a, b) / np.sqrt(
        np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
    order = np.lexsort((ids[row], -cosine, query))
    query, row, cosine = query[order], row[order], cosine[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < answers
    return query[best], ids[row[best]], cosine[best]


def nearest_neighbours(vectors: DataFrame, queries: Column, answers: int = 5,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``answers`` nearest rows (query_id, rank, vec_id, score) for rows where ``queries`` holds."""
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"),
                          queries.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("v")))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    names = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], names)
    rows = rows.where(F.size("v") == lengths["n"]).distinct()
    total = lengths["count"]
    sample = (rows.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_000))
                         < int(1e6 * min(1.0, SAMPLE / total))).select("v").toArrow())
    parts = min(max(total // PARTITION_ROWS, 16), MOST_PARTITIONS)
    router = learn_router(matrix(sample["v"].combine_chunks()), parts)
    parts, visits = len(router.bias), router.visits
    sent = spark.sparkContext.broadcast(router)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = np.argmax(sent.value.logits(matrix(batch.column("v"))), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *batch.columns],
                                                 ["part", "id", "v"])

    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    stored = (rows.select("id", "v").withColumn("copy", copy).where(F.col("copy") <= answers + 1)
              .drop("copy").mapInArrow(store, "part int, id long, v array<float>").checkpoint())
    held = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}
    blocks = np.array([-(-held.get(p, 0) // BLOCK_ROWS) for p in range(parts)])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-sent.value.logits(matrix(batch.column("v"))), axis=1)
            goes = order[:, :visits].ravel()
            query = np.repeat(np.arange(batch.num_rows), visits)
            each = blocks[goes]
            part, query = np.repeat(goes, each), np.repeat(query, each)
            block = np.arange(len(part)) - np.repeat(np.cumsum(each) - each, each)
            take = pa.array(query)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(block.astype(np.int32)),
                 batch.column("id").take(take), batch.column("v").take(take)],
                ["part", "block", "id", "v"])

    asking = rows.where("asks").select("id", "v")
    distinct = asking.groupBy("v").agg(F.min("id").alias("id")).select("id", "v")
    count = F.element_at(F.array(*[F.lit(int(max(b, 1))) for b in blocks]), F.col("part") + 1)
    meeting = (stored.select("part", F.pmod(F.xxhash64("id"), count).cast("int").alias("block"),
                             F.lit(False).alias("asks"), "id", "v")
               .union(distinct.mapInArrow(visit, "part int, block int, id long, v array<float>")
                      .select("part", "block", F.lit(True), "id", "v"))
               .repartition("part", "block").sortWithinPartitions("part", "block", "asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, block = None, [], []
        for batch in batches:
            part, number = (batch.column(c).to_numpy() for c in (0, 1))
            asks = batch.column(2).to_numpy(zero_copy_only=False)
            id_, v = batch.column(3).to_numpy(), matrix(batch.column(4)) if len(part) else None
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(number) != 0)
                                  | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)]):
                if a == b:
                    continue
                if at != (part[a], number[a]):
                    at, ids, block = (part[a], number[a]), [], []
                if not asks[a]:
                    ids.append(id_[a:b])
                    block.append(v[a:b])
                    continue
                if not ids:
                    continue
                ids, block = [np.concatenate(ids)], [np.concatenate(block)]
                for c in range(a, b, 512):
                    query, found, cosine = rank_block(v[c:min(c + 512, b)], block[0], ids[0],
                                                      answers + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(id_[c:b][query]), pa.array(found), pa.array(cosine)],
                        ["same_as", "vec_id", "score"])

    found = meeting.mapInArrow(search, "same_as long, vec_id long, score double")
    best = Window.partitionBy("same_as").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("r", F.row_number().over(best)).where(F.col("r") <= answers + 1)
    members = (asking.join(distinct.withColumnRenamed("id", "same_as"), "v")
               .select(F.col("id").alias("query_id"), "same_as"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (members.join(found.drop("r"), "same_as").where("vec_id != query_id")
            .select("query_id", place.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= answers))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"),
                              F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))

"""Approximate nearest neighbours by learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts that keep
neighbours together. A small network learns the part from the vector; it files
every vector under its most probable part and sends a query to several. How many
is measured on the sample's own graph. Candidates are ranked by exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.corpus import read_corpus, stage

#: Vectors that the partitions are learned from at most, chosen by a hash of their id.
SAMPLE_ROWS = 10_000
#: Links of each vector in the neighbour graph.
GRAPH_LINKS = 10
#: Share of the graph's links that routing must find.
WANTED_RECALL = 0.98
#: Vectors, and queries, that one task compares at a time.
BLOCK_ROWS = 20_000


@dataclass
class Router:
    """A network with one hidden layer from a vector to its parts."""

    centre: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    probes: int

    @property
    def parts(self) -> int:
        return self.out.shape[1]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _forward(x - self.centre, self.hidden, self.out)[1]


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate((x, np.ones((len(x), 1), x.dtype)), axis=1)


def _forward(x: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.maximum(_with_one(x) @ hidden, 0)
    return inner, _with_one(inner) @ out


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_graph(x: np.ndarray, links: int = GRAPH_LINKS) -> np.ndarray:
    """The nearest rows of every row of unit vectors, nearest first."""
    links = min(links, len(x) - 1)
    rows = []
    for at in range(0, len(x), 1024):
        near = x[at : at + 1024] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        best = np.argpartition(-near, links - 1, axis=1)[:, :links]
        rows.append(np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, axis=1), axis=1), axis=1))
    return np.concatenate(rows)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """A part for every node: halves along main directions first, then nodes move to
    where most of their neighbours are, while there is room."""
    part = np.zeros(len(x), dtype=np.int64)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        groups.sort(key=len, reverse=True)
        rows = groups.pop(0)
        spread = x[rows] - x[rows].mean(axis=0)
        direction = np.ones(x.shape[1], dtype=x.dtype)
        for _ in range(8):  # power iteration
            direction = spread.T @ (spread @ direction)
            direction /= np.linalg.norm(direction) + 1e-12
        order = rows[np.argsort(spread @ direction, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for k, rows in enumerate(groups):
        part[rows] = k
    room = int(np.ceil(1.15 * len(x) / parts))
    load = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), dtype=np.int16)
        for k in range(graph.shape[1]):
            np.add.at(votes, (np.arange(len(x)), part[graph[:, k]]), 1)
            np.add.at(votes, (graph[:, k], part), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), part]
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            to = int(votes[i].argmax())
            if load[to] < room:
                load[part[i]] -= 1
                load[to] += 1
                part[i] = to
    return part


def fit_router(x: np.ndarray, parts: int, epochs: int = 30, width: int = 128, seed: int = 1) -> Router:
    """Learn balanced parts of the unit vectors ``x`` and how to route to them."""
    x = x.astype(np.float32)
    if parts < 2 or len(x) < 4 * parts:
        one = np.zeros((x.shape[1] + 1, 1), np.float32)
        return Router(np.zeros(x.shape[1], np.float32), one, np.zeros((2, 1), np.float32), 1)
    graph = neighbour_graph(x)
    part = balanced_parts(x, graph, parts)
    target = np.zeros((len(x), parts), np.float32)
    np.add.at(target, (np.arange(len(x)), part), 2.0)
    for k in range(graph.shape[1]):
        np.add.at(target, (np.arange(len(x)), part[graph[:, k]]), 1.0)
    target /= target.sum(axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    centre = x.mean(axis=0)
    data = x - centre
    weights = [
        (rng.standard_normal((x.shape[1] + 1, width)) * (2 / x.shape[1]) ** 0.5 * 4).astype(np.float32),
        (rng.standard_normal((width + 1, parts)) * (1 / width) ** 0.5).astype(np.float32),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at : at + 256]
            inner, score = _forward(data[rows], *weights)
            p = np.exp(score - score.max(axis=1, keepdims=True))
            slope = (p / p.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (slope @ weights[1][:-1].T) * (inner > 0)
            step += 1
            for w, (m, v), g in zip(weights, moments, (_with_one(data[rows]).T @ back, _with_one(inner).T @ slope)):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    score = _forward(data, *weights)[1]
    home = score.argmax(axis=1)
    place = (score[:, None, :] > score[np.arange(len(x))[:, None], home[graph[:, :5]]][:, :, None]).sum(axis=2)
    probes = int(np.quantile(place, WANTED_RECALL, method="higher")) + 1
    return Router(centre, *weights, min(parts, probes + 1))


def _matrix(v: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(v, pa.ChunkedArray):
        v = v.combine_chunks()
    return np.asarray(v.flatten(), dtype=np.float64).reshape(len(v), -1)


def usable(vector: str) -> Column:
    """Whether a vector takes part: no null or non-finite component, not all zero."""
    v = F.col(vector)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0)


def _nearest(k: int):
    """Rank a block of candidates for a block of queries."""

    def rank(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(candidates) and len(queries):
            order = np.argsort(candidates["vec_id"].to_numpy(), kind="stable")
            ids, x = candidates["vec_id"].to_numpy()[order], _matrix(candidates["vector"])[order]
            size, near = np.linalg.norm(x, axis=1), unit(x)
            asked, q = queries["query_id"].to_numpy(), _matrix(queries["vector"])
            for at in range(0, len(q), 256):
                block = unit(q[at : at + 256]) @ near.T
                block[asked[at : at + 256, None] == ids[None, :]] = -np.inf
                least = np.partition(block, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for i, row in enumerate(block):
                    close = np.flatnonzero((row >= least[i] - 1e-9) & (row > -np.inf))
                    exact = (x[close] * q[at + i]).sum(axis=1) / (size[close] * np.sqrt((q[at + i] ** 2).sum()))
                    best = np.lexsort((ids[close], -exact))[:k]
                    out += [(int(asked[at + i]), int(ids[close[b]]), float(exact[b])) for b in best]
        kinds = (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))
        return pa.table({name: pa.array([r[c] for r in out], kind) for c, (name, kind) in enumerate(kinds)})

    rank.__annotations__ = {"candidates": pa.Table, "queries": pa.Table, "return": pa.Table}
    return rank


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, parts: int | None = None) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (cosine), ties to the smaller id.

    Both inputs have ``vec_id`` and ``vector``. Rows without an id, unusable vectors
    and those of another length than most take no part. A query's own id is not
    among its results, and rows that repeat count once.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & usable("vector")
    )
    vectors, queries = clean(vectors), clean(queries)
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("vector") == lengths[0]["n"]
    parts = parts or int(min(256, max(1, round(lengths[0]["count"] ** 0.5 / 3))))
    sample = vectors.filter(fits).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    router = fit_router(np.unique(unit(_matrix(sample["vector"])), axis=0), parts)

    def route(probes: int) -> Column:
        def parts_of(v: pa.Array) -> pa.Array:
            score = router.scores(unit(_matrix(v)).astype(np.float32)) if len(v) else np.zeros((0, 1))
            return pa.array(list(np.argsort(-score, axis=1, kind="stable")[:, :probes].astype(np.int32)), pa.list_(pa.int32()))

        return F.explode(F.arrow_udf(parts_of, "array<int>")("vector"))

    index = stage(vectors.filter(fits).select("vec_id", "vector", route(1).alias("part")), "index")
    queries = queries.filter(fits).select(F.col("vec_id").alias("query_id"), "vector")
    found = _ranked(index, stage(queries.withColumn("part", route(router.probes)), "queries"), k)
    if router.probes >= router.parts:
        return found
    # Copies can crowd the parts that a query is sent to; those that found too few are sent to all.
    found = stage(found, "found")
    served = found.filter(F.col("rank") == k).select("query_id")
    short = stage(queries.join(served, "query_id", "left_anti"), "queries")
    if short.isEmpty():
        return found
    everywhere = short.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(router.parts - 1))))
    return found.join(served, "query_id", "left_semi").unionByName(_ranked(index, everywhere, k))


def _ranked(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query in the parts that it is sent to."""
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    grid = F.broadcast(blocks(index, "n_c").join(blocks(asked, "n_q"), "part"))  # one row for each part
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    c = index.join(grid, "part").withColumn("c", F.pmod(F.xxhash64("vec_id"), "n_c").cast("int")).withColumn("q", every("n_q"))
    q = asked.join(grid, "part").withColumn("q", F.pmod(F.xxhash64("query_id"), "n_q").cast("int")).withColumn("c", every("n_c"))
    cells = ["part", "c", "q"]
    found = (
        c.select(*cells, "vec_id", "vector").dropDuplicates([*cells, "vec_id"]).groupBy(*cells)
        .cogroup(q.select(*cells, "query_id", "vector").dropDuplicates([*cells, "query_id"]).groupBy(*cells))
        .applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, table_root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector among all others."""
    vectors = read_corpus(spark, table_root, "embeddings").withColumnRenamed("embedding", "vector")
    return search(vectors, vectors.filter("vec_id % 50 = 0"))

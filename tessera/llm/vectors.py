"""Approximate nearest neighbours by inner product, with learned partitions.

A bounded sample of the vectors gives a neighbour graph.  Spectral bisection cuts the graph into
partitions of equal size that separate few neighbours, and a softmax classifier learns where a
vector's neighbours lie.  Every vector is then entered in its most probable partition, and every
query is sent to its most probable ones, as many as the sample needed to find the wanted share of
its neighbours.  There the exact products are computed in double precision.  Large partitions are
dealt into blocks of bounded size, on the side of the queries and of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

SAMPLE_ROWS = 8192
PARTITION_ROWS = 128  # of the sample, at least
MOST_PARTITIONS = 64
GRAPH_DEGREE = 20
STEPS, RATE = 400, 0.05
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 256


class Router(NamedTuple):
    """The classifier over partitions, the length above which a vector is entered in all of them, and the probes."""

    weights: np.ndarray
    long: float
    probes: int

    def odds(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        return features(vectors, self.long, as_query) @ self.weights


def features(vectors: np.ndarray, long: float, as_query: bool) -> np.ndarray:
    """Unit vectors whose angles order candidates as their inner products with a query do."""
    length = np.linalg.norm(vectors, axis=1)[:, None]
    scale = length if as_query else np.maximum(length, long)
    unit = vectors / scale
    rest = np.sqrt(np.maximum(0.0, 1.0 - (unit**2).sum(axis=1)))
    return np.column_stack([unit, np.zeros_like(rest) if as_query else rest, np.ones_like(rest)])


def neighbours(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Each row's ``degree`` other rows of largest inner product."""
    found = []
    for start in range(0, len(vectors), QUERIES_AT_ONCE):
        products = vectors[start:start + QUERIES_AT_ONCE] @ vectors.T
        products[np.arange(len(products)), np.arange(start, start + len(products))] = -np.inf
        found.append(np.argpartition(-products, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def bisect(graph: np.ndarray, partitions: int, rng: np.random.Generator) -> np.ndarray:
    """Partition numbers of equal share; ``partitions`` is a power of two.

    Each part is halved at the median of a vector that repeated averaging over the part's own
    links has smoothed, so linked rows mostly fall on one side.
    """
    part = np.zeros(len(graph), int)
    source, target = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(partitions.bit_length() - 1):
        own = part[source] == part[target]
        a, b = source[own], target[own]
        degree = np.bincount(a, minlength=len(part)) + np.bincount(b, minlength=len(part)) + 1.0
        size = np.bincount(part)
        x = rng.normal(size=len(part))
        for _ in range(60):
            x = (x + np.bincount(a, x[b], len(part)) + np.bincount(b, x[a], len(part))) / degree
            x -= (np.bincount(part, x) / size)[part]
            x /= np.sqrt(np.bincount(part, x**2) / size + 1e-12)[part]
        order = np.lexsort((x, part))
        place = np.empty(len(part), int)
        place[order] = np.arange(len(part)) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (2 * place >= size[part])
    return part


def fit(sample: np.ndarray, recall: float, seed: int = 3) -> Router:
    """Partition the sample's neighbour graph and train the classifier that finds its partitions."""
    long = float(np.quantile(np.linalg.norm(sample, axis=1), 0.999)) * (1 + 1e-6) if len(sample) else 1.0
    partitions = 1 << max(1, min(MOST_PARTITIONS, len(sample) // PARTITION_ROWS)).bit_length() - 1
    if partitions == 1:
        return Router(np.zeros((sample.shape[1] + 2, 1)), long, 1)
    graph = neighbours(sample, GRAPH_DEGREE)
    part = bisect(graph, partitions, np.random.default_rng(seed))
    own = np.eye(partitions)[part]
    near = np.stack([np.bincount(p, minlength=partitions) for p in part[graph]]) / GRAPH_DEGREE
    x = np.concatenate([features(sample, long, False), features(sample, long, True)])
    y = np.concatenate([(own + near) / 2, near])
    weights = np.zeros((x.shape[1], partitions))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = x @ weights
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        slope = x.T @ (odds / odds.sum(axis=1, keepdims=True) - y) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, long, partitions)
    entered = router.odds(sample, False).argmax(axis=1)
    ranks = np.argsort(np.argsort(-router.odds(sample, True), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(ranks, entered[graph], axis=1).ravel())
    return router._replace(probes=int(needed[int(recall * (len(needed) - 1))]) + 1)


def usable(vector: Column | str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    return (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.95, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each row that ``queries`` selects.

    The score is the inner product of the original vectors; ties go to the smaller id.  A query has
    fewer rows only if the table has fewer other vectors.  Vectors that are null, zero, of another
    dimension than most, or hold null or non-finite components take no part, nor do rows without
    an id.  Repeated ids count once.  ``recall`` is the share of neighbours to find in the sample.
    """
    rows = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"), queries.alias("asks"))
            .where(F.col("vec_id").isNotNull() & usable("v")))
    common = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions = common.d if common else 1
    rows = rows.where(F.size("v") == dimensions)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").toPandas()["v"]
    router = fit(np.array(sample.tolist(), float).reshape(-1, dimensions), recall)
    partitions = router.weights.shape[1]

    @F.pandas_udf("array<int>")
    def enter(batch: pd.Series) -> pd.Series:
        v = np.stack(batch)
        best = router.odds(v, False).argmax(axis=1)
        everywhere = np.linalg.norm(v, axis=1) > router.long
        return pd.Series([list(range(partitions)) if e else [b] for e, b in zip(everywhere, best, strict=True)])

    index = materialize(rows.dropDuplicates(["vec_id"]).select("vec_id", "v", "asks", enter("v").alias("parts")), "vector-index")
    entered = index.select("vec_id", "v", F.explode("parts").alias("part"))
    sizes = np.zeros(partitions, int)
    for part, n in entered.groupBy("part").count().collect():
        sizes[part] = n

    @F.pandas_udf("array<int>")
    def route(batch: pd.Series) -> pd.Series:
        order = np.argsort(-router.odds(np.stack(batch), True), axis=1, kind="stable")
        alone = sizes - sizes.min()  # without the vectors that are entered everywhere, at least
        enough = (np.cumsum(alone[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([o[:max(router.probes, n)].tolist() for o, n in zip(order, enough, strict=True)])

    asked = index.where("asks").select("vec_id", "v", F.explode(route("v")).alias("part"))
    blocks = F.lit((sizes // BLOCK_ROWS + 1).tolist())
    block = F.pmod(F.xxhash64("vec_id"), F.get(blocks, F.col("part"))).cast("int")
    every = F.sequence(F.lit(0), F.get(blocks, F.col("part")).cast("int") - 1)
    left = asked.select("vec_id", "v", "part", block.alias("q"), F.explode(every).alias("c"))
    right = entered.select("vec_id", "v", "part", F.explode(every).alias("q"), block.alias("c"))

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(rank_block(queries, candidates, k), columns=["query_id", "vec_id", "score"])

    found = (left.groupBy("part", "q", "c").cogroup(right.groupBy("part", "q", "c"))
             .applyInPandas(best, "query_id long, vec_id long, score double").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def rank_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` best candidates of each query in one block.

    A matrix product selects those that may be among the best; their scores are then summed in
    the same order for every row, so that equal vectors tie exactly.
    """
    if queries.empty or candidates.empty:
        return
    ids, v = candidates["vec_id"].to_numpy(), np.stack(candidates["v"])
    longest = np.linalg.norm(v, axis=1).max()
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries.iloc[start:start + QUERIES_AT_ONCE]
        asked = np.stack(part["v"])
        products = asked @ v.T
        products[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        last = np.partition(products, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        slack = 1e-12 * longest * np.linalg.norm(asked, axis=1)
        for query, q, row, least in zip(part["vec_id"], asked, products, last - slack, strict=True):
            near = np.flatnonzero((row >= least) & (row > -np.inf))
            scores = (v[near] * q).sum(axis=1)
            for i in np.lexsort((ids[near], -scores))[:k]:
                yield int(query), int(ids[near[i]]), float(scores[i])

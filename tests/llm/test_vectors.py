import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import vectors


def brute_force(rows, k):
    ids, v = np.array([i for i, _ in rows]), np.array([x for _, x in rows], float)
    for i, q in rows:
        scores = (v * np.array(q, float)).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        yield i, [(int(ids[j]), float(scores[j])) for j in order]


def clustered(n, seed=0):
    """Vectors around forty centres, one of them repeated by a tenth of the rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 16))
    v = centres[rng.integers(0, 40, n)] + 0.5 * rng.normal(size=(n, 16))
    v[: n // 10] = v[0]
    return [(int(i), v[i].tolist()) for i in range(n)]


@pytest.mark.parametrize("block_rows", [4096, 100])
def test_recall_against_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rows = clustered(3000)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vectors.nearest(df, F.col("vec_id") % 10 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = {i: near for i, near in brute_force(rows, 10) if i % 10 == 0}
    assert set(found) == set(expected) and all(len(f) == 10 for f in found.values())
    hits = sum(len(set(found[i]) & set(expected[i])) for i in expected)
    assert hits >= 0.9 * 10 * len(expected)


def test_small_tables_are_searched_whole(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0])]
    odd = [(6, None), (7, [0.0, 0.0]), (8, [None, 1.0]), (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (None, [1.0, 1.0]),
           (11, []), (12, [1.0]), (2, [2.0, 0.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("part", F.lit("clash"))
    got = [tuple(r) for r in vectors.nearest(df, F.col("vec_id") == 1, k=20).orderBy("rank").collect()]
    assert got == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 0.0), (1, 4, 5, -1.0)]
    assert vectors.nearest(df.limit(0), F.lit(True)).collect() == []


def test_partitions_are_balanced():
    sample = np.array([v for _, v in clustered(2048, 5)])
    part = vectors.bisect(vectors.neighbours(sample, 10), 16, np.random.default_rng(0))
    assert set(np.bincount(part)) == {128}

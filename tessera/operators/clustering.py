"""Nearest-centroid assignment, Lloyd steps, k-means loops and cluster profiles.

The points stay distributed; the driver holds only the k centroids.  Each round is one
job: assign every (weighted) point to its nearest centroid inside generated code, then a
partial-and-final aggregate of per-cluster sums, so each task ships at most k partial sums.
The point table is checkpointed once so every round rereads the same materialised rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import nearest_centroid, squared_distance
from tessera.session import checkpoint_dir

# Coordinates of the 3-D lattice used as fixed centroids (cluster_id = 9a + 3b + c).
LATTICE_STEPS = (0.25, 0.5, 0.75)


def lattice_centroids(steps: Sequence[float] = LATTICE_STEPS) -> list[tuple[float, float, float]]:
    return [(a, b, c) for a in steps for b in steps for c in steps]


def feature_columns(col: str = "features", dims: int = 3) -> list[str]:
    """SQL expressions of the first ``dims`` elements of an array column."""
    return [f"`{col}`[{i}]" for i in range(dims)]


def assign_nearest(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Each row with ``cluster_id`` and ``sq_dist`` of its nearest centroid."""
    n = nearest_centroid(coords, centroids)
    return points.select(*keep, n["cluster_id"].alias("cluster_id"), n["dist"].alias("sq_dist"))


def _trunc_div(s: int, n: int) -> int:
    q = abs(s) // n
    return q if (s >= 0) else -q


def cluster_sums(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence],
                 weight: Column | None = None) -> dict[int, tuple[list, int]]:
    """Per cluster, the weighted coordinate sums and the total weight of its points."""
    w = weight if weight is not None else F.lit(1).cast("long")
    n = nearest_centroid(coords, centroids)
    dims = len(coords)
    a = points.select(n["cluster_id"].alias("cid"), w.alias("w"), *[F.expr(c).alias(f"c{i}") for i, c in enumerate(coords)])
    aggs = [F.sum(F.col(f"c{i}") * F.col("w")).alias(f"s{i}") for i in range(dims)]
    rows = a.groupBy("cid").agg(*aggs, F.sum("w").alias("n")).collect()
    return {r["cid"]: ([r[f"s{i}"] for i in range(dims)], r["n"]) for r in rows}


def lloyd_step(sums: dict, old: Sequence[Sequence], integer: bool) -> list[tuple]:
    """New centroids from per-cluster sums; an empty cluster keeps its centroid."""
    new = []
    for i, c in enumerate(old):
        if i in sums and sums[i][1]:
            s, n = sums[i]
            new.append(tuple(_trunc_div(v, n) if integer else v / n for v in s))
        else:
            new.append(tuple(c))
    return new


def _sq(a: Sequence, b: Sequence) -> float:
    return sum((p - q) * (p - q) for p, q in zip(a, b))


def kmeans(points: DataFrame, coords: Sequence[str], seeds: Sequence[Sequence], eta: float, max_rounds: int,
           integer: bool = False, stop: str = "each", weight: Column | None = None,
           persist: bool = True) -> tuple[list[tuple], int, dict[int, int]]:
    """Lloyd's algorithm from ``seeds``.

    ``stop="each"`` ends after the first round in which every centroid's squared shift is
    at most ``eta``; ``stop="sum"`` when the summed squared shifts are below ``eta``.
    ``integer`` truncates means toward zero.  Returns (centroids, rounds run, points per
    cluster in the last round).
    """
    dims = len(coords)
    w = weight if weight is not None else F.lit(1).cast("long")
    data = points.select(*[F.expr(c).alias(f"_c{i}") for i, c in enumerate(coords)], w.alias("_w"))
    if persist:
        checkpoint_dir(points.sparkSession)
        data = data.checkpoint(eager=True)
    cols = [f"_c{i}" for i in range(dims)]
    centroids = [tuple(c) for c in seeds]
    counts: dict[int, int] = {}
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        sums = cluster_sums(data, cols, centroids, F.col("_w"))
        new = lloyd_step(sums, centroids, integer)
        shifts = [_sq(a, b) for a, b in zip(centroids, new)]
        counts = {i: sums[i][1] for i in sums}
        centroids = new
        if stop == "each" and all(s <= eta for s in shifts):
            break
        if stop == "sum" and sum(shifts) < eta:
            break
    return centroids, rounds, counts


def update_centroids(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence],
                     names: Sequence[str] = ("x", "y", "z")) -> DataFrame:
    """One Lloyd step as a table: cluster_id, n_points and the new means (old centroid when empty)."""
    spark = points.sparkSession
    dims = len(coords)
    n = nearest_centroid(coords, centroids)
    a = points.select(n["cluster_id"].alias("cluster_id"), *[F.expr(c).alias(f"_c{i}") for i, c in enumerate(coords)])
    means = a.groupBy("cluster_id").agg(F.count("*").alias("n_points"),
                                        *[F.avg(f"_c{i}").alias(f"_m{i}") for i in range(dims)])
    old_schema = T.StructType([T.StructField("cluster_id", T.IntegerType(), False)] +
                              [T.StructField(f"_o{i}", T.DoubleType(), False) for i in range(dims)])
    old = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centroids)], old_schema)
    return F.broadcast(old).join(means, "cluster_id", "left").select(
        "cluster_id", F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
        *[F.coalesce(F.col(f"_m{i}"), F.col(f"_o{i}")).alias(names[i]) for i in range(dims)])


def quantization_snr(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence]) -> DataFrame:
    """sum of point norms / sum of distances to the nearest centroid (NULL when that is 0)."""
    n = nearest_centroid(coords, centroids)
    zero = [0.0] * len(coords)
    return points.agg(F.sum(F.sqrt(squared_distance([F.expr(c) for c in coords], zero))).alias("_sig"),
                      F.sum(F.sqrt(n["dist"])).alias("_noise"), F.count("*").alias("n_points")).select(
        F.try_divide(F.col("_sig"), F.col("_noise")).alias("snr"), "n_points")


def centroid_table(spark, centroids: Sequence[Sequence], names: Sequence[str], integer: bool) -> DataFrame:
    typ = T.LongType() if integer else T.DoubleType()
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType(), False)] +
                          [T.StructField(n, typ, False) for n in names])
    conv = int if integer else float
    return spark.createDataFrame([(i, *map(conv, c)) for i, c in enumerate(centroids)], schema)


def cluster_profiles(vectors: DataFrame, centroids: Sequence[Sequence], labels: Sequence[str],
                     coords: Sequence[str] = ("x", "score"), label_col: str = "lang_index",
                     value_col: str = "score") -> DataFrame:
    """Per non-empty cluster: dominant label (ties: lowest index), its percent, size and exact median value."""
    n = nearest_centroid(list(coords), centroids)
    a = vectors.select(n["cluster_id"].alias("cluster_id"), F.col(label_col).alias("_l"), F.col(value_col).alias("_v"))
    per_label = a.groupBy("cluster_id", "_l").agg(F.count("*").alias("_n"))
    dom = per_label.groupBy("cluster_id").agg(
        F.max_by(F.struct("_l", "_n"), F.struct(F.col("_n"), -F.col("_l"))).alias("_top"),
        F.sum("_n").alias("size"))
    med = a.groupBy("cluster_id").agg(F.median("_v").alias("_med"))
    names = F.array(*[F.lit(s) for s in labels])
    return dom.join(med, "cluster_id").select(
        F.col("cluster_id").cast("int"), F.element_at(names, F.col("_top._l") + 1).alias("label"),
        (F.lit(100.0) * F.col("_top._n") / F.col("size")).alias("percent"),
        F.col("size").cast("long"), F.col("_med").cast("long").alias("median_score"))

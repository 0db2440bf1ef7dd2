"""Queries over ``points``: nearest-centroid assignment, Lloyd steps, k-means and the SNR.

The 27 fixed centroids are the 3-D lattice with coordinates 0.25, 0.5 and 0.75.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import clustering as K
from tessera.tables import read_table

ETA = 0.01
MAX_ROUNDS = 100


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "points")


def assign_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.assign_nearest(_points(spark, base_dir), K.feature_columns(), K.lattice_centroids(), keep=("point_id",))


def update_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.update_centroids(_points(spark, base_dir), K.feature_columns(), K.lattice_centroids())


def kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    centroids, rounds, counts = K.kmeans(_points(spark, base_dir), K.feature_columns(), K.lattice_centroids(),
                                         ETA, MAX_ROUNDS, integer=False, stop="each")
    rows = [(i, *map(float, c), int(counts.get(i, 0)), rounds) for i, c in enumerate(centroids)]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, z double, n_points long, rounds int")


def quantization_snr(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.quantization_snr(_points(spark, base_dir), K.feature_columns(), K.lattice_centroids())


_LATTICE = ", ".join(f"({i}, {c[0]}, {c[1]}, {c[2]})" for i, c in enumerate(K.lattice_centroids()))

NEAREST_CTE = f"""
lattice(cluster_id, cx, cy, cz) AS (VALUES {_LATTICE}),
dists AS (SELECT p.point_id, p.features, l.cluster_id,
                 ((p.features[1] - l.cx) * (p.features[1] - l.cx) + (p.features[2] - l.cy) * (p.features[2] - l.cy))
                 + (p.features[3] - l.cz) * (p.features[3] - l.cz) AS d
          FROM points p, lattice l),
nearest AS (SELECT point_id, features, CAST(cluster_id AS INTEGER) AS cluster_id, d AS sq_dist FROM dists
            QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY d, cluster_id) = 1)"""

ASSIGN_NEAREST_SQL = f"WITH {NEAREST_CTE} SELECT point_id, cluster_id, sq_dist FROM nearest"
UPDATE_CENTROIDS_SQL = (f"WITH {NEAREST_CTE} SELECT CAST(l.cluster_id AS INTEGER) AS cluster_id, count(n.point_id) AS n_points, "
                        "coalesce(avg(n.features[1]), l.cx) AS x, coalesce(avg(n.features[2]), l.cy) AS y, "
                        "coalesce(avg(n.features[3]), l.cz) AS z FROM lattice l LEFT JOIN nearest n USING (cluster_id) "
                        "GROUP BY l.cluster_id, l.cx, l.cy, l.cz")
QUANTIZATION_SNR_SQL = (f"WITH {NEAREST_CTE} SELECT sum(sqrt((features[1] * features[1] + features[2] * features[2]) "
                        "+ features[3] * features[3])) / nullif(sum(sqrt(sq_dist)), 0) AS snr, count(*) AS n_points "
                        "FROM nearest")

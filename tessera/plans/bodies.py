"""Queries over ``bodies``: bounds, grid bins, the centroid pyramid, a density raster and outlier removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import spatial as SP
from tessera.tables import read_table


def _bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bodies")


def bounding_box(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.bounding_box(_bodies(spark, base_dir))


def grid_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.grid_bins(_bodies(spark, base_dir), 8)


def centroid_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.centroid_pyramid(_bodies(spark, base_dir), 4)


def density_raster(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.density_raster(_bodies(spark, base_dir), 200)


def density_raster_viewport(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fixed region of the bodies' plane as an image of 1024 x 600 pixels."""
    return SP.density_viewport(_bodies(spark, base_dir), (-2200, -1600), (350, 350), 1024, 600)


def drop_receding_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.drop_receding_outliers(_bodies(spark, base_dir), 8)


BOX_CTE = """
box AS (SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
               greatest(max(x) - min(x), max(y) - min(y)) AS extent FROM bodies),
fine AS (SELECT b.*, box.min_x, box.min_y, box.extent, CASE WHEN extent = 0 THEN 0 ELSE CAST(least(7, floor((b.x - min_x) / (extent / 8))) AS INTEGER) END AS fx,
                CASE WHEN extent = 0 THEN 0 ELSE CAST(least(7, floor((b.y - min_y) / (extent / 8))) AS INTEGER) END AS fy
         FROM bodies b, box)"""

BOUNDING_BOX_SQL = ("WITH " + BOX_CTE + " SELECT min_x, max_x, min_y, max_y, max_x - min_x AS width, max_y - min_y AS height, "
                    "(min_x + max_x) / 2 AS center_x, (min_y + max_y) / 2 AS center_y, extent FROM box")

GRID_BINS_SQL = ("WITH " + BOX_CTE + " SELECT fx AS cell_x, fy AS cell_y, count(*) AS n, sum(mass) AS mass, "
                 "CASE WHEN sum(mass) = 0 THEN any_value(min_x) + (fx + 0.5) * (any_value(extent) / 8) "
                 "ELSE sum(mass * x) / sum(mass) END AS cx, "
                 "CASE WHEN sum(mass) = 0 THEN any_value(min_y) + (fy + 0.5) * (any_value(extent) / 8) "
                 "ELSE sum(mass * y) / sum(mass) END AS cy FROM fine GROUP BY fx, fy")

CENTROID_PYRAMID_SQL = ("WITH " + BOX_CTE + ", levels AS (SELECT unnest(range(4)) AS level), "
                        "lv AS (SELECT CAST(l.level AS INTEGER) AS level, f.fx >> (3 - l.level) AS cell_x, "
                        "f.fy >> (3 - l.level) AS cell_y, f.* EXCLUDE (fx, fy) FROM fine f, levels l) "
                        "SELECT level, CAST(cell_x AS INTEGER) AS cell_x, CAST(cell_y AS INTEGER) AS cell_y, count(*) AS n, "
                        "sum(mass) AS mass, CASE WHEN sum(mass) = 0 THEN any_value(min_x) + (cell_x + 0.5) * "
                        "(any_value(extent) / (1 << level)) ELSE sum(mass * x) / sum(mass) END AS cx, "
                        "CASE WHEN sum(mass) = 0 THEN any_value(min_y) + (cell_y + 0.5) * (any_value(extent) / (1 << level)) "
                        "ELSE sum(mass * y) / sum(mass) END AS cy FROM lv GROUP BY level, cell_x, cell_y")

DENSITY_RASTER_SQL = ("WITH " + BOX_CTE + ", px AS (SELECT CASE WHEN extent = 0 THEN 0 ELSE "
                      "CAST(least(199, floor((b.x - min_x) / extent * 200)) AS INTEGER) END AS px, CASE WHEN extent = 0 "
                      "THEN 0 ELSE CAST(least(199, floor((b.y - min_y) / extent * 200)) AS INTEGER) END AS py "
                      "FROM bodies b, box) SELECT px, py, count(*) AS n, CAST(least(255, 70 + 50 * count(*)) AS INTEGER) "
                      "AS intensity FROM px GROUP BY px, py")

DENSITY_RASTER_VIEWPORT_SQL = """
WITH px AS (SELECT trunc((x + 2200) / 2550 * 1024) AS px, trunc((y + 1600) / 1950 * 600) AS py FROM bodies)
SELECT CAST(px AS INTEGER) AS px, CAST(py AS INTEGER) AS py, count(*) AS n, CAST(least(255, 70 + 50 * count(*)) AS INTEGER) AS intensity
FROM px WHERE px BETWEEN 0 AND 1023 AND py BETWEEN 0 AND 599 GROUP BY ALL"""

DROP_RECEDING_OUTLIERS_SQL = ("WITH " + BOX_CTE + ", com AS (SELECT sum(mass) AS m, sum(mass * x) / sum(mass) AS mx, "
                              "sum(mass * y) / sum(mass) AS my FROM bodies), "
                              "t AS (SELECT f.*, com.*, sqrt((mx - f.x) * (mx - f.x) + (my - f.y) * (my - f.y)) "
                              "AS d FROM fine f, box, com) "
                              "SELECT body_id, mass, x, y, vx, vy FROM t WHERE NOT coalesce((fx IN (0, 7) OR fy IN (0, 7)) "
                              "AND d > 0.5 * extent AND (vx * (mx - x) + vy * (my - y)) / d < 0 "
                              "AND -((vx * (mx - x) + vy * (my - y)) / d) > 2 * sqrt(200 * m / d), false)")

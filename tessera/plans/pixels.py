"""Queries over ``pixels``: channel layouts, box blur, palette seeds and colour quantization."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import raster as R
from tessera.operators.palettes import fit_palettes, palette_entries
from tessera.session import output_dir
from tessera.sources.images import write_png_files
from tessera.tables import read_table

RADIUS = 3
PALETTE = 32
TARGET_SNR = 40.0


def _pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pixels")


def unpack_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.unpack_channels(_pixels(spark, base_dir))


def pack_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.pack_channels(_pixels(spark, base_dir))


def box_blur(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.box_blur(_pixels(spark, base_dir), RADIUS)


def seed_stride(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.seed_stride(_pixels(spark, base_dir), PALETTE)


def seed_by_density(spark: SparkSession, base_dir: str) -> DataFrame:
    px = _pixels(spark, base_dir)
    seeds = R.seed_by_density(px, PALETTE)
    R.require_seeds(px, seeds)
    return seeds


def image_blur_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blur every image (radius 3), store the blurred pixels, write one PNG per image and
    return per-image width, height and blurred channel sums."""
    out = out_dir or output_dir(spark, "image_blur")
    R.box_blur(_pixels(spark, base_dir), RADIUS).write.mode("overwrite").parquet(f"{out}/blurred")
    blurred = spark.read.parquet(f"{out}/blurred")
    write_png_files(blurred, f"{out}/png").write.mode("overwrite").parquet(f"{out}/files")
    return R.image_sums(blurred)


def color_quantization_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a 32-colour palette per image from strided seeds, recolour every pixel, write the
    palettes, the recoloured pixels and one PNG per image; return the recoloured pixels."""
    out = out_dir or output_dir(spark, "color_quantization")
    px = _pixels(spark, base_dir)
    seeds = R.seed_stride(px, PALETTE).withColumn("seeding", F.lit("stride"))
    fit_palettes(px, seeds).write.mode("overwrite").parquet(f"{out}/palettes")
    palettes = spark.read.parquet(f"{out}/palettes")
    R.recolour(px, palettes, PALETTE).write.mode("overwrite").parquet(f"{out}/recoloured")
    recoloured = spark.read.parquet(f"{out}/recoloured")
    write_png_files(recoloured, f"{out}/png", packed_col="argb", layout="argb").write.mode("overwrite") \
        .parquet(f"{out}/files")
    return recoloured


def palette_choice_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a 32-colour palette to every image from three kinds of seeds, write the entries of all palettes,
    and report after how many rounds each reached a signal-to-noise ratio of 40, if it did."""
    out = out_dir or output_dir(spark, "palette_choice")
    px = _pixels(spark, base_dir)
    kinds = {"stride": R.seed_stride(px, PALETTE), "density": R.seed_by_density(px, PALETTE), "lattice": R.lattice_seeds(px)}
    seeds = [s.select("image_id", F.lit(kind).alias("seeding"), "seed_no", "r", "g", "b") for kind, s in kinds.items()]
    fitted = fit_palettes(px, reduce(DataFrame.unionByName, seeds), target_snr=TARGET_SNR)
    palette_entries(fitted).write.mode("overwrite").parquet(f"{out}/palettes")
    return fitted.select("image_id", "seeding", F.when(F.col("reached"), F.col("rounds")).alias("rounds"), "snr")


CHANNELS_CTE = """
ch AS (SELECT image_id, x, y, rgba,
              CAST((rgba >> 24) & 255 AS INTEGER) AS r, CAST((rgba >> 16) & 255 AS INTEGER) AS g,
              CAST((rgba >> 8) & 255 AS INTEGER) AS b, CAST(rgba & 255 AS INTEGER) AS a FROM pixels)"""

UNPACK_CHANNELS_SQL = f"WITH {CHANNELS_CTE} SELECT image_id, x, y, r, g, b, a FROM ch"
PACK_CHANNELS_SQL = (f"WITH {CHANNELS_CTE} SELECT image_id, x, y, "
                     "CAST(CASE WHEN a >= 128 THEN (CAST(a AS BIGINT) << 24) - 4294967296 ELSE CAST(a AS BIGINT) << 24 END "
                     "+ (r << 16) + (g << 8) + b AS INTEGER) AS argb, r / 256.0 AS rf, g / 256.0 AS gf, b / 256.0 AS bf FROM ch")
BLUR_CTE = f"""{CHANNELS_CTE},
blur AS (SELECT p.image_id, p.x, p.y, CAST(trunc(sum(q.r) / count(*)) AS BIGINT) AS r,
                CAST(trunc(sum(q.g) / count(*)) AS BIGINT) AS g, CAST(trunc(sum(q.b) / count(*)) AS BIGINT) AS b,
                CAST(trunc(sum(q.a) / count(*)) AS BIGINT) AS a
         FROM ch p JOIN ch q ON q.image_id = p.image_id AND q.x BETWEEN p.x - 3 AND p.x + 3
                            AND q.y BETWEEN p.y - 3 AND p.y + 3
         GROUP BY p.image_id, p.x, p.y)"""
BOX_BLUR_SQL = (f"WITH {BLUR_CTE} SELECT image_id, x, y, CAST(CASE WHEN r >= 128 THEN (r << 24) - 4294967296 "
                "ELSE r << 24 END + (g << 16) + (b << 8) + a AS INTEGER) AS rgba FROM blur")
IMAGE_BLUR_JOB_SQL = (f"WITH {BLUR_CTE} SELECT image_id, CAST(max(x) + 1 AS INTEGER) AS width, "
                      "CAST(max(y) + 1 AS INTEGER) AS height, CAST(sum(r) AS BIGINT) AS sum_r, CAST(sum(g) AS BIGINT) "
                      "AS sum_g, CAST(sum(b) AS BIGINT) AS sum_b, CAST(sum(a) AS BIGINT) AS sum_a FROM blur GROUP BY image_id")
SEED_STRIDE_SQL = (f"WITH {CHANNELS_CTE}, shape AS (SELECT image_id, count(*) AS n, max(y) + 1 AS h FROM pixels "
                   "GROUP BY image_id), seeds AS (SELECT image_id, n, h, unnest(range(32)) AS s FROM shape) "
                   "SELECT c.image_id, CAST(s.s AS INTEGER) AS seed_no, c.x, c.y, c.r, c.g, c.b FROM seeds s "
                   "JOIN ch c ON c.image_id = s.image_id AND c.x * s.h + c.y = s.s * (s.n // 32)")

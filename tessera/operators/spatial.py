"""Spatial aggregates over weighted moving points: bounds, grid bins, a centroid pyramid,
a density raster and the removal of receding outliers.

The bounding box is one global aggregate (one row of numbers, partially aggregated per
task); it is computed once and its values enter the plans as literals, so no join is
needed and the points are scanned once more, not once per use.  Cells are then
plain integer keys: the finest level is aggregated once (partial aggregates before the
shuffle) and coarser levels are rolled up from the finest cells, never from the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounding_box(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: min/max of x and y, width, height, centre and extent = max(width, height)."""
    b = df.agg(F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min(y).alias("min_y"), F.max(y).alias("max_y"))
    return b.select(
        "min_x", "max_x", "min_y", "max_y",
        (F.col("max_x") - F.col("min_x")).alias("width"), (F.col("max_y") - F.col("min_y")).alias("height"),
        ((F.col("min_x") + F.col("max_x")) / 2).alias("center_x"), ((F.col("min_y") + F.col("max_y")) / 2).alias("center_y"),
        F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")).alias("extent"))


def scalars(one_row: DataFrame, names: list[str]) -> dict[str, Column]:
    """The values of a one-row aggregate, computed once, as literal columns."""
    row = one_row.select(*names).first()
    return {n: F.lit(row[n]).cast("double") for n in names}


def cell_index(v: Column, lo: Column, extent: Column, p: int) -> Column:
    """min(p - 1, floor((v - lo) / (extent / p))); 0 when the extent is 0."""
    side = extent / F.lit(p)
    idx = F.floor((v - lo) / side)
    return F.when(extent == 0, F.lit(0)).otherwise(F.least(F.lit(p - 1).cast("long"), idx)).cast("int")


def _finish(sums: DataFrame, keys: list[str], side: Column, min_x: Column, min_y: Column) -> DataFrame:
    """Weighted centroid from sums; a cell of zero total mass reports its geometric centre."""
    cx = F.when(F.col("mass") == 0, min_x + (F.col("cell_x") + 0.5) * side).otherwise(F.col("_mx") / F.col("mass"))
    cy = F.when(F.col("mass") == 0, min_y + (F.col("cell_y") + 0.5) * side).otherwise(F.col("_my") / F.col("mass"))
    return sums.select(*keys, "n", "mass", cx.alias("cx"), cy.alias("cy"))


def grid_bins(df: DataFrame, p: int = 8, mass: str = "mass", x: str = "x", y: str = "y") -> DataFrame:
    """Per occupied cell of a p x p grid over the bounding square: n, mass, weighted centroid."""
    b = scalars(bounding_box(df, x, y), ["min_x", "min_y", "extent"])
    e = b["extent"]
    cells = df.select(cell_index(F.col(x), b["min_x"], e, p).alias("cell_x"),
                      cell_index(F.col(y), b["min_y"], e, p).alias("cell_y"),
                      F.col(mass).alias("_m"), (F.col(mass) * F.col(x)).alias("_wx"), (F.col(mass) * F.col(y)).alias("_wy"))
    sums = cells.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("n"), F.sum("_m").alias("mass"), F.sum("_wx").alias("_mx"), F.sum("_wy").alias("_my"))
    return _finish(sums, ["cell_x", "cell_y"], e / p, b["min_x"], b["min_y"])


def centroid_pyramid(df: DataFrame, levels: int = 4, mass: str = "mass", x: str = "x", y: str = "y") -> DataFrame:
    """Count, mass and weighted centroid per occupied cell at zoom levels 0..levels-1.

    Level L has 2^L x 2^L cells; a point's cell at level L is its finest cell shifted
    right by (levels - 1 - L), so cells are half-open at every level.
    """
    top = levels - 1
    p = 1 << top
    b = scalars(bounding_box(df, x, y), ["min_x", "min_y", "extent"])
    e = b["extent"]
    finest = df.select(cell_index(F.col(x), b["min_x"], e, p).alias("fx"),
                       cell_index(F.col(y), b["min_y"], e, p).alias("fy"),
                       F.col(mass).alias("_m"), (F.col(mass) * F.col(x)).alias("_wx"), (F.col(mass) * F.col(y)).alias("_wy"))
    fine = finest.groupBy("fx", "fy").agg(
        F.count("*").alias("n"), F.sum("_m").alias("_m"), F.sum("_wx").alias("_wx"), F.sum("_wy").alias("_wy"))
    lv = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")
    per_level = fine.select(lv, "*").select(
        "level", F.call_function("shiftright", F.col("fx"), F.lit(top) - F.col("level")).alias("cell_x"),
        F.call_function("shiftright", F.col("fy"), F.lit(top) - F.col("level")).alias("cell_y"), "n", "_m", "_wx", "_wy")
    sums = per_level.groupBy("level", "cell_x", "cell_y").agg(
        F.sum("n").alias("n"), F.sum("_m").alias("mass"), F.sum("_wx").alias("_mx"), F.sum("_wy").alias("_my"))
    side = e / F.call_function("shiftleft", F.lit(1), F.col("level"))
    out = _finish(sums, ["level", "cell_x", "cell_y"], side, b["min_x"], b["min_y"])
    return out.select(F.col("level").cast("int"), F.col("cell_x").cast("int"), F.col("cell_y").cast("int"),
                      F.col("n").cast("long"), "mass", "cx", "cy")


def density_raster(df: DataFrame, size: int = 200, x: str = "x", y: str = "y") -> DataFrame:
    """A size x size histogram of positions over the bounding square: px, py, n, intensity."""
    b = scalars(bounding_box(df, x, y), ["min_x", "min_y", "extent"])
    e = b["extent"]

    def pix(v: str, lo: str) -> Column:
        idx = F.floor((F.col(v) - b[lo]) / e * F.lit(size))
        return F.when(e == 0, F.lit(0)).otherwise(F.least(F.lit(size - 1).cast("long"), idx)).cast("int")

    return _intensities(df.select(pix(x, "min_x").alias("px"), pix(y, "min_y").alias("py")))


def density_viewport(df: DataFrame, low: tuple[float, float], high: tuple[float, float], width: int, height: int,
                     x: str = "x", y: str = "y") -> DataFrame:
    """A width x height histogram of the positions inside a viewport: px, py, n, intensity.

    ``low`` is the corner of the smallest coordinates and ``high``, which is outside, that of the
    largest.  Pixels are truncated toward zero, so the first ones reach one pixel beyond ``low``.
    """

    def pix(v: str, axis: int, size: int) -> Column:
        return (F.col(v) - F.lit(float(low[axis]))) / F.lit(float(high[axis] - low[axis])) * F.lit(size)

    places = df.select(pix(x, 0, width).alias("px"), pix(y, 1, height).alias("py"))
    inside = (F.col("px") > -1) & (F.col("px") < width) & (F.col("py") > -1) & (F.col("py") < height)
    return _intensities(places.where(inside).select(F.col("px").cast("int"), F.col("py").cast("int")))


def _intensities(pixels: DataFrame) -> DataFrame:
    """Count the rows of each pixel; more of them are brighter."""
    counts = pixels.groupBy("px", "py").count()
    return counts.select("px", "py", F.col("count").alias("n"),
                         F.least(F.lit(255), F.lit(70) + F.lit(50) * F.col("count")).cast("int").alias("intensity"))


def drop_receding_outliers(df: DataFrame, p: int = 8, speed_factor: float = 2.0, mass_scale: float = 100.0,
                           mass: str = "mass", x: str = "x", y: str = "y", vx: str = "vx", vy: str = "vy") -> DataFrame:
    """Remove points in a border cell of the p x p grid that are farther than half the extent from
    the centre of mass and recede from it faster than ``speed_factor * sqrt(2 * mass_scale * M / d)``."""
    stats = df.agg(F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min(y).alias("min_y"), F.max(y).alias("max_y"),
                   F.sum(mass).alias("_M"), F.sum(F.col(mass) * F.col(x)).alias("_sx"),
                   F.sum(F.col(mass) * F.col(y)).alias("_sy")).select(
        "min_x", "min_y", F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")).alias("extent"),
        "_M", F.try_divide("_sx", "_M").alias("_cx"), F.try_divide("_sy", "_M").alias("_cy"))
    b = scalars(stats, ["min_x", "min_y", "extent", "_M", "_cx", "_cy"])
    e = b["extent"]
    cx_, cy_ = cell_index(F.col(x), b["min_x"], e, p), cell_index(F.col(y), b["min_y"], e, p)
    border = cx_.isin(0, p - 1) | cy_.isin(0, p - 1)
    dx, dy = b["_cx"] - F.col(x), b["_cy"] - F.col(y)
    dist = F.sqrt(dx * dx + dy * dy)
    v = F.try_divide(F.col(vx) * dx + F.col(vy) * dy, dist)
    limit = F.lit(speed_factor) * F.sqrt(F.try_divide(F.lit(2 * mass_scale) * b["_M"], dist))
    outlier = border & (dist > F.lit(0.5) * e) & (v < 0) & (-v > limit)
    return df.where(~F.coalesce(outlier, F.lit(False)))

"""Raster operators over dense pixel tables (image_id, x, y, packed colour).

The box blur is separable: a horizontal window (partitioned by image and row) sums each
channel and the pixel count over |x' - x| <= r, then a vertical window (by image and
column) sums those over |y' - y| <= r.  The clipped box's sum and count come out exactly,
and there is a single integer division at the end.  Rows of one image are spread over
many tasks, so image size never bounds a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.pixels import clamp_channel, pack_argb, pack_rgba, unpack_rgba

CHANNELS = ("r", "g", "b", "a")


def unpack_channels(pixels: DataFrame, packed: str = "rgba") -> DataFrame:
    ch = unpack_rgba(F.col(packed))
    return pixels.select("image_id", "x", "y", *[ch[c].alias(c) for c in CHANNELS])


def pack_channels(pixels: DataFrame, packed: str = "rgba") -> DataFrame:
    """RGBA to ARGB, plus the colour channels as fractions of 256."""
    ch = unpack_rgba(F.col(packed))
    return pixels.select("image_id", "x", "y", pack_argb(ch["a"], ch["r"], ch["g"], ch["b"]).alias("argb"),
                         *[(ch[c] / F.lit(256.0)).alias(f"{c}f") for c in ("r", "g", "b")])


def box_blur(pixels: DataFrame, radius: int, packed: str = "rgba") -> DataFrame:
    """Per-channel mean over the (2r+1)^2 box clipped to the image, truncated; repacked as RGBA."""
    if radius == 0:
        return pixels.select("image_id", "x", "y", packed)
    ch = unpack_rgba(F.col(packed))
    base = pixels.select("image_id", "x", "y", *[ch[c].cast("long").alias(c) for c in CHANNELS])
    row = Window.partitionBy("image_id", "y").orderBy("x").rangeBetween(-radius, radius)
    col = Window.partitionBy("image_id", "x").orderBy("y").rangeBetween(-radius, radius)
    horiz = base.select("image_id", "x", "y", *[F.sum(c).over(row).alias(c) for c in CHANNELS],
                        F.count("*").over(row).alias("_n"))
    vert = horiz.select("image_id", "x", "y", *[F.sum(c).over(col).alias(c) for c in CHANNELS],
                        F.sum("_n").over(col).alias("_n"))
    mean = {c: (F.col(c) / F.col("_n")).cast("long") for c in CHANNELS}
    return vert.select("image_id", "x", "y", pack_rgba(mean["r"], mean["g"], mean["b"], mean["a"]).alias(packed))


def image_sums(pixels: DataFrame, packed: str = "rgba") -> DataFrame:
    """Per image: width, height and the sums of each channel."""
    ch = unpack_rgba(F.col(packed))
    return pixels.groupBy("image_id").agg(
        (F.max("x") + 1).cast("int").alias("width"), (F.max("y") + 1).cast("int").alias("height"),
        *[F.sum(ch[c]).cast("long").alias(f"sum_{c}") for c in CHANNELS])


def _image_shape(pixels: DataFrame) -> DataFrame:
    return pixels.groupBy("image_id").agg(F.count("*").alias("_n"), (F.max("y") + 1).alias("_h"))


def with_position(pixels: DataFrame) -> DataFrame:
    """Pixels with ``_n`` (pixels in the image) and ``_p`` = x * height + y (order by x, then y)."""
    shape = _image_shape(pixels)
    return pixels.join(shape, "image_id").withColumn("_p", F.col("x") * F.col("_h") + F.col("y"))


def seed_stride(pixels: DataFrame, k: int = 32, packed: str = "rgba") -> DataFrame:
    """k seeds per image: the pixels at positions s * (n div k), s = 0..k-1, in (x, y) order."""
    p = with_position(pixels)
    step = F.floor(F.col("_n").cast("long") / F.lit(k))
    # seed numbers served by this pixel: s with s * step = p (every s when step is 0)
    seeds = F.when(step == 0, F.when(F.col("_p") == 0, F.sequence(F.lit(0), F.lit(k - 1))))\
        .when((F.col("_p") % step == 0) & (F.col("_p") / step < k), F.array((F.col("_p") / step).cast("int")))
    ch = unpack_rgba(F.col(packed))
    return p.where(seeds.isNotNull()).select(
        "image_id", F.explode(seeds).alias("seed_no"), "x", "y", ch["r"].alias("r"), ch["g"].alias("g"),
        ch["b"].alias("b")).select("image_id", F.col("seed_no").cast("int"), "x", "y", "r", "g", "b")


# Colour cells for density seeding: 8 steps of 32 per channel, with closed bounds
# [c / 255, (c + 32) / 255] on the channel value / 256.
CELL_STEP, CELL_STEPS = 32, 8


def _cells_of(v: Column) -> Column:
    t = v / F.lit(256.0)
    return F.filter(F.sequence(F.lit(0), F.lit(CELL_STEPS - 1)),
                    lambda i: (t >= i * CELL_STEP / F.lit(255.0)) & (t <= (i * CELL_STEP + CELL_STEP) / F.lit(255.0)))


def seed_by_density(pixels: DataFrame, k: int = 32, packed: str = "rgba") -> DataFrame:
    """k seeds per image drawn in proportion to how many pixels fall in each of 512 colour cells.

    A cell holding m pixels of the image's n gives cnt = m * 3k div n candidates, at stride
    m div cnt through its pixels in (x, y) order.  Candidates are ordered by cell, then
    stride position, and thinned to the positions floor(i * M / k), i = 0..k-1, of the M
    candidates.  An image with no candidate raises an error.
    """
    ch = unpack_rgba(F.col(packed))
    p = with_position(pixels).select("image_id", "x", "y", "_p", "_n", ch["r"].alias("r"), ch["g"].alias("g"),
                                     ch["b"].alias("b"))
    cells = p.select("*", F.explode(_cells_of(F.col("r"))).alias("_cr")) \
        .select("*", F.explode(_cells_of(F.col("g"))).alias("_cg")) \
        .select("*", F.explode(_cells_of(F.col("b"))).alias("_cb")) \
        .withColumn("_cell", F.col("_cr") * 64 + F.col("_cg") * 8 + F.col("_cb"))
    in_cell = Window.partitionBy("image_id", "_cell")
    ranked = cells.select("*", F.count("*").over(in_cell).alias("_m"),
                          (F.row_number().over(in_cell.orderBy("_p")) - 1).alias("_i"))
    cnt = (F.col("_m") * 3 * k / F.col("_n")).cast("long")
    d = (F.col("_m") / cnt).cast("long")
    # stride positions served by this pixel: idx with d * idx = _i and idx < cnt (all idx at _i = 0 when d is 0)
    idx = (F.when(cnt < 1, F.lit(None))
           .when(d == 0, F.when(F.col("_i") == 0, F.sequence(F.lit(0).cast("long"), cnt - 1)))
           .when((F.col("_i") % d == 0) & (F.col("_i") / d < cnt), F.array((F.col("_i") / d).cast("long"))))
    cand = ranked.where(idx.isNotNull()).select("*", F.explode(idx).alias("_idx"))
    per_image = Window.partitionBy("image_id")
    numbered = cand.select("image_id", "x", "y", "r", "g", "b",
                           (F.row_number().over(per_image.orderBy("_cell", "_idx")) - 1).alias("_j"),
                           F.count("*").over(per_image).alias("_M"))
    picks = numbered.select("image_id", "_M").distinct().select(
        "image_id", "_M", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("seed_no"))
    picks = picks.withColumn("_j", (F.col("seed_no") * (F.col("_M") / F.lit(float(k)))).cast("long"))
    seeds = picks.join(numbered.drop("_M"), ["image_id", "_j"]).select(
        "image_id", F.col("seed_no").cast("int"), "x", "y", "r", "g", "b")
    return seeds


def require_seeds(pixels: DataFrame, seeds: DataFrame) -> None:
    """Raise ``ValueError`` if some image of ``pixels`` has no seed (fetches at most one id)."""
    missing = pixels.select("image_id").distinct().join(seeds.select("image_id").distinct(), "image_id", "left_anti")
    first = missing.limit(1).collect()
    if first:
        raise ValueError(f"image {first[0]['image_id']} has no seed candidate")


def lattice_seeds(pixels: DataFrame) -> DataFrame:
    """The same 32 seeds for every image: four levels of red and green and two of blue."""
    at = F.col("seed_no")
    levels = {"r": 64 * F.floor(at / 8), "g": 64 * (F.floor(at / 2) % 4), "b": 128 * (at % 2)}
    return (pixels.select("image_id").distinct().select("image_id", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("seed_no"))
            .select("image_id", "seed_no", *[c.cast("int").alias(n) for n, c in levels.items()]))


def _nearest(palette: Column, r: Column, g: Column, b: Column, k: int) -> Column:
    """``(d, entry)``: the squared distance to the nearest palette entry, ties to the lowest."""
    terms = []
    for i in range(k):
        dr, dg, db = (c - palette[3 * i + at] for at, c in enumerate((r, g, b)))
        terms.append(F.struct(((dr * dr + dg * dg) + db * db).alias("d"), F.lit(i).alias("entry")))
    return F.least(*terms) if k > 1 else terms[0]


def recolour(pixels: DataFrame, palettes: DataFrame, k: int, packed: str = "rgba") -> DataFrame:
    """Map each pixel to its nearest entry of its image's ``palette`` (ties: lowest entry) and pack it as opaque ARGB."""
    ch = unpack_rgba(F.col(packed))
    j = pixels.join(palettes.select("image_id", "palette"), "image_id")
    near = _nearest(F.col("palette"), *[ch[c] / 256.0 for c in "rgb"], k)
    with_entry = j.select("image_id", "x", "y", "palette", near["entry"].alias("entry"))
    argb = pack_argb(F.lit(255), *[clamp_channel(F.get("palette", 3 * F.col("entry") + at)) for at in range(3)])
    return with_entry.select("image_id", "x", "y", "entry", argb.alias("argb"))

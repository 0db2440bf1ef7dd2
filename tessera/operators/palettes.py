"""Palettes for colour quantization by Lloyd's algorithm.

An image is cut into at most sixteen chunks of distinct colours with their counts.  Up to a million colours are
fitted in one task, a palette at a time.  Images with more are spread over many tasks: in a round every chunk adds
up its colours by nearest palette entry, and the sums of an image's chunks move the entries.  Each palette stops by itself.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.functions.pixels import unpack_rgba
from tessera.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy

ROUNDS_PER_JOB = 5
IMAGE_COLOURS = 1 << 20
COLOURS_PER_TASK = 1 << 15
COLOURS_AT_ONCE = 1 << 12
ROUNDING = 1e-9
STATE = "palette array<double>, rounds int, snr double, reached boolean, done boolean"


def colour_chunks(pixels: DataFrame, packed: str) -> DataFrame:
    """``(image_id, r, g, b, w)`` with arrays of up to 2 ** 20 distinct colours and their counts."""
    ch = unpack_rgba(F.col(packed))
    counted = pixels.groupBy("image_id", *[ch[c].alias(c) for c in "rgb"]).agg(F.count("*").alias("w"))
    return (counted.groupBy("image_id", F.shiftright("r", 4)).agg(F.sort_array(F.collect_list(F.struct("r", "g", "b", "w"))).alias("c"))
            .select("image_id", *[F.col(f"c.{c}").alias(c) for c in "rgbw"]))


class Colours:
    """Weighted colours that remember their nearest palette entry and how near any other can be by now.

    Entries move less and less, so after a few rounds most colours need only the distance to their own.
    """

    def __init__(self, channels: list[np.ndarray], weights: np.ndarray) -> None:
        self.at = [c / 256.0 for c in channels]
        self.totals = [weights, *(weights * c for c in channels)]
        self.signal = weights @ np.sqrt(sum(c * c for c in self.at))
        self.nearest, self.others = np.zeros(len(weights), np.int64), np.full(len(weights), -1.0)
        self.palette = None

    def entry_sums(self, palette: np.ndarray) -> np.ndarray:
        """Count and channel sums per entry of the colours nearest to it, then the colours' summed norms and distances."""
        if self.palette is not None:
            self.others -= np.sqrt(((palette - self.palette) ** 2).sum(axis=1).max())
        self.palette = palette
        dr, dg, db = (c - e[self.nearest] for c, e in zip(self.at, palette.T, strict=True))
        distance = np.sqrt((dr * dr + dg * dg) + db * db)
        unsure = np.flatnonzero(distance >= self.others - ROUNDING)
        for start in range(0, len(unsure), COLOURS_AT_ONCE):
            some = unsure[start:start + COLOURS_AT_ONCE]
            dr, dg, db = (c[some, None] - e for c, e in zip(self.at, palette.T, strict=True))
            squares = (dr * dr + dg * dg) + db * db
            best, row = squares.argmin(axis=1), np.arange(len(some))
            self.nearest[some], distance[some] = best, np.sqrt(squares[row, best])
            squares[row, best] = np.inf
            self.others[some] = np.sqrt(squares.min(axis=1))
        sums = [np.bincount(self.nearest, t, len(palette)) for t in self.totals]  # whole numbers, so the order of addition is no matter
        return np.concatenate([*sums, (self.signal, self.totals[0] @ distance)])


@F.pandas_udf(ArrayType(DoubleType()))
def chunk_sums(r: pd.Series, g: pd.Series, b: pd.Series, w: pd.Series, palette: pd.Series) -> pd.Series:
    return pd.Series([Colours([np.asarray(x, float) for x in c[:3]], np.asarray(c[3], float)).entry_sums(np.reshape(c[4], (-1, 3)))
                      for c in zip(r, g, b, w, palette, strict=True)])


def moved(palette: np.ndarray, rounds: int, sums: np.ndarray, number: int, eta: float, target: float | None, max_rounds: int) -> tuple:
    """The state of a palette after round ``number``.

    The sums also measure the palette before it moves, so a target ratio is checked one round later.
    """
    *total, signal, noise = sums
    snr = signal / noise if noise else None
    good = target is not None and (snr is None or snr >= target)
    if number > max_rounds or good and number > 1:
        return palette, rounds, snr, good, True
    n, *channels = np.reshape(total, (4, -1))
    before = np.reshape(palette, (-1, 3))
    means = np.stack(channels, axis=1) / np.maximum(n, 1)[:, None] / 256.0
    after = np.where(n[:, None] > 0, means, before)
    still = bool((((after - before) ** 2).sum(axis=1) <= eta).all())
    return after.ravel(), number, snr, good and still, still or target is None and number == max_rounds


def after_round(number: int, eta: float, target: float | None, max_rounds: int):
    """Move each palette that is not done by the sums of its image's chunks."""

    @F.pandas_udf(STATE)
    def move(state: pd.DataFrame, sums: pd.Series) -> pd.DataFrame:
        rows = [tuple(old) if old.done else moved(old.palette, old.rounds, np.sum(np.stack(list(parts)), axis=0), number, eta, target, max_rounds)
                for old, parts in zip(state.itertuples(index=False), sums, strict=True)]
        return pd.DataFrame(rows, columns=["palette", "rounds", "snr", "reached", "done"])

    return move


def all_rounds(eta: float, target: float | None, max_rounds: int):
    """Fit one palette to all chunks of its image."""

    def fit(chunks: pd.DataFrame) -> pd.DataFrame:
        *channels, weights = (np.concatenate(chunks[c].tolist()).astype(float) for c in "rgbw")
        colours, number = Colours(channels, weights), 0
        state = chunks.palette.iloc[0], 0, None, False, False
        while not state[-1]:
            number += 1
            state = moved(*state[:2], colours.entry_sums(np.reshape(state[0], (-1, 3))), number, eta, target, max_rounds)
        return pd.DataFrame([(chunks.image_id.iloc[0], chunks.seeding.iloc[0], *state)],
                            columns=["image_id", "seeding", "palette", "rounds", "snr", "reached", "done"])

    return fit


def fit_palettes(pixels: DataFrame, seeds: DataFrame, eta: float = 0.01, target_snr: float | None = None, max_rounds: int = 100,
                 packed: str = "rgba") -> DataFrame:
    """A palette per image and kind of seeds: ``image_id, seeding, palette, rounds, snr, reached``.

    ``seeds`` has ``image_id, seeding, seed_no, r, g, b``.  ``palette`` holds red, green and blue of one entry after
    the other, as fractions of 256.  Without ``target_snr`` a palette is done after the first round in which no
    entry's squared shift is above ``eta``.  With it, a palette is done after the first round whose
    signal-to-noise ratio reaches the target (``reached``), or when it no longer changes; ``snr`` is the ratio
    of the returned palette, null if it holds every colour exactly.
    """
    colours = materialize(colour_chunks(pixels, packed), "colours")
    entry = F.struct("seed_no", F.array(*[F.col(c) / 256.0 for c in "rgb"]).alias("e"))
    state = (seeds.groupBy("image_id", "seeding").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
             .select("image_id", "seeding", F.flatten("entries.e").alias("palette"), F.lit(0).alias("rounds"),
                     F.lit(None).cast("double").alias("snr"), F.lit(False).alias("reached"), F.lit(False).alias("done")))
    eta, passes = (eta, max_rounds) if target_snr is None else (0.0, max_rounds + 1)
    sizes = colours.groupBy("image_id").agg(F.sum(F.size("w")).alias("n"))
    state = materialize(state.join(sizes, "image_id"), "palettes")
    in_one = F.col("n") <= IMAGE_COLOURS
    work, spread = state.agg(F.sum(F.when(in_one, F.col("n"))), F.count_if(~in_one)).first()
    whole = (colours.join(state.where(in_one).select("image_id", "seeding", "palette"), "image_id")
             .repartition((work or 0) // COLOURS_PER_TASK + 1, "image_id", "seeding").groupBy("image_id", "seeding")
             .applyInPandas(all_rounds(eta, target_snr, max_rounds), f"image_id {dict(state.dtypes)['image_id']}, seeding string, {STATE}"))
    fitted, state = [materialize(whole, "fitted")], state.where(~in_one).drop("n")
    if not spread:
        return fitted[0].drop("done")
    for first in range(1, passes + 1, ROUNDS_PER_JOB):
        for number in range(first, min(first + ROUNDS_PER_JOB, passes + 1)):
            old = F.struct("palette", "rounds", "snr", "reached", "done").alias("old")
            sums = colours.join(state, "image_id").select("image_id", "seeding", old, chunk_sums("r", "g", "b", "w", "palette").alias("sums"))
            state = (sums.groupBy("image_id", "seeding").agg(F.any_value("old").alias("old"), F.collect_list("sums").alias("sums"))
                     .select("image_id", "seeding", after_round(number, eta, target_snr, max_rounds)("old", "sums").alias("new"))
                     .select("image_id", "seeding", "new.*"))
        unfinished = Observation()
        state = materialize(state.observe(unfinished, F.count_if(~F.col("done")).alias("n")), "palettes")
        fitted.append(state.where("done"))
        state = state.where("not done")
        if not unfinished.get["n"]:
            break
    return reduce(DataFrame.unionByName, fitted).drop("done")


def palette_entries(palettes: DataFrame) -> DataFrame:
    """One row per palette entry: image_id, seeding, entry, pr, pg, pb."""
    def channel(at: int) -> Column:
        return F.get("palette", 3 * F.col("entry") + at)

    numbered = palettes.select("*", F.explode(F.sequence(F.lit(0), (F.size("palette") / 3).cast("int") - 1)).alias("entry"))
    return numbered.select("image_id", "seeding", "entry", channel(0).alias("pr"), channel(1).alias("pg"), channel(2).alias("pb"))

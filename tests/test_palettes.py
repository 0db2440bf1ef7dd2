"""Palettes against a fit written out pixel by pixel, on made-up images."""

import math
import random

import pytest

from tessera.operators import palettes, raster
from tessera.operators.palettes import fit_palettes, palette_entries


def made_up_image(seed, n, colours):
    rng = random.Random(seed)
    centres = [[rng.randrange(256) for _ in range(3)] for _ in range(colours)]
    return [tuple(min(255, max(0, c + rng.randint(-9, 9))) for c in rng.choice(centres)) for _ in range(n)]


def plain_fit(points, seeds, eta, target, max_rounds):
    """Lloyd's algorithm over a list of colours: the palette, the round it ended in, its ratio and whether that is good enough."""
    points, palette = [tuple(c / 256 for c in p) for p in points], [tuple(c / 256 for c in s) for s in seeds]

    def nearest(p):
        return min(range(len(palette)), key=lambda i: (sum((a - b) ** 2 for a, b in zip(p, palette[i], strict=True)), i))

    for number in range(1, max_rounds + 1):
        groups = [[] for _ in palette]
        for p in points:
            groups[nearest(p)].append(p)
        moved = [tuple(sum(c) / len(g) for c in zip(*g, strict=True)) if g else old for g, old in zip(groups, palette, strict=True)]
        shift = max(math.dist(a, b) ** 2 for a, b in zip(moved, palette, strict=True))
        palette = moved
        noise = sum(math.dist(p, palette[nearest(p)]) for p in points)
        snr = sum(math.hypot(*p) for p in points) / noise if noise > 1e-9 else None
        good = snr is None or target is not None and snr >= target
        if good if target is not None else shift <= eta:
            break
    return palette, number, snr, target is not None and good


@pytest.mark.parametrize(("target", "max_rounds"), [(None, 100), (None, 2), (12.0, 100), (25.0, 3), (1000.0, 60)])
def test_fit_equals_a_plain_one(spark, target, max_rounds):
    images = {1: made_up_image(1, 300, 9), 2: made_up_image(2, 200, 30), 3: [(9, 9, 9), (200, 0, 0)] * 20}
    rows = [(i, n // 10, n % 10, (r << 24 | g << 16 | b << 8 | 255) - (1 << 32 if r > 127 else 0)) for i, im in images.items() for n, (r, g, b) in enumerate(im)]
    pixels = spark.createDataFrame(rows, "image_id long, x int, y int, rgba int")
    seeds = {(i, kind): [im[(at * s + s) % len(im)] for at in range(8)] for i, im in images.items() for kind, s in (("a", 7), ("b", 11))}
    seed_rows = [(i, kind, at, *c) for (i, kind), some in seeds.items() for at, c in enumerate(some)]
    fitted = fit_palettes(pixels, spark.createDataFrame(seed_rows, "image_id long, seeding string, seed_no int, r int, g int, b int"), 0.0001, target, max_rounds)
    found = {(r.image_id, r.seeding): r for r in fitted.collect()}
    assert set(found) == set(seeds)
    for key, some in seeds.items():
        palette, number, snr, reached = plain_fit(images[key[0]], some, 0.0001, target, max_rounds)
        r = found[key]
        assert r.reached == reached and (not reached and target or r.rounds == number)
        assert r.palette == pytest.approx([c for e in palette for c in e])
        if target is not None:
            assert r.snr == (None if snr is None else pytest.approx(snr))

    one = fitted.where("seeding = 'a'")
    entries = {(r.image_id, r.entry): (r.pr, r.pg, r.pb) for r in palette_entries(one).collect()}
    colour = {(i, x, y): images[i][x * 10 + y] for i, x, y, _ in rows}
    for r in raster.recolour(pixels, one, 8).collect():
        at = [c / 256 for c in colour[r.image_id, r.x, r.y]]
        away = [math.dist(at, entries[r.image_id, e]) for e in range(8)]
        assert away[r.entry] <= min(away) + 1e-12
        assert r.argb & 0xFFFFFFFF == int("ff" + "".join(f"{int(c * 256):02x}" for c in entries[r.image_id, r.entry]), 16)


def test_lattice_seeds(spark):
    seeds = raster.lattice_seeds(spark.createDataFrame([(5,), (5,)], "image_id long")).orderBy("seed_no").collect()
    assert [(s.r, s.g, s.b) for s in seeds] == [(64 * (i // 8), 64 * (i // 2 % 4), 128 * (i % 2)) for i in range(32)]


def test_only_a_large_image_takes_a_job_for_each_few_rounds(spark, monkeypatch):
    images = {1: made_up_image(4, 400, 40), 2: made_up_image(5, 90, 12)}
    rows = [(i, n, 0, (r << 24 | g << 16 | b << 8 | 255) - (1 << 32 if r > 127 else 0)) for i, im in images.items() for n, (r, g, b) in enumerate(im)]
    pixels = spark.createDataFrame(rows, "image_id long, x int, y int, rgba int")
    seeds = spark.createDataFrame([(i, "first", at, *im[at]) for i, im in images.items() for at in range(6)],
                                  "image_id long, seeding string, seed_no int, r int, g int, b int")
    written, write = [], palettes.materialize
    monkeypatch.setattr(palettes, "materialize", lambda df, tag: written.append(tag) or write(df, tag))
    small = {r.image_id: r for r in fit_palettes(pixels, seeds, target_snr=1000.0).collect()}
    assert len(written) < 4
    monkeypatch.setattr(palettes, "IMAGE_COLOURS", 200)
    monkeypatch.setattr(palettes, "ROUNDS_PER_JOB", 2)
    large = {r.image_id: r for r in fit_palettes(pixels, seeds, target_snr=1000.0).collect()}
    assert set(small) == set(large) == {1, 2}
    for i, im in images.items():
        palette, _, snr, _ = plain_fit(im, im[:6], 0, 1000.0, 100)
        for r in (small[i], large[i]):
            assert r.palette == pytest.approx([c for e in palette for c in e]) and r.snr == pytest.approx(snr) and not r.reached
        assert small[i].rounds == large[i].rounds > 2

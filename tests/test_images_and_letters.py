import struct
import zlib
from collections import Counter

import pytest

from tessera.operators.anagrams import join_contained_words
from tessera.operators.spatial import density_viewport
from tessera.sources.images import read_image_files, write_png_files


def test_png_files_read_back_as_the_pixels_written(spark, scratch):
    rows = [(i, x, y, (x * 77 + y * 1_000_003 + i * 900_000_001) % 2**32 - 2**31) for i in (3, 12) for x in range(i) for y in range(5)]
    gap = (12, 4, 2)
    pixels = spark.createDataFrame([r for r in rows if r[:3] != gap], "image_id long, x int, y int, rgba int")
    write_png_files(pixels, f"{scratch}/png").collect()
    got = {tuple(r) for r in read_image_files(spark, f"{scratch}/png").collect()}
    assert got == {r if r[:3] != gap else (*gap, 0) for r in rows}


def filtered_png(kind, depth, rows, extra=b""):
    """A made-up PNG file whose rows (filter type and stored bytes) and colour kind are given."""
    def chunk(name, data):
        return struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))

    width = len(rows[0][1]) * 8 // depth // {0: 1, 2: 3, 3: 1, 6: 4}[kind]
    head = chunk(b"IHDR", struct.pack(">IIBBBBB", width, len(rows), depth, kind, 0, 0, 0))
    return b"\x89PNG\r\n\x1a\n" + head + extra + chunk(b"IDAT", zlib.compress(b"".join(bytes([f]) + bytes(r) for f, r in rows))) + chunk(b"IEND", b"")


def test_files_of_other_programs_are_read(spark, tmp_path):
    palette = b"".join(struct.pack(">I", len(d)) + n + d + struct.pack(">I", zlib.crc32(n + d))
                       for n, d in ((b"PLTE", bytes([1, 2, 3, 200, 100, 50])), (b"tRNS", bytes([0, 128]))))
    files = {
        "photo-1.png": filtered_png(6, 8, [(1, [10, 20, 30, 0, 5, 5, 5, 77]), (2, [1, 1, 1, 1, 0, 0, 0, 1])]),  # differences to the left, then to above
        "2.png": filtered_png(3, 1, [(0, [0b01000000])], palette),
        "3 grey.PNG": filtered_png(0, 8, [(0, [7, 250])])}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    found = {(r.image_id, r.x, r.y): (r.rgba & 0xFFFFFFFF).to_bytes(4) for r in read_image_files(spark, str(tmp_path)).collect()}
    assert {k: tuple(v) for k, v in found.items() if k[0] != 2 or k[1] < 2} == {
        (1, 0, 0): (10, 20, 30, 0), (1, 1, 0): (15, 25, 35, 77), (1, 0, 1): (11, 21, 31, 1), (1, 1, 1): (15, 25, 35, 78),
        (2, 0, 0): (1, 2, 3, 0), (2, 1, 0): (200, 100, 50, 128), (3, 0, 0): (7, 7, 7, 255), (3, 1, 0): (250, 250, 250, 255)}
    (tmp_path / "4.png").write_bytes(files["2.png"][:40])
    with pytest.raises(Exception, match="not an image"):
        read_image_files(spark, str(tmp_path)).collect()


def test_words_contained_in_long_and_short_probes(spark):
    probes = ["the quick brown fox jumps over the lazy dog and sleeps in the sun", "Aab", "", "b\u00fc\U0001f600b"]
    words = ["fox", "Sun", "zzz", "ab", "aa", "aaa", "b", "", "\U0001f600b", "bb", "\u00dcb", "sleeping dogs"]
    found = join_contained_words(spark.createDataFrame([(p,) for p in probes], "probe string"),
                                 spark.createDataFrame([(w,) for w in words * 2], "word string")).collect()
    count = {t: Counter(t.lower()) for t in probes + words}
    assert sorted((r.probe, r.word, r.remainder) for r in found) == sorted(
        (p, w, "".join(sorted((count[p] - count[w]).elements()))) for p in probes for w in words if count[w] <= count[p])


def test_viewport_edges(spark):
    places = [(-0.9, 0.0), (0.0, 1.9), (9.99, 0.0), (10.0, 0.0), (-1.0, 0.0), (5.0, 4.0), (None, 1.0)]
    found = density_viewport(spark.createDataFrame(places, "x double, y double"), (0, 0), (10, 4), 10, 2).collect()
    assert {tuple(r) for r in found} == {(0, 0, 2, 170), (9, 0, 1, 120)}

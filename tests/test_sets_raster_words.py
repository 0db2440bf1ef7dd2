"""Keyed sets, JSON posts, raster operators, anagram joins, prefix codes, graph search and streams."""

import heapq
import json
import os
import random
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import budget_band, remaining_budget
from tessera.operators import anagrams as AN
from tessera.operators import coding as C
from tessera.operators import keyed as KY
from tessera.operators import raster as R
from tessera.operators.ordering import global_rank
from tessera.sources.images import read_image_files, write_png_files
from tessera.sources.posts import parse_posts, posts_json
from tessera.streaming import cells as ST


def test_posts_parse_and_precedence(spark):
    batches = spark.createDataFrame([
        (0, "b", json.dumps([{"text": "x", "retweet_count": 51.0}, {"text": "y", "retweets": 3},
                             {"text": "z"}, {"retweet_count": 2.0}])),
        (1, "a", json.dumps([{"text": "x", "retweet_count": 3.7}, {"text": "y", "retweets": 9}])),
        (2, "c", '[{"text": "tr'),
        (3, "c", '[1, {"text": "q", "retweets": 1}]'),
        (4, "a", json.dumps([{"text": '😀 "q"', "retweets": 5}, {"text": "x", "retweets": 1}])),
    ], "batch_id long, source string, payload string")
    posts, bad_batches, bad_objects = parse_posts(batches)
    assert sorted(r.batch_id for r in bad_batches.collect()) == [2, 3]
    assert bad_objects.count() == 2
    got = {(r.batch_id, r.position): (r.user, r.text, r.retweets) for r in posts.collect()}
    assert got[(0, 0)] == ("b", "x", 51) and got[(1, 0)] == ("a", "x", 3)
    merged = {r.text: (r.user, r.batch_id, r.position) for r in
              KY.keyed_union(posts, "text", "user", ["batch_id", "position"]).collect()}
    assert merged["x"] == ("b", 0, 0) and merged["y"] == ("b", 0, 1)
    first = {r.text: (r.batch_id, r.position) for r in KY.dedupe_by_key(posts, "text", ["batch_id", "position"]).collect()}
    assert first["x"] == (0, 0)
    base, added = posts.where("user = 'a'"), posts.where("user = 'b'")
    ins = {r.text: r.user for r in KY.insert_missing(base, added, "text", ["batch_id", "position"]).collect()}
    assert ins["x"] == "a" and ins["y"] == "a"
    for r in posts_json(posts).collect():
        obj = json.loads(r.json)
        assert set(obj) == {"user", "text", "retweets"} and got[(r.batch_id, r.position)] == (obj["user"], obj["text"], obj["retweets"])


def test_only_whole_arrays_of_objects_are_accepted(spark):
    """Made-up payloads: large ones and repeated field names are valid, broken ones are not."""
    large = '[{"text":"' + "long " * 6_000_000 + '","retweets":1}]'
    good = [large, '[{"text":"a","text":"b","retweets":1}]', ' [{"text":"[","retweets":2.5, "more":{"x":[1,null]}} ]\n', "[]"]
    bad = ['[{"text":"a"}', '[{}] ]', "[{}]]", '[{}],7', '[{}] x', "[{}]}", "[1,{}]", '["{}"]', "[null]", "[[{}]]", "{}", "null", "", "[{'text':1}]", "[{},]", None]
    batches = spark.createDataFrame(list(enumerate([*good, *bad])), "batch_id long, payload string").withColumn("source", F.lit("s"))
    posts, rejected, _ = parse_posts(batches)
    assert {r.batch_id for r in rejected.collect()} == set(range(len(good), len(good) + len(bad)))
    assert sorted((r.batch_id, r.retweets, r.n) for r in posts.select("batch_id", "retweets", F.length("text").alias("n")).collect()) == [(0, 1, 30_000_000), (1, 1, 1), (2, 2, 1)]


def test_key_sets_and_quantifiers(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "value int")
    b = spark.createDataFrame([(1,), (2,), (4,)], "value int")
    assert sorted(r.value for r in KY.set_union(a, b).collect()) == [1, 2, 3, 4]
    assert sorted(r.value for r in KY.set_intersect(a, b).collect()) == [1, 2]
    assert sorted(r.value for r in KY.set_difference(a, b).collect()) == [3]
    img = KY.set_map(a, "value", F.col("value") % 2, "image", "n").collect()
    assert sorted((r.image, r.n) for r in img) == [(0, 1), (1, 2)]
    groups = a.sparkSession.createDataFrame([("p",), ("q",)], "g string")
    rows = a.sparkSession.createDataFrame([("p", 1), ("p", 5)], "g string, v int")
    q_all = {r.g: r.ok for r in KY.group_quantifier(rows, "g", groups, F.col("v") < 3, "all", "ok").collect()}
    q_any = {r.g: r.ok for r in KY.group_quantifier(rows, "g", groups, F.col("v") < 3, "any", "ok").collect()}
    assert q_all == {"p": False, "q": True} and q_any == {"p": True, "q": False}


def test_global_rank_is_dense_and_ordered(spark):
    rnd = random.Random(1)
    rows = [(f"t{i:05d}", rnd.randrange(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "text string, retweets int").repartition(7)
    got = [(r.rank, r.text) for r in global_rank(df, [F.desc("retweets"), F.asc("text")]).collect()]
    exp = [t for t, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert sorted(got) == list(zip(range(1, len(rows) + 1), exp))


def test_length_budget_bands(spark):
    df = spark.createDataFrame([("two words",), ("xy" * 150,), ("café 🐢 ok",)], "t string")
    assert [r[0] for r in df.select(remaining_budget(F.col("t"))).collect()] == [131, -160, 131]
    n = spark.createDataFrame([(v,) for v in [52, 15, 12, 0, -1, -5]], "n int")
    assert [r[0] for r in n.select(budget_band(F.col("n"))).collect()] == ["green", "green", "orange", "orange", "red", "red"]


def _pixels(spark, grids):
    rows = []
    for image_id, grid in grids.items():
        for y, line in enumerate(grid):
            for x, a in enumerate(line):
                rows.append((image_id, x, y, a))
    return spark.createDataFrame(rows, "image_id long, x int, y int, rgba int")


def _alpha(df):
    return {(r.image_id, r.x, r.y): r.rgba & 255 for r in df.collect()}


def test_box_blur_equals_means_over_clipped_boxes(spark):
    rnd = random.Random(12)
    grids = {i: [[rnd.randrange(256) for _ in range(w)] for _ in range(h)] for i, (w, h) in enumerate([(7, 5), (2, 9), (1, 1)])}
    px = _pixels(spark, grids)
    for radius in (0, 1, 3):
        blurred = _alpha(R.box_blur(px, radius))
        for i, grid in grids.items():
            for y, row in enumerate(grid):
                for x in range(len(row)):
                    box = [v for near in grid[max(y - radius, 0):y + radius + 1] for v in near[max(x - radius, 0):x + radius + 1]]
                    assert blurred[(i, x, y)] == sum(box) // len(box)


def test_channels_round_trip_and_png(spark, scratch):
    rnd = random.Random(2)
    rows = [(3, x, y, rnd.randrange(-2 ** 31, 2 ** 31)) for x in range(5) for y in range(4)]
    px = spark.createDataFrame(rows, "image_id long, x int, y int, rgba int")
    ch = {(r.x, r.y): (r.r, r.g, r.b, r.a) for r in R.unpack_channels(px).collect()}
    argb = {(r.x, r.y): r.argb for r in R.pack_channels(px).collect()}
    for (x, y), v in ((k[1:3], k[3]) for k in rows):
        u = v & 0xFFFFFFFF
        assert ch[(x, y)] == (u >> 24, (u >> 16) & 255, (u >> 8) & 255, u & 255)
        w = argb[(x, y)] & 0xFFFFFFFF
        assert (w >> 16 & 255, w >> 8 & 255, w & 255, w >> 24) == ch[(x, y)]
    write_png_files(px, os.path.join(scratch, "png")).collect()
    assert sorted(map(tuple, read_image_files(spark, os.path.join(scratch, "png")).collect())) == sorted(rows)


def test_seeds_and_quantization(spark):
    rnd = random.Random(4)
    grids = {i: [[rnd.choice([0x10203040, 0x7F7F7FFF, -0x1000001, 0x00FF00FF]) for _ in range(w)] for _ in range(h)]
             for i, (w, h) in enumerate([(8, 6), (12, 9)])}
    px = _pixels(spark, grids)
    seeds = R.seed_stride(px, 32)
    for i, grid in grids.items():
        h, w = len(grid), len(grid[0])
        n = w * h
        got = {r.seed_no: (r.x, r.y) for r in seeds.where(F.col("image_id") == i).collect()}
        assert got == {s: divmod(s * (n // 32), h) for s in range(32)}
    dens = R.seed_by_density(px, 32)
    R.require_seeds(px, dens)
    assert dens.groupBy("image_id").count().where("count <> 32").count() == 0


def test_anagram_joins(spark):
    words = spark.createDataFrame([(w,) for w in ["stone", "notes", "onset", "Tones", "elbow", "below", "bowel", "lobe",
                                                   "bole", "owe", "e", "woe-b", "nest", "tent"]], "word string")
    groups = {r.signature: list(r.words) for r in AN.anagram_groups(words).collect()}
    assert groups["enost"] == ["Tones", "notes", "onset", "stone"] and len(groups["below"]) == 3
    assert AN.with_signature(spark.createDataFrame([("Otter",)], "word string")).first().signature == "eortt"
    probes = spark.createDataFrame([("seton",), ("qqq",)], "probe string")
    assert sorted(r.word for r in AN.lookup_anagrams(probes, words).collect()) == ["Tones", "notes", "onset", "stone"]
    probes2 = spark.createDataFrame([("Elbows",), ("tenet",)], "probe string")
    got = {(r.probe, r.word): r.remainder for r in AN.join_contained_words(probes2, words).collect()}
    exp = {}
    for p in ["Elbows", "tenet"]:
        pc = Counter(p.lower())
        for w in {r.word for r in words.collect()}:
            wc = Counter(w.lower())
            if all(wc[c] <= pc[c] for c in wc):
                exp[(p, w)] = "".join(sorted((pc - wc).elements()))
    assert got == exp and got[("Elbows", "lobe")] == "sw"


def _huffman_cost(weights):
    h = list(weights)
    heapq.heapify(h)
    cost = 0
    while len(h) > 1:
        a, b = heapq.heappop(h), heapq.heappop(h)
        cost += a + b
        heapq.heappush(h, a + b)
    return cost


def test_prefix_code_known_and_round_trip(spark):
    codes = C.prefix_code([("m", 6), ("o", 3), ("p", 2), ("q", 1)])
    assert codes == {"m": "1", "o": "01", "p": "001", "q": "000"}
    assert C.prefix_code([("x", 7)]) == {"x": "0"} and C.prefix_code([]) == {}
    lines = spark.createDataFrame([(0, 1, "ab ab ab aa cc"), (0, 2, ""), (1, 1, "😀 :-) é")], "file_id long, line_no long, text string")
    freqs = C.symbol_frequencies(lines)
    table = C.fit_prefix_code(freqs)
    rows = {r.symbol: (r.weight, r.code) for r in table.collect()}
    cs = [c for _, c in rows.values()]
    assert not any(a != b and b.startswith(a) for a in cs for b in cs)
    assert sum(w * len(c) for w, c in rows.values()) == _huffman_cost([w for w, _ in rows.values()])
    enc = C.encode(lines, table)
    dec = {(r.file_id, r.line_no): r.text for r in C.decode(enc, table).collect()}
    assert dec == {(r.file_id, r.line_no): r.text for r in lines.collect()}
    fixed = spark.createDataFrame([("k", 0, "00"), ("é", 0, "01"), ("z", 0, "1")],
                                  "symbol string, weight long, code string")
    one = spark.createDataFrame([(0, 0, "zékéz")], "file_id long, line_no long, text string")
    assert C.encode(one, fixed).first().bits == "10100011"
    for text, bits in (("zx", "1"), ("z", "10")):
        with pytest.raises(Exception, match="missing from the code table|inside a code"):
            wrong = spark.createDataFrame([(0, 0, text, bits)], "file_id long, line_no long, text string, bits string")
            C.encode(wrong, fixed).collect() + C.decode(wrong, fixed).collect()


def _bfs_paths(edges, start):
    adj = {}
    for s, d, lab in edges:
        adj.setdefault(s, []).append((d, lab))
    best = {start: (0, ())}
    q = deque([start])
    while q:
        u = q.popleft()
        for v, lab in adj.get(u, []):
            cand = (best[u][0] + 1, best[u][1] + (lab,))
            if v not in best:
                best[v] = cand
                q.append(v)
            elif cand < best[v]:
                best[v] = cand
    return best


def test_streams_equal_batch_forms_across_batches_and_restart(spark, scratch):
    rnd = random.Random(11)
    rows, seq = [], {}
    for uid in range(400):
        key = (rnd.randrange(3), rnd.choice(ST.CELLS))
        s = seq.get(key, 0) + rnd.choice([1, 1, 1, 0, -2])  # repeats and out-of-order edits, made up for the test
        seq[key] = max(seq.get(key, 0), s)
        value = rnd.choice(["x", "y", None, "1", "🚀 draft"])
        rows.append((uid, key[0], key[1], s, value))
    src = os.path.join(scratch, "in")
    schema = "update_id long, sheet_id long, cell string, seq long, value string, ts timestamp"
    full = spark.createDataFrame([(*r, None) for r in rows], schema).withColumn("ts", F.current_timestamp())
    parts = [full.where(F.col("update_id").between(lo, lo + 99)) for lo in range(0, 400, 100)]
    out, ck = os.path.join(scratch, "changes"), os.path.join(scratch, "ck")
    lv_out, lv_ck = os.path.join(scratch, "latest"), os.path.join(scratch, "lck")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(src, f"part={i:02d}"))
        stream = ST.read_edit_stream(spark, os.path.join(src, "*"), pattern="*.parquet")
        ST.run_changes(stream, out, ck)
        ST.run_latest_values(ST.read_edit_stream(spark, os.path.join(src, "*"), pattern="*.parquet"), lv_out, lv_ck)
    streamed = sorted((r.sheet_id, r.cell, r.seq, r.value) for r in spark.read.parquet(out).collect())
    batch = sorted((r.sheet_id, r.cell, r.seq, r.value) for r in ST.changes_batch(full).collect())
    assert streamed == batch
    current = sorted(tuple(r) for r in ST.current_values(spark, lv_out).collect())
    assert current == sorted(tuple(r) for r in ST.latest_values(full).collect())

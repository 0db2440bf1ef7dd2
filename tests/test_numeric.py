"""Survey groups, clustering, spatial aggregates and ordered scans against hand-made rows and plain-Python models."""

import random

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.operators import clustering as K
from tessera.operators import scans as SC
from tessera.operators import spatial as SP
from tessera.operators import survey as SV
from tessera.sources.survey import read_survey, validate_survey
from tessera.tables import read_table, table_path


def test_survey_column_groups_on_real_header(spark):
    df = read_survey(spark, table_path(data_dir("sf0.01"), "survey"))
    groups = SV.classify_columns(df.columns)
    assert "t500101" not in sum(groups.values(), []) and "t010101" in groups["primaryNeeds"]
    assert all(c.startswith(("t05", "t1805")) for c in groups["work"])
    assert not any(c.startswith(("t1801", "t1803", "t1805")) for c in groups["other"])


def test_survey_validation_and_labels(spark):
    cols = ["tucaseid", "telfs", "tesex", "teage", "t010101", "t050101", "t180101", "t020101", "t500101"]
    rows = [("a", 1.0, 1.0, 15.0, 60.0, 30.0, 30.0, 6.0, 9.0),
            ("b", 4.0, 2.0, 56.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("b", 4.0, 2.0, 56.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("c", 5.0, 2.0, 14.0, 0.0, 0.0, None, 0.0, 0.0),
            ("d", 3.0, 1.0, 23.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("d", 3.0, 1.0, 24.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("e", -1.0, 1.0, 22.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c == 'tucaseid' else 'double'}" for c in cols))
    status, ok = validate_survey(df)
    assert {r.tucaseid: (r.n_rows, r.status) for r in status.collect()} == {
        "a": (1, "ok"), "b": (2, "ok"), "c": (1, "null_value"), "d": (2, "conflict"), "e": (1, "ok")}
    labels = {r.tucaseid: (r.working, r.sex, r.age) for r in SV.recode_buckets(ok).collect()}
    assert labels == {"a": ("working", "male", "young"), "b": ("not working", "female", "elder"),
                      "e": ("not working", "male", "young")}
    hours = {r.tucaseid: (r.primaryNeeds, r.work, r.other) for r in SV.sum_column_groups(ok).collect()}
    assert hours["a"] == (1.5, 0.5, 0.1)
    summary = SV.activity_summary(ok)
    assert sorted(r.tucaseid for r in summary.collect()) == ["a", "b", "e"]
    a, b, c = (SV.grouped_means(summary.drop("tucaseid")), SV.grouped_means_sql(summary.drop("tucaseid")),
               SV.grouped_means_typed(summary.drop("tucaseid")))
    assert a.collect() == b.collect() == c.collect()


def test_wide_group_sum_builds(spark):
    names = ["tucaseid"] + [f"t02{i:04d}" for i in range(346)]
    row = ("x",) + tuple(1.0 for _ in range(346))
    df = spark.createDataFrame([row], ", ".join(f"{n} {'string' if n == 'tucaseid' else 'double'}" for n in names))
    assert SV.sum_column_groups(df).first().other == 346 / 60


def test_points_go_to_their_nearest_centroid(spark):
    rng = np.random.default_rng(8)
    x, centroids = rng.normal(size=(300, 3)), rng.normal(size=(11, 3))
    pts = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "id long, features array<double>")
    near = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    got = K.assign_nearest(pts, K.feature_columns(), [tuple(map(float, c)) for c in centroids], keep=("id",)).orderBy("id").collect()
    assert [r.cluster_id for r in got] == near.tolist()
    moved = {r.cluster_id: r for r in K.update_centroids(pts, K.feature_columns(), [tuple(map(float, c)) for c in centroids]).collect()}
    for k in range(len(centroids)):
        assert moved[k].n_points == (near == k).sum()
        assert abs(moved[k].x - (x[near == k, 0].mean() if (near == k).any() else centroids[k, 0])) < 1e-9
    alone = K.update_centroids(pts.where("id < 0"), K.feature_columns(), [(0.5, 0.25, 2.0)]).collect()
    assert [(r.n_points, r.x) for r in alone] == [(0, 0.5)]


def _numpy_kmeans(x, w, c, eta, rounds_cap, integer, stop):
    c = np.array(c, dtype=np.int64 if integer else np.float64)
    for r in range(1, rounds_cap + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        new = c.copy()
        for k in range(len(c)):
            sel = near == k
            if sel.any():
                s = (x[sel] * w[sel][:, None]).sum(axis=0)
                n = w[sel].sum()
                new[k] = s // n if integer else s / n
        shift = ((new - c) ** 2).sum(axis=1)
        c = new
        if (stop == "each" and (shift <= eta).all()) or (stop == "sum" and shift.sum() < eta):
            return c, r
    return c, rounds_cap


def test_kmeans_matches_numpy_on_points(spark):
    pts = read_table(spark, data_dir("sf0.01"), "points")
    x = np.array([r.features for r in pts.collect()])
    seeds = K.lattice_centroids()
    cents, rounds, _ = K.kmeans(pts, K.feature_columns(), seeds, 0.01, 100, stop="each")
    ref, ref_rounds = _numpy_kmeans(x, np.ones(len(x)), seeds, 0.01, 100, False, "each")
    assert rounds == ref_rounds
    assert np.allclose(np.array(cents), ref, atol=1e-9)


def test_integer_kmeans_matches_numpy(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(0, 15) * 50000, rnd.choice([0, 1, 2, 3, 50, 400, 9000])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "x long, score long").groupBy("x", "score").agg(F.count("*").alias("w"))
    seeds = [(i * 50000, s) for i in range(15) for s in (0, 10, 100)]
    cents, rounds, _ = K.kmeans(df, ["x", "score"], seeds, 20, 120, integer=True, stop="sum",
                                weight=F.col("w"))
    pdf = df.toPandas()
    ref, ref_rounds = _numpy_kmeans(pdf[["x", "score"]].to_numpy(np.int64), pdf["w"].to_numpy(np.int64), seeds, 20,
                                    120, True, "sum")
    assert rounds == ref_rounds and [tuple(c) for c in cents] == [tuple(map(int, c)) for c in ref]


def test_spatial_known_cells(spark):
    rng = np.random.default_rng(9)
    some = [(i, float(rng.integers(0, 5)), *map(float, rng.normal(size=2)), 0.0, 0.0) for i in range(200)]
    pyr = SP.centroid_pyramid(spark.createDataFrame(some, "body_id long, mass double, x double, y double, vx double, vy double"), 4).toPandas()
    per_level = pyr.assign(moment=pyr["mass"] * pyr["cx"]).groupby("level")[["n", "mass", "moment"]].sum()
    assert len(per_level) == 4 and (per_level["n"] == 200).all() and (per_level["mass"] == sum(b[1] for b in some)).all()
    assert np.allclose(per_level["moment"], sum(b[1] * b[2] for b in some))
    box = spark.createDataFrame([(1, 1.0, 10.0, 10.0, 0.0, 0.0), (2, 1.0, 90.0, 90.0, 0.0, 0.0),
                                 (3, 1.0, 35.0, 72.0, 0.0, 0.0), (4, 0.0, 90.0, 10.0, 0.0, 0.0)],
                                "body_id long, mass double, x double, y double, vx double, vy double")
    cells = {(r.cell_x, r.cell_y): r for r in SP.grid_bins(box, 8).collect()}
    assert (2, 6) in cells and (7, 7) in cells
    assert (cells[(7, 0)].cx, cells[(7, 0)].cy) == (10 + 7.5 * 10, 10 + 0.5 * 10)
    raster = SP.density_raster(box, 200).collect()
    assert max(r.px for r in raster) == 199 and {r.intensity for r in raster} == {120}


def _line_of_sight(h):
    out, best = [], 0.0
    for i, v in enumerate(h):
        if i > 0:
            best = max(best, v / i)
        out.append(best)
    return out


def test_line_of_sight_does_not_depend_on_buckets(spark):
    rnd = random.Random(5)
    series = {s: [0.0] + [rnd.uniform(0, 100) for _ in range(rnd.randrange(1, 300))] for s in range(4)}
    rows = [(s, i, v) for s, h in series.items() for i, v in enumerate(h)]
    rows += rows[:20]  # repeated rows are copies
    big = spark.createDataFrame(rows, "series_id long, idx long, height double")
    expected = {(s, i): v for s, h in series.items() for i, v in enumerate(_line_of_sight(h))}
    for bucket in (1, 7, 1 << 16):
        got = {(r.series_id, r.idx): r.max_slope for r in SC.running_max_slope(big, bucket=bucket).collect()}
        assert got == expected
    longest = max(series, key=lambda s: (len(series[s]), -s))
    g = SC.global_running_max(big, bucket=13).collect()
    assert {r.series_id for r in g} == {longest} and len(g) == len(series[longest])


def _balance(s):
    d, low = 0, 0
    for ch in s:
        if ch in "()":
            d += 1 if ch == "(" else -1
            low = min(low, d)
    return d, low


def test_bracket_audits(spark):
    good = ["", ".", "()", "f(g(x), [h(y)]) + (z)"]
    bad = ["(", ")", ")(", "((", ":-)", "())("]
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(good + bad)], "file_id long, line_no long, text string")
    got = {r.line_no: r.balanced for r in SC.bracket_audit(df).collect()}
    assert got == {i: i < len(good) for i in range(len(good + bad))}
    rnd = random.Random(9)
    files = {f: ["".join(rnd.choice("(()) a😀") for _ in range(rnd.randrange(0, 12))) for _ in range(rnd.randrange(1, 40))]
             for f in range(6)}
    rows = [(f, n + 1, t) for f, ls in files.items() for n, t in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, text string")
    for bucket in (1, 5, 1 << 16):
        got = {r.file_id: (r.n_lines, r.net, r.min_depth, r.balanced) for r in SC.nesting_audit(lines, bucket=bucket).collect()}
        exp = {}
        for f, ls in files.items():
            net, low = _balance("".join(ls))
            exp[f] = (len(ls), net, low, net == 0 and low == 0)
        assert got == exp

"""Scans that find what has no partner or cannot be seen, against plain-Python models, with buckets of few rows."""

import random

from tessera.operators import scans


def test_unmatched_brackets_equal_a_stack(spark):
    rng = random.Random(4)
    lines = [(f, n, "".join(rng.choices("()é🙂x", k=rng.randrange(7)))) for f in range(30) for n in range(1, rng.randrange(2, 25))]
    expected = set()
    for f in range(30):
        still_open = []
        for _, n, text in (line for line in lines if line[0] == f):
            for i, c in enumerate(text):
                if c == "(":
                    still_open.append((f, n, i, c))
                elif c == ")" and still_open:
                    still_open.pop()
                elif c == ")":
                    expected.add((f, n, i, c))
        expected |= set(still_open)
    df = spark.createDataFrame(lines + lines[:40], "file_id long, line_no long, text string")
    for bucket in (3, 1000):
        found = [tuple(r) for r in scans.unmatched_brackets(df, bucket=bucket).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_hidden_stretches_equal_a_walk(spark):
    rng = random.Random(5)
    rows = [(s, i, 0.0 if i == 0 else float(rng.choice([0, i, i * rng.random()]))) for s in range(8) for i in range(rng.randrange(1, 60))]
    expected, slope, last = [], 0.0, None
    for s, i, height in rows:
        slope = max(slope, height / i) if i else 0.0
        depth = slope * i - height
        if depth > 0.001:
            if last == (s, i - 1):
                expected[-1] = (s, expected[-1][1], i, max(expected[-1][3], depth))
            else:
                expected.append((s, i, i, depth))
            last = s, i
    df = spark.createDataFrame(rows + rows[:20], "series_id long, idx long, height double")
    for bucket in (4, 1000):
        assert sorted(tuple(r) for r in scans.hidden_stretches(df, bucket=bucket).collect()) == expected

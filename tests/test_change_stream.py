"""The change stream against a plain loop, over made-up edits that arrive in several files and runs."""

import os
import random

from tessera.plans import cells as plans
from tessera.streaming import cells


def plain_changes(edits):
    state, found = {}, []
    for _, sheet, cell, seq, value, _ in sorted(edits):
        known = state.get((sheet, cell))
        if known and seq <= known[0]:
            continue
        if not known or value != known[1]:
            found.append((sheet, cell, seq, value))
        state[sheet, cell] = seq, value
    return sorted(found, key=repr)


def test_changes_do_not_depend_on_batches_and_restarts(spark, scratch):
    rng = random.Random(6)
    edits = [(n, rng.randrange(3), rng.choice("ab"), max(1, n // 2 + rng.randint(-6, 6)), rng.choice(["x", "y", None]), None) for n in range(400)]
    source = os.path.join(scratch, "log")
    for run in range(2):  # each run finds two more files and takes one at a time
        for part in range(2 * run, 2 * run + 2):
            rows = edits[part * 100:part * 100 + 100]
            rng.shuffle(rows)
            name = os.path.join(source, str(part))
            spark.createDataFrame(rows, "update_id long, sheet_id long, cell string, seq long, value string, ts timestamp").coalesce(1).write.parquet(name)
            os.utime(next(os.path.join(name, f) for f in os.listdir(name) if f.endswith(".parquet")), (part * 100, part * 100))
        stream = cells.read_edit_stream(spark, os.path.join(source, "*"), "*.parquet", batch_bytes=1)
        cells.run_changes(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        found = sorted(((r.sheet_id, r.cell, r.seq, r.value) for r in spark.read.parquet(f"{scratch}/out").collect()), key=repr)
        assert found == plain_changes(edits[:200 * run + 200])
    assert len(os.listdir(f"{scratch}/checkpoint/commits")) >= 4


def test_a_table_of_several_files_is_read_whole_and_in_order(spark, scratch):
    rng = random.Random(7)
    edits = [(n, rng.randrange(3), rng.choice("ab"), n, rng.choice(["x", "y", None]), None) for n in range(200)]
    for at in (150, 50, 0, 100):  # written in another order than the edits were made in
        rows = spark.createDataFrame(edits[at:at + 50], "update_id long, sheet_id long, cell string, seq long, value string, ts timestamp")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/cell_updates.parquet")
    found = sorted(((r.sheet_id, r.cell, r.seq, r.value) for r in plans.stream_changes(spark, scratch).collect()), key=repr)
    assert found == plain_changes(edits)
    last = {(sheet, cell): value for _, sheet, cell, _, value, _ in edits}
    latest = {r.sheet_id: (r.a, r.b) for r in plans.stream_latest_values(spark, scratch).collect()}
    assert latest == {s: (last[s, "a"], last[s, "b"]) for s in range(3)}

"""The history of cell values, kept while files of edits arrive, against a plain-Python walk."""

import random
from itertools import groupby

from tessera.plans.cells import import_history
from tessera.tables import SCHEMAS


def plain_history(edits):
    once = {}
    for update_id, sheet, cell, seq, value, _ in sorted(edits, key=lambda e: e[0]):
        once.setdefault((sheet, cell, seq), value)
    found = set()
    for (sheet, cell), rows in groupby(sorted(once), key=lambda k: k[:2]):
        runs = [list(run) for _, run in groupby(rows, key=once.get)]
        for run, after in zip(runs, [*runs[1:], None]):
            found.add((sheet, cell, run[0][2], after and after[0][2], once[run[0]], len(run)))
    return found


def test_late_edits_correct_the_history_and_a_restart_goes_on(spark, scratch):
    rng = random.Random(6)
    edits = [(u, rng.randrange(3), rng.choice("ab"), max(0, u // 3 + rng.randint(-9, 9)), rng.choice(["1", "2", None]), None) for u in range(240)]
    for files in (range(3), range(3, 6)):
        for i in files:
            spark.createDataFrame(edits[40 * i:40 * i + 40], SCHEMAS["cell_updates"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = import_history(spark, f"{scratch}/in", f"{scratch}/out", batch_bytes=1).collect()
        assert len(found) == len({(r.sheet_id, r.cell, r.from_seq) for r in found})
        assert {(r.sheet_id, r.cell, r.from_seq, r.to_seq, r.value, r.n_edits) for r in found} == plain_history(edits[:40 * files.stop])

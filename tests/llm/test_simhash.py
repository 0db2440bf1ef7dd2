import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash


def plain_fingerprint(text, width):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id that chains of close fingerprints reach, comparing all pairs."""
    label = dict(prints)
    reach = {i: i for i in label}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (label[a] ^ label[b]).bit_count() <= max_bits and reach[b] < reach[a]:
                    reach[a], changed = reach[b], True
    return reach


def test_fingerprint_follows_its_definition():
    for text in ("One two THREE four ÄÖ five", "a", "a b", "x\ny  z x y z", "", None, "é " * 50):
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_blocks_of_shingles_add_up(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 64)
    assert simhash.fingerprint(text, 3) == whole


def test_links_connect_exactly_what_chains_of_close_pairs_connect(spark):
    rng = random.Random(3)
    prints = []
    for _ in range(12):  # clusters that grow by flips of one to four bits
        cluster = [rng.getrandbits(64)]
        for _ in range(12):
            cluster.append(rng.choice(cluster) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
        prints += cluster
    prints = list(enumerate(prints))
    signed = [(i, int(np.uint64(p).view(np.int64))) for i, p in prints]
    df = spark.createDataFrame(signed, "id long, fp long")
    links = simhash.fingerprint_links(df, "fp", 2)
    groups = {r.node: r.component for r in simhash.connected_components(links, "a", "b").collect()}
    expected = plain_components(prints, 2)
    got = {i: groups.get(s, s) for i, s in signed}
    assert all((got[a] == got[b]) == (expected[a] == expected[b]) for a in got for b in got)


def test_odd_rows_have_defined_results(spark, documents, odd_rows):
    docs = documents(odd_rows).withColumn("fingerprint", F.lit("clash")).withColumn("component_id", F.lit(0))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(odd_rows)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert found[1] == found[2] == found[3] == (0, 1)
    assert found[5][1] == found[6][1] == 5
    assert found[None][1] is None
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_one_document_of_each_group_stays(documents, odd_rows):
    kept = simhash.drop_near_duplicates(documents(odd_rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5]

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(rows, target, percent, min_words, longest, buckets, seed):
    """The same draw with one loop per document."""
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s, t = (Counter(bucket(f) for text in texts for f in plain_features(text, longest)[1]) for texts in ([r[1] for r in rows], target))
    total, wanted, scored = sum(s.values()), sum(t.values()), []
    for doc_id, text in rows:
        n, features = plain_features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in map(bucket, features))
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    order = sorted((r for r in scored if r[4] >= min_words), key=lambda r: (-r[3], math.inf if r[0] is None else r[0], r[1]))
    ranks = {r: i + 1 for i, r in enumerate(order[:percent * len(order) // 100])}
    return Counter((*r[:4], ranks.get(r)) for r in scored)


def texts(seed, n, vocabulary):
    """Made-up texts of words from the vocabulary, with capitals and punctuation."""
    rng = random.Random(seed)
    return ["".join(rng.choice([w, w.upper(), w.title()]) + rng.choice([" ", ", ", "_", "\n"]) for w in rng.choices(vocabulary, k=rng.randint(0, 60)))
            for _ in range(n)]


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (2, 97)])
def test_draw_equals_a_plain_loop(documents, longest, buckets):
    code, prose = ["def", "return", "x1", "größe", "Ñandú", "self"], ["river", "moon", "été", "日本", "walked", "9"]
    rows = list(enumerate([*texts(1, 150, prose), *texts(2, 50, code), None, "", "... !"]))
    wanted = texts(3, 20, code)
    found = resampling.importance(documents(rows), documents(list(enumerate(wanted))), 20, 10, longest, buckets, 7)
    assert Counter(map(tuple, found.collect())) == plain_draw(rows, wanted, 20, 10, longest, buckets, 7)


def test_drawn_documents_resemble_the_target(documents):
    code, prose = [f"code{i}" for i in range(40)], [f"prose{i}" for i in range(40)]
    rows = list(enumerate(texts(4, 300, prose) + texts(5, 100, code)))
    docs = documents(rows).withColumn("rank", F.lit("clash"))
    drawn = resampling.resample(docs, documents(list(enumerate(texts(6, 50, code)))), percent=10)
    assert drawn.columns == docs.columns
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) > 10 and sum(i >= 300 for i in ids) / len(ids) > 0.95


def test_matrix_hashes_equal_crc32():
    rng = random.Random(8)
    features = np.array([rng.randbytes(n) for n in [0, 1, 1, 2, 3, 3, 3, 9, 40, 1024, 1025, 5000]], object)
    assert resampling.crc32_all(features).tolist() == [zlib.crc32(f) for f in features]


def test_odd_and_empty_tables(documents, odd_rows):
    found = resampling.importance(documents(odd_rows), documents([(1, "w1 w2"), (2, None)]), percent=100)
    assert Counter(map(tuple, found.collect())) == plain_draw([r[:2] for r in odd_rows], ["w1 w2"], 100, 20, 1, 10_000, 2024)
    assert resampling.importance(documents([]), documents([])).collect() == []
    assert resampling.importance(documents(odd_rows), documents([])).count() == len(odd_rows)

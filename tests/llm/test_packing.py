import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import packing


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def check_packing(rows, texts, length):
    """Pieces restore every document's ids, and sequences are gapless and full or a power of two long."""
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
    assert set(docs) == set(texts)
    for doc_id, text in texts.items():
        pieces = sorted(docs[doc_id], key=lambda r: r.start)
        ids = [i for p in pieces for i in p.ids]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in pieces] == list(np.cumsum([0, *(p.length for p in pieces)])[:-1])
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        size = sum(p.length for p in pieces)
        assert [p.offset for p in pieces] == list(np.cumsum([0, *(p.length for p in pieces)])[:-1])
        assert size <= length and size & (size - 1) == 0


def test_round_trip(documents):
    texts = {i: f"Doc {i}, " + "été <|endoftext|> don't\n\n  stop " * (i % 9) for i in range(60)}
    texts |= {100: None, 101: "", 102: "x" * 5000, 103: " ".join(map(str, range(3000)))}
    docs = documents(texts.items()).withColumn("key", F.lit("clash")).withColumn("tie", F.lit(0))
    check_packing(packing.pack(docs, packing.default_ranks(), 64).collect(), texts, 64)


def test_odd_rows_have_defined_results(documents, odd_rows):
    docs = documents(odd_rows)
    rows = packing.pack(docs, packing.default_ranks(), 128, with_ids=False).collect()
    assert sum(r.start == 0 for r in rows) == len(odd_rows)
    assert packing.pack(docs.limit(0), packing.default_ranks()).collect() == []


def test_similar_documents_are_neighbours():
    english, german = "the cat sat on the mat and then it went on " * 9, "der hund lief durch den wald und dann weiter " * 9
    near = np.linalg.norm(packing.project(english) - packing.project(english + "home"))
    assert near < np.linalg.norm(packing.project(english) - packing.project(german)) / 3


def test_copies_of_a_document_share_no_sequence(documents):
    rng = random.Random(9)
    rows = [(i // 2, text) for i, text in enumerate(t for _ in range(120) for t in [" ".join(rng.choices(["red", "blue", "green", "tall"], k=rng.randint(50, 900)))] * 2)]
    starts = [r for r in packing.pack(documents(rows).coalesce(1), packing.default_ranks(), 512, passes=2).collect() if r.start == 0]
    assert len(starts) == 240 and len({(r.doc_id, r.sequence_id) for r in starts}) == 240

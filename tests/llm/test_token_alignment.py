import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tessera.llm import packing, token_alignment


def token_bytes():
    """The bytes of every token id: byte-level characters decoded one by one, and pieces with their byte tokens."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    assert ByteLevel().decode(["Ġa"]) == " a" and byte["Ġ"] == 32
    second = SentencePieceProcessor(model_file=token_alignment.default_pieces())

    def a_of(i):
        return bytes(byte[c] for c in first.id_to_token(i))

    def b_of(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    return lambda t: [(i, a_of(i)) for i in first.encode(" " + t, add_special_tokens=False).ids], lambda t: [(i, b_of(i)) for i in second.encode(t)]


def plain_alignment(rows):
    """Groups and links of each text by walking over its bytes, and the corpus-wide counts."""
    encode_a, encode_b = token_bytes()
    found, counts = [], Counter()
    for doc_id, text in rows:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in (a, b)):
            a = b = []
        owner = [[(k, i) for k, (i, token) in enumerate(side) for _ in token] for side in (a, b)]
        links = [(x[1], y[1]) for x, y in dict.fromkeys(zip(*owner, strict=True))]
        counts.update(links)
        groups, part = [], ([], [])
        for at, (x, y) in enumerate(zip(*owner, strict=True)):
            last = [at + 1 == len(side) or side[at + 1][0] != own[0] for side, own in zip(owner, (x, y), strict=True)]
            for side, own, ends in zip(part, (x, y), last, strict=True):
                side.extend([str(own[1])] * ends)
            if all(last):
                groups.append("|".join(map(",".join, part)))
                part = ([], [])
        found.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    highest = Counter()
    for (_, b_id), n in counts.items():
        highest[b_id] = max(highest[b_id], n)
    return Counter((d, n_a, n_b, n_groups, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), groups)
                   for d, n_a, n_b, n_groups, links, groups in found)


def made_up_texts(seed, n):
    """Made-up texts of words, special token strings, odd blanks, emoji and rare letters."""
    rng = random.Random(seed)
    parts = ["the", " river", "Straße", "<|endoftext|>", "</s>", "<0x41>", "  ", "\n\n", "\t", "🦊", "日本語", "ñandú", "xqzkvw", "1234567", "▁", "'ll", "​", "é", "\x00"]
    return ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("at_once", [token_alignment.BYTES_AT_ONCE, 200])
def test_alignment_equals_a_walk_over_the_bytes(documents, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "BYTES_AT_ONCE", at_once)
    rows = [*enumerate(made_up_texts(1, 150)), (900, None), (901, ""), (902, " "), (3, "the the river"), (3, "the the river")]
    docs = documents(rows).withColumn("groups", F.lit("clash"))
    found = token_alignment.align(docs, packing.default_ranks(), token_alignment.default_pieces())
    assert Counter(map(tuple, found.collect())) == plain_alignment(rows)


def test_odd_and_empty_tables(documents, odd_rows):
    rows = [r[:2] for r in odd_rows]
    files = packing.default_ranks(), token_alignment.default_pieces()
    short = token_alignment.align(documents(rows), *files, token_alignment.digest).collect()
    expected = {r[:7]: r[7] for r in plain_alignment(rows)}
    assert {tuple(r)[:7]: r.groups for r in short} == {r: token_alignment.digest(g) if g else "" for r, g in expected.items()}
    assert len(short) == len(rows)
    assert token_alignment.align(documents([]), *files).collect() == []
    assert token_alignment.align(documents([(1, None)]), *files).collect()[0][:3] == (1, 0, 0)

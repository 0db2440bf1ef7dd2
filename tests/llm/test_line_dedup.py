import random

from pyspark.sql import functions as F

from tessera.llm import line_dedup


def shingles(line):
    words = line.lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def plain_repeats(rows):
    """Lines that are at least 0.8 similar to an earlier one, comparing all pairs."""
    lines = sorted({(d, i, shingles(line)) for d, t in rows if t and d is not None for i, line in enumerate(t.split("\n"))}, key=lambda x: x[:2])
    lines = [x for x in lines if x[2]]
    return {(d, i) for k, (d, i, s) in enumerate(lines) if any(10 * len(s & e) >= 8 * len(s | e) for _, _, e in lines[:k])}


def noisy_lines(seed, n_docs=60):
    """Made-up documents whose lines are edited copies of a few templates of 5 to 80 words."""
    rng = random.Random(seed)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(3000)]
    templates = [rng.choices(vocabulary, k=rng.choice([1, 3, 5, 6, 8, 9, 12, 13, 15, 16, 17, 25, 40, 80])) for _ in range(40)]
    rows = []
    for d in range(n_docs):
        text = []
        for _ in range(6):
            line = list(rng.choice(templates))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(line) or 1)
                line[at:at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
            text.append(" ".join(line))
        rows.append((d, "\n".join(text)))
    return rows


def test_the_join_finds_exactly_the_similar_lines(documents):
    rows = noisy_lines(1)
    assert len(plain_repeats(rows)) > 100
    found = line_dedup.repeated_lines(documents(rows)).collect()
    assert {(r.doc_id, r.line_no) for r in found} == plain_repeats(rows)
    assert len(found) == len({(r.doc_id, r.line_no) for r in found})
    text = {(d, i): shingles(line) for d, t in rows for i, line in enumerate(t.split("\n"))}
    gone = plain_repeats(rows)
    for r in found:
        line, kept = (r.doc_id, r.line_no), (r.kept_doc_id, r.kept_line_no)
        assert kept < line and kept not in gone
        earlier = {len(text[line] & s) / len(text[line] | s) for place, s in text.items() if place < line}
        assert r.similarity >= 0.8 and min(abs(r.similarity - e) for e in earlier) < 1e-12


def test_the_kept_line_is_the_one_that_stays(documents):
    words = [f"w{i}" for i in range(60)]
    versions = [" ".join(words[4 * k:4 * k + 40]) for k in range(6)]  # each resembles only its neighbours
    found = line_dedup.repeated_lines(documents([(i, line) for i, line in enumerate(versions)])).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(i, 0) for i in range(1, 6)}


def test_no_link_between_different_lines_is_lost(documents):
    rows = noisy_lines(2)
    first = {}
    for place, s in sorted(((d, i), shingles(line)) for d, t in rows for i, line in enumerate(t.split("\n"))):
        first.setdefault(s, place)
    first.pop(frozenset(), None)
    links = {s: [e for e in first if first[e] < first[s] and 10 * len(s & e) >= 8 * len(s | e)] for s in first}
    kept = {s: first[s] for s in first}
    while any(kept[s] != kept[e] for s in links for e in links[s]):
        for s in links:
            for e in links[s]:
                kept[s] = kept[e] = min(kept[s], kept[e])
    assert max(map(len, links.values())) > 2
    text = {(d, i): shingles(line) for d, t in rows for i, line in enumerate(t.split("\n"))}
    for r in line_dedup.repeated_lines(documents(rows)).collect():
        own = text[r.doc_id, r.line_no]
        assert r.n_links == len(links[own]) and (r.kept_doc_id, r.kept_line_no) == kept[own]


def test_lines_that_share_only_a_phrase_are_not_read_again(documents, monkeypatch):
    rows = [(d, " ".join([f"a{d}w{i}" for i in range(30)] + ["all", "rights", "are", "reserved", "here"] + [f"b{d}w{i}" for i in range(5)])) for d in range(60)]
    rows.append((60, rows[7][1] + " again"))
    tables, write = {}, line_dedup.materialize
    monkeypatch.setattr(line_dedup, "materialize", lambda df, tag: tables.setdefault(tag, write(df, tag)))
    assert [(r.doc_id, r.kept_doc_id) for r in line_dedup.repeated_lines(documents(rows)).collect()] == [(60, 7)]
    assert {r.line.doc_id for r in tables["line-sets"].collect()} == {7, 60}


def test_short_lines_are_reported_but_not_cut(documents):
    docs = documents([(1, "Yes\nno  comment"), (2, "yes\nNo comment\nnot this")])
    assert {(r.doc_id, r.line_no, r.kept_line_no) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 0, 0), (2, 1, 1)}
    assert sorted(r.text for r in line_dedup.drop_repeated_lines(docs).collect()) == ["Yes\nno  comment", "yes\nNo comment\nnot this"]
    assert [r.text for r in line_dedup.drop_repeated_lines(docs, min_words=2).where("doc_id = 2").collect()] == ["yes\nnot this"]


def test_only_later_lines_are_cut(documents):
    rows = [(1, "a b c d e\nshort\nf g h i j k"), (2, "intro of the second text\nA  B C D E\n\nshort\nend of it all now"), (3, "F g h i j  k"),
            (4, None), (5, "")]
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert left == {1: rows[0][1], 2: "intro of the second text\n\nshort\nend of it all now", 4: None, 5: ""}


def test_odd_rows_have_defined_results(documents, odd_rows):
    docs = documents(odd_rows).withColumn("line", F.lit("clash")).withColumn("line_no", F.lit(1))
    found = {(r.doc_id, r.line_no, r.kept_doc_id) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(6, 0, 5)}
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows) - 1
    assert line_dedup.repeated_lines(docs.limit(0)).collect() == []

from pyspark.sql import functions as F

from tessera.llm import quality_rules


def plain_measures(text):
    text = text or ""
    words = text.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    lines = text.split("\n")
    dup = sum(bool(line.strip()) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(repeated)


def test_counts_follow_their_definition():
    for text in ("a b c a b c", "x\nx\n \n \n x\ny", "é#1 <b> ü|", "", None, "one", "p q", "a a a a a", "l m n\nl m n\nl m n o"):
        assert quality_rules.measure(text)[:5] == plain_measures(text), text


def unique(name, n):
    return " ".join(f"{name}word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n))


def test_boilerplate_is_struck_and_depleted_documents_are_rejected(documents):
    menu, ad = unique("menu", 90), "subscribe to our letter today"
    rows = [(i, f"{menu}\n{unique(f'd{chr(97 + i)}', 10)}", "h") for i in range(12)]
    rows += [(100 + i, f"{ad}\n{unique(f'e{chr(97 + i)}', 60)}", "h") for i in range(12)]
    rows += [(200, f"{menu}\n{unique('other', 10)}", "elsewhere")]
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(documents(rows)).collect()}
    assert all(not found[i].kept and found[i].n_struck_words == 90 for i in range(12))
    assert all(found[100 + i].kept and found[100 + i].n_struck_words == 5 for i in range(12))
    assert found[200].kept and found[200].n_struck_words == 0


def test_boilerplate_of_several_lines_is_counted_in_documents(documents):
    frame = "\n".join(unique(f"frame{chr(97 + k)}", 40) for k in range(6))
    rows = [(i, f"{frame}\n{unique(f'own{chr(97 + i // 26)}{chr(97 + i % 26)}', 12)}", "h") for i in range(100)]
    found = quality_rules.quality_verdicts(documents(rows)).collect()
    assert all(not r.kept and r.n_struck_words == 240 for r in found)


def test_copies_of_one_document_are_not_boilerplate(documents):
    rows = [(i, unique("copy", 80) + "\n" + unique("rest", 30), "h") for i in range(40)]
    assert all(r.kept for r in quality_rules.quality_verdicts(documents(rows)).collect())


def test_odd_rows_have_defined_results(documents, odd_rows):
    docs = documents(odd_rows).withColumn("host", F.lit("clash")).withColumn("lines", F.lit(1))
    rows = quality_rules.quality_verdicts(docs).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.base_failed and not r.kept for r in rows if r.n_words < 50)
    assert quality_rules.quality_verdicts(docs.limit(0)).collect() == []

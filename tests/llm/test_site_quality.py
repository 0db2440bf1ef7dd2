import random

from pyspark.sql import functions as F

from tessera.llm import site_quality


def text(rng, good):
    """Made-up prose, or junk in capitals and signs."""
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(40, 160))]
    return ". ".join(" ".join(words[i:i + 9]) for i in range(0, len(words), 9)) if good else " ".join(w.upper() + "!!$" for w in words)


def judged(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, section string, own string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    return site_quality.site_quality(docs, known, F.col("site"), F.col("section"))


def test_held_out_accuracy_and_shrinking_sites(spark):
    rng = random.Random(4)
    rows, good = [], {}
    for i in range(900):
        site = "bad" if i % 3 == 0 else "fine"
        good[i] = rng.random() < (0.1 if site == "bad" else 0.9)
        rows.append((i, text(rng, good[i]), site, f"p{i % 2}", "clash"))
    rows += [(1000, text(rng, True), "tiny", "p", None)]
    found = {r.doc_id: r for r in judged(spark, rows, [(i, int(good[i])) for i in range(300)]).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].kept == good[i] for i in range(300, 900)) > 0.97 * 600
    assert found[0].host_posterior < 0.2 < 0.8 < found[1].host_posterior
    everywhere = sum(r.own for r in found.values()) / len(found)
    assert everywhere < found[1000].host_posterior < found[1000].own
    assert found[1000].kept


def test_odd_rows_have_defined_results(spark, documents, odd_rows):
    docs = documents(odd_rows)
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    rows = site_quality.site_quality(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(rows) == len(odd_rows) and all(abs(r.own - 0.5) < 1e-9 and r.kept for r in rows)
    assert site_quality.site_quality(docs.limit(0), labels, F.col("source"), F.col("lang")).collect() == []

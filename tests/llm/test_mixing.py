from itertools import pairwise

from pyspark.sql import functions as F

from tessera.llm import mixing


def test_quotas_share_by_weight_and_stop_at_twice_the_source():
    quotas = mixing.source_quotas({"b": 100, "a": 10, None: 90}, 200, (5, 2, 1), 1.5, 2)
    assert quotas["a"] == 20 and abs(sum(quotas.values()) - 300) < 1e-9
    assert abs(quotas["b"] - 280 * 2 / 3) < 1e-9 and abs(quotas[None] - 280 / 3) < 1e-9
    assert mixing.source_quotas({}, 0, (5, 2, 1)) == {}
    assert mixing.source_quotas({"a": 0}, 0, (5, 2, 1)) == {"a": 0.0}


def test_overlapping_sources_repeat_nothing_while_unread_text_remains():
    patterns = [(frozenset("a"), 100), (frozenset("ab"), 100), (frozenset("b"), 100)]
    assert mixing.route(patterns, {"a": 150, "b": 150}, 2) == [100, 100, 100]
    assert mixing.route(patterns, {"a": 0, "b": 100}, 2)[0] == 0
    assert sum(mixing.route(patterns, {"a": 400, "b": 400}, 2)) == 600


def test_mix_comes_near_its_targets_and_reruns_agree(documents):
    rows = [(i, "w " * (i % 17 + 1), f"s{i % 5}" if i % 7 else None) for i in range(4000)]
    mix = mixing.mix_sources(documents(rows))
    got = sorted((r.doc_id, r.mix.copies) for r in mix.collect())
    assert got == sorted((r.doc_id, r.mix.copies) for r in mixing.mix_sources(documents(reversed(rows))).collect())
    assert {c for _, c in got} <= {0, 1, 2}
    for r in mix.groupBy("source").agg(F.first("mix.target").alias("target"), F.first("mix.source_size").alias("words"),
                                       F.sum("mix.size").alias("size"),
                                       F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken")).collect():
        assert r.words == r.size and abs(r.taken - r.target) <= 17


def test_documents_of_several_sources(spark):
    rows = [(i, "a b c d", ["x"] if i % 3 else ["y", "x", "y"]) for i in range(300)] + [(900, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, member array<string>")
    mix = mixing.mix_sources(docs, "member", weights=(1,), share=0.5, max_copies=3)
    assert mix.count() == 301
    assert abs(mix.agg(F.sum(F.col("mix.size") * F.col("mix.copies"))).first()[0] - 601) <= 8


def test_many_patterns_give_the_same_mix_without_a_broadcast(documents, monkeypatch):
    docs = documents([(i, "w " * (i % 9), f"s{i % 40}") for i in range(900)])
    expected = sorted(tuple(r) for r in mixing.mix_sources(docs).select("doc_id", "mix.copies").collect())
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    assert sorted(tuple(r) for r in mixing.mix_sources(docs).select("doc_id", "mix.copies").collect()) == expected


def test_mixed_documents_repeat_rows(documents):
    docs = documents([(i, "a b c", "s") for i in range(50)])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == 75


def test_odd_rows_have_defined_results(documents, odd_rows):
    docs = documents(odd_rows).withColumn("mix", F.lit("clash")).withColumn("pattern", F.lit(1)).withColumn("size", F.lit(9))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.mix.size == 0 for r in rows if r.doc_id in (1, 2, 3))
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_places_are_ordered(documents):
    place = [r[0] for r in documents([(i, "", "s") for i in range(99)]).select(mixing.seeded("doc_id", 1).alias("p")).orderBy("p").collect()]
    assert all(a < b for a, b in pairwise(place))

import random

from pyspark.sql import functions as F

from tessera.llm import secret_scan


def line(rng):
    """A made-up line with a credential or with something that only looks like one."""
    hexes = "".join(rng.choices("0123456789abcdef", k=40))
    mixed = "".join(rng.choices("ABCDEFGHIJKLMNOPqrstuvwxyz0123456789", k=32)) + "7"
    digits = "".join(rng.choices("0123456789", k=16))
    return rng.choice([(f'set api_key = "{mixed}" here', 1), (f"auth token: {hexes} ok", 1), (f"see commit {hexes} for it", 0),
                       (f"your order number {digits} shipped", 0), (f"read chapter-{rng.randint(1, 9)}-of-the-winter-story now", 0)])


def test_held_out_findings_are_told_apart(spark, documents):
    rng = random.Random(2)
    lines = [line(rng) for _ in range(900)]
    docs = documents([(i, "intro\n" + text, "src/main") for i, (text, _) in enumerate(lines)])
    words = spark.createDataFrame([("Chapter",), ("winter",), ("story",), ("the",), (None,)], "word string")
    found = secret_scan.findings(docs, F.col("source"))
    truth = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(lines)], "doc_id long, label int")
    labelled = found.join(truth, "doc_id").where("doc_id < 400")
    scanned = secret_scan.scan_secrets(docs, F.col("source"), labelled, words).collect()
    assert {(r.doc_id, r.line_no) for r in scanned} == {(i, 1) for i in range(900)}
    held_out = [r for r in scanned if r.doc_id >= 400]
    assert sum(r.secret == bool(lines[r.doc_id][1]) for r in held_out) >= 0.98 * len(held_out)


def test_every_value_of_a_word_is_found_with_its_label(spark, documents):
    # made-up credentials
    rows = [(1, "see https://api.example.com/projects/list/all?access_token=9f8e7d6c5b4a39281706 now"),
            (2, '{"request_id":"00112233445566778899","aws_secret_access_key":"AbCdEf0123456789AbCdEf","n":1} end')]
    found = secret_scan.findings(documents(rows), F.col("source"))
    assert {(r.doc_id, r.word_no, r.value_no, r.value, r.before, r.after) for r in found.collect()} == {
        (1, 1, 0, "access_token=9f8e7d6c5b4a39281706", "see", "now"),
        (2, 0, 0, "00112233445566778899", "", ""), (2, 0, 1, "AbCdEf0123456789AbCdEf", "", "end")}
    words = spark.createDataFrame([("token",)], "word string")
    flags = {(r.doc_id, r.value_no): (r.features.assigned, r.features.named, r.features.referred)
             for r in secret_scan.with_features(found, words).collect()}
    assert flags == {(1, 0): (1, 1, 0), (2, 0): (1, 0, 1), (2, 1): (1, 1, 0)}


def test_odd_rows_have_defined_results(documents, odd_rows):
    rows = [*odd_rows, (70, "0123456789abcdef0"), (71, "a\n\nkey=0123456789abcdef0 x"), (72, "averylongwordwithoutanydigit 12")]
    docs = documents(rows).withColumn("value", F.lit("clash")).withColumn("word", F.lit(1))
    found = secret_scan.findings(docs, F.col("source")).collect()
    assert [(r.doc_id, r.line_no, r.word_no) for r in found] == [(70, 0, 0), (71, 2, 0)]
    assert secret_scan.findings(docs.limit(0), F.col("source")).collect() == []


def test_named_secrets_may_be_short_or_without_digits(spark, documents):
    # made-up credentials
    rows = [(1, "password = hunter2secret"), (2, 'the "client_secret" : "abcdefghijklmnopqrstuvwxyz", next'), (3, "pwd: opensesame now"),
            (4, "the secret of a long life is sleep"), (5, "token = short"), (6, "averylongwordwithoutanydigit")]
    found = {(r.doc_id, r.value, r.word_no) for r in secret_scan.findings(documents(rows), F.col("source")).collect()}
    assert found == {(1, "password=hunter2secret", 0), (2, "abcdefghijklmnopqrstuvwxyz", 1), (3, "opensesame", 0)}


def test_nothing_is_ruled_out_without_labels_of_both_kinds(spark, documents):
    docs = documents([(1, "see commit 0123456789abcdef0123"), (2, None)])
    labelled = secret_scan.findings(docs, F.col("source")).withColumn("label", F.lit(0))
    words = spark.createDataFrame([("commit",)], "word string")
    for labels in (labelled, labelled.limit(0)):
        assert [(r.doc_id, r.probability, r.secret) for r in secret_scan.scan_secrets(docs, F.col("source"), labels, words).collect()] == [(1, None, True)]
    assert secret_scan.scan_secrets(docs.limit(0), F.col("source"), labelled.limit(0), words).collect() == []

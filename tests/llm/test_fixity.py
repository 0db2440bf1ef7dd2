from pyspark.sql import functions as F

from tessera.llm import fixity


def pages(spark, n=400):
    return spark.createDataFrame([(i, f"http://h.example/{i}", f"<p>{i}</p>" * (i % 7 * 40)) for i in range(n)], "page_id long, url string, html string")


def test_records_lie_end_to_end(spark):
    records = fixity.warc_records(pages(spark), 100).orderBy("archive", "offset").collect()
    assert len({r.archive for r in records}) == 4
    for a, b in zip(records, records[1:], strict=False):
        assert b.offset == (a.offset + len(a.record) if a.archive == b.archive else 0)
    head, body = bytes(records[3].record).split(b"\r\n\r\n", 1)
    assert f"Content-Length: {len(body) - 4}".encode() in head


def test_the_audit_finds_exactly_the_changes(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 1 << 10)
    monkeypatch.setattr(fixity, "FANOUT", 4)
    master = fixity.warc_records(pages(spark), 100)
    places = [(r.archive, r.offset) for r in master.select("archive", "offset").orderBy("archive", "offset").collect()]
    bad, gone = places[7], places[250]
    same = (F.col("archive") == bad[0]) & (F.col("offset") == bad[1])
    replica = master.withColumn("record", F.when(same, F.encode(F.lit("x"), "UTF-8")).otherwise(F.col("record")))
    replica = replica.where(~((F.col("archive") == gone[0]) & (F.col("offset") == gone[1])))
    extra = spark.createDataFrame([(9, 5_000_000, b"new")], "archive long, offset long, record binary")
    found = {tuple(r) for r in fixity.audit(master, replica.union(extra)).collect()}
    assert found == {(*bad, "damaged"), (*gone, "missing"), (9, 5_000_000, "extra")}
    assert fixity.audit(master, master).collect() == []


def test_a_lost_record_does_not_damage_those_after_it(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 1 << 12)
    original = pages(spark)
    master = fixity.warc_records(original, 1000)
    place = {int(bytes(r.record).split(b"urn:page:")[1].split(b">")[0]): r.offset for r in master.collect()}
    new = spark.createDataFrame([(1000 - 1, "http://h.example/new", "added")], original.schema)
    changed = original.where("page_id not in (50, 51, 300)").withColumn("html", F.when(F.col("page_id") == 200, "broken").otherwise(F.col("html")))
    replica = fixity.warc_records(changed.union(new), 1000)
    found = {tuple(r) for r in fixity.audit(master, replica).collect()}
    last = replica.agg(F.max("offset")).first()[0]
    assert found == {(0, place[50], "missing"), (0, place[51], "missing"), (0, place[300], "missing"), (0, place[200], "damaged"), (0, last, "extra")}


def test_odd_rows_have_defined_results(spark):
    odd = spark.createDataFrame([(1, None, None), (1, None, None), (None, "u", "h"), (2, "", "é")], "page_id long, url string, html string")
    records = fixity.warc_records(odd.withColumn("archive", F.lit("clash")))
    assert records.count() == 3
    table = spark.createDataFrame([(0, 0, None), (0, 0, None), (None, 1, b"x"), (0, None, b"x")], "archive long, offset long, record binary")
    assert fixity.audit(table, table.limit(0)).collect() == [(0, 0, "missing")]
    assert fixity.audit(table.limit(0), table.limit(0)).collect() == []

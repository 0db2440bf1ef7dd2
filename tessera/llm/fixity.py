"""Fixity audit of WARC archives with Merkle trees over byte ranges.

Each record is hashed, the records that begin in one range of bytes are hashed together, and so are
``FANOUT`` neighbouring ranges, up to one root per archive.  Two replicas are compared from the
roots down; only branches whose hashes differ are followed, to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """``(archive, offset, record)``: each page as a WARC response record at its place in an archive.

    Pages with consecutive ids share an archive.  A null url or html counts as empty; rows without an
    id are left out, and rows that repeat one follow each other.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    made = pages.where("page_id is not null").select(F.floor(F.col("page_id") / pages_per_archive).alias("archive"), "page_id", record.alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return made.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def hash_records(records: DataFrame) -> DataFrame:
    """``(archive, offset, hash)`` of each record; a null record counts as empty and repeated rows once."""
    return records.select("archive", "offset", F.sha2(F.coalesce(F.col("record"), F.lit(b"")), 256).alias("hash")).distinct()


def hash_tree(hashes: DataFrame, levels: int) -> DataFrame:
    """``(archive, level, place, hash)``: level 0 are the byte ranges, each further level joins ``FANOUT`` places."""

    def parents(children: DataFrame, place: Column, order: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(order, "hash")))
        text = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c[order].cast("string"), c["hash"])), "\n")
        return children.groupBy("archive", place.alias("place")).agg(F.sha2(text, 256).alias("hash"))

    tree = [parents(hashes, F.floor(F.col("offset") / RANGE_BYTES), "offset")]
    for _ in range(levels):
        tree.append(parents(tree[-1], F.floor(F.col("place") / FANOUT), "place"))
    return reduce(DataFrame.union, [t.select("archive", F.lit(i).alias("level"), "place", "hash") for i, t in enumerate(tree)])


def differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose hash differs or that only one side has, with both hashes."""
    return (a.select(*keys, F.col("hash").alias("expected")).join(b.select(*keys, F.col("hash").alias("found")), keys, "full")
            .where("not expected <=> found"))


def problems(expected: DataFrame, found: DataFrame) -> DataFrame:
    """``(archive, offset, problem)`` of two lists of ``(archive, offset, hash)`` that should be the same.

    Records are aligned by their hashes, so those that only moved are no problem.  The others are paired by
    offset, and then by their order between the same aligned records.
    """
    nth = F.row_number().over(Window.partitionBy("archive", "hash").orderBy("offset"))
    expected, found = (r.withColumn("nth", nth).withColumnRenamed("offset", name) for r, name in ((expected, "was"), (found, "now")))
    both = materialize(expected.join(found, ["archive", "hash", "nth"], "full").select("archive", "was", "now"), "aligned-records")
    gaps = []
    for own, other in (("was", "now"), ("now", "was")):
        order = Window.partitionBy("archive").orderBy(own)
        gaps.append(both.where(F.col(own).isNotNull()).withColumn("gap", F.count(other).over(order)).where(F.col(other).isNull()).select("archive", own, "gap"))
    in_place = gaps[0].join(gaps[1].drop("gap"), (gaps[0]["archive"] == gaps[1]["archive"]) & (F.col("was") == F.col("now"))).select(gaps[0]["archive"], "was")
    in_place = materialize(in_place.distinct(), "damaged-records")
    left = [g.join(in_place.withColumnRenamed("was", own), ["archive", own], "left_anti")
            .withColumn("nth", F.row_number().over(Window.partitionBy("archive", "gap").orderBy(own))) for g, own in zip(gaps, ("was", "now"), strict=True)]
    problem = F.when(F.col("now").isNull(), "missing").when(F.col("was").isNull(), "extra").otherwise("damaged")
    return (left[0].join(left[1], ["archive", "gap", "nth"], "full").select("archive", F.coalesce("was", "now").alias("offset"), problem.alias("problem"))
            .unionByName(in_place.select("archive", F.col("was").alias("offset"), F.lit("damaged").alias("problem"))))


def audit(master: DataFrame, replica: DataFrame) -> DataFrame:
    """``(archive, offset, problem)``: the records that differ between two replicas, as ``damaged``, ``missing`` or ``extra``.

    Both are tables of ``(archive, offset, record)``; other columns are ignored, as are rows without an
    archive or offset.  A lost or added record moves all that follow it; only the record itself is returned.
    The offset is that in the master, and in the replica for extra records.  Of identical records the last
    are missing or extra.  Replicas that agree return no row.
    """
    sides = [materialize(hash_records(r.where("archive is not null and offset is not null")), "record-hashes") for r in (master, replica)]
    last = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    levels = 0
    while last // RANGE_BYTES >= FANOUT**levels:
        levels += 1
    trees = [materialize(hash_tree(s, levels), "hash-tree") for s in sides]
    wrong = None
    for level in range(levels, -1, -1):
        nodes = [t.where(F.col("level") == level) for t in trees]
        if wrong is not None:
            above = wrong.select("archive", F.col("place").alias("above"))
            nodes = [n.withColumn("above", F.floor(F.col("place") / FANOUT)).join(above, ["archive", "above"], "left_semi") for n in nodes]
        wrong = differing(*nodes, ["archive", "place"])
    ranges = wrong.select("archive", "place")
    records = [s.withColumn("place", F.floor(F.col("offset") / RANGE_BYTES)).join(ranges, ["archive", "place"], "left_semi") for s in sides]
    return problems(*[r.select("archive", "offset", "hash") for r in records])

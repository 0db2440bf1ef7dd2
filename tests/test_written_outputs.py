"""Jobs that set rejected rows apart: what they write is read back and compared."""

from conftest import data_dir
from pyspark.sql import functions as F

from tessera.operators.spatial import drop_receding_outliers
from tessera.plans import code, posts, survey, words
from tessera.sources.posts import parse_posts
from tessera.tables import read_table


def test_dropped_words_are_counted(spark, scratch):
    base = data_dir("sf0.01")
    kept = words.read_word_list(spark, base, scratch).count()
    assert spark.read.parquet(f"{scratch}/dropped").first().n_dropped == read_table(spark, base, "word_list").count() - kept > 0


def test_survey_rows_are_written_typed_or_with_their_status(spark, scratch):
    status = survey.read_survey(spark, data_dir("sf0.1"), scratch)
    usable, rejected = spark.read.parquet(f"{scratch}/usable"), spark.read.parquet(f"{scratch}/rejected")
    assert usable.count() == status.where("status = 'ok'").count() > 0
    assert rejected.count() == status.where("status <> 'ok'").agg(F.sum("n_rows")).first()[0] > 0
    assert {"status", "telfs", "t010101"} <= set(rejected.columns)


def test_a_payload_must_be_one_array_of_objects(spark):
    good = '[{"text": "a", "retweets": 1}]'
    payloads = [good, "[]", '["{\\"text\\": \\"a\\", \\"retweets\\": 1}"]', good + " x", good + ", 1", good[:-1], '{"text": "a"}', "[1]", "[null]", ""]
    rows = spark.createDataFrame([(i, "s", p) for i, p in enumerate(payloads)], "batch_id long, source string, payload string")
    found, rejected, _ = parse_posts(rows)
    assert [r.batch_id for r in found.collect()] == [0]
    assert {r.batch_id for r in rejected.collect()} == set(range(2, len(payloads)))


def test_letters_are_lowered_one_by_one(spark):
    row = spark.createDataFrame([(" ΟΣ İX ",)], "t string").select(posts.normalise(F.col("t"))).first()
    assert row[0] == "οσ ix"


def test_a_lost_or_changed_line_is_noticed(spark):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, None)], "file_id long, line_no long, text string")
    assert code.unrestored(lines, lines).isEmpty()
    assert [r.line_no for r in code.unrestored(lines, lines.where("line_no <> 3")).collect()] == [3]
    assert [r.line_no for r in code.unrestored(lines, lines.replace("b", "c", "text")).collect()] == [2]


def test_bodies_without_mass_stay(spark):
    rows = [(i, 0.0, float(i), 0.0, 1.0, 1.0) for i in range(5)]
    assert drop_receding_outliers(spark.createDataFrame(rows, "body_id long, mass double, x double, y double, vx double, vy double")).count() == 5

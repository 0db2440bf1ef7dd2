"""Queries over ``word_list`` (with article titles and post sources as probes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import letter_signature as signature_of, space_tokens
from tessera.operators import anagrams as AN
from tessera.plans.articles import ARTICLES_CTE, articles
from tessera.session import output_dir
from tessera.sources.words import read_word_list as _read
from tessera.tables import read_table


def dictionary(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read(read_table(spark, base_dir, "word_list"))


def read_word_list(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dictionary's words; how many blank entries were dropped is written to ``dropped`` below ``out_dir``."""
    dropped_words(spark, base_dir).write.parquet(f"{out_dir or output_dir(spark, 'read_word_list')}/dropped")
    return dictionary(spark, base_dir)[0]


def dropped_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many dictionary rows were dropped as blank."""
    return dictionary(spark, base_dir)[1].agg(F.count("*").alias("n_dropped"))


def letter_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    w = dictionary(spark, base_dir)[0]
    return w.select("word_id", "word", signature_of(F.col("word")).alias("signature"))


def anagram_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.anagram_groups(dictionary(spark, base_dir)[0])


def title_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    titles = articles(spark, base_dir)[0].select(F.explode(space_tokens(F.col("title"))).alias("probe"))
    return titles.where(F.col("probe") != "").distinct()


def lookup_anagrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.lookup_anagrams(title_probes(spark, base_dir), dictionary(spark, base_dir)[0])


def join_contained_words(spark: SparkSession, base_dir: str) -> DataFrame:
    probes = read_table(spark, base_dir, "post_batches").select(F.col("source").alias("probe"))
    return AN.join_contained_words(probes, dictionary(spark, base_dir)[0])


WORDS_CTE = """
dict AS (SELECT word_id, regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS word FROM word_list),
kept AS (SELECT * FROM dict WHERE word <> ''),
sig AS (SELECT word_id, word, array_to_string(list_sort(string_split(lower(word), '')), '') AS signature FROM kept)"""

READ_WORD_LIST_SQL = f"WITH {WORDS_CTE} SELECT word_id, word FROM kept"
LETTER_SIGNATURE_SQL = f"WITH {WORDS_CTE} SELECT word_id, word, signature FROM sig"
ANAGRAM_GROUPS_SQL = (f"WITH {WORDS_CTE} SELECT signature, list_sort(list(DISTINCT word)) AS words, "
                      "count(DISTINCT word) AS n_words FROM sig GROUP BY signature")
LOOKUP_ANAGRAMS_SQL = (f"WITH {ARTICLES_CTE}, {WORDS_CTE}, "
                       "probes AS (SELECT DISTINCT unnest(string_split(title, ' ')) AS probe FROM articles), "
                       "p AS (SELECT probe, array_to_string(list_sort(string_split(lower(probe), '')), '') AS signature "
                       "FROM probes WHERE probe <> '') "
                       "SELECT DISTINCT p.probe, s.word FROM p JOIN sig s USING (signature)")

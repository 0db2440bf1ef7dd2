"""Queries over the ``article_lines`` table: parsing, mentions, rankings and the index.

Each function takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import terms as T
from tessera.session import output_dir
from tessera.sources.articles import parse_articles
from tessera.tables import read_table


def articles(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_articles(read_table(spark, base_dir, "article_lines"))


def read_articles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted articles: line_id, title, body.  Other lines are written to ``rejected`` below ``out_dir``."""
    accepted, rejected = articles(spark, base_dir)
    rejected.write.parquet(f"{out_dir or output_dir(spark, 'read_articles')}/rejected")
    return accepted


def rejected_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not articles, with their line_id and the reason."""
    return articles(spark, base_dir)[1]


def filter_mentions(spark: SparkSession, base_dir: str, term: str = "Scala") -> DataFrame:
    return T.filter_mentions(articles(spark, base_dir)[0], term).select("line_id", "title")


def count_mentions(spark: SparkSession, base_dir: str, term: str = "Java") -> DataFrame:
    return T.count_mentions(articles(spark, base_dir)[0], term)


def rank_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.rank_terms(articles(spark, base_dir)[0])


def rank_matched_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.rank_matched_terms(articles(spark, base_dir)[0])


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.inverted_index(articles(spark, base_dir)[0], T.LANGUAGES)


def term_ranking_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the article lines, rank the language names and write the ranking.

    Writes ``ranking`` (term, n_articles, rank), ``rejected`` (line_id, line, reason) and
    ``rejected_counts`` (reason, n_lines) as Parquet tables below ``out_dir`` and returns the
    ranking read back from storage.
    """
    out = out_dir or output_dir(spark, "term_ranking")
    accepted, rejected = articles(spark, base_dir)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    counts = spark.read.parquet(f"{out}/rejected").groupBy("reason").agg(F.count("*").alias("n_lines"))
    counts.write.mode("overwrite").parquet(f"{out}/rejected_counts")
    T.rank_terms(accepted).write.mode("overwrite").parquet(f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")


def language_vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty words most typical of the articles that mention each language."""
    return T.typical_words(articles(spark, base_dir)[0]).withColumnRenamed("term", "language")


_TERMS_VALUES = ", ".join(f"('{t}', {i})" for i, t in enumerate(T.LANGUAGES))

ARTICLES_CTE = """
articles AS (
  SELECT line_id,
         substring(line, ts, mid - ts) AS title,
         substring(line, mid + 14, length(line) - 13 - (mid + 14)) AS body
  FROM (
    SELECT line_id, line, ts,
           CASE WHEN instr(substring(line, ts), '</title><text>') > 0
                THEN ts + instr(substring(line, ts), '</title><text>') - 1 ELSE 0 END AS mid
    FROM (SELECT line_id, line, instr(line, '<page><title>') + 13 AS ts, instr(line, '<page><title>') AS po
          FROM article_lines) s
    WHERE po > 0
  ) p
  WHERE mid > 0 AND ends_with(line, '</text></page>') AND mid + 14 <= length(line) - 13
)"""

TERMS_CTE = f"terms(term, term_pos) AS (VALUES {_TERMS_VALUES})"

READ_ARTICLES_SQL = f"WITH {ARTICLES_CTE} SELECT line_id, title, body FROM articles"

FILTER_MENTIONS_SQL = (f"WITH {ARTICLES_CTE} SELECT line_id, title FROM articles "
                       "WHERE list_contains(string_split(body, ' '), 'Scala')")

COUNT_MENTIONS_SQL = (f"WITH {ARTICLES_CTE} SELECT 'Java' AS term, "
                      "CAST(count(*) FILTER (WHERE list_contains(string_split(body, ' '), 'Java')) AS BIGINT) "
                      "AS n_articles FROM articles")

_COUNTS_CTE = (f"WITH {ARTICLES_CTE}, {TERMS_CTE}, "
               "counts AS (SELECT t.term, t.term_pos, count(a.line_id) AS n FROM terms t "
               "LEFT JOIN articles a ON list_contains(string_split(a.body, ' '), t.term) "
               "GROUP BY t.term, t.term_pos) ")

RANK_TERMS_SQL = (_COUNTS_CTE + "SELECT term, CAST(n AS BIGINT) AS n_articles, "
                  "CAST(row_number() OVER (ORDER BY n DESC, term_pos) AS INTEGER) AS rank FROM counts")

RANK_MATCHED_TERMS_SQL = (_COUNTS_CTE + "SELECT term, CAST(n AS BIGINT) AS n_articles, "
                          "CAST(row_number() OVER (ORDER BY n DESC, term_pos) AS INTEGER) AS rank "
                          "FROM counts WHERE n > 0")

INVERTED_INDEX_SQL = (f"WITH {ARTICLES_CTE}, {TERMS_CTE} SELECT t.term, a.line_id, a.title "
                      "FROM terms t JOIN articles a ON list_contains(string_split(a.body, ' '), t.term)")

TERM_RANKING_JOB_SQL = RANK_TERMS_SQL

LANGUAGE_VOCABULARY_JOB_SQL = f"""WITH {ARTICLES_CTE}, {TERMS_CTE},
tokens AS (SELECT DISTINCT line_id, unnest(string_split(body, ' ')) AS word FROM articles),
mentions AS (SELECT line_id, term FROM tokens JOIN terms ON word = term),
words AS (SELECT * FROM tokens WHERE word <> '' AND word NOT IN (SELECT term FROM terms)),
totals AS (SELECT term, count(*) AS n_term, (SELECT count(*) FROM articles) AS n_all FROM mentions GROUP BY term),
of_word AS (SELECT word, count(*) AS n_word FROM words GROUP BY word),
of_both AS (SELECT term, word, count(*) AS n_both FROM words JOIN mentions USING (line_id) GROUP BY term, word),
leads AS (SELECT *, n_both * n_all - n_word * n_term AS lead FROM of_both JOIN of_word USING (word) JOIN totals USING (term)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY lead DESC, word) AS rank FROM leads WHERE lead > 0)
SELECT term AS language, CAST(rank AS INTEGER) AS rank, word, n_both, n_word FROM ranked WHERE rank <= 20"""


def rank_from_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranking computed from the sizes of the inverted index's posting lists."""
    return T.rank_from_index(T.inverted_index(articles(spark, base_dir)[0], T.LANGUAGES))


RANK_FROM_INDEX_SQL = RANK_MATCHED_TERMS_SQL

"""Queries over ``post_batches``: parsing, keyed merges, key-set algebra, audits and rankings.

A post's identity is its text, compared exactly.  The merged set is the keyed union of
all sources: sources ordered by name, the last source holding a text wins, and within it
the first post by (batch_id, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import budget_band, contains_any, remaining_budget
from tessera.operators import keyed as KY
from tessera.operators.ordering import global_rank, top_row as _top
from tessera.session import output_dir
from tessera.sources.posts import parse_posts, posts_json, write_posts_json as _write
from tessera.tables import read_table

# Keyword lists for the two device families (case-sensitive substrings).
ANDROID_KEYWORDS = ["android", "Android", "galaxy", "Galaxy", "nexus", "Nexus"]
APPLE_KEYWORDS = ["ios", "iOS", "iphone", "iPhone", "ipad", "iPad"]
# The accounts posts are fetched from.
SOURCES = ["newsdesk", "gearlog", "phonetalk", "techpulse", "mobileworld", "devcorner", "chipwire"]
ORDER = ["batch_id", "position"]


def parsed(spark: SparkSession, base_dir: str):
    return parse_posts(read_table(spark, base_dir, "post_batches"))


def read_posts_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per post; invalid payloads and objects are written to ``rejected_batches`` and
    ``rejected_objects`` below ``out_dir``, with their batch_id."""
    out = out_dir or output_dir(spark, "read_posts_json")
    good, bad_batches, bad_objects = parsed(spark, base_dir)
    bad_batches.write.parquet(f"{out}/rejected_batches")
    bad_objects.write.parquet(f"{out}/rejected_objects")
    return good


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed(spark, base_dir)[0]


def merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return KY.keyed_union(posts(spark, base_dir), "text", "user", ORDER)


def _ranked(df: DataFrame, rank_type: str) -> DataFrame:
    ranked = global_rank(df.select("text", "user", "retweets"), [F.desc("retweets"), F.asc("text")], "rank", rank_type)
    return ranked.select("rank", "text", "user", "retweets")


def write_posts_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every post as JSON Lines below ``out_dir`` and return batch_id, position, json."""
    out = out_dir or output_dir(spark, "posts_json")
    p = posts(spark, base_dir)
    _write(p, f"{out}/posts")
    return posts_json(p)


def filter_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts(spark, base_dir).where(contains_any(F.col("text"), ANDROID_KEYWORDS))


def trending(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merged(spark, base_dir).where(contains_any(F.col("text"), ANDROID_KEYWORDS + APPLE_KEYWORDS))
    return _ranked(m, "int")


def top_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return _top(merged(spark, base_dir).select("text", "user", "retweets"), [F.desc("retweets"), F.asc("text")])


def sort_by_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ranked(merged(spark, base_dir), "long")


def dedupe_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return KY.dedupe_by_key(posts(spark, base_dir), "text", ORDER).select(
        "text", "batch_id", "position", "user", "retweets")


def keyed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged(spark, base_dir).select("text", "user", "retweets", "batch_id", "position")


def insert_missing(spark: SparkSession, base_dir: str, base: str = "newsdesk", added: str = "techpulse") -> DataFrame:
    p = posts(spark, base_dir)
    out = KY.insert_missing(p.where(F.col("user") == base), p.where(F.col("user") == added), "text", ORDER)
    return out.select("text", "user", "retweets", "batch_id", "position")


def length_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = KY.key_set(posts(spark, base_dir), "text")
    rem = remaining_budget(F.col("text"))
    return texts.select("text", rem.cast("int").alias("remaining"), budget_band(rem).alias("band"))


def _keys(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    return KY.key_set(posts(spark, base_dir).where(F.col("user") == source), "text")


def set_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return KY.set_union(_keys(spark, base_dir, "gearlog"), _keys(spark, base_dir, "phonetalk"))


def set_intersect(spark: SparkSession, base_dir: str) -> DataFrame:
    return KY.set_intersect(_keys(spark, base_dir, "gearlog"), _keys(spark, base_dir, "phonetalk"))


def set_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    return KY.set_difference(_keys(spark, base_dir, "gearlog"), _keys(spark, base_dir, "phonetalk"))


def normalise(text):
    """Lower-case letter by letter, then strip leading and trailing spaces.

    The two letters whose lower case depends on their place or has two characters are mapped first.
    """
    return F.btrim(F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i")), F.lit(" "))


def set_map(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = KY.key_set(posts(spark, base_dir), "text")
    return KY.set_map(texts, "text", normalise(F.col("text")), "norm_text", "n_texts")


def keep_members(spark: SparkSession, base_dir: str, source: str = "devcorner") -> DataFrame:
    return KY.keep_members(merged(spark, base_dir), _keys(spark, base_dir, source), "text").select(
        "text", "user", "retweets")


def remove_members(spark: SparkSession, base_dir: str, source: str = "devcorner") -> DataFrame:
    return KY.remove_members(merged(spark, base_dir), _keys(spark, base_dir, source), "text").select(
        "text", "user", "retweets")


def _sources(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SOURCES], "source string")


def group_forall(spark: SparkSession, base_dir: str) -> DataFrame:
    p = posts(spark, base_dir).withColumnRenamed("user", "source")
    return KY.group_quantifier(p, "source", _sources(spark), F.char_length("text") <= 140, "all", "all_fit")


def group_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    p = posts(spark, base_dir).withColumnRenamed("user", "source")
    return KY.group_quantifier(p, "source", _sources(spark), F.col("text").contains("iPhone"), "any", "any_match")


def post_trending_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every batch, quarantine bad payloads and objects, merge by text, keep posts naming
    either keyword list and write them most shared first as JSON Lines; return the ranking."""
    out = out_dir or output_dir(spark, "post_trending")
    p, bad_batches, bad_objects = parsed(spark, base_dir)
    bad_batches.write.mode("overwrite").parquet(f"{out}/rejected_batches")
    bad_objects.write.mode("overwrite").parquet(f"{out}/rejected_objects")
    m = KY.keyed_union(p, "text", "user", ORDER).where(contains_any(F.col("text"), ANDROID_KEYWORDS + APPLE_KEYWORDS))
    ranked = _ranked(m, "int")
    ranked.write.mode("overwrite").parquet(f"{out}/ranked")
    table = spark.read.parquet(f"{out}/ranked")
    table.orderBy("rank").select("user", "text", "retweets").write.mode("overwrite").json(f"{out}/trending")
    return table


def _like_any(words: list[str]) -> str:
    return "(" + " OR ".join(f"contains(text, '{w}')" for w in words) + ")"


def repost_flow_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which sources posted the texts of which others again, with the shares they got; rejected payloads are written below ``out_dir``."""
    out = out_dir or output_dir(spark, "repost_flow")
    good, bad_batches, bad_objects = parsed(spark, base_dir)
    bad_batches.write.mode("overwrite").parquet(f"{out}/rejected_batches")
    bad_objects.write.mode("overwrite").parquet(f"{out}/rejected_objects")
    return KY.repost_flows(good, ORDER)


POSTS_CTE = """
valid AS (
  SELECT batch_id, source, payload FROM post_batches
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(payload, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)),
objects AS (
  SELECT batch_id, source, CAST(pos AS INTEGER) AS position, json_extract(payload, '$[' || pos || ']') AS o
  FROM (SELECT batch_id, source, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos FROM valid)),
fields AS (
  SELECT batch_id, position, source AS "user", json_extract_string(o, '$.text') AS text,
         coalesce(TRY_CAST(json_extract(o, '$.retweet_count') AS DOUBLE),
                  TRY_CAST(json_extract(o, '$.retweets') AS DOUBLE)) AS cnt
  FROM objects),
posts AS (SELECT batch_id, position, "user", text, CAST(trunc(cnt) AS INTEGER) AS retweets
          FROM fields WHERE text IS NOT NULL AND cnt IS NOT NULL),
merged AS (SELECT * FROM posts
           QUALIFY row_number() OVER (PARTITION BY text ORDER BY "user" DESC, batch_id, position) = 1),
keysets AS (SELECT DISTINCT "user", text FROM posts)"""

READ_POSTS_JSON_SQL = f"WITH {POSTS_CTE} SELECT batch_id, position, \"user\", text, retweets FROM posts"
FILTER_KEYWORDS_SQL = (f"WITH {POSTS_CTE} SELECT batch_id, position, \"user\", text, retweets FROM posts "
                       f"WHERE {_like_any(ANDROID_KEYWORDS)}")
TRENDING_SQL = (f"WITH {POSTS_CTE} SELECT CAST(row_number() OVER (ORDER BY retweets DESC, text) AS INTEGER) AS rank, "
                f"text, \"user\", retweets FROM merged WHERE {_like_any(ANDROID_KEYWORDS + APPLE_KEYWORDS)}")
POST_TRENDING_JOB_SQL = TRENDING_SQL
TOP_ROW_SQL = f"WITH {POSTS_CTE} SELECT text, \"user\", retweets FROM merged ORDER BY retweets DESC, text LIMIT 1"
SORT_BY_POPULARITY_SQL = (f"WITH {POSTS_CTE} SELECT CAST(row_number() OVER (ORDER BY retweets DESC, text) AS BIGINT) "
                          "AS rank, text, \"user\", retweets FROM merged")
DEDUPE_BY_KEY_SQL = (f"WITH {POSTS_CTE} SELECT text, batch_id, position, \"user\", retweets FROM posts "
                     "QUALIFY row_number() OVER (PARTITION BY text ORDER BY batch_id, position) = 1")
KEYED_UNION_SQL = f"WITH {POSTS_CTE} SELECT text, \"user\", retweets, batch_id, position FROM merged"
INSERT_MISSING_SQL = (f"WITH {POSTS_CTE}, firsts AS (SELECT * FROM posts WHERE \"user\" IN ('newsdesk', 'techpulse') "
                      "QUALIFY row_number() OVER (PARTITION BY \"user\", text ORDER BY batch_id, position) = 1) "
                      "SELECT text, \"user\", retweets, batch_id, position FROM firsts WHERE \"user\" = 'newsdesk' "
                      "UNION ALL SELECT text, \"user\", retweets, batch_id, position FROM firsts WHERE \"user\" = "
                      "'techpulse' AND text NOT IN (SELECT text FROM firsts WHERE \"user\" = 'newsdesk')")
LENGTH_BUDGET_SQL = (f"WITH {POSTS_CTE} SELECT text, CAST(140 - length(text) AS INTEGER) AS remaining, "
                     "CASE WHEN 140 - length(text) < 0 THEN 'red' WHEN 140 - length(text) < 15 THEN 'orange' "
                     "ELSE 'green' END AS band FROM (SELECT DISTINCT text FROM posts)")
SET_UNION_SQL = f"WITH {POSTS_CTE} SELECT DISTINCT text FROM keysets WHERE \"user\" IN ('gearlog', 'phonetalk')"
SET_INTERSECT_SQL = (f"WITH {POSTS_CTE} SELECT text FROM keysets WHERE \"user\" = 'gearlog' "
                     "INTERSECT SELECT text FROM keysets WHERE \"user\" = 'phonetalk'")
SET_DIFFERENCE_SQL = (f"WITH {POSTS_CTE} SELECT text FROM keysets WHERE \"user\" = 'gearlog' "
                      "EXCEPT SELECT text FROM keysets WHERE \"user\" = 'phonetalk'")
SET_MAP_SQL = (f"WITH {POSTS_CTE} SELECT trim(lower(text), ' ') AS norm_text, count(*) AS n_texts "
               "FROM (SELECT DISTINCT text FROM posts) GROUP BY 1")
KEEP_MEMBERS_SQL = (f"WITH {POSTS_CTE} SELECT text, \"user\", retweets FROM merged "
                    "WHERE text IN (SELECT text FROM keysets WHERE \"user\" = 'devcorner')")
REMOVE_MEMBERS_SQL = (f"WITH {POSTS_CTE} SELECT text, \"user\", retweets FROM merged "
                      "WHERE text NOT IN (SELECT text FROM keysets WHERE \"user\" = 'devcorner')")
_SOURCES_VALUES = ", ".join(f"('{s}')" for s in SOURCES)
GROUP_FORALL_SQL = (f"WITH {POSTS_CTE}, sources(source) AS (VALUES {_SOURCES_VALUES}) "
                    "SELECT s.source, count(p.text) AS n_posts, coalesce(bool_and(length(p.text) <= 140), true) AS all_fit "
                    "FROM sources s LEFT JOIN posts p ON p.\"user\" = s.source GROUP BY s.source")
GROUP_EXISTS_SQL = (f"WITH {POSTS_CTE}, sources(source) AS (VALUES {_SOURCES_VALUES}) "
                    "SELECT s.source, count(p.text) AS n_posts, "
                    "coalesce(bool_or(contains(p.text, 'iPhone')), false) AS any_match "
                    "FROM sources s LEFT JOIN posts p ON p.\"user\" = s.source GROUP BY s.source")

REPOST_FLOW_JOB_SQL = f"""
WITH {POSTS_CTE},
traced AS (SELECT *, first("user") OVER (PARTITION BY text ORDER BY batch_id, position) AS origin FROM posts)
SELECT origin, "user" AS reposter, count(DISTINCT text) AS n_texts, count(*) AS n_posts, CAST(sum(retweets) AS BIGINT) AS shares
FROM traced WHERE "user" <> origin GROUP BY ALL"""

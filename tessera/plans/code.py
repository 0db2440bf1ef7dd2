"""Queries over ``code_lines``: bracket audits and corpus-wide prefix coding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import coding as C
from tessera.operators import scans as SC
from tessera.session import output_dir
from tessera.tables import read_table

KEYS = ("file_id", "line_no")


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code lines, one row per (file_id, line_no): repeated rows are copies."""
    return read_table(spark, base_dir, "code_lines").dropDuplicates(list(KEYS))


def nesting_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.nesting_audit(read_table(spark, base_dir, "code_lines"))


def bracket_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.bracket_audit(lines(spark, base_dir))


def bracket_fault_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every round bracket without a partner in its file, with its line and position."""
    return SC.unmatched_brackets(read_table(spark, base_dir, "code_lines"))


def symbol_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.symbol_frequencies(lines(spark, base_dir))


def fit_prefix_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.fit_prefix_code(C.symbol_frequencies(lines(spark, base_dir)))


def encode_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    src = lines(spark, base_dir)
    return C.encode(src, C.fit_prefix_code(C.symbol_frequencies(src)))


def decode_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    src = lines(spark, base_dir)
    table = C.fit_prefix_code(C.symbol_frequencies(src))
    return C.decode(C.encode(src, table), table)


def unrestored(src: DataFrame, decoded: DataFrame) -> DataFrame:
    """Keys of lines that decoding lost, added or changed."""
    both = src.select(*KEYS, F.struct("text").alias("a")).join(decoded.select(*KEYS, F.struct("text").alias("b")), list(KEYS), "full")
    return both.where("not a <=> b").select(*KEYS)


def corpus_coding_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the code, write the code table and every line's bits, check that decoding restores
    each line, and return one row of sizes: n_symbols, n_chars, total_bits, n_lines."""
    out = out_dir or output_dir(spark, "corpus_coding")
    src = lines(spark, base_dir)
    C.fit_prefix_code(C.symbol_frequencies(src)).write.mode("overwrite").parquet(f"{out}/code_table")
    table = spark.read.parquet(f"{out}/code_table")
    C.encode(src, table).write.mode("overwrite").parquet(f"{out}/encoded")
    encoded = spark.read.parquet(f"{out}/encoded")
    decoded = C.decode(encoded, table)
    if not unrestored(src, decoded).isEmpty():
        raise ValueError("decoding did not restore every line")
    sizes = table.agg(F.count("*").alias("n_symbols"), F.sum("weight").alias("n_chars"),
                      F.sum(F.col("weight") * F.length("code")).alias("total_bits"))
    n_lines = encoded.select(F.count("*").alias("n_lines"))
    return sizes.join(n_lines, how="inner", on=F.lit(True)).select(
        F.col("n_symbols").cast("long"), F.coalesce(F.col("n_chars"), F.lit(0)).cast("long").alias("n_chars"),
        F.coalesce(F.col("total_bits"), F.lit(0)).cast("long").alias("total_bits"), F.col("n_lines").cast("long"))


LINES_CTE = "src AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, text FROM code_lines)"

BRACKET_AUDIT_SQL = (f"WITH {LINES_CTE}, "
                     "b AS (SELECT file_id, line_no, regexp_replace(text, '[^()]', '', 'g') AS br FROM src), "
                     "chars AS (SELECT file_id, line_no, i, substr(br, i, 1) AS c FROM b, range(1, length(br) + 1) t(i)), "
                     "run AS (SELECT file_id, line_no, i, sum(CASE WHEN c = '(' THEN 1 ELSE -1 END) "
                     "OVER (PARTITION BY file_id, line_no ORDER BY i) AS depth FROM chars), "
                     "agg AS (SELECT file_id, line_no, min(depth) AS lo, arg_max(depth, i) AS final FROM run GROUP BY 1, 2) "
                     "SELECT s.file_id, s.line_no, coalesce(a.lo >= 0 AND a.final = 0, true) AS balanced "
                     "FROM src s LEFT JOIN agg a USING (file_id, line_no)")
NESTING_AUDIT_SQL = (f"WITH {LINES_CTE}, "
                     "files AS (SELECT file_id, count(*) AS n_lines, "
                     "string_agg(regexp_replace(text, '[^()]', '', 'g'), '' ORDER BY line_no) AS br FROM src GROUP BY file_id), "
                     "chars AS (SELECT file_id, i, substr(br, i, 1) AS c FROM files, range(1, length(br) + 1) t(i)), "
                     "run AS (SELECT file_id, i, sum(CASE WHEN c = '(' THEN 1 ELSE -1 END) "
                     "OVER (PARTITION BY file_id ORDER BY i) AS depth FROM chars), "
                     "agg AS (SELECT file_id, least(0, min(depth)) AS lo, arg_max(depth, i) AS net FROM run GROUP BY file_id) "
                     "SELECT f.file_id, f.n_lines, CAST(coalesce(a.net, 0) AS BIGINT) AS net, "
                     "CAST(coalesce(a.lo, 0) AS BIGINT) AS min_depth, coalesce(a.net, 0) = 0 AND coalesce(a.lo, 0) = 0 "
                     "AS balanced FROM files f LEFT JOIN agg a USING (file_id)")
BRACKET_FAULT_JOB_SQL = f"""WITH {LINES_CTE},
chars AS (SELECT file_id, line_no, i, substr(text, i, 1) AS bracket FROM src, range(1, length(text) + 1) t(i)),
depths AS (SELECT *, sum(CASE bracket WHEN '(' THEN 1 ELSE -1 END) OVER (PARTITION BY file_id ORDER BY line_no, i) AS depth
           FROM chars WHERE bracket IN ('(', ')')),
around AS (SELECT *, min(depth) OVER (PARTITION BY file_id ORDER BY line_no, i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo,
                  min(depth) OVER (PARTITION BY file_id ORDER BY line_no, i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_lo FROM depths)
SELECT file_id, line_no, CAST(i - 1 AS INTEGER) AS position, bracket FROM around
WHERE CASE bracket WHEN ')' THEN depth < least(0, coalesce(lo, 0)) ELSE coalesce(next_lo >= depth, true) END"""
DECODE_CORPUS_SQL = f"WITH {LINES_CTE} SELECT file_id, line_no, text FROM src"
SYMBOL_FREQUENCIES_SQL = (f"WITH {LINES_CTE} SELECT symbol, count(*) AS weight FROM "
                          "(SELECT unnest(string_split(text, '')) AS symbol FROM src WHERE text <> '') GROUP BY symbol")

"""One function per corpus job, taking ``(spark, folder_of_tables)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (decontamination, licenses, line_dedup, mixing, packing, quality_rules, resampling, simhash,
                         site_quality, token_alignment, vectors)
from tessera.session import materialize
from tessera.tables import read_table


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, similar documents side by side."""
    return packing.pack(read_table(spark, base_dir, "documents"), packing.default_ranks(), 2048, with_ids=False)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    documents = read_table(spark, base_dir, "documents")
    sizes = materialize(documents.select("doc_id", "source", mixing.word_count("text").alias("size")), "document-sizes")
    mixed = mixing.mix_sources(sizes, size=F.col("size"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document, boilerplate lines of its source struck."""
    return quality_rules.quality_verdicts(read_table(spark, base_dir, "documents"))


def find_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line of the documents that repeats an earlier one, and the line it repeats."""
    return line_dedup.repeated_lines(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vectors.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of each document from its text, its source and the source's section in its language."""
    return site_quality.site_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"),
                                     F.col("source"), F.col("lang"))


def find_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that the documents state, with their places."""
    return licenses.scan_licences(read_table(spark, base_dir, "documents"))


def draw_towards_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document resembles the benchmark's texts, and a weighted draw of a tenth of the documents."""
    return resampling.importance(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def align_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, the groups as a digest."""
    found = token_alignment.align(read_table(spark, base_dir, "documents"), packing.default_ranks(), token_alignment.default_pieces(),
                                  token_alignment.digest)
    return found.withColumnRenamed("groups", "groups_sha256")

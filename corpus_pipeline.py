"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, src)`` and works on what the one before it kept.
Its result is written to the shared folder and read back, so that a lost executor
costs one stage at most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import decontamination, packing, quality_rules, queries, secret_scan, simhash, tokens
from martloom.llm.text import stored


def keep_good(spark: SparkSession, docs: DataFrame, src: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge(docs, quality_rules.learn_references(docs)).filter("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, src: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    found = stored(simhash.near_duplicates(docs), "near-duplicates")
    # Rows that no id of their own tells apart are few; of those left in a group, any one stays.
    shared = stored(found.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    copies = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").union(shared).distinct()
    alone = docs.filter("doc_id is not null").join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)
    parts = found.select(F.col("fingerprint").alias("_print"), "part", "component_id").distinct()
    unclear = docs.join(shared, docs["doc_id"].eqNullSafe(shared["doc_id"]), "left_semi").withColumn(
        "_print", simhash.fingerprints(F.col("text"))).join(parts, "_print")
    return alone.unionByName(unclear.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["part"]).select(docs.columns))


def drop_benchmark(spark: SparkSession, docs: DataFrame, src: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    benchmark = spark.read.parquet(f"{src}/benchmark.parquet")
    return decontamination.find_benchmark(docs, benchmark).filter(F.col("n_hit") == 0).select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, src: str) -> DataFrame:
    """Replace every secret by a mark; documents without one stay as they are."""
    found = secret_scan.scan_secrets(docs)
    hidden = found.select("doc.*", "findings").withColumn("text", secret_scan.redact(F.col("text"), F.col("findings")))
    return hidden.withColumn("n_chars", F.when(F.size("findings") > 0, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, src: str) -> DataFrame:
    """Cut documents into token pieces and pack these into training sequences."""
    pieces = tokens.cut(docs.select("doc_id", "text"), queries.SEQUENCE_TOKENS, queries.END_ID)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, src: str) -> DataFrame:
    """Apply all stages to the documents table under ``src``."""
    docs = queries.documents(spark, src)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, src), name.replace(" ", "-"))
    return docs

"""One job per operator over the documents of a folder of tables.

Every job takes ``(spark, src)``, reads ``<src>/documents.parquet`` whole, and
returns one row per document, or per piece or length where it says so.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import decontamination, language_id, language_model, license_scan, packing, quality_rules
from martloom.llm import product_codes, secret_scan, sharding, shingle_join, simhash, token_counts, tokens

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 40
# The kinds of secrets that are also counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")


def documents(spark: SparkSession, src: str) -> DataFrame:
    return spark.read.parquet(f"{src}/documents.parquet")


def fold(count: int) -> Column:
    """The fold of a document when the corpus is split by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def label_languages(spark: SparkSession, src: str) -> DataFrame:
    """The main language of every document, learned from two of three folds."""
    docs = documents(spark, src)
    model = language_id.fit(docs.filter(fold(3) != 1))
    return language_id.label_languages(docs, model).select(
        F.col("doc.doc_id"), (F.crc32(F.col("doc.doc_id").cast("string")) % 3 == 1).alias("held_out"), "lang_pred", "score",
        "spans")


def scan_licenses(spark: SparkSession, src: str) -> DataFrame:
    """License phrases and findings of every document; ``score`` is the part of its words inside them."""
    found = license_scan.scan_licenses(documents(spark, src))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    covered = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        F.col("doc.doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "findings.label")).alias("labels"),
        F.when(F.col("n_words") > 0, F.least(F.lit(1.0), F.greatest(covered(F.col("phrases")), covered(F.col("findings")))
                                             / F.col("n_words"))).otherwise(0.0).alias("score"))


def score_documents(spark: SparkSession, src: str) -> DataFrame:
    """Unigram and recurrent-model log-probability of every document, learned from six of seven folds."""
    scored = language_model.score_texts(documents(spark, src), fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_near_duplicates(spark: SparkSession, src: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its group."""
    return simhash.near_duplicates(documents(spark, src)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, src: str) -> DataFrame:
    """All documents as token pieces in training sequences, one row per piece."""
    pieces = tokens.cut(documents(spark, src).select("doc_id", "text"), SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def scan_secrets(spark: SparkSession, src: str) -> DataFrame:
    """The secrets in every document, by kind and place."""
    found = secret_scan.scan_secrets(documents(spark, src))
    of = lambda kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    return found.select(
        F.col("doc.doc_id"), *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in COUNTED_SECRETS],
        F.sha2(secret_scan.listed(of(COUNTED_SECRETS)), 256).alias("base_sha256"),
        secret_scan.listed(F.col("findings")).alias("spans"))


def judge_quality(spark: SparkSession, src: str) -> DataFrame:
    """The quality counts of every document and whether it is worth keeping."""
    docs = documents(spark, src)
    judged = quality_rules.judge(docs, quality_rules.learn_references(docs))
    return judged.select(F.col("doc.doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def count_tokens(spark: SparkSession, src: str) -> DataFrame:
    """Token totals for every context limit, one row per encoded length."""
    return token_counts.context_limits(token_counts.length_histogram(documents(spark, src)))


def shard_documents(spark: SparkSession, src: str) -> DataFrame:
    """The shard and place of every document, with shards of nearly equal bytes."""
    dealt = sharding.deal(documents(spark, src), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_passages(spark: SparkSession, src: str) -> DataFrame:
    """The benchmark items that every document quotes, and how many of its words they cover."""
    found = decontamination.find_benchmark(documents(spark, src), spark.read.parquet(f"{src}/benchmark.parquet"))
    return found.select(
        F.col("doc.doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def compress_vectors(spark: SparkSession, src: str) -> DataFrame:
    """The code of every embedding, what it loses, and what all embeddings with its label lose together."""
    vectors = spark.read.parquet(f"{src}/embeddings.parquet")
    coded, codebooks = product_codes.compress(vectors, "vec_id", "embedding", keep=("label",))
    coded = coded.select("row.*", "codes", "error")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def join_similar_documents(spark: SparkSession, src: str) -> DataFrame:
    """The number of word shingles of every document and the smallest id of its near copies."""
    return shingle_join.similar_documents(documents(spark, src))

"""Exact token statistics for every context limit, from one length histogram.

Documents are counted by encoded length, combined before the shuffle. Running sums
over the histogram then answer, for each length as context limit, how many
documents fit, how many tokens there are, and how many are left after truncation.

Defined cases: NULL and empty texts have length 0; repeated rows count as often as
they occur; an empty table gives an empty histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.text import stored
from martloom.llm.tokens import default_vocabulary, encoded_length

# Lengths summed up together first, so that no task orders the whole histogram.
SPAN = 4096


def length_histogram(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``n_tokens`` and ``n_docs`` for each encoded length."""
    lengths = docs.select(encoded_length(F.col(text), vocabulary or default_vocabulary()).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length, taken as context limit.

    ``docs_over`` and ``tokens_over`` are the suffix sums: documents longer than the
    limit and their tokens. ``truncated_tokens`` is the corpus size if every
    document is cut at the limit. ``share_within`` is the part of documents that
    fit, so the q-quantile of length is the first limit where it reaches q.
    """
    lengths = stored(histogram, "lengths").select(
        "n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.floor(F.col("n_tokens") / SPAN).alias("span"))
    sums = lengths.groupBy("span").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("span_tokens"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    spans = sums.select(
        "span", F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("span_tokens").over(after), F.lit(0)).alias("tokens_after"),
        F.sum("docs").over(every).alias("all_docs"), F.sum("span_tokens").over(every).alias("all_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = lengths.join(spans, "span").withColumns({
        "docs_over": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_after"),
        "tokens_over": F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_after")})
    return over.select(
        "n_tokens", "n_docs", "docs_over", "tokens_over", "all_docs", "all_tokens",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("docs_over")) / F.col("all_docs")).alias("share_within"))

"""License scan: ordered signature rules behind a keyword prefilter.

A text is reduced to its words. The keywords it has select the rules that are
tried at all. Of overlapping findings, one that lies inside another is dropped,
and of two that overlap in part, or cover the same words, the rule listed first
wins. The fixed phrases of ``license_rules.PHRASES`` always count.

Defined cases: NULL and blank texts have no words and no findings. Rows are
judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm import license_rules
from martloom.llm.text import bind, fold, match_spans

# Everything in ASCII that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

FINDING = "struct<start:bigint,stop:bigint,place:int,label:string>"
FINDINGS = f"array<{FINDING}>"


def _spaces(piece: Column) -> Column:
    return (F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))).cast("long")


def _word_spans(padded: Column, pattern: Column) -> Column:
    """Matches between spaces, as word positions.

    The spaces before a match number the words before it, plus the leading one.
    """
    whole = F.concat(F.lit("(?i)(?<= )(?:"), pattern, F.lit(")(?= )"))
    return F.transform(match_spans(padded, whole, _spaces), lambda m: F.struct(
        (m["start"] - 1).alias("start"), m["stop"].alias("stop"), m["match"].alias("match")))


def _resolve(findings: Column) -> Column:
    """Drop findings inside others, and of those that overlap in part the later rule."""
    ordered = F.sort_array(F.transform(findings, lambda f: F.struct(
        f["start"], (-f["stop"]).alias("back"), f["place"], f["label"])))

    def step(last: Column, f: Column) -> tuple[Column, Column, Column]:
        found = F.struct(f["start"].alias("start"), (-f["back"]).alias("stop"), f["place"].alias("place"), f["label"].alias("label"))
        apart = last.isNull() | (last["stop"] <= f["start"])
        return found, apart, (last["stop"] < -f["back"]) & (last["place"] > f["place"])

    return fold(ordered, FINDING, step)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each input row as struct ``doc`` with ``n_words``, ``phrases`` and ``findings``.

    Both lists hold word positions (``start``, exclusive ``stop``) and a label.
    """
    rules = license_rules.rules()
    table = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern")) for i, (label, keyword, pattern) in enumerate(rules)])
    keywords = F.lit(sorted({keyword for _, keyword, _ in rules} | set(license_rules.PHRASES)))
    phrases = F.lit("|".join(license_rules.PHRASES))
    phrase_label = F.create_map(*[F.lit(x) for pair in license_rules.PHRASES.items() for x in pair])

    def search(s: Column) -> Column:
        tried = F.filter(table, lambda r: F.array_contains(s["present"], r["keyword"]))
        each = F.transform(tried, lambda r: F.transform(_word_spans(s["padded"], r["pattern"]), lambda m: F.struct(
            m["start"].alias("start"), m["stop"].alias("stop"), r["place"].alias("place"), r["label"].alias("label"))))
        return _resolve(F.flatten(each))

    padded = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SEPARATORS, " ")), F.lit(" "))
    words = docs.select(F.struct("*").alias("doc"), padded.alias("padded"))
    gated = words.select("doc", "padded", bind(F.lower("padded"), lambda low: F.filter(
        keywords, lambda k: F.contains(low, k))).alias("present"))
    return gated.select(
        "doc",
        F.when(F.length("padded") > 2, _spaces(F.col("padded")) - 1).otherwise(0).cast("long").alias("n_words"),
        F.when(F.size("present") > 0, F.transform(_word_spans(F.col("padded"), phrases), lambda m: F.struct(
            m["start"].alias("start"), m["stop"].alias("stop"),
            F.try_element_at(phrase_label, F.lower(m["match"])).alias("label")))).otherwise(
                F.array().cast("array<struct<start:bigint,stop:bigint,label:string>>")).alias("phrases"),
        F.when(F.size("present") > 0, search(F.struct(F.col("padded").alias("padded"), F.col("present").alias("present"))))
        .otherwise(F.array().cast(FINDINGS)).alias("findings"))

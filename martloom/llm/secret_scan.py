"""Secret scan: a trigram index picks the texts on which each pattern is tried.

Every pattern gives a Boolean trigram query. The index has one posting per text
and trigram, for the trigrams that the queries use. Intersecting the postings
leaves the texts that can match, and only these are searched. A pattern without
a mandatory trigram is tried on every text.

Positions count code points; ends are exclusive. Defined cases: NULL and empty
texts have no findings; repeated rows get equal findings; an empty table gives an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.text import bind, fold, match_spans, stored
from martloom.llm.trigrams import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; a match whose value is shorter than ``least`` characters is dropped."""

    kind: str
    pattern: str
    least: int = 1
    value: str | None = None


_KEY = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

RULES = [
    SecretRule("assign", rf"(?i:{_KEY})[A-Za-z0-9+/_.=-]+", 12, rf"^(?i:{_KEY})"),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
    SecretRule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("github-fine", r"github_pat_[A-Za-z0-9_]{40,}"),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("slack-hook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"(?:sk|rk)_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("sendgrid", r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"),
    SecretRule("npm", r"npm_[A-Za-z0-9]{36}"),
    SecretRule("pypi", r"pypi-[A-Za-z0-9_-]{50,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private-key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("bearer", r"(?i:authorization)[:=]\x20*(?i:bearer)\x20[A-Za-z0-9._~+/=-]{16,}"),
    SecretRule("url-login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
]

# Findings between which a text is cut before each one is.
STRETCH = 256

FINDINGS = "array<struct<start:bigint,place:int,stop:bigint,kind:string>>"


def _find(text: Column, rule: SecretRule, place: int) -> Column:
    """All matches of one rule, with ``place`` to order kinds that start together."""
    found = match_spans(text, F.lit(rule.pattern), lambda piece: F.length(piece).cast("long"))
    value = (lambda m: F.regexp_replace(m, rule.value, "")) if rule.value else (lambda m: m)
    kept = F.filter(found, lambda m: F.length(value(m["match"])) >= rule.least) if rule.least > 1 else found
    return F.transform(kept, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), m["stop"].alias("stop"), F.lit(rule.kind).alias("kind")))


def candidates(docs: DataFrame, rules: list[SecretRule], keys: list[str], text: str) -> DataFrame:
    """The texts that can match each rule with mandatory trigrams: ``keys`` and ``places``."""
    spark = docs.sparkSession
    wanted = []
    sizes = []
    for place, rule in enumerate(rules):
        query = trigram_query(rule.pattern)
        if query:
            sizes.append((place, len(query)))
        for number, clause in enumerate(query):
            for choice, grams in enumerate(sorted(map(sorted, clause))):
                wanted += [(gram, place, number, choice, len(grams)) for gram in grams]
    terms = spark.createDataFrame(wanted, "gram string, place int, clause int, choice int, grams int")
    clauses = spark.createDataFrame(sizes, "place int, clauses int")
    vocabulary = F.lit(sorted({row[0] for row in wanted}))
    present = bind(F.lower(F.col(text)), lambda low: F.filter(vocabulary, lambda gram: F.contains(low, gram)))
    postings = docs.select(*keys, F.explode(present).alias("gram"))
    # Both tables of terms hold a few rows per rule, whatever the corpus.
    choices = postings.join(F.broadcast(terms), "gram").groupBy(*keys, "place", "clause", "choice", "grams").agg(
        F.count(F.lit(1)).alias("seen")).filter(F.col("seen") >= F.col("grams"))
    met = choices.groupBy(*keys, "place").agg(F.count_distinct("clause").alias("met"))
    return met.join(F.broadcast(clauses), "place").filter(F.col("met") == F.col("clauses")).groupBy(*keys).agg(
        F.collect_set("place").alias("places"))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: list[SecretRule] | None = None) -> DataFrame:
    """Each input row as struct ``doc`` with ``findings``, ordered by start and rule."""
    rules = RULES if rules is None else rules
    # A text is found again by its id and hash, which also fits tables where ids repeat or are NULL.
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_id"),
                       F.xxhash64(F.col(text)).alias("_hash"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    keys = ["_id", "_hash"]
    indexed = {place for place, rule in enumerate(rules) if trigram_query(rule.pattern)}
    full = [_find(F.col("_text"), rule, place) for place, rule in enumerate(rules) if place not in indexed]
    nothing = F.array().cast(FINDINGS)
    scanned = rows.select("doc", *keys, F.concat(nothing, *full).alias("_full"))
    if not indexed:
        return scanned.select("doc", F.sort_array("_full").alias("findings"))
    texts = rows.select(*keys, "_text")
    chosen = stored(candidates(texts, rules, keys, "_text"), "secret-candidates")
    tried = texts.join(chosen, keys).select(*keys, F.concat(*[
        F.when(F.array_contains("places", F.lit(place)), _find(F.col("_text"), rules[place], place)).otherwise(nothing)
        for place in sorted(indexed)]).alias("_tried"))
    found = tried.filter(F.size("_tried") > 0).groupBy(*keys).agg(F.first("_tried").alias("_tried"))
    return scanned.join(found, keys, "left").select(
        "doc", F.sort_array(F.concat("_full", F.coalesce("_tried", nothing))).alias("findings"))


def listed(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["stop"].cast("string"))), ",")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with each found stretch replaced by ``mark``; overlapping stretches become one."""
    def step(last: Column, f: Column) -> tuple[Column, Column, Column]:
        apart = last.isNull() | (last["stop"] < f["start"])
        made = F.struct(F.when(apart, f["start"]).otherwise(last["start"]).alias("start"),
                        F.when(apart, f["stop"]).otherwise(F.greatest(last["stop"], f["stop"])).alias("stop"))
        return made, apart, last["stop"] < f["stop"]

    def between(spans: Column) -> Column:
        """What is left of the text, cut into stretches of many spans first, as each cut reads its string from the start."""
        ends = F.concat(spans, F.array(F.struct((F.length(text) + 0).cast("long").alias("start"), F.lit(None).cast("long").alias("stop"))))
        after = lambda i: F.coalesce(F.get(spans, i - 1)["stop"], F.lit(0).cast("long"))
        cut = lambda content, start, stop: F.substring(content, (start + 1).cast("int"), (stop - start).cast("int"))

        def stretch(n: Column) -> Column:
            first, start = n * STRETCH, after(n * STRETCH)
            own = F.slice(ends, first + 1, F.lit(STRETCH))
            content = cut(text, start, F.element_at(own, -1)["start"])
            return bind(content, lambda piece: F.transform(own, lambda s, i: cut(piece, after(first + i) - start, s["start"] - start)))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.floor(F.size(spans) / STRETCH).cast("int")), stretch))

    kept = bind(fold(findings, "struct<start:bigint,stop:bigint>", step), between)
    return F.when(F.size(findings) > 0, F.array_join(kept, mark)).otherwise(text)

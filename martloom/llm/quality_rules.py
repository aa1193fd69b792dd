"""Quality rules: plain counts plus the distance of a text from real language.

A text is compared with one reference per language, learned from the corpus:
how often each character class and each common word occurs. The distance is the
Jensen-Shannon distance of the two histograms (0 equal, 1 disjoint). Shouting,
symbol noise, word lists and random characters are far from every language.

Defined cases: a NULL or blank text has no words and fails; a text too short for
a histogram is judged by the plain counts alone; without any labelled text there
are no references and only the plain counts decide. Input rows are independent,
so repeated rows get the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.text import bind, split_words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

COMMON_WORDS = 50
MIN_CHARS_FOR_CLASSES = 400
MIN_WORDS_FOR_COMMON = 60
MAX_DISTANCE = 0.30

CLASSES = ("lower", "upper", "digit", "symbol", "other")


@dataclass(frozen=True)
class LanguageReference:
    """Shares of the character classes and of the common words in one language."""

    language: str
    classes: dict[str, float]
    words: dict[str, float]


def class_counts(words: Column) -> Column:
    """Characters of the words by class, as ``map<string, bigint>``."""

    def count(joined: Column) -> Column:
        no_lower = F.regexp_replace(joined, r"\p{Ll}+", "")
        return bind(no_lower, lambda a: bind(F.regexp_replace(a, r"\p{Lu}+", ""), lambda b: bind(
            F.regexp_replace(b, r"\p{Nd}+", ""), lambda c: bind(F.regexp_replace(c, r"[#*$%&|<>]+", ""), lambda d: (
                F.create_map(
                    F.lit("lower"), (F.length(joined) - F.length(a)).cast("long"),
                    F.lit("upper"), (F.length(a) - F.length(b)).cast("long"),
                    F.lit("digit"), (F.length(b) - F.length(c)).cast("long"),
                    F.lit("symbol"), (F.length(c) - F.length(d)).cast("long"),
                    F.lit("other"), F.length(d).cast("long"),
                ))))))

    return bind(F.array_join(words, ""), count)


def learn_references(docs: DataFrame, text: str = "text", language: str = "lang") -> list[LanguageReference]:
    """One reference per language code, from all labelled texts.

    Only the class totals and the ``COMMON_WORDS`` most frequent words of each
    language reach the driver; the counting is combined before each shuffle.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).alias("language"), split_words(F.col(text)).alias("words"))
    by_class = labelled.select("language", F.explode(class_counts(F.col("words"))).alias("name", "n"))
    classes = by_class.groupBy("language", "name").agg(F.sum("n").alias("n"))
    counts = labelled.select("language", F.explode("words").alias("name")).groupBy("language", "name").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("name").rlike(r"^\p{L}+$"))
    total = Window.partitionBy("language")
    ranked = counts.withColumn("place", F.row_number().over(total.orderBy(F.desc("n"), "name")))
    common = ranked.filter(F.col("place") <= COMMON_WORDS).select("language", "name", "n")
    all_words = labelled.groupBy("language").agg(F.sum(F.size("words")).alias("n"))
    found: dict[str, dict[str, dict[str, int]]] = {}
    parts = {"classes": classes, "words": common, "all": all_words.withColumn("name", F.lit("all"))}
    rows = None
    for part, frame in parts.items():
        tagged = frame.select(F.lit(part).alias("part"), "language", "name", "n")
        rows = tagged if rows is None else rows.unionByName(tagged)
    for row in rows.collect():
        found.setdefault(row["language"], {"classes": {}, "words": {}, "all": {}})[row["part"]][row["name"]] = row["n"]
    references = []
    for code, seen in sorted(found.items()):
        chars, words = sum(seen["classes"].values()), seen["all"].get("all", 0)
        if chars and words:
            references.append(LanguageReference(
                code, {k: seen["classes"].get(k, 0) / chars for k in CLASSES},
                {k: n / words for k, n in seen["words"].items()}))
    return references


def word_counts(words: Column, wanted: list[str]) -> Column:
    """How often each wanted word occurs, as ``map<string, bigint>`` without zeros."""

    def run_lengths(ordered: Column) -> Column:
        size = F.size(ordered)
        starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        return bind(starts, lambda s: F.map_from_arrays(
            F.transform(s, lambda i: F.get(ordered, i)),
            F.transform(s, lambda i, k: (F.coalesce(F.get(s, k + 1), size) - i).cast("long"))))

    kept = F.sort_array(F.filter(words, lambda w: w.isin(wanted)))
    return bind(kept, lambda k: F.when(F.size(k) > 0, run_lengths(k)).otherwise(
        F.create_map().cast("map<string,bigint>")))


def jensen_shannon(counts: Column, total: Column, shares: dict[str, float]) -> Column:
    """Jensen-Shannon distance between counts and reference shares.

    ``counts`` holds names of ``shares`` only; all else is one further class. A
    name that the text lacks adds half its share, so only names that the text
    has are visited.
    """
    reference = F.create_map(*[F.lit(x) for pair in sorted(shares.items()) for x in pair])
    named = F.lit(min(1.0, sum(shares.values())))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) + F.when(
            q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)

    pairs = F.transform(F.map_entries(counts), lambda e: F.struct(
        (e["value"] / total).alias("p"), F.coalesce(F.try_element_at(reference, e["key"]), F.lit(0.0)).alias("q")))
    start = F.struct(F.lit(0.0).alias("d"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q"))
    summed = F.aggregate(pairs, start, lambda s, x: F.struct(
        (s["d"] + part(x["p"], x["q"])).alias("d"), (s["p"] + x["p"]).alias("p"), (s["q"] + x["q"]).alias("q")))
    whole = bind(summed, lambda s: s["d"] + (named - s["q"]) + part(F.greatest(1 - s["p"], F.lit(0.0)), 1 - named))
    return F.sqrt(F.least(F.greatest(whole / 2, F.lit(0.0)), F.lit(1.0)))


def language_distance(words: Column, references: list[LanguageReference]) -> Column:
    """Distance to the nearest language, or NULL where the text is too short to tell."""
    if not references:
        return F.lit(None).cast("double")
    wanted = sorted({w for r in references for w in r.words})

    def to_language(s: Column, chars: Column, r: LanguageReference) -> Column:
        by_class = jensen_shannon(s["classes"], chars, r.classes)
        own = F.map_filter(s["common"], lambda word, _: word.isin(sorted(r.words)))
        by_word = jensen_shannon(own, s["n"], r.words)
        return F.when(s["n"] >= MIN_WORDS_FOR_COMMON, (by_class + by_word) / 2).otherwise(by_class)

    def nearest(s: Column) -> Column:
        chars = F.aggregate(F.map_values(s["classes"]), F.lit(0).cast("long"), lambda a, x: a + x)
        return F.when(chars >= MIN_CHARS_FOR_CLASSES, bind(chars, lambda n: F.least(
            *[to_language(s, n, r) for r in references], F.lit(1.0))))

    return bind(F.struct(class_counts(words).alias("classes"), word_counts(words, wanted).alias("common"),
                         F.size(words).alias("n")), nearest)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found more than once in the text.

    Windows are compared by 64-bit hashes, built from the hashes of two and of
    four words. Only a text that repeats four words is looked at any further.
    """

    def joined(left: Column, right: Column, shift: int) -> Column:
        """Hash each value with the one that stands ``shift`` places later in ``right``."""
        size = F.size(right) - shift
        return F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(1 + shift), size),
                          lambda a, b: F.xxhash64(a, b))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(placed, lambda p: F.transform(
            F.filter(p, lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(F.sort_array(again), start, lambda s, i: F.struct(
            i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")), lambda s: s["n"])

    zero = F.lit(0).cast("long")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    fours = bind(hashes, lambda one: bind(joined(one, one, 1), lambda two: F.struct(
        one.alias("one"), joined(two, two, 2).alias("four"))))
    return F.when(F.size(words) <= WINDOW, zero).otherwise(bind(fours, lambda s: F.when(
        F.size(F.array_distinct(s["four"])) == F.size(s["four"]), zero).otherwise(covered(joined(s["four"], s["one"], 4)))))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def judge(docs: DataFrame, references: list[LanguageReference], text: str = "text") -> DataFrame:
    """Each input row as struct ``doc`` beside its counts and the verdict ``kept``."""
    content = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.struct("*").alias("doc"), content.alias("content"), split_words(F.col(text)).alias("words"))
    counted = split.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("content", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("content")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        language_distance(F.col("words"), references).alias("distance"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    strange = F.coalesce(F.col("distance") > MAX_DISTANCE, F.lit(False))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~strange)

"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are reduced to lower-case words. Every run of ten consecutive words of a
benchmark item is a pattern; an item with fewer words is one pattern. A document is
read once, and each occurrence is mapped back to its place in the original text.

A benchmark too large for one automaton of bounded size is searched in blocks of
items. Defined cases: a NULL or blank text has no words; an item without words is
never found; one without an id is found but not named; repeated items are found together; an empty benchmark marks nothing.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Text of the items in one automaton, in bytes; the automaton takes some 270 times as much memory.
BLOCK_BYTES = 400_000

# ASCII letters and digits and all other characters beyond ASCII make words.
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Places hold positions in words (first, exclusive last) and in characters (start, exclusive stop).
PLACE = "struct<first:long,last:long,start:long,stop:long>"
RESULT = f"n_words:long,n_hit:long,items:array<string>,places:array<{PLACE}>"

_automata: dict[str, tuple[ahocorasick.Automaton | None, list[set[str]]]] = {}


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


def _padded(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "


def build(items: list[tuple[str, str]]) -> tuple[ahocorasick.Automaton | None, list[set[str]]]:
    """The automaton over all windows, and for each window the items that have it."""
    automaton, owners, sizes = ahocorasick.Automaton(), [], {}
    for item_id, text in items:
        words = normalised_words(text)
        for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
            window = _padded(words[i:i + WINDOW])
            if window not in sizes:
                sizes[window] = len(owners)
                owners.append(set())
                automaton.add_word(window, (len(owners) - 1, min(WINDOW, len(words))))
            owners[sizes[window]] |= {item_id} - {None}
    if not owners:
        return None, owners
    automaton.make_automaton()
    return automaton, owners


def _joined(places: list[dict]) -> list[dict]:
    """Places in order, those that touch or overlap as one."""
    joined: list[dict] = []
    for place in sorted(places, key=lambda p: p["first"]):
        if joined and place["first"] <= joined[-1]["last"]:
            if place["last"] > joined[-1]["last"]:
                joined[-1] |= {"last": place["last"], "stop": place["stop"]}
        else:
            joined.append(dict(place))
    return joined


def _result(n_words: int, items: set[str], places: list[dict]) -> dict:
    joined = _joined(places)
    return {"n_words": n_words, "n_hit": sum(p["last"] - p["first"] for p in joined), "items": sorted(items), "places": joined}


def search(text: str | None, automaton: ahocorasick.Automaton | None, owners: list[set[str]]) -> dict:
    """Words, hit words, items and places of one text."""
    words = normalised_words(text)
    padded = _padded(words)
    found = list(automaton.iter(padded)) if automaton is not None and words else []
    if not found:
        return _result(len(words), set(), [])
    spaces = [i for i, c in enumerate(padded) if c == " "]
    original = [m.span() for m in _WORD.finditer(text)]
    runs = {(last - size, last) for last, size in ((bisect_left(spaces, end), size) for end, (_, size) in found)}
    places = [{"first": a, "last": b, "start": original[a][0], "stop": original[b - 1][1]} for a, b in runs]
    return _result(len(words), set().union(*(owners[number] for _, (number, _) in found)), places)


def _scan(items: list[tuple[str, str]], docs: DataFrame):
    """A column function that searches texts for some items; each worker builds the automaton once."""
    shared, name = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if name not in _automata:
            _automata.clear()
            _automata[name] = build(shared.value)
        for texts in batches:
            yield pd.DataFrame([search(t, *_automata[name]) for t in texts], columns=["n_words", "n_hit", "items", "places"])

    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each input row as struct ``doc`` with its ``n_words``, ``n_hit``, ``items`` and ``places``."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).filter(
        F.col("text").isNotNull())
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    chosen = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("_text"))
    each = [rows.withColumn("_found", _scan([tuple(r) for r in items.filter(chosen == block).collect()], docs)("_text"))
            for block in range(blocks)]
    if blocks == 1:
        return each[0].select("doc", "_found.*")

    @F.pandas_udf(RESULT)
    def merge(results: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_result(found[0]["n_words"], {i for r in found for i in r["items"]},
                                     [p for r in found for p in r["places"]]) for found in results],
                            columns=["n_words", "n_hit", "items", "places"])

    # Every block passes over the texts once; only the few texts with a hit are brought together.
    hits = [found.filter(F.col("_found.n_hit") > 0).select(F.sha2("_text", 256).alias("_key"), "_found") for found in each]
    merged = reduce(DataFrame.unionByName, hits).distinct().groupBy("_key").agg(F.collect_list("_found").alias("_all"))
    together = rows.withColumn("_key", F.sha2("_text", 256)).join(
        merged.select("_key", merge("_all").alias("_found")), "_key", "left")
    empty = _scan([], docs)
    return together.withColumn("_found", F.coalesce("_found", empty("_text"))).select("doc", "_found.*")

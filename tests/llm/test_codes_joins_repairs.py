"""Vector codes, the shingle join and dialogue repair against plain versions of themselves.

All texts, vectors and chat turns here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martloom.llm import dialogue_repair, product_codes, shingle_join

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def plain_codes(vectors, parts, entries, rounds):
    """All distances in every round, with Python's own integers."""
    cut = [[[int(np.floor(4096 * float(x))) for x in part] for part in np.array_split(v, parts)] for v in vectors]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)] for v in cut]
        if turn == rounds:
            return codes, [sum(distance(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)], books
        for p, e in itertools.product(range(parts), range(len(books[0]))):
            own = [v[p] for v, c in zip(cut, codes) if c[p] == e]
            if own:
                books[p][e] = [sum(x) // len(own) for x in zip(*own)]


@pytest.mark.parametrize("count", [3, 300])
def test_codes_equal_those_of_all_distances(spark, count):
    rng = np.random.default_rng(count)
    vectors = np.round(rng.normal(size=(count, 16)), 1).astype(np.float32)
    vectors[-2:] = vectors[0]
    odd = [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [1.0]), (904, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "codes long, vector array<float>").repartition(3)
    coded, books = product_codes.compress(table, "codes", "vector")
    found = {row["row"]["codes"]: row for row in coded.collect()}
    codes, errors, expected = plain_codes(vectors, product_codes.PARTS, product_codes.ENTRIES, product_codes.ROUNDS)
    assert [found[i]["codes"] for i in range(count)] == codes and len(found) == count
    assert [found[i]["error"] for i in range(count)] == errors and books.tolist() == expected


def test_codes_of_odd_tables(spark):
    nothing = spark.createDataFrame([], "id long, vector array<float>")
    coded, books = product_codes.compress(nothing, "id", "vector")
    assert coded.count() == 0 and books.size == 0
    repeated = spark.createDataFrame([(2**60 + 1, [1.0, 2.0, 3.0])] * 3 + [(None, [1.0, 2.0, 4.0])], "id long, vector array<float>")
    coded, _ = product_codes.compress(repeated, "id", "vector")
    assert sorted((row["row"]["id"] or 0) for row in coded.collect()) == [0, *[2**60 + 1] * 3]


def plain_components(rows):
    sets = []
    for _, text in rows:
        words = SPACE.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    ids = [min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root]
    return [(key, len(s), part if s else key) for (key, _), s, part in zip(rows, sets, ids)]


def test_joined_documents_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(4000)}"
    rows = [(None, "alone and without a key"), (7000, None), (7001, " \n"), (7002, ""), (7003, "two words"), (7004, "Two  WORDS"), (7005, "É ß É")]
    passage = [word() for _ in range(30)]
    for group in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 90, 150]))] + (passage if group % 2 else [])
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((rng.randrange(6000), " ".join(copy)))
    # A document without a key links two others.
    chain = [f"c{i}" for i in range(100)]
    changed = lambda n: " ".join(["x"] * 0 + [f"y{i}" if i < n else w for i, w in enumerate(chain)])
    rows += [(8001, changed(0)), (None, changed(5)), (8002, changed(10)), (8001, changed(0)), (8001, changed(0))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash")).repartition(4)
    found = shingle_join.similar_documents(table).collect()
    order = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, found), key=order) == sorted(plain_components(rows), key=order)
    assert shingle_join.similar_documents(table.filter("false")).count() == 0


def test_similar_sets_share_a_signature_and_common_passages_do_not():
    rng = np.random.default_rng(7)
    some = lambda count: rng.integers(0, 2**64, count, dtype=np.uint64)
    common = some(150)
    signed = lambda found: set(shingle_join.signatures(np.unique(found)).tolist())
    for size in (1, 9, 10, 19, 57, 400, 3000):
        for _ in range(50):
            found = some(size)
            similar = np.concatenate([found[size // 20:], some(size // 20)])
            assert signed(found) & signed(similar)
    # A long passage that many texts quote hardly ever fills a part alone, so it makes no crowd of candidates.
    quoting = [signed(np.concatenate([common, some(850)])) for _ in range(60)]
    assert sum(map(len, quoting)) - len(set().union(*quoting)) < 10


def plain_repair(turns):
    """The cheapest edits, ties alphabetical, by trying every edit at every turn."""
    seen, kinds = set(), []
    for role, text in turns:
        kept = re.sub(r"[\x20\x09-\x0D]", "", text)
        kinds.append("blank" if not kept else "duplicate" if (role, text) in seen else "whole" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {place: (0, "", []) if place in ("", "a") else (10**9, "", []) for place in follows}

    def inserted(best):
        for _ in range(4):
            new = {p: min(best[p], *[(best[c][0] + 3, "I" + best[c][1], [(c, "")] + best[c][2]) for c in follows[p] if c != "s"])
                   for p in follows}
            best = new
        return best

    best = inserted(best)
    for (role, text), kind in reversed(list(zip(turns, kinds))):
        late, new = 3 * (kind == "truncated"), {}
        for place in follows:
            options = [(best[place][0] + 4, "D" + best[place][1], best[place][2])]
            if kind in ("whole", "truncated"):
                options += [(best[c][0] + 3 + late, "R" + best[c][1], [(c, text)] + best[c][2]) for c in follows[place] if c != "s"]
                if role[:1] in follows[place] and role:
                    options.append((best[role[0]][0] + late, "K" + best[role[0]][1], [(role, text)] + best[role[0]][2]))
            new[place] = min(options)
        best = inserted(new)
    cost, edits, result = best[""]
    names = {"u": "user", "a": "assistant"}
    text = "\n".join(f"{names.get(role, role)}:{text}" for role, text in result)
    return [kinds.count(k) for k in ("blank", "duplicate", "truncated")] + [cost, edits, hashlib.sha256(text.encode()).hexdigest()]


def test_repairs_equal_those_of_trying_every_edit(spark):
    rng, rows, expected = random.Random(3), [], {}
    for conv in range(300):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(["", " \n", "no end", "End.", "Why?"]) or f"{i}!")
                 for i in range(rng.randrange(1, 12))]
        rows += [(conv, i, *turn) for i, turn in enumerate(turns)]
        expected[conv] = plain_repair(turns)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit(1)).repartition(5)
    found = {row["conv_id"]: row for row in dialogue_repair.repair(table).collect()}
    for conv, values in expected.items():
        row = found[conv]
        assert [row[c] for c in ("blank", "duplicate", "truncated", "cost", "audit", "repaired_sha256")] == values, rows[conv]


def test_repairs_of_odd_conversations(spark):
    rows = [(None, None, None, None), (None, 5, "user", "Hi."), (1, 2, "user", "A."), (1, 9, "assistant", "B."), (1, None, "system", "S.")]
    rows += [(2, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 25_001)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row["conv_id"]: row for row in dialogue_repair.repair(table).collect()}
    assert (found[None]["audit"], found[None]["blank"], found[None]["gaps"]) == ("DKI", 1, 0)
    assert (found[1]["audit"], found[1]["gaps"], found[1]["cost"], found[1]["illegal"]) == ("KKK", 6, 0, 0)
    text = "\n".join(f"{'user' if i % 2 else 'assistant'}:{i}." for i in range(1, 25_001))
    assert found[2]["audit"] == "K" * 25_000 and found[2]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert dialogue_repair.repair(table.filter("false")).count() == 0

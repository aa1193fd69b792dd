"""Score whole texts with a language model learned from the corpus.

Word counts over all training texts give the vocabulary and a unigram score. A
gated recurrent model over the most frequent words is trained where the texts lie:
every partition learns from every word of its texts, and the results are averaged.
A rarer word costs the model's probability of any rare word, times the word's share
among the rare ones.

Defined cases: a NULL or blank text is its end mark alone; with no training text
every word is unknown; repeated rows are scored and counted as often as they occur.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm import gated_network as network
from martloom.llm.text import stored

# Words that the recurrent model knows by themselves, its two marks included.
KNOWN_WORDS = 1024
# Counts that every worker holds; those of all other words are joined.
HEAD_WORDS = 100_000

# Texts that a partition learns from side by side.
LANES = 128
ROUNDS = 2
# Partial averages that reach the driver in a round.
AVERAGES = 32

# Marks; they hold a space, which no word does.
END, RARE = b" end", b" rare"


def words_of(text: str | None) -> list[bytes]:
    """Runs without white space, with A-Z in lower case, and the end mark."""
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and ``n`` over all texts, end marks included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [word.decode() for word in seen], "n": list(seen.values())})

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for content in batch[text]:
                seen.update(words_of(content))
                if len(seen) > 200_000:
                    yield counted()
                    seen.clear()
        yield counted().astype({"word": str, "n": "int64"})

    return docs.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _head_limit(counts: DataFrame) -> int:
    """The count from which on at most ``HEAD_WORDS`` words are counted."""
    below = Window.orderBy(F.desc("n"))
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("together", F.sum("words").over(below))
    return sizes.filter(F.col("together") <= HEAD_WORDS).agg(F.coalesce(F.min("n"), F.lit(2**62))).first()[0]


def _numbers(known: dict[bytes, int], words: list[bytes], other: int) -> np.ndarray:
    return np.fromiter(map(known.get, words, repeat(other)), np.int64, len(words))


def _train_round(docs: DataFrame, text: str, parameters: network.Parameters, known: dict[bytes, int]):
    """One pass of all partitions from the same start; returns the average, weighted by words."""
    shared = docs.sparkSession.sparkContext.broadcast((parameters, known))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, numbers = shared.value
        trainer = network.Trainer(start)
        trainer.learn_texts((_numbers(numbers, [END, *words_of(content)], numbers[RARE])
                             for batch in batches for content in batch[text]), LANES)
        if trainer.words:
            yield pd.DataFrame({"weight": [float(trainer.words)], "model": [pickle.dumps(trainer.p)]})

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weight = None, 0.0
        for batch in batches:
            for w, model in zip(batch["weight"], batch["model"]):
                part = pickle.loads(model)
                total = {k: v * w + (total[k] if total else 0) for k, v in part.items()}
                weight += w
        if total:
            yield pd.DataFrame({"weight": [weight], "model": [pickle.dumps({k: v / weight for k, v in total.items()})]})

    schema = "weight double, model binary"
    parts = docs.select(text).mapInPandas(learn, schema).repartition(AVERAGES).mapInPandas(average, schema).collect()
    weight = sum(row["weight"] for row in parts)
    if not weight:
        return parameters
    models = [(row["weight"] / weight, pickle.loads(row["model"])) for row in parts]
    return {k: sum(w * m[k] for w, m in models).astype(np.float32) for k in parameters}


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all rows by a model learned from those where ``training`` holds.

    Returns ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``, both base-10 logarithms of the text's probability.
    """
    spark = docs.sparkSession
    learned = docs.filter(training)
    counts = stored(count_words(learned, text), "word-counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = _head_limit(counts)
    top = sorted(((row["word"].encode(), row["n"]) for row in counts.filter(F.col("n") >= least).collect()),
                 key=lambda x: (-x[1], x[0]))
    head = dict(top)

    frequent = [(w, n) for w, n in top if w != END][:KNOWN_WORDS - 2]
    rare_tokens = tokens - head.get(END, 0) - sum(n for _, n in frequent)
    rare_words = vocabulary - len(frequent) - (END in head)
    ranked = sorted([*frequent, (END, head.get(END, 0)), (RARE, rare_tokens)], key=lambda x: (-x[1], x[0]))
    known = {word: i for i, (word, _) in enumerate(ranked)}
    sizes = np.zeros(KNOWN_WORDS)
    sizes[:len(ranked)] = [n for _, n in ranked]
    model = network.start(sizes)
    for _ in range(ROUNDS):
        model = _train_round(learned, text, model, known)
    # The last value of both arrays stands for words beyond the head.
    places = {word: place for place, word in enumerate(head)}
    own_number = np.array([known.get(word, known[RARE]) for word in [*head, RARE]])
    own_log = np.log10(np.array([*head.values(), 0]) + 1.0)
    shared = spark.sparkContext.broadcast((model, known, places, own_number, own_log))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, known, places, own_number, own_log = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                ids, lines = [], []
                for content in part.column("text").to_pylist():
                    words = words_of(content)
                    place = _numbers(places, words, -1)
                    own, logs = own_number[place], own_log[place]
                    own[-1] = known[END]
                    beyond, is_rare = np.flatnonzero(place < 0), own == known[RARE]
                    ids.append(own)
                    lines.append((len(words), len(words) - len(beyond), logs.sum(), logs[is_rare].sum(), int(is_rare.sum()),
                                  [words[i].decode() for i in beyond]))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*lines), (
                    pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.string())))]
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + len(lines))), part.column("id"), *columns,
                     pa.array(network.score(parameters, ids, known[END]) / np.log(10))],
                    ["row", key, "n_tokens", "n_head", "head_logs", "rare_logs", "n_rare", "others", "network"])
                row += len(lines)

    kind = docs.schema[key].dataType.simpleString()
    scored = stored(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        score, f"row long, `{key}` {kind}, n_tokens long, n_head long, head_logs double, rare_logs double, n_rare long, "
               "others array<string>, network double"), "text-scores")
    # Words beyond the head are each looked up where their counts lie; those never counted add nothing.
    rest = counts.filter(F.col("n") < least)
    looked_up = scored.select("row", F.explode("others").alias("word")).join(rest, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("n_more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    all_words, all_rare = float(tokens + vocabulary + 1), float(rare_tokens + rare_words + 1)
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("others").join(looked_up, "row", "left").select(
        key, "n_tokens", (F.col("n_head") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head_logs") + more - F.col("n_tokens") * F.log10(F.lit(all_words))).alias("base_score"),
        (F.col("network") + F.col("rare_logs") + more - F.col("n_rare") * F.log10(F.lit(all_rare))).alias("score"))

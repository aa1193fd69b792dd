"""Label the languages within a text.

The script of a word narrows the languages it can be in. Each candidate gets the
log-probability of the word's letters, and a Viterbi pass over the text finds the
best labels when every switch of language costs a fixed penalty. That keeps a single
odd word from breaking a stretch, and still finds real changes of language.

Defined cases: a NULL text, or one without a letter, is ``und``; without labelled
texts everything is; repeated rows get equal answers.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.text import labelled_sample

# Labelled texts of each language that its letter statistics are fitted on, at most about this many.
SAMPLE_ROWS = 20_000
# Most frequent words kept for each language.
WORDS_PER_LANGUAGE = 10_000
SWITCH_PENALTY = 12.0
# Count given to a letter that was never seen after two others.
UNSEEN = 0.02
# A language uses a script if at least this share of its words does.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"

# First code point of each range, and its script; common letters take the script before them.
SCRIPTS = [
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "other"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"),
    (0x1780, "Khmer"), (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "other"), (0x20000, "Han"),
]
_STARTS = [code for code, _ in SCRIPTS]
_WORD = regex.compile(r"\p{L}+")

# Three code points fit into one integer of this many bits each; all ones stand for any letter.
_BITS = 21
_ANY = (1 << _BITS) - 1


def script(word: str) -> str:
    return SCRIPTS[max(0, bisect_right(_STARTS, ord(word[0])) - 1)][1]


def _packed(first, second, third):
    return first << 2 * _BITS | second << _BITS | third


@dataclass
class LanguageModel:
    """Letter statistics: how likely each letter is after the two before it.

    ``places`` gives the row of ``scores`` for three letters, or for two letters
    followed by one that was never seen after them; row 0 is for all others.
    """

    languages: list[str]
    scripts: list[set[str]]
    places: dict[str, int]
    scores: np.ndarray

    def __post_init__(self) -> None:
        keys = np.array([_packed(*map(ord, piece), *[_ANY] * (3 - len(piece))) for piece in self.places], np.int64)
        order = np.argsort(keys)
        self._keys = np.r_[keys[order], np.iinfo(np.int64).max]
        self._rows = np.r_[np.array(list(self.places.values()), np.int64)[order], 0]

    def _place(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._rows[at], 0)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language; those of other scripts are ruled out."""
        marked = [f"^^{word.lower()}$" for word in words]
        letters = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.int64)
        stops = np.cumsum([len(word) for word in marked])
        starts = np.r_[0, stops[:-1]]
        # The last two letters of a word begin no three of its own.
        within = np.ones(len(letters), bool)
        within[stops - 1] = within[stops - 2] = False
        threes = _packed(letters[:-2], letters[1:-1], letters[2:])[within[:-2]]
        found = self._place(threes)
        unseen = found == 0
        found[unseen] = self._place(threes[unseen] | _ANY)
        scores = np.add.reduceat(self.scores[found], starts - 2 * np.arange(len(words)))
        ranges = np.maximum(np.searchsorted(_STARTS, letters[starts + 2], side="right") - 1, 0)
        for name in {SCRIPTS[r][1] for r in np.unique(ranges)}:
            out = [name not in used for used in self.scripts]
            if any(out) and not all(out):
                rows = np.flatnonzero(np.isin(ranges, [r for r, (_, own) in enumerate(SCRIPTS) if own == name]))
                scores[np.ix_(rows, np.flatnonzero(out))] = scores[rows].min() - 50.0
        return scores


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from labelled texts; words are counted where the texts lie."""
    words = labelled_sample(labelled.filter(F.col(text).isNotNull()), language, text, rows).select(
        F.col(language).alias("language"), F.explode(F.regexp_extract_all(F.col(text), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("language", "word").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "word"))
    kept = counts.withColumn("place", place).filter(F.col("place") <= WORDS_PER_LANGUAGE)
    after, before, scripts = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for row in kept.select("language", "word", "n").collect():
        marked = f"^^{row['word'].lower()}$"
        scripts[row["language"]][script(row["word"])] += row["n"]
        for i in range(len(marked) - 2):
            after[row["language"]][marked[i:i + 3]] += row["n"]
            before[row["language"]][marked[i:i + 2]] += row["n"]
    languages = sorted(after)
    used = [{s for s, n in scripts[k].items() if n >= SCRIPT_SHARE * scripts[k].total()} for k in languages]
    pieces = sorted(set().union(*after.values(), *before.values()))
    scores = [[np.log((after[k][piece] + UNSEEN) / (before[k][piece[:2]] + 1.0)) for k in languages] for piece in ["", *pieces]]
    return LanguageModel(languages, used, {piece: i for i, piece in enumerate(pieces, 1)}, np.array(scores, np.float32))


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best labels of several texts, whose words' scores stand one after another, longest text first."""
    first = np.r_[0, np.cumsum(lengths)[:-1]].astype(np.int64)
    came_from = np.empty(scores.shape, np.int16)
    labels = np.empty(len(scores), np.int16)
    n = len(lengths)
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(steps), side="left") if steps else np.empty(0, np.int64)
    best = np.zeros((n, scores.shape[1]), np.float32)
    same = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(steps):
        rows, now = first[:active[t]] + t, best[:active[t]]
        top = now.argmax(1)
        switched = now[np.arange(len(now)), top][:, None] - penalty
        stay = now >= switched
        came_from[rows] = np.where(stay, same, top[:, None])
        best[:active[t]] = np.where(stay, now, switched) + scores[rows]
    label = best.argmax(1)
    for t in range(steps - 1, -1, -1):
        rows = first[:active[t]] + t
        labels[rows] = label[:active[t]]
        label[:active[t]] = came_from[rows, label[:active[t]]]
    return labels


def _label(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Language, its share of the letters, and the labelled stretches of each text."""
    words = [_WORD.findall(text) if text else [] for text in texts]
    order = sorted((i for i in range(len(texts)) if words[i]), key=lambda i: -len(words[i]))
    result: list[tuple[str, float, list[dict]]] = [(UNKNOWN, 0.0, [])] * len(texts)
    if not order or not model.languages:
        return result
    every = list(chain.from_iterable(words[i] for i in order))
    known = {word: number for number, word in enumerate(dict.fromkeys(every))}
    numbers = np.fromiter(map(known.get, every), np.int64, len(every))
    lengths = np.array([len(words[i]) for i in order])
    letters = np.array([len(word) for word in known])[numbers]
    labels, at = viterbi(model.word_scores(list(known))[numbers], lengths), 0
    for i in order:
        part = slice(at, at + len(words[i]))
        own, at = labels[part], part.stop
        weight = np.bincount(own, letters[part], len(model.languages))
        main = int(weight.argmax())
        result[i] = (model.languages[main], float(weight[main] / weight.sum()), _stretches(texts[i], own, model.languages))
    return result


def _stretches(text: str, labels: np.ndarray, languages: list[str]) -> list[dict]:
    """Where each language starts and stops, in characters."""
    turns = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    starts = [0]
    if len(turns):
        places = [m.start() for m in _WORD.finditer(text)]
        starts += [places[t] for t in turns]
    return [{"lang": languages[labels[t]], "start": a, "stop": b}
            for t, a, b in zip([0, *turns], starts, [*starts[1:], len(text)])]


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Each input row as struct ``doc`` with ``lang_pred``, ``score`` and the labelled ``spans``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<lang:string,start:long,stop:long>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), 1000):
                found += _label(texts.iloc[at:at + 1000].tolist(), shared.value)
            yield pd.DataFrame(found, columns=["lang_pred", "score", "spans"])

    return docs.select(F.struct("*").alias("doc"), label(F.col(text)).alias("_found")).select("doc", "_found.*")

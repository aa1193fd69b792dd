"""Byte-level BPE token ids, from a public vocabulary file of ranks.

The file holds one token a line: its bytes in base64, and its rank, which is its id.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


def default_vocabulary() -> str:
    """The English vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str | None, vocabulary: str) -> np.ndarray:
    """Token ids of a whole text; the end-of-text mark written in a text is its special token."""
    return encoding(vocabulary).encode_to_numpy(text or "", allowed_special="all")


def encoded_length(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text; a NULL text has none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(encode(t, vocabulary)) for t in texts], dtype="int64")

    return count(text)


def cut(docs: DataFrame, capacity: int, end_id: int, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces of at most ``capacity`` tokens, its end mark included.

    Adds ``piece``, ``start`` and ``length`` in tokens, and ``ids_crc32`` over the
    piece's ids as little-endian 32-bit integers. Pieces are full but for the first.
    """
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_pieces(np.append(encode(t, path), end_id).astype("<u4"), capacity) for t in texts], dtype=object)

    cut_up = docs.select(*[c for c in docs.columns if c != text], F.posexplode(pieces(F.col(text))).alias("piece", "_part"))
    return cut_up.select(*[c for c in cut_up.columns if c != "_part"], "_part.*")


def _pieces(ids: np.ndarray, capacity: int) -> list[dict]:
    first = len(ids) % capacity or capacity
    bounds = [0, *range(first, len(ids) + 1, capacity)]
    return [{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())} for a, b in zip(bounds, bounds[1:])]

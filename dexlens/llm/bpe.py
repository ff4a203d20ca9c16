"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A split pattern cuts a text into words; the bytes of a word are merged pair by pair, lowest rank
first.  Words repeat, so each task folds the merges over a distinct word once and looks it up
afterwards.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers at a time.
REMEMBERED = 200_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank of each token of a rank file: base64 of its bytes, a space, its id."""
    if "://" not in path:
        path = "file://" + os.path.abspath(path)
    rows = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in rows if r.value)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the adjacent pair of lowest rank merges first, the leftmost of equals.

    A heap of pairs over a linked list of pieces keeps long words at n log n steps.
    """
    if word in ranks:
        return [ranks[word]]
    pieces: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    pairs = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(pairs)
    end = len(word)
    while pairs:
        _, left, merged = heappop(pairs)
        right = after[left]
        if pieces[left] is None or right == end or pieces[left] + pieces[right] != merged:
            continue
        pieces[left], pieces[right] = merged, None
        after[left] = following = after[right]
        if following < end:
            before[following] = left
            if (pair := merged + pieces[following]) in ranks:
                heappush(pairs, (ranks[pair], left, pair))
        previous = before[left]
        if previous >= 0 and (pair := pieces[previous] + merged) in ranks:
            heappush(pairs, (ranks[pair], previous, pair))
    return [ranks[p] for p in pieces if p is not None]


class Words(dict):
    """Ids of distinct words as little-endian 32-bit integers, folded on first sight."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = np.array(merge_word(word.encode(), self.ranks), dtype="<u4").tobytes()
        return ids


def encoded(spark: SparkSession, text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """The ids of a text as little-endian unsigned 32-bit integers, in one binary value.

    Null and empty texts give an empty value.  No special tokens are recognised.  The rank table
    must hold all single bytes; its size is that of the vocabulary, whatever the corpus.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, split = Words(shared.value), regex.compile(pattern).findall
        for texts in batches:
            yield pd.Series([b"".join(map(words.__getitem__, split(t))) if t else b"" for t in texts], dtype=object)

    return encode(text)


def decoded(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids of ``encoded`` stand for: the tokens' pieces one after another."""
    pieces = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = pieces.value.__getitem__
        for values in batches:
            yield pd.Series([b"".join(map(piece, np.frombuffer(v, dtype="<u4").tolist())) for v in values], dtype=object)

    return decode(ids)

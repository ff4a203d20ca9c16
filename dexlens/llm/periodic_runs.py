"""Stretches of words that repeat themselves, found while the words of a text are appended.

Whenever a block of 2^k words is complete, a catcher waits for a copy of it to start 2^k to 2^(k+1) words
further on.  A copy begins a comparison of the words around both places.  Each appended word carries the open
comparisons on; one that matches over a whole period has caught a square, and overlapping squares of one
period merge into a run, which ends with the first word that differs.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Words appended at a time, which bounds the memory beside the text itself.
CHUNK = 65_536

RUNS_TYPE = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


class RunFinder:
    """The runs of a growing sequence of word numbers.

    A run is a maximal stretch with smallest period ``q`` of at least ``min_length`` words and three periods.
    """

    def __init__(self, min_length: int = 24):
        self.min_length = max(min_length, 3)
        self.least_block = 1 << (((self.min_length + 2) // 3).bit_length() - 1)
        self.words = np.empty(0, dtype=np.int64)
        self.sums = np.zeros(1, dtype=np.uint64)
        self.powers = np.ones(1, dtype=np.uint64)
        self.open = np.empty((0, 3), dtype=np.int64)
        self.closed: list[np.ndarray] = []

    def append(self, words: np.ndarray) -> None:
        """Take further words: open comparisons go on, and catchers look for copies that end in them."""
        before = len(self.words)
        self._extend(words)
        found = self._advanced(self.open)
        block = self.least_block
        while 2 * block <= len(self.words):
            first, second = self._copies(block, before)
            if len(first):
                outside = ~_covered(found[found[:, 2] < block], first, second + block)
                found = np.concatenate([found, self._compared(first[outside], second[outside])])
            block *= 2
        still_open = found[:, 1] == len(self.words)
        self.open = found[still_open]
        self.closed.append(self._long_enough(found[~still_open]))

    def runs(self) -> np.ndarray:
        """Rows of (start, end, smallest period) by start and period, over all words so far."""
        likely = np.concatenate([*self.closed, self._long_enough(self.open)])
        exact = [part for start, end, period in likely.tolist() for part in self._matching_parts(start, end, period)]
        if not exact:
            return np.empty((0, 3), dtype=np.int64)
        runs = pd.DataFrame(self._long_enough(np.array(exact)), columns=["start", "end", "period"])
        return runs.groupby(["start", "end"], as_index=False)["period"].min().sort_values(["start", "period"]).to_numpy()

    def _extend(self, words: np.ndarray) -> None:
        """Keep running sums of word hashes times powers, from which any stretch's fingerprint follows."""
        more = np.full(len(words), MULTIPLIER, dtype=np.uint64)
        more[:1] *= self.powers[-1]
        powers = np.concatenate([self.powers, np.multiply.accumulate(more)])
        hashes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(29)
        sums = self.sums[-1] + np.add.accumulate(hashes * powers[len(self.words) : len(self.words) + len(words)])
        self.words = np.concatenate([self.words, words])
        self.sums, self.powers = np.concatenate([self.sums, sums]), powers

    def _equal(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Whether the stretches of a length at two places have equal fingerprints; equal words always do."""
        one = self.sums[left + length] - self.sums[left]
        return one * self.powers[right - left] == self.sums[right + length] - self.sums[right]

    def _copies(self, block: int, before: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of complete blocks and of their copies that end in the words appended last."""
        copies = np.arange(max(before - block + 1, 0), len(self.words) - block + 1)
        waiting = [copies // block * block - block]
        if block == self.least_block:
            waiting.append(copies // block * block)
        pairs = []
        for blocks in waiting:
            fits = (blocks >= 0) & (blocks < copies)
            first, second = blocks[fits], copies[fits]
            same = self._equal(first, second, block)
            pairs.append((first[same], second[same]))
        return tuple(np.concatenate(side) for side in zip(*pairs))

    def _steps(self) -> list[int]:
        return [1 << k for k in reversed(range(len(self.words).bit_length()))]

    def _advanced(self, stretches: np.ndarray) -> np.ndarray:
        """The stretches (start, end, period), carried on to the first word that breaks their period."""
        start, end, period = stretches.T.copy()
        if len(start):
            for step in self._steps():
                fits = np.flatnonzero(end + step <= len(self.words))
                fits = fits[self._equal(end[fits] - period[fits], end[fits], step)]
                end[fits] += step
        return np.stack([start, end, period], axis=1)

    def _compared(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The maximal stretches around equal places, each once."""
        start, period = first.copy(), second - first
        if len(start):
            for step in self._steps():
                fits = np.flatnonzero(start >= step)
                fits = fits[self._equal(start[fits] - step, start[fits] - step + period[fits], step)]
                start[fits] -= step
        stretches = np.unique(np.stack([start, second, period], axis=1)[:, [0, 2]], axis=0)
        return self._advanced(np.stack([stretches[:, 0], stretches.sum(axis=1), stretches[:, 1]], axis=1))

    def _long_enough(self, stretches: np.ndarray) -> np.ndarray:
        length = stretches[:, 1] - stretches[:, 0]
        return stretches[length >= np.maximum(self.min_length, 3 * stretches[:, 2])]

    def _matching_parts(self, start: int, end: int, period: int) -> list[tuple[int, int, int]]:
        """The stretch cut where its words differ after all, since fingerprints alone prove nothing."""
        words = self.words[start:end]
        breaks = np.flatnonzero(words[:-period] != words[period:]).tolist()
        edges = [-1, *breaks, end - start - period]
        return [(start + a + 1, start + b + period, period) for a, b in zip(edges, edges[1:])]


def _covered(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each span lies within a run; of a shorter period, that run then explains the copy."""
    if not len(runs):
        return np.zeros(len(starts), dtype=bool)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(runs[:, 1])
    place = np.searchsorted(runs[:, 0], starts, side="right") - 1
    return (place >= 0) & (reach[place] >= ends)


def find_runs(words: list, min_length: int = 24) -> np.ndarray:
    """Rows of (start, end, smallest period) over a list of hashable words."""
    if len(words) < min_length:
        return np.empty((0, 3), dtype=np.int64)
    number = defaultdict(count().__next__).__getitem__
    finder = RunFinder(min_length)
    for start in range(0, len(words), CHUNK):
        part = words[start : start + CHUNK]
        finder.append(np.fromiter(map(number, part), dtype=np.int64, count=len(part)))
    return finder.runs()


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, with each run cut down to its first period."""
    if len(runs):
        keep = np.ones(len(words), dtype=bool)
        for start, end, period in runs.tolist():
            keep[start + period : end] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words).decode()


def runs_of(text: Column, min_length: int = 24) -> Column:
    """A struct of ``runs`` and ``collapsed`` for a text column; null texts count as empty."""

    @F.pandas_udf(RUNS_TYPE)
    def scan(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for text in texts:
            words = text.encode().split()
            found = find_runs(words, min_length)
            runs.append([{"start": s, "length": e - s, "period": p} for s, e, p in found.tolist()])
            collapsed.append(collapse(words, found))
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return scan(F.coalesce(text, F.lit("")))


def find_periodic_runs(docs: DataFrame, min_length: int = 24, text_column: str = "text") -> DataFrame:
    """The documents with ``runs``, ``strongest_run`` and ``collapsed`` in place of columns of these names.

    Words are runs without ASCII white space, numbered from 0.  ``runs`` lists every maximal stretch of at
    least ``min_length`` words and three smallest periods, by start and then period, as (start, length,
    period).  ``strongest_run`` is the one of most periods, ties to the smallest start and then period; it is
    null without runs.  ``collapsed`` is the text without what runs repeat after their first period.  Null,
    empty and blank texts have no runs and collapse to an empty text.  Each row stands for itself, so
    repeated rows, null ids and empty tables need no rule.
    """
    scanned = docs.withColumn("_scan", runs_of(F.col(text_column), min_length))
    ranked = F.transform(
        "_scan.runs", lambda r: F.struct((-(r["length"] / r["period"])).alias("order"), r["start"], r["period"], r["length"])
    )
    best = F.array_min(ranked)
    return scanned.withColumns(
        {
            "runs": F.col("_scan.runs"),
            "strongest_run": F.when(best.isNotNull(), F.struct(best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"))),
            "collapsed": F.col("_scan.collapsed"),
        }
    ).drop("_scan")

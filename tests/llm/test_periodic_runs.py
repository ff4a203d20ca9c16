"""Runs against a search over all periods, for random, nested and very long repetitions."""

import random
import time

import numpy as np
import pytest

from dexlens.llm.periodic_runs import RunFinder, find_periodic_runs, find_runs
from tests.llm.rows import documents, odd_rows


def slow_runs(words, least):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least, 3 * p):
                    found.setdefault((start, i), p)
                start = i - p + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def sequences():
    rng = random.Random(3)
    yield [0] * 100
    yield []
    yield [1, 2] * 11 + [1]
    yield [1, 2] * 12
    yield ([7] * 30 + [8]) * 5
    yield (([1, 2] * 9 + [3]) * 4 + [4]) * 4
    fib = [[0], [0, 1]]
    for _ in range(11):
        fib.append(fib[-1] + fib[-2])
    yield fib[-1]
    yield [bin(i).count("1") % 2 for i in range(1024)]
    for _ in range(150):
        alphabet, words = rng.choice([1, 2, 3, 50]), []
        while len(words) < 200:
            piece = [rng.randrange(alphabet) for _ in range(rng.randint(1, 25))]
            words += (piece * rng.randint(1, 8))[: rng.randint(1, 120)]
        yield words


@pytest.mark.parametrize("least", [3, 10, 24])
def test_runs_equal_a_search_over_all_periods(least):
    for words in sequences():
        assert [tuple(r) for r in find_runs(words, least).tolist()] == slow_runs(words, least), words


def test_pieces_of_any_size_give_the_same_runs():
    rng = random.Random(4)
    for words in list(sequences())[:40]:
        finder, rest = RunFinder(10), words
        while rest:
            size = rng.choice([1, 1, 2, 7, 60])
            finder.append(np.array(rest[:size], dtype=np.int64))
            rest = rest[size:]
            if rng.random() < 0.1:
                seen = words[: len(words) - len(rest)]
                assert [tuple(r) for r in finder.runs().tolist()] == slow_runs(seen, 10)
        if words:
            assert [tuple(r) for r in finder.runs().tolist()] == slow_runs(words, 10)


def test_very_long_repetitions_end_within_seconds():
    started = time.time()
    assert find_runs([b"a"] * 500_000).tolist() == [[0, 500_000, 1]]
    long_period = ([b"a"] * 60_000 + [b"b"]) * 4
    assert [0, len(long_period), 60_001] in find_runs(long_period).tolist()
    assert time.time() - started < 60


def test_documents(spark):
    rng = random.Random(5)
    rows = [(1, "x " + "a b c " * 10 + "y", "en", "s"), (2, "go " * 23, None, None), (3, "Go\t" * 30, None, None), (3, "Go\t" * 30, None, None)]
    docs = documents(spark, rows + odd_rows(rng)).withColumnRenamed("lang", "runs").withColumnRenamed("source", "_other")
    got = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    assert got[1].collapsed == "x a b c y" and got[1].strongest_run.asDict() == {"start": 1, "length": 30, "period": 3}
    assert got[2].runs == [] and got[2].strongest_run is None and got[2].collapsed == " ".join(["go"] * 23)
    assert got[3].collapsed == "Go" and got[3].runs[0].length == 30
    assert [got[i].collapsed for i in (9001, 9002, 9003)] == ["", "", ""]
    assert find_periodic_runs(docs).count() == len(rows) + 9
    assert find_periodic_runs(docs.where("false")).count() == 0
    assert sorted(find_periodic_runs(docs).columns) == sorted(["doc_id", "text", "runs", "_other", "n_chars", "strongest_run", "collapsed"])

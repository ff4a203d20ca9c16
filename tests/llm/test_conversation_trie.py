"""The trie against a dictionary of all beginnings, in one shard and in many."""

import hashlib
import random

import numpy as np
import pytest

from dexlens.llm.conversation_trie import Parentheses, conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def slow_trie(rows, ids):
    talks = {c: [] for c in ids}
    for c, turn, role, text in rows:
        talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}
    below = lambda n: [n, *(x for m in children[n] for x in below(m))]
    result = []
    for n, cs in members.items():
        ends = ",".join(str(c) for c in sorted(cs) if len(talks[c]) == len(n))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below(n) if m)
        parent = min(members[n[:-1]]) if n else None
        leaves = sum(not children[m] for m in below(n))
        result.append((min(cs), len(n), parent, len(cs), len(children[n]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=lambda r: r[:2])


def talks(rng, n):
    """Short conversations made up for the test, from few texts so that beginnings repeat."""
    return [
        (c, t if rng.random() < 0.9 or t else None, rng.choice(["user", "user", None]), rng.choice(["hi", "hi there", "", None, "a b c"]))
        for c in rng.sample(range(10 * n), n)
        for t in range(rng.choice([1, 2, 3, 3, 9]))
    ]


@pytest.mark.parametrize("turns_per_shard", [1, 15, 100_000])
def test_trie_equals_a_dictionary_of_beginnings(spark, turns_per_shard):
    rng = random.Random(turns_per_shard)
    rows = talks(rng, 120)
    rows += [(5000 + i, 0, "user", "hi") for i in range(60)] + [(7000, i, "user", f"w{i} x") for i in range(300)]
    turns = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(3001,), (3002,)], "conv_id long")
    got = conversation_trie(turns, silent, turns_per_shard).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == slow_trie(rows, [3001, 3002])


def test_odd_tables(spark):
    rows = [(1, 0, None, None), (1, 0, "", ""), (None, 0, "user", "lost"), (2, None, "user", "x\x0b y"), (2, 0, "user", "z")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS path", "2 AS shard")
    got = conversation_trie(turns).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == slow_trie([r for r in rows if r[0]], [])
    assert conversation_trie(turns.where("false")).count() == 0
    alone = conversation_trie(turns.where("false"), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(4, 0, None, 1, 0, 1, 0)]


def test_every_parenthesis_finds_its_partner():
    rng = random.Random(2)
    for size in [1, 2, 3, 50, 400]:
        depths = [0]
        while len(depths) < size:
            depths.append(rng.randint(1, depths[-1] + 1))
        tree, stack, close = Parentheses(np.array(depths)), [], {}
        for place, bit in enumerate(tree.bits):
            if bit:
                stack.append(place)
            else:
                close[stack.pop()] = place
        assert tree.find_close(tree.opens).tolist() == [close[o] for o in tree.opens.tolist()]

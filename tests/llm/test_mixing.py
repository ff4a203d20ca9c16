"""Targets against plain water-filling; the sample against its constraints."""

import random
import re

import numpy as np

from dexlens.llm.mixing import apply_mix, flight, mix_sources
from tests.llm.rows import documents, odd_rows, prose


def plain_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    sources = ["b"] * 300 + ["a"] * 40 + ["é"] * 30 + ["Z"] * 200 + [None] * 10
    rows = [(i, prose(rng, "en", int(rng.paretovariate(1.2) * 20) % 3000), "en", s) for i, s in enumerate(sources)]
    rows += [r for r in odd_rows(rng) if r[0] != 9005]
    docs = documents(spark, rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert {r.doc_id: r.size for r in got} == size
    by_source = {s: sum(size[r[0]] for r in rows if r[3] == s) for s in {r[3] for r in rows}}
    want = plain_targets(by_source, (1, 2, 3), 3)
    source = {r[0]: r[3] for r in rows}
    taken = dict.fromkeys(want, 0)
    for r in got:
        assert r.source_size == by_source[source[r.doc_id]] and abs(r.target - want[source[r.doc_id]]) < 1e-6
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.taken
    for s, t in want.items():
        assert abs(taken[s] - t) <= max(0.02 * t, 25), (s, taken[s], t)
    assert sorted(mix_sources(docs.repartition(7)).collect()) == sorted(got)
    assert apply_mix(docs).count() == sum(r.copies for r in got)
    assert apply_mix(docs).columns == docs.columns


def test_flight_keeps_totals():
    rng = np.random.default_rng(0)
    sizes = np.concatenate([rng.pareto(1.1, 3000) * 50, np.full(500, 7.0)])
    chances = np.full(len(sizes), 0.37)
    moved = flight(sizes, chances, rng)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert abs(moved.sum() - chances.sum()) < 1e-6
    assert abs(moved @ sizes - chances @ sizes) < 1e-6 * (chances @ sizes)


def test_tables_without_words(spark):
    docs = documents(spark, [(1, None, None, "a"), (2, "", None, "a")])
    assert [r.taken for r in mix_sources(docs).collect()] == [0, 0]
    assert mix_sources(docs.where("false")).count() == 0

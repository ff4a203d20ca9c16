"""Groups against a comparison of all pairs of full sets."""

import random

import numpy as np
from pyspark.sql import functions as F

from dexlens.llm import minmax_dedup
from dexlens.llm.minmax_dedup import WordHashes, _meetings, bands, near_duplicate_groups, parity, shingle_hashes, shingles, signature_of
from tests.llm.rows import documents, odd_rows, prose


def slow_groups(rows, length):
    sets = {}
    for i, text, *_ in rows:
        words = [w for w in (text or "").encode().lower().split()]
        n = min(length, len(words))
        sets.setdefault(i, {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set())
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(rng, text, share):
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    bases = [prose(rng, "en", 120) for _ in range(8)]
    rows = [(1000 - i, edited(rng, bases[i % 8], rng.choice([0, 0.01, 0.04, 0.1])), "en", "s") for i in range(240)]
    rows += [(2000, "One", None, None), (2001, "one ", None, None), (2002, "one two", None, None), *odd_rows(rng)]
    docs = documents(spark, rows).withColumnRenamed("lang", "row").withColumnRenamed("source", "digest")
    for length in (2, 5):
        assert groups(near_duplicate_groups(docs, length)) == slow_groups(rows, length)


def test_a_large_group_whose_members_differ_from_their_leader(spark):
    """Copies of one text, each changed elsewhere: many pairs fall below the limit, the group holds together."""
    rng = random.Random(6)
    base = prose(rng, "de", 150)
    rows = [(i, edited(rng, base, 0.035), "de", "s") for i in range(500)]
    expected = slow_groups(rows, 2)
    assert len({c for _, c in expected.values()}) < 100
    assert groups(near_duplicate_groups(documents(spark, rows), 2)) == expected


def test_only_texts_that_meet_another_are_compared(spark):
    rng = random.Random(8)
    texts = [prose(rng, "en", 200) for _ in range(30)]
    rows = [(i, text, "en", "s") for i, text in enumerate([*texts, texts[0] + " end", texts[1] + " end"])]
    signed = documents(spark, rows).selectExpr("doc_id as row", "text").withColumn("sign", signature_of(F.col("text"), 2)).select("row", "text", "sign.*")
    meetings, kept = _meetings(signed, signed.select("row", "bands"), 2)
    assert {r.row for r in kept.collect()} == {r.row for r in meetings.collect()} == {0, 1, 30, 31}


def test_parities_never_differ_more_than_the_sets():
    rng, hashes = random.Random(9), WordHashes()
    for words in (0, 1, 40, 300, 3000):
        text = prose(rng, "en", words)
        for share in (0, 0.02, 0.1, 0.5):
            one, two = (shingle_hashes(t, 2, hashes) for t in (text, edited(rng, text, share)))
            bits = int(np.bitwise_count((parity(one) ^ parity(two)).view(np.uint64)).sum())
            assert bits <= len(np.setxor1d(one, two)) and (bits > 0 or share == 0 or words < 300)


def test_near_copies_that_do_not_link_are_not_compared_in_full(spark, monkeypatch):
    """Most pairs of this family overlap by 0.6 to 0.75, so they meet in buckets without linking."""
    compared, similar = [], minmax_dedup._similar
    monkeypatch.setattr(minmax_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    rng = random.Random(10)
    base = prose(rng, "en", 300)
    rows = [(i, edited(rng, base, 0.05), "en", "s") for i in range(200)]
    assert groups(near_duplicate_groups(documents(spark, rows), 2)) == slow_groups(rows, 2)
    assert len(compared) == 2 and compared[1] < 400


def test_repeated_and_missing_rows(spark):
    docs = documents(spark, [(5, "a b c", None, None), (5, "a b c", None, None), (None, "A b  c", None, None), (7, None, None, None)])
    got = near_duplicate_groups(docs, 2).collect()
    assert sorted((r.component_id, r.n_shingles) for r in got) == [(5, 2), (5, 2), (5, 2), (7, 0)]
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_signature_values_agree_as_often_as_sets_overlap():
    """Bands of five values agree with the fifth power of the similarity."""
    rng = random.Random(7)
    hashes, same, expected = WordHashes(), 0, 0.0
    for _ in range(300):
        text = prose(rng, "es", 200)
        other = edited(rng, text, rng.choice([0.02, 0.06]))
        one, two = shingles(text, 2), shingles(other, 2)
        expected += 40 * (len(one & two) / len(one | two)) ** 5
        a, b = (shingle_hashes(t, 2, hashes) for t in (text, other))
        assert len(a) == len(one)
        same += int(np.sum(bands(a) == bands(b)))
    assert abs(same / expected - 1) < 0.08

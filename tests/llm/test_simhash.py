"""Fingerprints against a bit-by-bit count, groups against a comparison of all pairs."""

import random

import xxhash

from dexlens.llm.components import connected_components
from dexlens.llm.simhash import block_masks, keep_one_per_group, simhash, simhash_groups
from tests.llm.rows import documents, odd_rows, prose


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(ids, prints):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [prose(rng, "en", 400) for _ in range(12)]
    rows = [(i, t, "en", "s") for i, t in enumerate(base)]
    for i in range(40):
        changed = base[i % 12].split()
        changed[rng.randrange(len(changed))] = "new"
        rows.append((100 + i, " ".join(changed), "en", "s"))
    rows += odd_rows(rng)
    prints = {r[0]: slow_fingerprint(r[1]) for r in rows}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_groups(documents(spark, rows)).collect()}
    assert {i: f for i, (f, _) in got.items()} == prints
    roots = slow_groups(sorted(prints), prints)
    assert {i: c for i, (_, c) in got.items()} == roots
    assert len(set(roots.values())) < len(rows) - 10


def test_one_document_per_group_stays(spark):
    docs = documents(spark, [(3, "a b c d", "en", "s"), (2, "A b  c d", "en", "s"), (2, "A b  c d", "en", "s"), (7, None, None, None), (8, "", None, None)])
    assert sorted(r.doc_id for r in keep_one_per_group(docs).collect()) == [2, 7]
    assert keep_one_per_group(docs).columns == docs.columns
    assert keep_one_per_group(docs.where("false")).count() == 0


def test_masks_share_a_block_for_every_difference():
    rng = random.Random(1)
    for most in (0, 1, 3, 5):
        masks = block_masks(most)
        for _ in range(300):
            difference = sum(1 << b for b in rng.sample(range(64), most))
            assert any(difference & m == 0 for m in masks)


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (3, None), (4, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(50)}


def test_counts_of_long_texts_are_whole():
    text = " ".join(f"w{i}" for i in range(70_000))
    assert simhash(text.encode(), 3) == slow_fingerprint(text)

"""License phrases against a search word by word; notices with small changes."""

import random
import re

from dexlens.llm.licenses import DECISIVE, NOTICES, PHRASES, scan_licenses
from tests.llm.rows import documents, odd_rows, prose


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    found = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(8)
    pieces = ["under the MIT license", "Apache License, Version 2.0", "CC BY-NC cc by nc", "cc by", "under the mit\nLicense", "Apache license version", "by nc", "License of İ MİT K"]
    rows = [(i, " ".join(rng.choice([*pieces, prose(rng, "en", 3)]) for _ in range(rng.randint(1, 30))), "en", "s") for i in range(120)]
    rows += odd_rows(rng) + [(500, "cc by nc", None, None), (501, "cc by", None, None)]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, rows).selectExpr("*", "1 as words", "2 as label")).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))


def test_notices_survive_small_changes(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for i, (label, notice) in enumerate(NOTICES.items()):
        words = notice.split()
        changed = words[: len(words) // 2] + ["also"] + words[len(words) // 2 :]
        rows.append((i, prose(rng, "en", 30) + " " + " ".join(changed).upper() + ". " + prose(rng, "en", 30), "en", "s"))
        want[i] = label
    rows.append((99, "free software under the license of any person " * 5, "en", "s"))
    got = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    assert all(label in got[i].labels.split(",") for i, label in want.items())
    assert got[99].labels == "" and got[99].score < 0.7


def test_notices_survive_any_changed_word_but_the_decisive_one(spark):
    rows, want = [], {}
    for label, notice in NOTICES.items():
        words = notice.split()
        for i, word in enumerate(words):
            want[len(rows)] = label, word != DECISIVE.get(label)
            rows.append((len(rows), " ".join(["Text", *words[:i], "other", *words[i + 1 :], "text"]), "en", "s"))
    rows.append((len(rows), "Available under the Creative Commons Attribution-ShareAlike License", "en", "s"))
    want[len(rows) - 1] = "cc-by-sa", True
    got = {r.doc_id: r.labels.split(",") for r in scan_licenses(documents(spark, rows)).collect()}
    assert [(rows[i][1], label) for i, (label, found) in want.items() if (label in got[i]) != found] == []


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0

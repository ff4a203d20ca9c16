"""Boilerplate lines against plain counting."""

import random
import time
from collections import Counter, defaultdict

from corpus_pipeline import drop_site_boilerplate, keep_one_near_duplicate
from dexlens.llm.line_dedup import drop_boilerplate_lines
from tests.llm.rows import documents, odd_rows, prose


def expected(rows, ratio, least):
    pages, found = Counter(), defaultdict(Counter)
    for site, text in {(r[3], r[1]) for r in rows if r[1] is not None}:
        pages[site] += 1
        found[site].update({line.strip(" \t\n\r\f\v") for line in text.split("\n")} - {""})
    def kept(text, site):
        if text is None:
            return text
        often = {x for x, n in found[site].items() if n >= least and n > ratio * pages[site]}
        left = [x for x in text.split("\n") if x.strip(" \t\n\r\f\v") not in often]
        return "\n".join(left) if "".join(left).strip(" \t\n\r\f\v") else text
    return {r[0]: kept(r[1], r[3]) for r in rows}


def test_lines_equal_plain_counts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        lines = [prose(rng, "en", 6) for _ in range(4)]
        lines += [f"Menu {k}" for k in range(4) if rng.random() < 0.1 * (k + 1)] + ["", "  Menu 3\r"]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), "en", f"s{i % 3}"))
    rows += odd_rows(rng)
    docs = documents(spark, rows).selectExpr("*", "1 as lines_dropped", "'x' as site")
    got = drop_boilerplate_lines(docs, max_ratio=0.2)
    assert sorted(got.columns) == sorted(docs.columns)
    got = {r.doc_id: r for r in got.collect()}
    want = expected(rows, 0.2, 3)
    assert {i: r.text for i, r in got.items()} == want
    texts = {r[0]: r[1] for r in rows}
    assert all(r.lines_dropped == (texts[i] or "").count("\n") - (want[i] or "").count("\n") for i, r in got.items() if want[i])


def test_small_sites_lose_lines_of_three_pages(spark):
    menus = ["Menu\nTwice\n", "Menu\nTwice\n", "Menu\n", "", ""]
    docs = documents(spark, [(i, f"{menu}own line {i}", "en", None) for i, menu in enumerate(menus)])
    want = {0: "Twice\nown line 0", 1: "Twice\nown line 1"} | {i: f"own line {i}" for i in (2, 3, 4)}
    assert {r.doc_id: r.text for r in drop_boilerplate_lines(docs).collect()} == want
    assert {r.text for r in drop_boilerplate_lines(docs, min_pages=4).collect()} == {m + f"own line {i}" for i, m in enumerate(menus)}
    assert drop_boilerplate_lines(docs.where("false")).count() == 0


def test_one_copy_of_a_frequent_text_survives_the_corpus_stages(spark):
    rng = random.Random(4)
    copied = "\n".join(prose(rng, "en", 12) for _ in range(5))
    rows = [(i, copied if i % 3 == 0 else "Menu\n" + "\n".join(prose(rng, "en", 12) for _ in range(5)), "en", "s") for i in range(90)]
    rows.append((90, "Menu", "en", "s"))
    docs = drop_site_boilerplate(spark, documents(spark, rows), "")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == text.removeprefix("Menu\n") for i, text, *_ in rows)
    assert [r.text for r in keep_one_near_duplicate(spark, docs, "").collect()].count(copied) == 1


def test_very_long_blank_runs_end_within_seconds(spark):
    started = time.time()
    line = "menu" + " " * 1_000_000 + "home"
    docs = documents(spark, [(i, f"  {line}\t\nown {i}", "en", "s") for i in range(8)])
    assert {r.text for r in drop_boilerplate_lines(docs).collect()} == {f"own {i}" for i in range(8)}
    assert time.time() - started < 60

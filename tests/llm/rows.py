"""Small document tables made up for the tests."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "the and ing ion th er wh sh ed ly of to in".split(),
    "de": "der die und sch ich ein keit über auf zu öß".split(),
    "es": "que ción los mente ado ía ñ el la ar ó".split(),
}


def words(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(words(rng, lang, n)).capitalize()


def documents(spark, rows):
    """Rows of (id, text, lang, source); n_chars follows from the text."""
    return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None) for r in rows], COLUMNS)


def odd_rows(rng: random.Random) -> list[tuple]:
    """Null, empty, blank, very long and repeated texts, and nulls in the other columns."""
    return [
        (9001, None, "en", "s0"),
        (9002, "", None, "s0"),
        (9003, " \t\n ", "en", None),
        (9004, "12 34 !?", "en", "s1"),
        (9005, prose(rng, "en", 30_000), "en", "s1"),
        (9006, "same words here again", None, "s1"),
        (9007, "same words here again", "en", None),
        (9008, "\x1c  x'll  yİK\n\n", "en", "s1"),
        (9009, "a" * 5000, "en", "s1"),
    ]

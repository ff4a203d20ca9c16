"""Encoding against an independent encoder of the same ranks; decoding as an exact round trip."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from dexlens.llm.bpe import PATTERN, decoded, encoded, merge_word, read_ranks
from tests.llm.rows import documents, odd_rows, prose


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def ranks(request, spark):
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_and_round_trip(spark, ranks):
    rng = random.Random(7)
    points = [*range(1, 0x250), *range(0x2000, 0x2070), 0x3000, 0x85, 0x1F600, 0x1F468, 0x200D, 0x4E2D, 0x0E33, 0x663]
    rows = [(i, prose(rng, lang, 200), lang, "s") for i, lang in enumerate(["en", "de", "es"] * 5)]
    rows += [(100 + i, "".join(chr(rng.choice(points)) for _ in range(300)), None, None) for i in range(60)]
    rows += [*odd_rows(rng), (200, "<|endoftext|> it's I'LL", None, None)]
    ids = documents(spark, rows).select("doc_id", encoded(spark, F.col("text"), ranks).alias("ids"))
    got = ids.select("*", decoded(spark, F.col("ids"), ranks).alias("bytes")).collect()
    reference = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == reference.encode_ordinary(texts[r.doc_id]), r.doc_id
        assert bytes(r.bytes).decode() == texts[r.doc_id]
    assert ids.where("false").count() == 0


def test_merges_take_the_leftmost_of_equals():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 300, b"aaa": 299, b"ab": 301}
    assert merge_word(b"aaaab", ranks) == [299, 301]

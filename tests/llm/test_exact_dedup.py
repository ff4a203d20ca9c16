"""Exact copies against grouping by the text itself, also under a digest that collides."""

import random

import pytest
from pyspark.sql import functions as F

from dexlens.llm.exact_dedup import deduplicate_files, exact_duplicates, read_index, sha256, update_index
from tests.llm.rows import documents, odd_rows, prose


def rows_with_copies():
    rng = random.Random(4)
    texts = [prose(rng, "en", 20) for _ in range(15)]
    return [(i, rng.choice(texts), "en", "s") for i in range(60)] + odd_rows(rng)


def check(found, rows):
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()]
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    assert sorted(got) == sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)], ids=["strong", "colliding"])
def test_groups_equal_texts(spark, tmp_path, digest):
    rows = rows_with_copies()
    path = f"{tmp_path}/docs.parquet"
    documents(spark, rows).repartition(3).write.parquet(path)
    check(deduplicate_files(spark, path, f"{tmp_path}/index", digest=digest), rows)


def test_later_files_add_to_the_state(spark, tmp_path):
    rows = rows_with_copies()
    path, index = f"{tmp_path}/docs.parquet", f"{tmp_path}/index"
    for part in (rows[:30], rows[30:]):
        documents(spark, part).write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
        update_index(spark.readStream.schema(docs.schema).parquet(path), index, "doc_id", "text")
    check(exact_duplicates(docs, read_index(spark, index)), rows)


def test_repeated_rows_leave_one(spark, tmp_path):
    path = f"{tmp_path}/docs.parquet"
    documents(spark, [(5, "x", None, None)] * 3).repartition(2).write.parquet(path)
    got = deduplicate_files(spark, path, f"{tmp_path}/index").collect()
    assert [r.keep_id for r in got] == [5] * 3 and sum(r.kept for r in got) == 1


def test_empty_table(spark, tmp_path):
    path = f"{tmp_path}/docs.parquet"
    documents(spark, []).write.parquet(path)
    assert deduplicate_files(spark, path, f"{tmp_path}/index").count() == 0

"""Graph search against a comparison with all vectors."""

import numpy as np

from dexlens.llm.neighbours import build_index, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32) * rng.uniform(0.5, 1.5, (3000, 1)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], []]
    rows += [(10_000 + i, v, None, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(build_index(table), table.where("vec_id % 20 = 0"), limit=20).collect()
    got = {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == set(range(0, 3000, 20))
    exact = vectors.astype(np.float64)
    hits = 0
    for query, rows in got.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20].tolist()
        assert [r.rank for r in rows] == list(range(1, 21)) and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in rows)
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        hits += len({r.vec_id for r in rows} & set(best))
    assert hits >= 0.9 * 20 * len(got)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [1.0, 0.0], 0, ""), (3, [0.5, 0.5], 0, ""), (4, None, 0, "")], SCHEMA)
    got = nearest_neighbours(build_index(table), table).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [
        (1, 1, 2, 1.0), (1, 2, 3, 0.5), (2, 1, 1, 1.0), (2, 2, 3, 0.5), (3, 1, 1, 0.5), (3, 2, 2, 0.5)
    ]
    assert nearest_neighbours(build_index(table.where("false")), table).count() == 0

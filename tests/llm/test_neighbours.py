import numpy as np

from starhouse.llm import neighbours


def test_recall_and_scores_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.5, 3, size=(900, 1))
    vectors[10:60] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [float("inf")] * 16), (2004, [None] * 16), (None, [1.0] * 16)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {}
    for row in neighbours.nearest(data.where("vec_id % 20 = 0"), data, 10).collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert sorted(got) == list(range(0, 900, 20))
    found = 0
    for query, hits in got.items():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, 11))
        assert hits == sorted(hits, key=lambda h: (-h[2], h[1]))
        assert np.allclose([h[2] for h in hits], [vectors[query] @ vectors[h[1]] for h in hits])
        exact = np.argsort(-np.where(np.arange(900) == query, -np.inf, vectors @ vectors[query]), kind="stable")[:10]
        found += len({h[1] for h in hits} & set(exact.tolist()))
    assert found >= 0.9 * 10 * len(got)


def test_few_and_no_vectors(spark):
    data = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, vector array<double>")
    got = neighbours.nearest(data.where("vec_id = 0"), data, 20).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in got) == [(1, 1), (2, 2), (3, 3)]
    assert neighbours.nearest(data.limit(0), data, 20).collect() == []
    assert neighbours.nearest(data, data.limit(0), 20).collect() == []

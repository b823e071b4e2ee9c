import math

import numpy as np

from carespark.llm import multi_index

VECTORS = "vec_id long, embedding array<float>, score string"


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    first, second = rng.random(7), rng.random(5)
    sizes = rng.integers(0, 3, 35)
    cells = multi_index.nearest_cells(first, second, sizes, 10**9)
    expected = sorted(range(35), key=lambda c: first[c // 5] + second[c % 5])
    assert cells == [c for c in expected if sizes[c]]
    some = multi_index.nearest_cells(first, second, sizes, 6)
    assert some == cells[: len(some)] and sizes[some].sum() >= 6 > sizes[some[:-1]].sum()


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "PART", 50)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    points = (centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    points[100:800] = points[100]  # a very common vector
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0]]
    rows += [(5000 + 20 * i, v, "") for i, v in enumerate(odd)] + [(None, rows[0][1], "")] + rows[:50]
    data = spark.createDataFrame(rows, VECTORS)
    vectors = multi_index.valid(data, "vec_id", "embedding")
    assert vectors.count() == 3000
    found = {}
    for r in multi_index.nearest(vectors, vectors.where("id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    exact, hits = points.astype(float), 0
    for q, near in found.items():
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != q][:20]
        near.sort()
        assert [r for r, _, _ in near] == list(range(1, 21))
        assert np.allclose([s for _, _, s in near], scores[[v for _, v, _ in near]])
        hits += len({v for _, v, _ in near} & set(map(int, order)))
        if 100 <= q < 800:
            assert [v for _, v, _ in near] == order
    assert hits >= 0.9 * 20 * len(found)


def test_few_vectors(spark):
    data = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [3.0, 1.0], "")], VECTORS)
    vectors = multi_index.valid(data, "vec_id", "embedding")
    rows = multi_index.nearest(vectors, vectors.where("id = 0"), 20).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 2, 3.0), (0, 2, 1, 1.0)]
    none = multi_index.valid(data.limit(0), "vec_id", "embedding")
    assert multi_index.nearest(none, none, 20).collect() == []

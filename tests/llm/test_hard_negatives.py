import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, id string, score string, length string"


def expected(rows, every):
    kept = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            row = label, [math.floor(256 * x) for x in v]
            kept[i] = min(kept.get(i, row), row)
    out = []
    for a, (label, v) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in kept.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(n, ns) for ns, n, other in scored if other != label and 80 * -ps <= 100 * -ns <= 100 * -ps]
            out += [(a, p, k + 1, n, -ps, -ns) for k, (n, ns) in enumerate(fit[:5])]
    return sorted(out)


def vectors(seed, count, dims, spread):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        size = math.exp(rng.gauss(0, spread))
        rows.append((i, [rng.choice([-2.0, -0.5, 0.25, 1.0, 1.5]) * size for _ in range(dims)], i % 3 if rng.random() < 0.8 else 0))
    return rows


@pytest.mark.parametrize("dims, spread", [(3, 1.5), (16, 0.0), (16, 1.0)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(hard_negatives, "STRIP", 90)
    monkeypatch.setattr(hard_negatives, "CHUNK", 15)
    rows = vectors(dims, 300, dims, spread)
    rows += rows[:5] + [(i, rows[6][1], 1) for i in range(300, 340)]  # repeated rows and equal vectors
    rows += [
        (400, None, 1), (420, [1.0, None], 1), (440, [float("nan")] * dims, 1), (460, [float("inf")] * dims, 2), (480, [1.0] * dims, None),
        (None, [1.0] * dims, 1), (500, [], 1), (520, [0.0] * dims, 1), (540, [1.5, 2.0], 2), (20, [1.0] * dims, 0),
    ]
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], ROWS)
    found = hard_negatives.hard_negatives(table, F.col("id") % 20 == 0).collect()
    single = [(i, v and [x if x is None else spark_float(x) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, found)) == expected(single, 20)
    assert len(found) > 50
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") % 20 == 0).collect() == []


def spark_float(x):
    """``x`` as a column of single precision holds it."""
    return float(np.float32(x))


def test_long_vectors_are_scored_exactly(spark):
    big = 2.0**22 - 1
    rows = [(0, [big, 1.0], 0), (1, [big, 1.0], 0), (2, [big, 1.0], 1), (3, [big, 0.0], 1), (4, [big, 2.0], 1)]
    found = hard_negatives.hard_negatives(
        spark.createDataFrame([(*r, "", "", "") for r in rows], ROWS), F.col("id") == 0
    ).collect()
    assert sorted(map(tuple, found)) == [r for r in expected(rows, 5)]

"""The adaptive search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, number int, list string"


def brute_force(rows, k, every):
    sound = [(i, np.array(v, dtype=np.float32).astype(np.float64)) for i, v in dict.fromkeys((r[0], tuple(r[1]) if r[1] else None) for r in rows)
             if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max((len(v) for _, v in sound), default=0)
    sound = [(i, np.pad(v, (0, width - len(v)))) for i, v in sound]
    return {i: sorted((-float(v @ w), j) for j, w in sound if j != i)[:k] for i, v in sound if i % every == 0}


def found(spark, rows, k, every):
    near = {}
    for r in nearest.nearest(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % every == 0, k).collect():
        near.setdefault(r.query_id, {})[r["rank"]] = (-r.score, r.vec_id)
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in near.values())
    return {i: [n[r] for r in sorted(n)] for i, n in near.items()}


@pytest.mark.parametrize("clusters", [0, 12])
def test_recall_and_scores(spark, clusters):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(max(clusters, 1), 24)) * (3 if clusters else 0)
    vectors = centres[chance.integers(0, len(centres), 3000)] + chance.normal(size=(3000, 24))
    rows = [(i, v, None, None) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    got, want = found(spark, rows, 10, 20), brute_force(rows, 10, 20)
    assert got.keys() == want.keys() and all(len(got[i]) == 10 for i in got)
    assert sum(len({j for _, j in got[i]} & {j for _, j in want[i]}) for i in want) >= 0.93 * 10 * len(want)
    score = {(i, j): -float(np.float32(vectors[i]).astype(float) @ np.float32(vectors[j]).astype(float)) for i in got for _, j in got[i]}
    assert all(abs(s - score[i, j]) < 1e-9 for i in got for s, j in got[i])


def test_odd_vectors(spark):
    # Made-up rows: copies, missing, zero and non-finite vectors, a short one, repeated rows and few candidates.
    rows = [(i, [1.0, 2.0], 1, "a") for i in range(40)] + [(40, [2.0, 1.0], None, None), (41, None, 1, ""), (42, [], 1, ""), (43, [0.0, 0.0], 1, ""), (44, [None, 1.0], 1, ""),
            (60, [float("nan"), 1.0], 1, ""), (80, [float("inf"), 1.0], 1, ""), (100, [3.0], 1, ""), (100, [3.0], 1, ""), (None, [1.0, 1.0], 1, "")]
    for k in (5, 60):
        assert found(spark, rows, k, 20) == brute_force(rows, k, 20)


def test_no_vectors(spark):
    assert not found(spark, [], 5, 20)
    assert found(spark, [(0, [1.0], 1, "")], 5, 20) == {}

import random

import numpy as np
from pyspark.sql import functions as F

from vetta.llm.top_k import search, top_scores


def test_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, 1.0, rng.random()]) for _ in range(6)]) for i in range(90)]
    rows += [(4, rows[4][1]), (200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (203, [float("nan")] * 6), (204, [float("inf")] * 6), (None, [1.0] * 6)]
    got = search(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7).collect()
    whole = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in rows[:91]]
    expected = []
    for at, (i, q) in enumerate(whole):
        if i % 20 == 0:
            best = sorted((-int(q @ v), j) for k, (j, v) in enumerate(whole) if k != at)[:7]
            expected += [(i, r + 1, j, -s) for r, (s, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_early_stop_keeps_the_exact_result():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(500, 4)) * 20)
    vectors[:5] *= 9
    queries = np.floor(rng.normal(size=(30, 4)) * 20)
    found = top_scores(queries, vectors, np.full(30, -1), 3)
    assert (found == np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :3]).all()

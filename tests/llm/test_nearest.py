"""Nearest vectors compared with all pairs. The vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import nearest

VECTORS = "vec_id long, embedding array<float>"


def brute_force(rows, queries, k=5):
    """All candidates of each query by cosine, nearest first."""
    usable = {}
    for i, v in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            usable.setdefault(i, np.array(v, np.float32).astype(float))
    out = {}
    for q in queries:
        if q in usable:
            a = usable[q]
            near = [(-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12), i) for i, b in usable.items() if i != q and len(a) == len(b)]
            out[q] = sorted(near)[:k]
    return {q: near for q, near in out.items() if near}


def answers(frame, queries):
    out = {}
    for r in sorted(nearest.nearest(frame, queries).collect()):
        out.setdefault(r["query_id"], []).append((-round(r["score"], 12), r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.fixture
def many_cells(monkeypatch):
    monkeypatch.setattr(nearest, "VALUES", 4000)


def test_finds_nearly_all_neighbours_over_many_cells(spark, many_cells):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 24))
    points = np.vstack([centres[rng.integers(40, size=1500)] + 0.4 * rng.standard_normal((1500, 24)), rng.standard_normal((500, 24)), np.tile(centres[0], (900, 1))])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows, VECTORS).withColumns({"size": F.lit("clash"), "cell": F.lit(1), "id": F.lit(0)})
    got, expected = answers(frame, frame.where("vec_id % 10 = 0")), brute_force(rows, range(0, len(rows), 10))
    assert {q: len(n) for q, n in got.items()} == dict.fromkeys(expected, 5)
    hits = sum(len({i for _, i in expected[q]} & {i for _, i in got[q]}) for q in expected)
    assert hits >= 0.95 * 5 * len(expected)
    assert all(got[q] == expected[q] for q in range(2000, 2900, 10)), "copies are named by their smallest ids"


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.5, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, float("nan")]), (7, [float("inf"), 1.0]),
            (8, [1.0, None]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (0, [1.0, 0.0]), (10, [-1.0, 0.0]), (11, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, VECTORS)
    assert answers(frame, frame) == brute_force(rows, range(12))
    assert nearest.nearest(frame.limit(0), frame).collect() == []
    assert nearest.nearest(frame, frame.limit(0)).collect() == []

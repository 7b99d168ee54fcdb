"""Clusters of column blocks against Lloyd's algorithm over whole vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from keyflow.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, pack string, label int"


def _vectors(n, size):
    """Made-up vectors with ties, equal ones, and odd rows that are left out."""
    r = random.Random(7)
    centres = [[r.uniform(-0.5, 0.5) for _ in range(size)] for _ in range(6)]
    rows = [(i, [r.choice([-0.25, 0.0, 0.125]) if i % 5 == 0 else x + r.gauss(0, 0.05) for x in r.choice(centres)]) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(30)] + [(2 ** 60 + 1, rows[0][1]), (5, rows[5][1])]
    good = rows[0][1]
    odd = [None, [], good[:-1], good + [0.0], [None] + good[1:], [math.nan] + good[1:], [math.inf] + good[1:]]
    return rows + [(-1 - i, v) for i, v in enumerate(odd)]


def _want(rows, size, k, rounds):
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((p for p in points if p[0] is not None), key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [v for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in points]

    for _ in range(rounds):
        own = assign()
        for j in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(points, own) if c == j]
            if members:
                centroids[j] = [sum(col) // len(members) for col in zip(*members)]
    own = assign()
    inertia = [sum(d for d, c in own if c == j) for j in range(len(centroids))]
    return sorted(((i if i is not None else -2 ** 63), c, d, inertia[c], sum(inertia),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(points, own))


@pytest.mark.parametrize("size, k, rounds", [(64, 40, 5), (20, 3, 2)])
def test_equal_to_whole_vectors(spark, size, k, rounds):
    # Singles, as the column holds them.
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in _vectors(400, size)] + [
        (None, [0.25] * size)]
    df = spark.createDataFrame([(i, v, "x", "x", None) for i, v in rows], SCHEMA).repartition(4)
    got = vector_clusters.clusters(df, size=size, k=k, rounds=rounds).collect()
    assert sorted((-2 ** 63 if r[0] is None else r[0], *r[1:]) for r in got) == _want(rows, size, k, rounds)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i)] * 64, "x", "x", 0) for i in range(3)], SCHEMA)
    assert sorted((r.vec_id, r.distance) for r in vector_clusters.clusters(few).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert vector_clusters.clusters(few.filter("false")).collect() == []

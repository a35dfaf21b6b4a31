"""Centroid clustering against a plain version in Python's own numbers."""

from __future__ import annotations

import hashlib
import math
import random

from epiframe.llm.clusters import clustered_vectors


def plain_clusters(rows, dimensions, clusters, rounds):
    kept = []
    for name, vector in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((name, [math.floor(64 * x) for x in vector]))
    hashed = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [vector for _, vector in hashed[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, vector in kept:
            members.setdefault(nearest(vector)[1], []).append(vector)
        for i, vectors in members.items():
            centroids[i] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = [(name, *nearest(vector)) for name, vector in kept]
    inertia = [sum(d for _, d, c in found if c == i) for i in range(len(centroids))]
    return sorted((name, c, d, inertia[c], sum(inertia), centroids[c]) for name, d, c in found)


def test_clusters_equal_a_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("epiframe.llm.clusters.CHUNK", 64)
    rng = random.Random(5)
    # Made-up vectors around three places, with copies, ties and vectors that cannot be used.
    rows = [(i, [rng.gauss(i % 3, 0.3) for _ in range(5)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 5) for i in range(40)] + [(7, [1.0] * 5), (7, [1.0] * 5)]
    rows += [(400, None), (401, []), (402, [1.0] * 4), (403, [1.0, None, 1.0, 1.0, 1.0]), (404, [math.nan] * 5), (405, [math.inf] * 5)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, distance string")
    single = [(r.vec_id, r.embedding) for r in table.collect()]
    got = clustered_vectors(table, str(tmp_path), dimensions=5, clusters=4, rounds=3).collect()
    assert sorted(tuple(r) for r in got) == plain_clusters(single, 5, 4, 3)


def test_few_none_and_huge_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<double>"
    assert clustered_vectors(spark.createDataFrame([], schema), str(tmp_path / "none"), 3).count() == 0
    rows = [(None, [0.0, 1e300, -1e300]), (1, [0.0, 0.0, 0.0])]
    got = clustered_vectors(spark.createDataFrame(rows, schema), str(tmp_path / "huge"), 3).collect()
    assert {r.vec_id: r.distance for r in got} == {None: 0, 1: 0}

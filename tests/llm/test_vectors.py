"""Exact search and the vector join against brute force, ties and unusable vectors included."""

import numpy as np
from pyspark.sql import functions as F

from chanlens.llm import epsilon, topk


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 0)
                                  for i, v in vectors], "vec_id long, embedding array<float>, vector int")


def clustered(seed, n):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(n // 15, 16))
    return (centres[draw.integers(0, len(centres), n)] + draw.normal(size=(n, 16)) * 0.2).astype(np.float32)


UNUSABLE = [(9001, None), (9002, [None] + [0.5] * 15), (9003, [float("nan")] * 16), (9004, [1.0])]


def test_top_k_equals_brute_force_with_ties(spark):
    x = clustered(1, 600) / 4
    x[300:330] = x[0]
    found = topk.top_k(table(spark, [*enumerate(x), *UNUSABLE]), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(x.astype(float) * 1024).astype(int)
    for q in range(0, 600, 50):
        score = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(600), -score)) if i != q][:10]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])
                if r["query_id"] == q] == [(i, score[i]) for i in best]
    few = topk.top_k(table(spark, [(0, [1, 2]), (1, [3, 4])]), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in few] == [(1, 1, 11 * 1024 ** 2)]
    assert topk.top_k(table(spark, []), F.col("vec_id") == 0).count() == 0


def test_vectors_are_compared_with_those_of_equal_length_only(spark):
    draw = np.random.default_rng(3)
    long = {i: draw.normal(size=16) for i in range(40)}
    short = {100 + i: draw.normal(size=3) for i in range(12)}
    short[111] = short[100]
    rows = table(spark, [*long.items(), *short.items(), (200, [1.0])])
    found = topk.top_k(rows, F.col("vec_id").isin(0, 100, 200), k=50).collect()
    assert {r["vec_id"] for r in found if r["query_id"] == 0} == set(long) - {0}
    assert {r["vec_id"] for r in found if r["query_id"] == 100} == set(short) - {100}
    assert not [r for r in found if r["query_id"] == 200]
    links = {r["vec_id"]: r for r in epsilon.near_vectors(rows).collect()}
    values = np.array([short[100 + i] for i in range(12)], np.float32).astype(float)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    near = (values @ values.T >= 0.95).sum(axis=1) - 1
    assert [links[100 + i]["n_links"] for i in range(12)] == list(near) and near[0] >= 1
    assert links[111]["component_id"] == 100 and links[200]["n_links"] == 0


def test_scores_beyond_the_precision_of_doubles_keep_their_order(spark):
    x = np.random.default_rng(4).integers(-2 ** 19, 2 ** 19, size=(300, 8)).astype(float)
    x[:40] = x[0]
    x[:40, 0] = np.arange(1, 41) / 1024
    found = topk.top_k(table(spark, list(enumerate(x))), F.col("vec_id") == 0).collect()
    whole = [[int(v * 1024) for v in row] for row in x]
    score = [sum(a * b for a, b in zip(row, whole[0])) for row in whole]
    best = sorted(range(1, 300), key=lambda i: (-score[i], i))[:10]
    assert best == list(range(39, 29, -1)) and score[39] > 2 ** 53
    assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])] == [
        (i, score[i]) for i in best]


def test_vector_links_and_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(epsilon, "INTERVAL", 150)
    monkeypatch.setattr(epsilon, "LEAF", 32)
    x = clustered(2, 700)
    x[100:160] = x[5]
    units = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(700)
    for _ in range(700):
        label = np.minimum(label, np.where(near, label, 700).min(axis=1))
    rows = table(spark, [*enumerate(x), *UNUSABLE, (9005, [0] * 16)])
    found = {r["vec_id"]: r for r in epsilon.near_vectors(rows).collect()}
    assert near.sum() > 3000 and len(found) == 705
    assert [found[i]["n_links"] for i in range(700)] == list(near.sum(axis=1))
    assert [found[i]["component_id"] for i in range(700)] == list(label)
    assert all(found[i]["kept"] and not found[i]["n_links"] for i in range(9001, 9006))
    assert epsilon.near_vectors(table(spark, [])).count() == 0

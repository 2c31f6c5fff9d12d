"""Whitened vectors against a dense calculation on the same rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from flowsight.llm import jobs, whitening


def test_whitened_vectors_match_a_dense_calculation(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9))).tolist()
    rows = list(enumerate(vectors)) + [(5, vectors[0]), (None, vectors[1])]
    odd = [(901, None), (902, [None] * 9), (903, [math.nan] + [0.0] * 8), (904, [math.inf] + [0.0] * 8), (905, [1e300] * 9), (906, [1.0]), (907, [])]
    spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, x int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array([v for _, v in rows]) * 1024).astype(int) + 100_000
    assert len(got) == len(rows) * 8 and {r.n for r in got} == {len(rows)}
    away = [sum(d * d for d in row) for row in (x.astype(object) * len(x) - x.sum(axis=0).astype(object)).tolist()]
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(away)
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    for k in range(8):
        values = np.array([r.whitened for r in got if r.component == k + 1])
        assert abs(values.var() - 1) < 1e-9 and abs(values.mean()) < 1e-9
        assert {round(r.explained / (variances[k] / variances.sum()), 6) for r in got if r.component == k + 1} == {1.0}
    assert max(r.identity_error for r in got) < 1e-9


def test_sums_are_exact_for_numbers_of_any_size(spark):
    rows = [[2**61, -(2**61), 7], [-(2**61), 5, 7], [3, 2**40, 7]]
    table = spark.createDataFrame([(r, "kept") for r in rows], "v array<long>, whitened string")
    model = whitening.fit(table, "v")
    assert model.sums == [sum(column) for column in zip(*rows)]
    got = whitening.whiten(table, model, "v").collect()
    want = [sum((3 * x - s) ** 2 for x, s in zip(row, model.sums)) for row in rows]
    assert [r.whitened.deviation and int(r.whitened.deviation) for r in got] == [w if w < 10**38 else None for w in want]


def test_vectors_without_spread_and_empty_tables(spark, tmp_path):
    same = spark.createDataFrame([([4, 4],)] * 3, "v array<long>")
    model = whitening.fit(same, "v")
    assert model.explained.tolist() == [0, 0] and model.identity_error == 0
    assert [r.whitened["values"] for r in whitening.whiten(same, model, "v").collect()] == [[0, 0]] * 3
    assert whitening.fit(same.limit(0), "v") is None
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, str(tmp_path)).count() == 0


def test_steps_round_down(spark):
    row = spark.createDataFrame([([-0.0001, 0.5],)], "v array<double>").select(whitening.in_steps(F.col("v"), 1024, 10).alias("x")).first()
    assert row.x == [9, 522]

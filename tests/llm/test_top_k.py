import math

import numpy as np
import pytest

from tablesweep.llm import top_k
from tests.llm.support import with_conflicting_columns


def brute_force(queries, vectors, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        expected += [
            (query_id, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])
        ]
    return sorted(expected)


def search(spark, queries, vectors, k, element_type="long"):
    schema = f"vec_id long, embedding array<{element_type}>"
    dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, schema), "length", "shard")
        for rows in (queries, vectors)
    )
    return sorted(
        map(tuple, top_k.top_k_inner_products(*dfs, k, skip_own_id=True).collect())
    )


@pytest.mark.parametrize("spread", [0.02, 1.5])
def test_matches_brute_force_on_clusters_duplicates_and_mixed_norms(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(top_k, "SHARD_COMPONENTS", 2_000)
    monkeypatch.setattr(top_k, "BUCKET_VECTORS", 32)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 6))[rng.integers(12, size=1_500)] + rng.normal(
        0, 0.2, (1_500, 6)
    )
    points *= (
        100
        * rng.lognormal(0, spread, (1_500, 1))
        / np.linalg.norm(points, axis=1)[:, None]
    )
    points[::3], points[5] = points[0], 0
    vectors = list(enumerate(points.astype(int).tolist()))
    assert search(spark, vectors[::5], vectors, 4) == brute_force(
        vectors[::5], vectors, 4
    )


def test_edge_case_vectors_and_exact_large_scores(spark):
    valid = [
        (0, [2**30 + 1, 3]),
        (1, [2**30 + 1]),
        (2, []),
        (3, [-1, -1, 9]),
        (3, [-1, -1, 9]),
    ]
    vectors = [*valid, (4, None), (5, [1, None]), (None, [1, 1])]
    assert search(spark, vectors, vectors, 20) == brute_force(valid[:4], valid, 20)
    assert search(spark, [(0, [2**62])], [(1, [-(2**62)])], 1) == [(0, 1, 1, 1 - 2**63)]


def test_skips_double_vectors_with_non_finite_values(spark):
    valid = [(0, [0.5, 1.0]), (1, [0.25, -2.0]), (2, [4.0, 0.0])]
    vectors = [*valid, (3, [math.nan, 1.0]), (4, [math.inf, 1.0])]
    assert search(spark, vectors, vectors, 1, "double") == brute_force(valid, valid, 1)


def test_job_matches_brute_force_on_sample_embeddings(spark, data_root):
    rows = spark.read.parquet(
        str(data_root / "sf0.01" / "embeddings.parquet")
    ).collect()
    vectors = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in rows
    ]
    actual = top_k.run_top_k_search(spark, str(data_root / "sf0.01")).collect()
    queries = [vector for vector in vectors if vector[0] % 20 == 0]
    assert sorted(map(tuple, actual)) == brute_force(queries, vectors, 20)


def test_empty_input_returns_no_rows(spark):
    assert search(spark, [], [(0, [1])], 3) == search(spark, [(0, [1])], [], 3) == []

"""Test cover trees and product quantization against a brute-force Lloyd's algorithm."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesweep.llm import vector_codes
from tablesweep.llm.cover_tree import CoverTree
from tablesweep.llm.vector_codes import (
    QuantizationSettings,
    encode_vectors,
    fit_codebooks,
    run_vector_codes,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, to_arrow

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def pairwise_squared_distances(points, codebook):
    return ((points[:, None] - codebook) ** 2).sum(-1)


def brute_force(vectors, settings):
    """Return the codebooks, codes and errors for equal-length ``vectors`` sorted by ID."""
    scaled = np.floor(
        np.array(vectors, np.float32).astype(float) * settings.scale
    ).astype(int)
    codebooks, codes, errors = [], [], 0
    for points in np.split(scaled, settings.n_parts, axis=1):
        codebook = points[: settings.n_entries].copy()
        for _ in range(settings.n_iterations):
            nearest = pairwise_squared_distances(points, codebook).argmin(1)
            for entry in set(nearest):
                codebook[entry] = (
                    points[nearest == entry].sum(0) // (nearest == entry).sum()
                )
        codebooks.append(codebook)
        codes.append(pairwise_squared_distances(points, codebook).argmin(1))
        errors += pairwise_squared_distances(points, codebook).min(1)
    return (
        np.array(codebooks),
        list(map(bytes, np.array(codes).T.tolist())),
        errors.tolist(),
    )


@pytest.mark.parametrize(
    ("n_points", "width", "spread"),
    [
        (1, 4, 9),
        (3000, 1, 200),
        (6000, 2, 4),
        (6000, 4, 50),
        (500, 40, 3),
        (500, 3, 2**28),
    ],
)
def test_cover_tree_assignment_matches_brute_force_including_ties(
    n_points, width, spread
):
    rng = np.random.default_rng(width)
    points, codebook = (
        rng.integers(-spread, spread, (n, width)) for n in (n_points, 40)
    )
    points[: n_points // 3] = points[0]
    tree, row_indices = CoverTree.build(points)
    nearest = pairwise_squared_distances(points, codebook).argmin(1)
    assert sorted(row_indices) == list(range(n_points))
    assert tree.nearest_entries(codebook).tolist() == nearest[row_indices].tolist()
    expected = [
        [*points[nearest == e].sum(0), (nearest == e).sum()]
        for e in range(len(codebook))
    ]
    assert tree.totals(codebook).tolist() == expected


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, _ = CoverTree.build(np.random.default_rng(0).integers(-500, 500, (2000, 2)))
    for node in np.flatnonzero(tree.n_children):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        centers = tree.points[tree.starts[children]]
        half_radius = tree.radii[node] / 2
        assert tree.starts[children[0]] == tree.starts[node]
        assert tree.sizes[children].sum() == tree.sizes[node]
        assert tree.radii[children].max() <= half_radius
        distances = np.sqrt(pairwise_squared_distances(centers, centers))[
            np.triu_indices(len(children), 1)
        ]
        assert distances.min() > half_radius


def test_clusters_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-5000, 5000, (64, 4))
    points = codebook[rng.integers(64, size=20_000)] + rng.integers(
        -20, 20, (20_000, 4)
    )
    assignment = CoverTree.build(points)[0].assign(codebook)
    assert len(assignment.entries) < 200
    assert assignment.n_distances < len(points)


def test_sample_and_edge_case_rows_match_brute_force(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 64 * 40)
    sample = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").to_pylist()
    valid_rows = [tuple(row.values()) for row in sample]
    valid_rows = sorted(
        [*valid_rows, *((-i, valid_rows[0][1], None) for i in range(1, 6))],
        key=lambda row: row[0],
    )
    invalid_vectors = [
        None,
        *([value] + [0.5] * 63 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = valid_rows + [
        (-10 - i, vector, 1) for i, vector in enumerate(invalid_vectors)
    ]
    pq.write_table(to_arrow(rows, VECTORS_SCHEMA), tmp_path / "embeddings.parquet")

    ids, vectors, labels = zip(*valid_rows)
    codebooks, codes, errors = brute_force(vectors, QuantizationSettings())
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = sha256(",".join(str(x) for x in codebooks.flat).encode()).hexdigest()
    assert sorted(run_vector_codes(spark, str(tmp_path)).collect()) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    ]


def test_small_ragged_input_with_duplicates_is_padded_and_round_trips(spark):
    rows = [
        (2, [1.0, -0.3, 0.7], 0),
        (2, [1.0, -0.3, 0.7], 0),
        (None, [-2.0], None),
        (1, [], 0),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "code", "row", "new"
    )
    codebooks = fit_codebooks(vectors_df, QuantizationSettings(n_parts=2))
    assert codebooks.entries[0].tolist() == [[0, 0], [256, -77], [256, -77], [-512, 0]]
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert set(encoded_df.columns) == {*vectors_df.columns, "error"}
    decoded_rows = encoded_df.withColumn(
        "decoded", codebooks.decode(F.col("code"))
    ).collect()
    assert [(row.code.hex(), row.error) for row in decoded_rows] == [
        (code, 0) for code in ("0101", "0101", "0300", "0000")
    ]
    for row in decoded_rows:
        assert row.decoded == pytest.approx(
            [*row.embedding, 0, 0, 0, 0][:4], abs=1 / 512
        )


def test_returns_no_rows_without_valid_vectors(spark, tmp_path):
    pq.write_table(
        to_arrow([(1, None, 1)], VECTORS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    assert run_vector_codes(spark, str(tmp_path)).collect() == []
    assert fit_codebooks(make_df(spark, [], VECTORS_SCHEMA)).entries.size == 0


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        fit_codebooks(make_df(spark, [(1, [1e30], 0)], VECTORS_SCHEMA))

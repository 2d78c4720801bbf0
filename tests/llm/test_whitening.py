import math

import numpy as np
import pytest

from placeharvest.llm import queries, whitening
from tests.llm.corpus import table
from tests.support.frames import assert_rows, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def brute_force(
    train_vectors: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit PCA on `train_vectors` using SVD; return the variances and the whitened `vectors`."""
    _, singular_values, axes = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    variances = singular_values**2 / len(train_vectors)
    return variances, (vectors - train_vectors.mean(axis=0)) @ axes.T / np.sqrt(
        variances
    )


def generate_correlated_vectors(n_vectors, dim):
    rng = np.random.default_rng(n_vectors)
    return rng.normal(size=(n_vectors, dim)) @ rng.normal(size=(dim, dim)) + 1e6


@pytest.mark.parametrize(
    "cells", [None, (60, 240, 2500)], ids=["one slab", "many small blocks"]
)
def test_all_components_match_numpy_svd(spark, monkeypatch, cells):
    for name, size in zip(("BLOCK_CELLS", "TASK_CELLS", "SLAB_CELLS"), cells or ()):
        monkeypatch.setattr(whitening, name, size)
    vectors = generate_correlated_vectors(501, 6)
    vectors = np.vstack([vectors, vectors[[0] * 250]])
    input_df = table(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).repartition(5)
    model = whitening.fit_whitening(input_df)
    actual = sorted(
        rows(whitening.whiten(input_df, model).select("vec_id", "whitened"))
    )
    variances, expected = brute_force(vectors, vectors)
    assert model.n == 751 and model.variances == pytest.approx(variances)
    assert np.array([vector for _, vector in actual]) == pytest.approx(
        expected, abs=1e-6
    )


def test_invalid_vectors_are_excluded_from_fit_but_rows_are_preserved(spark):
    vectors = generate_correlated_vectors(20, 3)
    valid_rows = [(None, vector) for vector in vectors.tolist()]
    input_df = table(spark, [*valid_rows, *enumerate(INVALID_VECTORS)], VECTOR_SCHEMA)
    input_df = input_df.withColumnsRenamed(
        {"key": "whitened", "hash": "index", "size": "serial"}
    )
    model = whitening.fit_whitening(input_df)
    whitened_df = whitening.whiten(input_df, model, n_components=2)
    assert whitened_df.columns == input_df.columns
    assert_rows(
        whitened_df.filter("whitened IS NULL").select("vec_id"),
        zip(range(len(INVALID_VECTORS))),
    )
    actual = sorted(rows(whitened_df.filter("vec_id IS NULL").select("whitened")))
    expected = sorted(brute_force(vectors, vectors)[1][:, :2].tolist())
    assert np.array(actual)[:, 0] == pytest.approx(np.array(expected), abs=1e-6)
    assert whitening.identity_error(whitened_df, model) < 1e-9
    assert whitening.identity_error(whitened_df.filter("whitened[0] > 0"), model) > 0.1


def test_whitens_equal_variances_and_maps_zero_variance_to_zero(spark):
    corners = [(i, [float(i % 2), float(i // 2), 5.0]) for i in range(4)]
    input_df = table(spark, corners, VECTOR_SCHEMA)
    model = whitening.fit_whitening(input_df)
    actual = np.array(
        [row[0] for row in rows(whitening.whiten(input_df, model).select("whitened"))]
    )
    assert model.explained.tolist() == [0.5, 0.5, 0]
    assert actual.T @ actual / 4 == pytest.approx(np.diag([1, 1, 0]))


@pytest.mark.parametrize(
    "given, expected", [([], []), ([(1, None)], [(None,)]), ([(1, [3.0])], [(0.0,)])]
)
def test_handles_empty_null_and_single_vector_input(spark, given, expected):
    input_df = table(spark, given, VECTOR_SCHEMA)
    whitened_df = whitening.whiten(input_df, whitening.fit_whitening(input_df))
    assert_rows(whitened_df.selectExpr("whitened[0]"), expected)


@pytest.mark.parametrize("spread", [3, 10**8], ids=["within 64 bits", "past 64 bits"])
def test_deviations_are_exact_and_ignore_wrong_dimension_vectors(
    spark, tmp_path, spread
):
    quantized = np.random.default_rng(5).integers(-spread, spread, (40, 5)) - 10**12
    quantized = [*map(tuple, quantized.tolist())] * 2
    input_rows = [
        *enumerate([x / 256 for x in vector] for vector in quantized),
        (-1, [7.0]),
        (-2, [7.0] * 6),
    ]
    table(spark, input_rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    n_distinct = len(set(quantized))
    sums = [sum(column) for column in zip(*set(quantized))]
    deviations = [
        sum((n_distinct * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in quantized
    ]
    assert (max(deviations) >= 2**63) == (spread > 3)

    actual_df = queries.whitened_embeddings(spark, str(tmp_path)).filter(
        "component = 1"
    )
    expected = [
        (i, value if value < 2**63 else None, value)
        for i, value in enumerate(deviations)
    ]
    assert (
        sorted(actual_df.select("vec_id", "deviation", "wide_deviation").collect())
        == expected
    )

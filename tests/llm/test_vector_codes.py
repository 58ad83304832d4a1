import hashlib
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import vector_codes
from holdfast.llm.jobs import embedding_codes
from holdfast.llm.vector_codes import (
    quantize_vectors,
    net_displacements,
    reassign_codes,
)
from holdfast.sources.tables import read_table
from tests.llm.documents import (
    assert_clashing_columns_preserved,
    create_df,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def fit_reference_kmeans(
    vectors: np.ndarray, n_subspaces: int, n_centroids: int, n_iterations: int
) -> tuple:
    """Run k-means, computing all distances in each iteration, and return the codes, errors and codebook history."""
    subvectors = vectors.reshape(len(vectors), n_subspaces, -1)
    history = [subvectors[:n_centroids].swapaxes(0, 1)]
    while True:
        squared_distances = ((subvectors[:, :, None] - history[-1]) ** 2).sum(axis=-1)
        codes = squared_distances.argmin(axis=-1)
        if len(history) > n_iterations:
            return codes, squared_distances.min(axis=-1).sum(axis=-1), np.array(history)
        history.append(history[-1].copy())
        for subspace, centroid in np.ndindex(history[-1].shape[:2]):
            if len(members := subvectors[codes[:, subspace] == centroid, subspace]):
                history[-1][subspace, centroid] = members.sum(axis=0) // len(members)


@pytest.mark.parametrize(
    ("spread", "entries", "rounds"),
    [(3, 200, 2), (500, 6, 7), (10**8, 5, 1), (9, 1, 1), (9, 4, 0)],
)
def test_codes_match_reference_kmeans(spark, spread, entries, rounds):
    vectors = np.random.default_rng(0).integers(-spread, spread, (900, 6))
    vectors[::3] = vectors[0]
    codes, errors, history = fit_reference_kmeans(vectors, 2, entries, rounds)
    quantized = quantize_vectors(
        create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        2,
        entries,
        rounds,
    )
    rows = sorted(quantized.rows.withColumn("decoded", quantized.decoded()).collect())
    assert [(list(row.code), row.error) for row in rows] == list(
        zip(codes.tolist(), errors)
    )
    assert (quantized.history == history).all()
    assert (
        ((vectors - [row.decoded for row in rows]) ** 2).sum(axis=1) == errors
    ).all()
    assert (
        rounds < 7 or sum(row.rescans for row in rows) < codes.size * (rounds + 1) / 2
    )


def test_net_displacements_need_fewer_rescans_than_cumulative_drift():
    vectors = np.random.default_rng(1).integers(-500, 500, (3000, 4))
    expected, _, history = fit_reference_kmeans(vectors, 1, 12, 25)

    def compute_cumulative_drift(history: np.ndarray) -> np.ndarray:
        step_distances = np.linalg.norm(
            np.diff(history, axis=0, append=history[-1:]), axis=-1
        )
        return np.cumsum(step_distances[::-1], axis=0)[::-1]

    def count_rescans(displacement_fn) -> int:
        codes = np.zeros((3000, 1), np.uint8)
        bounds = np.zeros((3000, 1), vector_codes._BOUNDS_DTYPE)
        rescans = [
            reassign_codes(
                vectors[:, None],
                history[i],
                displacement_fn(history[: i + 1]),
                codes,
                bounds,
            )
            for i in range(26)
        ]
        assert (codes == expected).all() and len(np.unique(bounds["other_stamp"])) > 10
        return np.sum(rescans)

    assert count_rescans(net_displacements) < count_rescans(compute_cumulative_drift)


def test_sample_embedding_codes_match_reference_kmeans(spark, tiny, tmp_path):
    rows = sorted(
        read_table(spark, tiny, "embeddings")
        .selectExpr("vec_id", "nullif(label, 3)", "embedding")
        .collect()
    )
    invalid_rows = [
        (-1, 1, None),
        (-2, 1, [None] * 64),
        (-3, None, [float("nan")] * 64),
        (-4, 1, [float("inf")] * 64),
    ]
    embeddings_df = create_df(
        spark, [*invalid_rows, *rows], "vec_id long, label int, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, history = fit_reference_kmeans(
        np.floor(256 * np.array([row[2] for row in rows])).astype(int), 16, 64, 2
    )
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[1]] += error
    digest = hashlib.sha256(
        ",".join(
            str(x)
            for codebook in history[-1]
            for centroid in codebook
            for x in centroid
        ).encode()
    )
    assert sorted(embedding_codes(spark, str(tmp_path)).collect()) == [
        (row[0], bytes(code).hex(), error, error_by_label[row[1]], digest.hexdigest())
        for row, code, error in zip(rows, codes.tolist(), errors)
    ]


def test_handles_edge_case_rows(spark):
    rows = [(None, [7, 7, 7]), (1, [5]), (1, [5]), (1, [2, 2, 2]), (2, []), (0, None)]
    quantized = quantize_vectors(
        with_clashing_columns(
            create_df(spark, rows, VECTORS_SCHEMA), "code", "error", "part"
        ),
        parts=2,
    )
    result = quantized.rows.collect()
    assert quantized.codebooks[0].tolist() == [[2, 2], [5, 0], [5, 0], [0, 0], [7, 7]]
    assert Counter(
        (row.vec_id, row.code.hex(), row.error) for row in result
    ) == Counter(
        [
            (None, "0404", 0),
            (1, "0101", 0),
            (1, "0101", 0),
            (1, "0000", 0),
            (2, "0301", 0),
        ]
    )
    assert_clashing_columns_preserved(result)
    empty_result = quantize_vectors(create_df(spark, [], VECTORS_SCHEMA))
    assert empty_result.rows.collect() == [] and empty_result.codebooks.size == 0
    with pytest.raises(ValueError, match="single bytes"):
        quantize_vectors(create_df(spark, rows, VECTORS_SCHEMA), entries=257)

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.hard_negatives import mine_hard_negatives
from holdfast.llm.jobs import training_triples
from holdfast.llm.range_tree import HIGHEST, LOWEST, RangeTree, ScoreWindows
from holdfast.llm.vectors import inner_products, with_integer_vectors
from holdfast.sources.tables import read_table
from tests.llm.documents import create_df, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, label string, vector array<long>"
EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<float>"


def find_triplets_brute_force(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor_vector in rows:
        if anchor_id % anchor_stride:
            continue
        candidates = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        candidates.sort(key=lambda candidate: (-candidate[0], candidate[1]))
        for positive_score, positive_id, _ in [
            candidate
            for candidate in candidates
            if candidate[2] == anchor_label and candidate[1] != anchor_id
        ][:5]:
            hard_negatives = [
                candidate
                for candidate in candidates
                if candidate[2] != anchor_label
                and 80 * positive_score <= 100 * candidate[0] <= 100 * positive_score
            ]
            triplets += [
                (
                    anchor_id,
                    positive_id,
                    index + 1,
                    negative[1],
                    positive_score,
                    negative[0],
                )
                for index, negative in enumerate(hard_negatives[:5])
            ]
    return sorted(triplets)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 25, "block_anchors": 30}])
def test_triplets_match_brute_force_with_ties_and_many_duplicate_vectors(spark, sizes):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (1500, 5)) * rng.integers(1, 4, (1500, 1))
    vectors[rng.random(1500) < 0.4], vectors[40] = vectors[0], 0
    labels = rng.choice(
        ["a", "b", "c", "rare"], 1500, p=[0.6, 0.3, 0.096, 0.004]
    ).tolist()
    labels[20], labels[60] = "rare", "alone"
    rows = list(zip(range(-100, 1400), labels, vectors.tolist()))
    triplets = mine_hard_negatives(
        create_df(spark, rows, VECTORS_SCHEMA), F.col("vec_id") % 20 == 0, **sizes
    ).collect()
    assert (
        sorted(triplets) == find_triplets_brute_force(rows, 20) and len(triplets) > 1000
    )


def test_sample_embedding_triplets_match_brute_force(spark, tiny):
    embeddings = read_table(spark, tiny, "embeddings")
    rows = [
        (row.vec_id, row.label, [int(256 * x // 1) for x in row.embedding])
        for row in embeddings.collect()
    ]
    triplets_df = training_triples(embeddings)
    assert (
        sorted(triplets_df.collect()) == find_triplets_brute_force(rows, 100)
        and not triplets_df.isEmpty()
    )
    assert triplets_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]


def test_handles_invalid_rows_duplicates_and_empty_inputs(spark):
    valid_rows = [
        (0, 1, [1.0, 0.0]),
        (1, 1, [1.0, 1.0]),
        (2, 2, [0.875]),
        (3, 1, []),
        (4, 2, [0.0, 9.0]),
        (5, 1, [-1.0]),
    ]
    invalid_rows = [
        (6, 2, [0.9, value])
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *invalid_rows,
        (2, 3, [1.0]),
        (None, 2, [1.0]),
        (7, None, [1.0]),
        (100, 1, None),
    ]
    embeddings = with_clashing_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA),
        "anchor",
        "shard",
        "score",
        "rank",
        "vector",
    )
    assert sorted(training_triples(embeddings).collect()) == [
        (0, 1, 1, 2, 65536, 57344),
        (0, 3, 1, 4, 0, 0),
    ]
    assert training_triples(embeddings.where("vec_id > 0")).collect() == []
    assert training_triples(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_quantization_rounds_components_down(spark):
    (row,) = with_integer_vectors(
        create_df(spark, [(1, 1, [-0.001, 0.001, -1.0, 0.5])], EMBEDDINGS_SCHEMA)
    ).collect()
    assert row.vector == [-1, 0, -256, 128]


def test_inner_products_are_exact_beyond_double_precision():
    vectors = np.array([[2**29 + 1, 3], [2**29 - 1, -5]])
    assert inner_products(vectors, vectors)[0].tolist() == [
        (2**29 + 1) ** 2 + 9,
        2**58 - 16,
    ]


@pytest.mark.parametrize(
    "window", [(LOWEST, HIGHEST), (0, 20_000), (-(10**7), -900_000)]
)
def test_range_tree_prunes_most_clustered_points_without_missing_matches(window):
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (60, 4))[
        rng.integers(60, size=6000)
    ] + rng.integers(9, size=(6000, 4))
    queries = points[:50]
    windows = ScoreWindows(*(np.full((50, 1), bound) for bound in window), 5)
    scored_count = RangeTree(points, leaf_size=32).search(
        queries, windows, lambda query, point: point % 3 > 0
    )
    expected = []
    for query, scores in enumerate(queries @ points.T):
        matches = [
            index
            for index in np.argsort(-scores, kind="stable")
            if index % 3 and window[0] <= scores[index] <= window[1]
        ]
        expected += [(query, 0, index, scores[index]) for index in matches[:5]]
    assert (
        list(zip(*windows.found())) == expected
        and expected
        and scored_count < 0.25 * len(queries) * len(points)
    )

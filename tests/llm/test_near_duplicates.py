import string
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from holdfast.llm import near_duplicates
from holdfast.llm.components import connected_components
from holdfast.llm.dart_minhash import compute_dart_signatures
from holdfast.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_words,
    with_clashing_columns,
    split_words,
)


def cluster_brute_force(texts: list[str | None]) -> list[int]:
    tokenized = [
        [
            word.strip(string.punctuation) or word
            for word in split_words((text or "").lower())
        ]
        for text in texts
    ]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_counts), 2):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if overlap and 5 * overlap >= 4 * (left.total() + right.total() - overlap):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


@pytest.mark.parametrize("tile_documents", [256, 4])
def test_classes_match_brute_force(spark, tile_documents):
    rng = Random(0)

    def apply_edits(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    original = generate_words(rng, 150)
    edit_chain = [generate_words(rng, 100)]
    long_doc = generate_words(rng, 8000)
    for _ in range(15):
        edit_chain.append(apply_edits(edit_chain[-1], 2))
    dissimilar_docs = [apply_edits(original, 5) for _ in range(12)]
    word_lists = [
        *(apply_edits(original, rng.randrange(4)) for _ in range(40)),
        *dissimilar_docs,
        *(apply_edits(doc, 1) for doc in dissimilar_docs),
    ]
    word_lists += [
        *edit_chain,
        long_doc,
        apply_edits(long_doc, 60),
        *(original[:60] + generate_words(rng, 40) for _ in range(20)),
    ]
    # Pairs exactly at the similarity threshold, just below it, and with the same shingles but different counts.
    at_threshold = generate_words(rng, 14)
    below_threshold = generate_words(rng, 13)
    word_lists += [
        at_threshold,
        at_threshold[:12],
        below_threshold,
        below_threshold[:11],
        ["la"] * 30,
        ["la"] * 90,
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        " ".join(original).upper(),
        ", ".join(below_threshold),
    ]
    rng.shuffle(texts)

    result = near_duplicate_classes(
        create_df(spark, enumerate(texts)), tile_documents=tile_documents
    )
    assert [row.class_id for row in sorted(result.collect())] == cluster_brute_force(
        texts
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A  b"),
        (8, None),
        (9, ""),
        (3, "c"),
    ]
    docs = with_clashing_columns(create_df(spark, rows), "class_id")
    class_rows = near_duplicate_classes(docs).collect()
    deduplicated_df = drop_near_duplicates(docs)
    assert Counter((row.doc_id, row.class_id) for row in class_rows) == Counter(
        [(None, None), (5, 5), (5, 5), (6, 5), (8, 8), (9, 8), (3, 3)]
    )
    assert deduplicated_df.columns == docs.columns and Counter(
        row.doc_id for row in deduplicated_df.collect()
    ) == Counter([None, 3, 5, 8])
    assert_clashing_columns_preserved(class_rows)
    assert near_duplicate_classes(create_df(spark, [])).collect() == []


def test_keeps_one_copy_of_each_text_when_ids_are_duplicated(spark):
    text_a, text_b = (" ".join(generate_words(Random(seed), 50)) for seed in (1, 2))
    docs = create_df(
        spark,
        [(1, text_a), (2, text_a), (2, text_b), (2, f"{text_b} more"), (3, text_b)],
    )
    assert sorted(
        (row.doc_id, row.text[:99]) for row in drop_near_duplicates(docs).collect()
    ) == [
        (1, text_a[:99]),
        (2, text_b[:99]),
    ]


def test_templated_pages_are_compared_only_when_sharing_rare_shingles(
    spark, monkeypatch
):
    rng = Random(3)
    captured_tiles = []
    original_links_in_tiles = near_duplicates._links_in_tiles
    template = generate_words(rng, 170)
    bodies = [generate_words(rng, 26) for _ in range(400)]
    texts = [
        " ".join([*template, *body])
        for body in [*bodies, *(body[:-1] for body in bodies[:20])]
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_links_in_tiles",
        lambda *args: captured_tiles.append(args[0]) or original_links_in_tiles(*args),
    )
    result = near_duplicate_classes(
        create_df(spark, enumerate(texts)), bands=3, band_size=1, tile_documents=4
    )
    assert [row.class_id for row in sorted(result.collect())] == [
        *range(400),
        *range(20),
    ]
    assert 0 < captured_tiles[-1].count() < 200


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 9), (4, 3000), (60, 3), (5000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(
    elements, heaviest
):
    rng, n_pairs = np.random.default_rng(elements), 60
    element_ids = np.tile(
        rng.integers(2**64, size=n_pairs * elements, dtype=np.uint64), 2
    )
    weights = rng.integers(1, heaviest + 1, size=(2, n_pairs, elements))
    left, right = np.split(
        compute_dart_signatures(
            element_ids, weights.ravel(), elements * np.arange(2 * n_pairs + 1), 128
        ),
        2,
    )
    similarity = weights.min(axis=0).sum(axis=1) / weights.max(axis=0).sum(axis=1)
    errors = (left == right).mean(axis=1) - similarity
    assert (
        abs(errors.mean()) < 0.02
        and abs(errors).max() < 0.18
        and len(np.unique(left)) == left.size
    )
    standalone_signatures = compute_dart_signatures(
        element_ids[:elements], weights[0, 0], np.array([0, 0, elements]), 128
    )
    assert (
        not standalone_signatures[0].any()
        and (standalone_signatures[1] == left[0]).all()
    )


def test_connected_components_of_long_paths(spark):
    rng = Random(0)
    paths = [rng.sample(range(100), 100), list(range(100, 160))]
    edges = [(max(pair), min(pair)) for path in paths for pair in pairwise(path)]
    components = connected_components(
        create_df(spark, edges, "node long, root long")
    ).collect()
    assert sorted(components) == [
        (node, 100 * (node > 100)) for node in range(1, 160) if node != 100
    ]

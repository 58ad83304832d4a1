from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.repeated_bytes import remove_repeated_bytes
from holdfast.llm.suffix_sort import (
    HASH_BASE,
    ByteComparator,
    HashComparator,
    sort_suffixes,
)
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_prose,
    with_clashing_columns,
)


def compute_removal_masks(texts: list[str | None], width: int) -> list[list[bool]]:
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    masks = [[False] * len(text) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                mask[start : start + width] = [True] * width
    return masks


@pytest.mark.parametrize(
    ("width", "bucket_suffixes"), [(200, 1 << 16), (200, 300), (5, 40)]
)
def test_removal_matches_brute_force(spark, width, bucket_suffixes):
    rng = Random(width)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 15_000)
    letters = "".join(rng.choices("ABCDEF", k=900))
    texts = [
        generate_prose(rng, rng.randrange(60)) + passage + generate_prose(rng, 9)
        for _ in range(40)
    ]
    texts += (
        [texts[0]] * 30
        + EDGE_CASE_TEXTS
        + [long_text, long_text[32_000:34_000], "é" * 150, "q" * (width + 1)]
    )
    # Repeats of exactly `width` bytes, of `width - 1` bytes, and one that occurs only across a document boundary.
    texts += [
        letters[:width],
        letters[:width],
        f"<{letters[300:][: width - 1]}>",
        letters[300:][: width - 1],
    ]
    texts += [letters[600:], letters[600:750], letters[750:], "y" * width]

    result = sorted(
        remove_repeated_bytes(
            create_df(spark, enumerate(texts)), width, bucket_suffixes
        ).collect()
    )
    for row, mask in zip(result, compute_removal_masks(texts, width), strict=True):
        data = (row.text or "").encode()
        runs = [
            [i for i, _ in run]
            for removed, run in groupby(enumerate(mask), lambda item: item[1])
            if removed
        ]
        assert row.removed_spans == [(run[0], run[-1] + 1) for run in runs]
        assert (row.n_bytes, row.n_removed) == (len(data), sum(mask))
        assert row.kept_bytes == bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "abcd-"),
        (5, "same"),
        (5, "same"),
        (7, "+abcd"),
        (7, "other"),
        (None, None),
    ]
    result = remove_repeated_bytes(
        with_clashing_columns(create_df(spark, rows), "n_bytes", "removed_spans"), 4
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, row.kept_bytes) for row in result
    ) == Counter(
        [
            (None, 5, b"-"),
            (5, 4, b""),
            (5, 4, b""),
            (7, 5, b"+"),
            (7, 5, b"other"),
            (None, 0, b""),
        ]
    )
    assert_clashing_columns_preserved(result)
    assert remove_repeated_bytes(create_df(spark, [])).collect() == []


# Base 1 reduces the hash to the sum of the bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(max_examples=60, deadline=None, database=None)
@given(
    st.text("ab", min_size=40, max_size=300),
    st.integers(1, 30),
    st.randoms(use_true_random=True),
)
def test_suffixes_are_sorted_even_if_hashes_collide(base, text, depth, random):
    starts = np.array(
        random.sample(range(len(text) - depth + 1), len(text) - depth + 1)
    )
    bucket_offsets = np.array(
        [0, *sorted(random.sample(range(1, len(starts)), 2)), len(starts)]
    )
    order, equals_next = sort_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, bucket_offsets, depth, base
    )
    for begin, end in pairwise(bucket_offsets):
        windows = [text[pos : pos + depth] for pos in order[begin:end]]
        assert sorted(order[begin:end]) == sorted(
            starts[begin:end]
        ) and windows == sorted(windows)
        assert [*equals_next, False][begin:end] == [
            *(left == right for left, right in pairwise(windows)),
            False,
        ]


def test_binary_search_on_hashes_finds_longest_common_extension():
    rng = np.random.default_rng(0)
    data = (rng.random(5000) < 0.01).astype(np.uint8)
    left, right = rng.integers(4800, size=(2, 2000))
    expected = ByteComparator(data, 200).extension(left, right)
    assert {0, 200} < set(expected) and (
        HashComparator(data, 200).extension(left, right) == expected
    ).all()

from collections import Counter
from random import Random

import numpy as np
import pytest

from holdfast.llm import count_min
from holdfast.llm.repeated_windows import remove_repeated_windows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def compute_retained_words(rows: list[tuple], width: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_indices.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return retained_words


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(20, 3000), (3, 1 << 20), (1, 50_000)]
)
def test_removal_matches_brute_force(spark, monkeypatch, configure, width, block_bytes):
    monkeypatch.setattr(count_min, "SHARD_CAPACITY", 9000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(width)
    passage = generate_prose(rng, 45)
    long_text = generate_prose(rng, 30_000)
    texts = [
        f"{generate_prose(rng, rng.randrange(60))} {passage}\t{generate_prose(rng, 9)}"
        for _ in range(40)
    ]
    texts += (
        [" ".join(rng.choices("ab", k=200)) for _ in range(10)]
        + [texts[0]] * 30
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        long_text,
        long_text[-500:],
        " ".join(split_words(passage)[: width - 1]),
        "x " * 100,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    result = remove_repeated_windows(
        create_df(spark, rows), width, block_bytes
    ).collect()
    assert {row.doc_id: row.kept_text for row in result} == {
        doc_id: " ".join(words)
        for doc_id, words in compute_retained_words(rows, width).items()
    }
    for row in result:
        words = split_words(row.text)
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(split_words(row.kept_text)),
        )
        for start, end in reversed(row.removed_spans):
            del words[start:end]
        assert words == split_words(row.kept_text)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (7, "a b d e"),
        (7, "f g a b"),
        (None, None),
    ]
    result = remove_repeated_windows(
        with_clashing_columns(create_df(spark, rows), "N_WORDS", "removed_spans"), 2
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.kept_text) for row in result
    ) == Counter(
        [
            (None, 3, ""),
            (5, 3, "a b c"),
            (5, 3, "a b c"),
            (7, 4, "d e"),
            (7, 4, "f g"),
            (None, 0, ""),
        ]
    )
    assert_clashing_columns_preserved(result)
    assert remove_repeated_windows(create_df(spark, [])).collect() == []


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    rng = np.random.default_rng(0)
    items = rng.integers(2**64, size=count_min.SHARD_CAPACITY, dtype=np.uint64)
    merged = count_min.SketchShard()
    for partition in [
        *np.array_split(items[500:], 4),
        items[500:1000],
        np.tile(items[:500], 256),
    ]:
        merged.merge(count_min.build_sparse_sketch(partition, 1)[1])
    estimates = merged.estimate(count_min.hash_to_addresses(items, 1).astype(np.int32))
    assert (estimates[:1000] == 2).all() and (estimates >= 1).all()
    assert 0 < np.mean(estimates[1000:] == 2) < 0.02

from collections import Counter
from random import Random

import pytest
import regex

from holdfast.llm import decontamination
from holdfast.llm.decontamination import mark_contaminated, with_item_fragments
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_words,
    generate_prose,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words_in(text: str | None) -> list[str]:
    spaced_text = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]\p{M}*",
        r" \g<0> ",
        (text or "").lower(),
    )
    return regex.findall(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*", spaced_text)


def find_leaks_brute_force(
    texts: list[str | None], benchmark: list[tuple], threshold: float = 0.8
) -> list[list[tuple]]:
    def build_shingles(words: list[str], width: int) -> set[tuple]:
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    items = [
        (item_id, build_shingles(words, min(len(words), 5)))
        for item_id, text in benchmark
        if (words := words_in(text))
    ]
    shingles_per_doc = (
        set().union(*(build_shingles(words, width) for width in range(1, 6)))
        for words in map(words_in, texts)
    )
    containment_scores = (
        [
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in items
        ]
        for doc_shingles in shingles_per_doc
    )
    return [
        [leak for leak in doc_scores if leak[1] >= threshold]
        for doc_scores in containment_scores
    ]


@pytest.mark.parametrize(
    ("threshold", "max_broadcast_bytes"), [(0.8, 1 << 20), (0.5, 0)]
)
def test_mark_contaminated_matches_brute_force(spark, threshold, max_broadcast_bytes):
    rng = Random(0)
    items = [
        generate_words(rng, size)
        for size in (4, 5, 6, 9, 14, 20, 21, 37, 70, 150, 600)
        for _ in range(3)
    ]
    items += [
        [*"which of the following is true".split(), *generate_words(rng, 12)]
        for _ in range(20)
    ]
    texts = [*EDGE_CASE_TEXTS, "Which of the following is true? " * 30]
    for words in items:
        edited = [word if rng.random() > 0.05 else "other" for word in words]
        for variant in (
            words,
            edited,
            words[: len(words) * 5 // 6],
            words[: len(words) * 3 // 5],
        ):
            texts.append(
                f"{generate_prose(rng, rng.randrange(80))}\n{', '.join(variant).upper()}! {generate_prose(rng, 20)}"
            )
    split_item = items[27]
    texts += [
        " ".join([*split_item[80:], generate_prose(rng, 20_000), *split_item[:80]]),
        " ".join(items[3]),
    ]
    benchmark = list(enumerate([*map(" ".join, items), None, ""]))

    result = mark_contaminated(
        create_df(spark, enumerate(texts)),
        create_df(spark, benchmark, BENCHMARK_SCHEMA),
        threshold=threshold,
        max_broadcast_bytes=max_broadcast_bytes,
    ).collect()
    assert (
        len(result) == len(texts)
        and 50 < sum(row.contaminated for row in result) < len(texts) - 20
    )
    for row, leaks in zip(
        sorted(result), find_leaks_brute_force(texts, benchmark, threshold)
    ):
        assert (row.leaks, row.contaminated) == (leaks, bool(leaks))
        assert row.containment == max(
            (containment for _, containment in leaks), default=0
        )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_detects_items_of_any_length_and_script(spark, max_broadcast_bytes):
    items = [
        "Quetzalcoatlus",
        "Tragic flaw",
        "Name the moons",
        "Who wrote Moby Dick?",
        "日本で一番高い山は何ですか？",
        "首都",
    ]
    items += ["เมืองหลวงของไทยคืออะไร", "Кто написал это?", "भारत की राजधानी", "?!"]
    contaminated = [f"A quiz:「{item.upper()}」and so on." for item in items[:-1]] + [
        f"問題は{items[4][:-1]}と聞いた",
        items[3],
    ]
    clean = [
        "Who wrote Moby Duck?",
        "A flaw, tragic or not",
        "Quetzalcoatluses",
        "日本で二番目に高い山",
        "भरत का रजधन",
        "?!",
    ]
    benchmark = list(enumerate(items))
    docs = create_df(spark, enumerate(contaminated + clean))
    result = mark_contaminated(
        docs,
        create_df(spark, benchmark, BENCHMARK_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    ).collect()
    assert [row.leaks for row in sorted(result)] == find_leaks_brute_force(
        contaminated + clean, benchmark
    )
    assert [len(row.leaks) for row in sorted(result)] == [1] * len(contaminated) + [
        0
    ] * len(clean)


def test_prefilters_hashes_when_benchmark_is_too_large_to_broadcast(spark):
    hashes = spark.range(500_000).selectExpr("id", "xxhash64(id) AS hash")
    filtered_df, _ = decontamination._prepare_join_sides(
        hashes, hashes.where("id < 50000").select("hash"), 50_000, small=False
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives < 1000


def test_detects_partial_items_by_line_fragments(spark):
    boilerplate, (first_line, *other_lines) = (
        "Choose the one best answer from those below.",
        generate_prose(Random(1), 41).split("\n"),
    )
    short_lines = generate_prose(Random(3), 9, per_line=3).split("\n")
    items = [
        (
            1,
            "\n".join(
                [
                    boilerplate,
                    short_lines[0],
                    first_line,
                    *short_lines[1:],
                    *other_lines,
                ]
            ),
        ),
        (2, f"{boilerplate}\n{generate_prose(Random(2), 20)}"),
    ]
    texts = [
        f"Before it {first_line}",
        other_lines[-1],
        "\n".join(short_lines[:2]),
        "\n".join(short_lines[1:]),
        f"Before it {boilerplate}",
        short_lines[0],
    ]
    result_df = mark_contaminated(
        create_df(spark, enumerate(texts)),
        with_item_fragments(create_df(spark, items, BENCHMARK_SCHEMA)),
    )
    assert [row.leaks for row in sorted(result_df.collect())] == [[(1, 1.0)]] * 4 + [
        [],
        [],
    ]


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    item = "one two three four five six"
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (1, "another text under the same id"),
        (None, None),
    ]
    docs = with_clashing_columns(create_df(spark, rows), "contaminated", "leaks")
    result = mark_contaminated(
        docs,
        create_df(
            spark, [(None, item), (3, item), (3, item), (3, None)], BENCHMARK_SCHEMA
        ),
    ).collect()
    assert Counter(
        (row.doc_id, row.contaminated, *(leak.item_id for leak in row.leaks))
        for row in result
    ) == Counter(
        [
            (None, True, None, 3),
            (1, True, None, 3),
            (1, True, None, 3),
            (1, False),
            (None, False),
        ]
    )
    assert_clashing_columns_preserved(result)
    assert [
        row.contaminated
        for row in mark_contaminated(
            docs, create_df(spark, [], BENCHMARK_SCHEMA)
        ).collect()
    ] == [False] * 5
    assert (
        mark_contaminated(
            create_df(spark, []), create_df(spark, [(1, item)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from holdfast.llm.line_templates import drop_template_lines, find_template_lines
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def find_dropped_lines_brute_force(
    texts: list[str | None], min_documents: int, spare_first: bool
) -> list[list[int]]:
    def parse_line(line: str) -> tuple:
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in split_words(line)
        ]
        return (len(masked), *masked[:2]), tuple(
            split_words(line) if set(masked) == {"<*>"} else masked
        )

    def build_template(group_key: tuple, tokens: tuple) -> tuple:
        counts = [support[group_key, pos, token] for pos, token in enumerate(tokens)]
        min_support = sorted(counts, reverse=True)[math.ceil(len(tokens) * 7 / 10) - 1]
        return tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(tokens, counts)
        )

    parsed_docs = [
        {
            i: parse_line(line)
            for i, line in enumerate((text or "").split("\n"))
            if split_words(line)
        }
        for text in texts
    ]
    support = Counter(
        (group_key, *indexed_token)
        for doc in parsed_docs
        for group_key, tokens in {*doc.values()}
        for indexed_token in enumerate(tokens)
    )
    doc_ids_by_template = defaultdict(set)
    for doc_id, doc in enumerate(parsed_docs):
        for parsed in doc.values():
            doc_ids_by_template[build_template(*parsed)].add(doc_id)
    affected_doc_ids = {
        template: sorted(ids)[spare_first:]
        for template, ids in doc_ids_by_template.items()
        if len(ids) >= min_documents
    }
    return [
        [
            i
            for i, parsed in doc.items()
            if doc_id in affected_doc_ids.get(build_template(*parsed), ())
        ]
        for doc_id, doc in enumerate(parsed_docs)
    ]


def test_variable_fields_become_wildcards(spark):
    rng, texts = Random(0), []
    for i in range(36):
        user, city = "abcdef"[i % 6], "uvwxyz"[i // 6]
        notice = f"Posted by {user} from {city} in the garden forum"
        texts.append(
            "\n".join(
                [f"Page {i} of 36", generate_prose(rng, 12), "", notice, f"{i} {i + 1}"]
            )
        )
    texts.append(
        "Posted by nobody that you would ever have met\n"
        + "Only here, but often.\n" * 50
    )
    docs = create_df(spark, enumerate(texts))
    assert Counter(
        (row.line, row.template, row.documents)
        for row in find_template_lines(docs).collect()
    ) == {
        (0, "Page <*> of <*>", 36): 36,
        (3, "Posted by <*> from <*> in the garden forum", 36): 36,
    }
    first, *others, last = sorted(drop_template_lines(docs).collect())
    assert (first.text, last.text) == (texts[0], texts[-1])
    for row in others:
        lines = texts[row.doc_id].split("\n")
        assert (row.text, row.n_lines, row.dropped_lines) == (
            f"{lines[1]}\n\n{lines[4]}",
            5,
            [0, 3],
        )


@pytest.mark.parametrize("spare_first", [True, False])
def test_dropped_lines_match_brute_force(spark, spare_first):
    rng = Random(1)

    def generate_line() -> str:
        return " ".join(
            rng.choices(
                ["a", "b", "c", "d", "7", "x@y"], [9, 4, 2, 1, 1, 1], k=rng.randrange(9)
            )
        )

    texts = [
        "\n".join(generate_line() for _ in range(8)) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 4
    texts.append(generate_prose(rng, 20_000, per_line=2) + "\na a")
    result = sorted(
        drop_template_lines(
            create_df(spark, enumerate(texts)), spare_first, min_documents=3
        ).collect()
    )
    assert [row.dropped_lines for row in result] == find_dropped_lines_brute_force(
        texts, 3, spare_first
    )
    for row, text in zip(result, texts):
        expected_text = text and "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if i not in row.dropped_lines
        )
        assert row.text == expected_text


def test_text_is_unchanged_when_removal_exceeds_max_share(spark):
    texts = [
        "shared line\nfirst",
        "shared line\nlittle",
        "shared line\nand much more of its own",
    ]
    result = sorted(
        drop_template_lines(
            create_df(spark, enumerate(texts)), max_share=0.5, min_documents=2
        ).collect()
    )
    assert [(row.text, row.dropped_lines) for row in result] == [
        (texts[0], []),
        (texts[1], []),
        (texts[2][12:], [0]),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb"),
        (5, "a\nc"),
        (5, "a\nc"),
        (7, "a\nd"),
        (7, "e\na"),
        (None, None),
    ]
    docs = with_clashing_columns(create_df(spark, rows), "n_lines", "dropped_lines")
    result = drop_template_lines(docs, min_documents=2).collect()
    assert Counter((row.doc_id, row.n_lines, row.text) for row in result) == Counter(
        [
            (None, 2, "b"),
            (5, 2, "a\nc"),
            (5, 2, "a\nc"),
            (7, 2, "d"),
            (7, 2, "e"),
            (None, 0, None),
        ]
    )
    assert_clashing_columns_preserved(result)
    assert drop_template_lines(create_df(spark, [])).collect() == []

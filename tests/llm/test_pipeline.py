from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm import jobs
from holdfast.llm.chunks import resolve_tokenizer_path
from holdfast.llm.corpus import stage
from tests.llm.documents import (
    create_df,
    generate_words,
    generate_prose,
    with_clashing_columns,
)

TEXTS = {
    name: generate_prose(Random(name), 60)
    for name in ("twice", "one", "other", "nameless", "leak")
}
TEXTS |= {"null": None, "empty": "", "long": generate_prose(Random(0), 40_000)}
EDGE_CASE_ROWS = [
    (1, "twice"),
    (1, "twice"),
    (2, "one"),
    (2, "other"),
    (2, "leak"),
    (None, "nameless"),
]
EDGE_CASE_ROWS += [(3, "null"), (4, "empty"), (5, "long")]


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng, data_dir = Random(0), str(tmp_path)
    clean_texts = [generate_prose(rng, 120) for _ in range(30)]
    benchmark_text = generate_prose(rng, 30)
    low_quality_texts = [" | ".join(generate_words(rng, 40)) for _ in range(15)]
    texts = [
        f"{text}\nVisitor number {i} of this page."
        for i, text in enumerate(clean_texts)
    ]
    texts += [
        *low_quality_texts,
        None,
        "too short",
        f"{clean_texts[4]} Indeed.",
        f"{generate_prose(rng, 50)}\n{benchmark_text}",
    ]
    docs = with_clashing_columns(
        create_df(spark, enumerate(texts)),
        "kept",
        "contaminated",
        "n_lines",
        "class_id",
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(45)]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )

    expected_ids_by_stage = [
        [*range(30), 47, 48],
        [*range(30), 47, 48],
        [*range(30), 48],
        [*range(30)],
    ]
    for (_, stage_fn), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        filtered_df = stage(stage_fn(spark, docs, data_dir))
        assert (
            filtered_df.dtypes == docs.dtypes
            and sorted(row.doc_id for row in filtered_df.collect()) == expected_ids
        )
        docs = filtered_df
    expected_texts = [texts[0], *clean_texts[1:]]
    assert [(row.text, row.n_chars, row.kept) for row in sorted(docs.collect())] == [
        (x, len(x), "mine") for x in expected_texts
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    encoded = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [np.frombuffer(row.packed_ids, "<u4").tolist() for row in encoded] == [
        tokenizer.encode(x).ids for x in expected_texts
    ]
    assert all(
        stage_fn(spark, docs.limit(0), data_dir).isEmpty()
        for _, stage_fn in corpus_pipeline.STAGES
    )


def test_deduplication_keeps_one_intact_copy_and_no_fragments(spark):
    rng = Random(1)
    original = generate_prose(rng, 240)
    words = original.split(" ")
    notice = "\nAll rights are reserved."
    near_duplicates = [
        " ".join([*words[:i], "edited", "here", *words[i:]])
        for i in rng.sample(range(len(words)), 29)
    ]
    pages = [generate_prose(rng, size) for size in [*[30] * 10, 19]]
    docs = create_df(
        spark,
        enumerate([original, *near_duplicates, *(page + notice for page in pages)]),
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each(
        spark, stage(corpus_pipeline.drop_recurring_lines(spark, docs, "")), ""
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        original,
        pages[0] + notice,
        *pages[1:-1],
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [(3, "null"), (4, "empty")]),
        ("line_dedup", []),
        ("near_dedup", [(1, "twice"), (4, "empty")]),
        ("decontamination", [(2, "leak")]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, tmp_path, name, dropped):
    docs = with_clashing_columns(
        create_df(spark, [(doc_id, TEXTS[key]) for doc_id, key in EDGE_CASE_ROWS]),
        "kept",
        "rows",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [(None, 1), (1, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_df(
        spark, [(None, TEXTS["leak"]), (1, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    key_by_text = dict(map(reversed, TEXTS.items()))
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(
        (row.doc_id, key_by_text[row.text]) for row in filtered_df.collect()
    ) == Counter(EDGE_CASE_ROWS) - Counter(dropped)


def test_encode_stage_handles_edge_case_rows(spark):
    rows = [(doc_id, TEXTS[key]) for doc_id, key in EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    encoded = corpus_pipeline.encode(
        spark, with_clashing_columns(create_df(spark, rows), "n_tokens"), ""
    ).collect()
    expected = Counter(
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.n_tokens) for row in encoded) == expected

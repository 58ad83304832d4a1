import hashlib
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm import jobs
from holdfast.llm.chat import format_conversations, summarize_segments
from holdfast.llm.chunks import resolve_tokenizer_path
from holdfast.llm.corpus import collect_labelled_sample
from holdfast.sources.tables import read_table
from tests.llm.documents import create_df
from tests.llm.test_decontamination import find_leaks_brute_force
from tests.llm.test_line_templates import find_dropped_lines_brute_force
from tests.llm.test_near_duplicates import cluster_brute_force
from tests.llm.test_repeated_bytes import compute_removal_masks
from tests.llm.test_repeated_windows import compute_retained_words


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, tiny) -> list[tuple]:
    return sorted(
        read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )


def test_deduplicated_samples_match_brute_force(spark, tiny, texts):
    expected = [
        sha256(" ".join(words).encode())
        for words in compute_retained_words(texts, 20).values()
    ]
    assert [
        row.kept_sha256 for row in sorted(jobs.repeated_passages(spark, tiny).collect())
    ] == expected
    texts_with_masks = zip(
        texts, compute_removal_masks([text for _, text in texts], 200)
    )
    retained_bytes = [
        bytes(byte for byte, is_removed in zip(text.encode(), mask) if not is_removed)
        for (_, text), mask in texts_with_masks
    ]
    assert [
        row.kept_sha256 for row in sorted(jobs.repeated_strings(spark, tiny).collect())
    ] == list(map(sha256, retained_bytes))


def test_sample_leaks_duplicate_clusters_and_dropped_lines_match_brute_force(
    spark, tiny, texts
):
    doc_ids, doc_texts = zip(*texts)
    leaks = find_leaks_brute_force(
        doc_texts,
        read_table(spark, tiny, "benchmark").select("item_id", "text").collect(),
    )
    assert [
        row.n_items for row in sorted(jobs.benchmark_leaks(spark, tiny).collect())
    ] == list(map(len, leaks))
    clusters = [
        (doc_id, doc_ids[root_index], doc_id == doc_ids[root_index])
        for doc_id, root_index in zip(doc_ids, cluster_brute_force(doc_texts))
    ]
    assert sorted(jobs.duplicate_classes(spark, tiny).collect()) == clusters
    dropped_lines = find_dropped_lines_brute_force(doc_texts, 10, spare_first=True)
    assert [
        row.n_dropped for row in sorted(jobs.template_free_texts(spark, tiny).collect())
    ] == list(map(len, dropped_lines))
    assert any(leaks) and not all(is_retained for *_, is_retained in clusters)


def test_sample_conversations_round_trip(spark, tiny):
    turns = read_table(spark, tiny, "conversations")
    transcripts = defaultdict(str)
    for row in turns.orderBy("conv_id", "turn").collect():
        transcripts[row.conv_id] += f"{row.role}\n{row.text or ''}\n"
    digests = summarize_segments(format_conversations(turns)).select(
        "conv_id", "turns_sha256"
    )
    assert dict(digests.collect()) == {
        conv_id: sha256(text.encode()) for conv_id, text in transcripts.items()
    }


def test_encoded_samples_match_reference_tokenizer(spark, tiny, texts):
    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE))
    ids = [np.array([*reference.encode(text).ids, 2], "<u4") for _, text in texts]
    expected = zip(
        accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert [
        row[1:] for row in sorted(jobs.stored_tokens(spark, tiny).collect())
    ] == list(expected)

    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    ids = [reference.encode(text).ids for _, text in texts]
    expected = [
        (
            len(token_ids),
            sha256(np.array(token_ids, "<u4")),
            sha256(reference.decode(token_ids).encode()),
        )
        for token_ids in ids
    ]
    assert [
        row[1:] for row in sorted(jobs.token_round_trips(spark, tiny).collect())
    ] == expected


def test_classifiers_are_accurate_on_held_out_samples(spark, small):
    labels = read_table(spark, small, "labels").where(jobs.held_out())
    toxicity_rows = jobs.toxicity_scores(spark, small).join(labels, "doc_id").collect()
    assert all(
        row.held_out and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        for row in toxicity_rows
    )
    assert np.mean([row.predicted for row in toxicity_rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in toxicity_rows if not row.toxic]) < 0.02
    quality_rows = (
        jobs.quality_verdicts(spark, small)
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in quality_rows]) > 0.97


def test_labelled_sample_is_bounded_and_independent_of_doc_ids(spark):
    texts = [f"text {index:03d}" for index in range(100)]
    samples = []
    for id_offset in (0, 1000):
        docs = create_df(spark, enumerate([*texts, *texts, "x" * 500, None], id_offset))
        labels = create_df(
            spark,
            [(id_offset + index, int(index % 100 < 3)) for index in range(202)],
            "doc_id long, label int",
        )
        samples.append(
            collect_labelled_sample(
                docs, labels, max_texts=10, max_bytes=60
            ).to_pylist()
        )
    assert (
        samples[0] == samples[1]
        and sorted(row["label"] for row in samples[0]) == [0] * 7 + [1] * 3
    )


def test_conflicting_labels_resolve_to_positive(spark):
    docs = create_df(spark, enumerate(["both", "both", "zero"]))
    labels = [(0, 0), (1, 1), (2, 0), (2, 7)]
    sample = collect_labelled_sample(
        docs, create_df(spark, labels, "doc_id long, label int"), 10, 100
    )
    assert dict(zip(*sample.to_pydict().values())) == {"both": 1, "zero": 0}

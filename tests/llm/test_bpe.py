import json
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import batches
from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from holdfast.llm.chunks import (
    supports_chunking,
    read_tokenizer,
    resolve_tokenizer_path,
)
from holdfast.llm.jobs import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from holdfast.llm.merges import MergeRules
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_prose,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"aab.,'s1 \n\t  \u0085\x1ćéΣ!<|",
    "'ll",
    "<|endoftext|>",
    "the",
    "  ",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def both(path) -> tuple[BpeCodec, Tokenizer]:
    return BpeCodec(path), Tokenizer.from_file(path)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        max_size=8,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    codec, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_documents_round_trip_across_slices(spark, monkeypatch, path, both):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    monkeypatch.setattr(batches, "MAX_MEMO_BYTES", 20_000)
    rng, reference = Random(0), both[1]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 200) for _ in range(20)),
        generate_prose(rng, 30_000),
    ]
    texts.append("".join(rng.choices("etaoinshr", k=5000)))
    docs = with_clashing_columns(
        create_df(spark, [(None, text) for text in texts] + [(1, "twice")] * 2),
        "ids",
        "decoded",
    )
    result = decode_documents(encode_documents(docs, path), path).collect()
    packed_rows = round_trip_documents(docs, path).collect()
    assert len(result) == len(texts) + 2
    for row, packed_row in zip(result, packed_rows, strict=True):
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert (
            row.decoded
            == packed_row.decoded
            == reference.decode(row.ids, skip_special_tokens=False)
        )
        assert packed_row.packed_ids == np.array(row.ids, "<u4").tobytes()
    assert_clashing_columns_preserved(result)
    assert round_trip_documents(create_df(spark, []), path).collect() == []


def test_decoding_null_unknown_and_partial_ids_matches_reference_tokenizer(both):
    codec, reference = both
    ids = pa.array([None, [64, None, -3, 10**6, 65], [160]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [
        "",
        reference.decode([64, 65]),
        reference.decode([160]),
    ]


def apply_reference_merges(rules: list[tuple], word: list[int]) -> list[int]:
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], rules[rank][2], *word[index + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(25))
def test_compatibility_check_passes_iff_proposal_is_correct(seed):
    rng, pairs = Random(seed), {}
    while len(pairs) < 12:
        pairs.setdefault(
            (rng.randrange(2 + len(pairs)), rng.randrange(2 + len(pairs))),
            2 + len(pairs),
        )
    rules = [(*pair, merged_id) for pair, merged_id in pairs.items()]
    words = [
        rng.choices((0, 1), k=rng.choice([1, 2, 3, 5, 8, 20, 90])) for _ in range(200)
    ]
    expected = [apply_reference_merges(rules, word) for word in words]
    merges = MergeRules(rules, 14)
    flattened_words = (
        np.concatenate(words),
        lengths_to_offsets(np.array([len(word) for word in words])),
    )

    tokens, offsets = merges.encode(*flattened_words)
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == expected
    proposed_tokens, word_indices = merges.propose(*flattened_words)
    for word_index, expected_tokens in enumerate(expected):
        proposal = proposed_tokens[word_indices == word_index]
        assert merges.compatible(proposal[:-1], proposal[1:]).all() == (
            proposal.tolist() == expected_tokens
        )


def test_unsupported_tokenizer_options_disable_chunking_or_raise(tmp_path):
    config = read_tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    modified_path = tmp_path / "changed.json"
    assert supports_chunking(config) and supports_chunking(
        read_tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_path.write_text(json.dumps(config))
    assert not supports_chunking(config)
    expected = Tokenizer.from_file(str(modified_path)).encode("a.b\nc").ids
    assert BpeCodec(str(modified_path)).encode(
        pa.array(["a.b\nc", ""])
    ).to_pylist() == [expected, []]

    config["model"]["dropout"] = 0.1
    modified_path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(str(modified_path))

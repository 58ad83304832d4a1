from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm import token_files
from holdfast.llm.chunks import resolve_tokenizer_path
from holdfast.llm.jobs import BYTE_TOKENIZER_FILE
from holdfast.llm.token_files import read_token_files, write_token_files
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    with_clashing_columns,
)


@pytest.mark.parametrize(("end_id", "kind"), [(2, "<u2"), (70_000, "<u4")])
def test_writes_all_token_ids_in_document_order(
    spark, tmp_path, configure, monkeypatch, end_id, kind
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", 500)
    rng = Random(0)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    output_dir = tmp_path / "token files %20"
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 100) for _ in range(60)),
        generate_prose(rng, 20_000),
    ]
    rows = sorted(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [rows[-1], (None, "no id")]
    docs = with_clashing_columns(
        create_df(spark, rng.sample(rows, len(rows))), "n_tokens"
    )
    manifest = sorted(
        write_token_files(docs, str(output_dir), tokenizer_path, end_id).collect()
    )
    # Simulate an orphaned shard file left by a lost executor.
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"\xff" * 7)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in stored_rows
    ] == expected

    assert len(manifest) > 3
    all_token_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{shard.name}.tokens", kind, "r")
            for shard in manifest
        ]
    )
    assert [
        all_token_ids[row.start : row.start + row.n_tokens].tolist()
        for row in stored_rows
    ] == [ids for _, ids in expected]
    starts = [
        shard.base + np.fromfile(output_dir / f"{shard.name}.offsets", "<u8")[:-1]
        for shard in manifest
    ]
    assert np.concatenate(starts).tolist() == [row.start for row in stored_rows]
    assert len(all_token_ids) == sum(len(ids) for _, ids in expected)


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        create_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    assert (
        write_token_files(*args).collect()
        == read_token_files(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)

"""Encode and decode documents with a byte-level BPE vocabulary.

Token ids and decoded texts match the ``tokenizers`` library without added special tokens, truncation or padding.
That library is only used for normalization and pre-tokenization; :mod:`holdfast.llm.merges` applies the merges.
Rows are processed independently, so null and duplicate ids need no special handling and there is no shuffle.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.batches import list_offsets, to_list_array
from holdfast.llm.chunks import ChunkedEncoder, supports_chunking, read_tokenizer
from holdfast.llm.corpus import with_computed_columns
from holdfast.llm.merges import MergeRules
from holdfast.llm.text import to_binary_array

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - _PRINTABLE_BYTES)
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
# Between pre-tokenization and merging, each added token is a one-character placeholder, starting at this code point.
_FIRST_PLACEHOLDER = 0x200


class BpeCodec:
    """Encoder and decoder for one tokenizer file. It is serialized with tasks; the vocabulary bounds its size."""

    def __init__(self, path: str):
        config = read_tokenizer(path)
        _require_byte_level_bpe(config)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"] | added_tokens
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        vocab_size = max(vocab.values()) + 1
        self.merges = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            vocab_size,
        )

        # Initial token id of each character: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, _FIRST_PLACEHOLDER + len(added_tokens)), np.int64)
        for char in _CHAR_TO_BYTE:
            self._symbols[:, ord(char)] = (
                vocab[char],
                vocab[char + (model["end_of_word_suffix"] or "")],
            )
        self._symbols[:, _FIRST_PLACEHOLDER:] = list(added_tokens.values())
        self._stand_ins = {
            content: chr(_FIRST_PLACEHOLDER + i)
            for i, content in enumerate(added_tokens)
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_token_pattern or '(?!)'})")

        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.encode = ChunkedEncoder(self._encode_chunks, supports_chunking(config))

        self._decodes_bytes = config["decoder"] is not None
        bytes_by_id = {
            token_id: self._spelling(token) for token, token_id in vocab.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(vocab_size + 1)), pa.binary()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = list_offsets(ids)
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(offsets, tokens), b"" if self._decodes_bytes else b" "
        )
        return pa.array(
            [text_bytes.decode(errors="replace") for text_bytes in joined.to_pylist()],
            pa.string(),
        )

    def _spelling(self, token: str) -> bytes:
        if self._decodes_bytes and all(char in _CHAR_TO_BYTE for char in token):
            return bytes(map(_CHAR_TO_BYTE.get, token))
        return token.encode()

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        pre_tokenize = self._splitter.pre_tokenize_str
        words = []
        chunk_offsets = [0]
        for chunk in chunks:
            for part in self._added.split(chunk):
                words += self._stand_ins.get(part) or [
                    word for word, _ in pre_tokenize(normalize(part))
                ]
            chunk_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self._symbols[0, code_points]
        symbols[word_offsets[1:] - 1] = self._symbols[
            1, code_points[word_offsets[1:] - 1]
        ]
        token_ids, token_offsets = self.merges.encode(symbols, word_offsets)
        return to_list_array(token_offsets[chunk_offsets], token_ids.astype(np.int32))


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("the tokenizer is no byte-level BPE")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    added_token_flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    unsupported += [
        name
        for name in added_token_flags
        if any(token[name] for token in config["added_tokens"])
    ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text. Null and empty texts have no tokens.

    A special token's string inside a text is encoded as that token. Rows are processed independently of their ids,
    and empty input produces empty output. A very long text is encoded by a single task without truncation, using
    memory proportional to its length.
    """
    codec = BpeCodec(tokenizer_path)
    return with_computed_columns(
        docs, lambda texts: [codec.encode(texts)], "ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens. Null lists decode to empty strings.

    If the tokenizer has no decoder, tokens are joined with spaces.
    """
    codec = BpeCodec(tokenizer_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    return encoded_df.withColumn("decoded", decode("ids"))


def round_trip_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids`` (little-endian uint32) and ``decoded``."""
    codec = BpeCodec(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        id_bytes = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
        return [to_binary_array(id_bytes, 4 * list_offsets(ids)), codec.decode(ids)]

    return with_computed_columns(
        docs, encode_and_decode, "packed_ids binary, decoded string"
    )

"""Tokenize text in chunks, encoding each distinct chunk only once.

The supported tokenizers always end a token where whitespace follows a visible character, and where a period or
comma follows a letter, and tokenization after such a boundary is independent of the preceding text. Texts are split
into *chunks* at these boundaries. Most chunks repeat, so a task encodes only new ones and reads the rest from a cache.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import MemoizedColumnFunction, to_list_array, factorize
from holdfast.llm.text import to_binary_array, flatten_bytes

# Normalizer and pre-tokenizer steps that are safe for chunking: byte-level splitting and lowercased word splitting.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHUNK_SAFE_SPLITTERS = [
    _BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_CHUNK_SAFE_STEPS = [
    _BYTE_LEVEL,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer config with truncation and padding disabled. Tasks receive it, so they don't need the file."""
    return json.loads(Path(path).read_bytes()) | {"truncation": None, "padding": None}


def supports_chunking(tokenizer: dict) -> bool:
    """Return whether the tokenizer produces the same token ids for a text as for its chunks."""
    steps = []
    for component, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := tokenizer.get(component):
            steps += step.get(steps_key, [step])

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    def is_chunk_safe(token: dict) -> bool:
        is_plain = not (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
        )
        return (
            is_plain
            and len(_find_chunk_offsets(*flatten_bytes(pa.array([token["content"]]))))
            == 2
        )

    return (
        any(matches_any(step, _CHUNK_SAFE_SPLITTERS) for step in steps)
        and all(
            matches_any(step, _CHUNK_SAFE_SPLITTERS + _CHUNK_SAFE_STEPS)
            for step in steps
        )
        and all(map(is_chunk_safe, tokenizer["added_tokens"]))
    )


def _find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk offsets. The checks are conservative, since a missed boundary only makes a chunk longer."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Two-byte characters from U+00C0 upward are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkedEncoder:
    """Encode a text column into lists of token ids, using a function that encodes a list of strings."""

    def __init__(self, encode: Callable[[list[str]], pa.Array], use_chunking: bool):
        self._cut = use_chunking
        self._encode = MemoizedColumnFunction(
            lambda chunks: encode(
                [
                    chunk.decode(errors="replace")
                    for chunk in chunks.to_numpy(zero_copy_only=False)
                ]
            )
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        chunk_offsets = (
            _find_chunk_offsets(data, offsets) if self._cut else np.unique(offsets)
        )
        codes, unique_chunks = factorize(to_binary_array(data, chunk_offsets))
        token_ids = self._encode(unique_chunks).take(codes)
        return to_list_array(
            token_ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
            token_ids.values,
        )

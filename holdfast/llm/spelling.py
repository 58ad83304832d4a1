"""Sentence and word tokenization with NFKC normalization, case folding and punctuation removal."""

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from holdfast.llm.text import UNSPACED_SCRIPT_RANGES

# Longer runs of letters are probably concatenated words and are tokenized one character at a time.
MAX_WORD_LENGTH = 32

_OTHER, _SPACE, _STOP, _BREAK, _LETTER, _SINGLE = range(6)


class Spelling(NamedTuple):
    """Tokenized sentences or windows: flat code points, word offsets into ``letters``, row offsets into ``words``."""

    letters: np.ndarray
    words: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, strings: Iterable[str]) -> "Spelling":
        """Build one row per string. Strings must be non-empty, with words separated by single spaces."""
        code_points = _to_code_points("\n".join([*strings, ""]))
        is_separator = (code_points == ord(" ")) | (code_points == ord("\n"))
        word_ends = np.flatnonzero(is_separator)
        row_ends = np.flatnonzero(code_points[word_ends] == ord("\n")) + 1
        return cls(
            code_points[~is_separator],
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.append(0, row_ends),
        )

    def strings(self) -> list[str]:
        """Return each row as a string of space-separated words."""
        separators = np.full(len(self.words), ord(" "))
        separators[self.rows] = ord("\n")
        return (
            np.insert(self.letters, self.words[1:], separators[1:])
            .tobytes()
            .decode("utf-32-le")
            .split("\n")[:-1]
        )

    def runs(self, starts: np.ndarray, counts: np.ndarray) -> "Spelling":
        """Return one row per run of ``counts[i]`` consecutive words beginning at ``starts[i]``."""
        word_idx = concat_ranges(starts, counts)
        lengths = self.words[word_idx + 1] - self.words[word_idx]
        return Spelling(
            self.letters[concat_ranges(self.words[word_idx], lengths)],
            lengths_to_offsets(lengths),
            lengths_to_offsets(counts),
        )

    def part(self, start: int, end: int) -> "Spelling":
        """Slice the words from ``start`` to ``end`` (exclusive), preserving row boundaries."""
        word_offsets = self.words[start : end + 1]
        inner_row_offsets = (
            self.rows[
                slice(
                    *self.rows.searchsorted([start + 1, start + len(word_offsets) - 1])
                )
            ]
            - start
        )
        return Spelling(
            self.letters[word_offsets[0] : word_offsets[-1]],
            word_offsets - word_offsets[0],
            np.r_[0, inner_row_offsets, len(word_offsets) - 1],
        )


def split_sentences(texts: pa.Array) -> tuple[Spelling, np.ndarray]:
    """Return the tokenized sentences that contain a word, and the offsets grouping them by text.

    Words are runs of letters and digits; in scripts written without spaces, each character is a word. A sentence ends
    at a line break, or at terminal punctuation preceded by two letters and followed by whitespace.
    """
    decoded = (
        (text or b"").decode(errors="ignore")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() + "\n" for text in decoded
    ]
    code_points = _to_code_points("".join(normalized))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    class_lookup[class_lookup > 0] = [
        _kind(code_point) for code_point in np.flatnonzero(class_lookup)
    ]
    char_classes = class_lookup[code_points]

    letter_positions = np.flatnonzero(char_classes >= _LETTER)
    continues_word = np.append(
        False, (char_classes[1:] == _LETTER) & (char_classes[:-1] == _LETTER)
    )
    word_lengths = np.diff(
        np.flatnonzero(~continues_word[letter_positions]), append=len(letter_positions)
    )
    word_starts = np.flatnonzero(
        ~continues_word[letter_positions]
        | np.repeat(word_lengths > MAX_WORD_LENGTH, word_lengths)
    )

    is_sentence_end = char_classes == _BREAK
    is_sentence_end[1:-1] |= (
        continues_word[:-2]
        & (char_classes[1:-1] == _STOP)
        & (char_classes[2:] == _SPACE)
    )
    row_offsets = run_offsets(
        np.flatnonzero(is_sentence_end).searchsorted(letter_positions[word_starts])
    )
    text_offsets = letter_positions[word_starts[row_offsets[:-1]]].searchsorted(
        lengths_to_offsets(np.fromiter(map(len, normalized), np.int64))
    )
    return (
        Spelling(
            code_points[letter_positions],
            np.append(word_starts, len(letter_positions)),
            row_offsets,
        ),
        text_offsets,
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _kind(code_point: int) -> int:
    character = chr(code_point)
    if unicodedata.category(character)[0] in "LNM":
        return (
            _SINGLE
            if any(
                first <= code_point <= last for first, last in UNSPACED_SCRIPT_RANGES
            )
            else _LETTER
        )
    if character in "\n。":
        return _BREAK
    return _STOP if character in ".!?" else _SPACE if character.isspace() else _OTHER

"""Gap-weighted subsequence kernel (Lodhi et al., 2002) over word windows within sentences.

A window is one or more consecutive words. Its features are short character subsequences, which may cross word
boundaries and may include the space before or after a word. An occurrence is down-weighted for each character it
skips, so inserting a character weakens a feature without removing it, and inserting a space only adds features.
The kernel is the cosine similarity of two such feature vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from holdfast.llm.batches import factorize
from holdfast.llm.spelling import Spelling

_NUM_CODE_POINTS = 0x110001
_ROWS_PER_BATCH = 512
_WORDS_PER_STEP = 2048
_MAX_TABLE_CELLS = 1 << 22
# Screening accumulates in float32, so its threshold must allow for rounding error.
_TOLERANCE = 1e-3


class SubsequenceOccurrences(NamedTuple):
    """Occurrences of equal span, with one row per gap pattern. Occurrences in a column share both endpoints."""

    weight: float
    middles: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of ``length`` that skip up to ``max_skipped`` characters, weighted by ``decay`` per skip.

    A sentence's windows are its single words and all runs of words with at most ``window_letters`` characters.
    """

    length: int = 4
    max_skipped: int = 3
    decay: float = 0.9
    window_letters: int = 20

    @property
    def widest(self) -> int:
        """The maximum span of an occurrence, in characters."""
        return self.length + self.max_skipped

    def window_counts(self, spelling: Spelling) -> np.ndarray:
        """Return the number of windows that start at each word."""
        max_ends = (
            spelling.words.searchsorted(
                spelling.words[:-1] + self.window_letters, "right"
            )
            - 1
        )
        ends = np.minimum(
            max_ends, np.repeat(spelling.rows[1:], np.diff(spelling.rows))
        )
        return np.maximum(ends - np.arange(len(ends)), 1)

    def occurrences(
        self, chars: np.ndarray, word_offsets: np.ndarray, base: int = _NUM_CODE_POINTS
    ) -> Iterator[SubsequenceOccurrences]:
        """Yield all subsequences, encoded as integers with one digit in ``base`` per character. A space is digit 0."""
        word_idx = offsets_to_row_indices(word_offsets)
        n_chars = len(chars)
        # Pad both sides so a subsequence can have a space before the first character or after the last.
        place_values = np.outer(
            np.power(base, range(self.length))[::-1],
            np.pad(chars, (1, self.widest)).astype(np.int64),
        )
        # Positions of the inner characters, ordered so that patterns fitting the shortest spans come first.
        patterns = sorted(
            combinations(range(1, self.widest - 1), self.length - 2),
            key=lambda positions: positions[::-1],
        )
        middles = np.zeros((len(patterns), n_chars + 1), np.int64)
        for pattern_codes, positions in zip(middles, patterns):
            for digit_values, pos in zip(place_values[1:], positions):
                pattern_codes += digit_values[pos : pos + n_chars + 1]
        boundary_middles = middles.take(word_offsets, axis=1)
        for span in range(self.length - 1, min(self.widest, n_chars + 1)):
            weight = self.decay ** (span + 1 - self.length)
            span_middles = middles[: comb(span - 1, self.length - 2)]
            heads = place_values[0]
            tails = place_values[-1, span:]
            size = n_chars + 1 - span
            starts = word_offsets[word_offsets < size]
            ends = word_offsets[word_offsets >= span] + 1 - span
            # Three cases: no space, a leading space, and a trailing space.
            yield SubsequenceOccurrences(
                weight,
                span_middles[:, 1:size],
                heads[1:size] + tails[1:size],
                word_idx[:-span],
                word_idx[span:],
            )
            leading_middles = boundary_middles[: len(span_middles), : len(starts)]
            yield SubsequenceOccurrences(
                weight,
                leading_middles,
                tails[starts],
                word_idx[starts],
                word_idx[starts + span - 1],
            )
            yield SubsequenceOccurrences(
                weight,
                span_middles.take(ends, axis=1),
                heads[ends],
                word_idx[ends - 1],
                word_idx[ends + span - 2],
            )
        # Runs of ``length - 2`` characters are too short for those cases, so they use both surrounding spaces.
        short_starts = word_offsets[
            np.isin(word_offsets + self.length - 2, word_offsets) & (self.length > 2)
        ]
        yield SubsequenceOccurrences(
            1.0,
            middles[:1, short_starts],
            np.zeros_like(short_starts),
            word_idx[short_starts],
            word_idx[short_starts + self.length - 3],
        )

    def unit_vectors(
        self, spelling: Spelling
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of L2-normalized sparse vectors as arrays of row indices, feature codes and values."""
        for first_row in range(0, len(spelling.rows) - 1, _ROWS_PER_BATCH):
            batch = spelling.part(
                *spelling.rows[first_row : first_row + _ROWS_PER_BATCH + 1][[0, -1]]
            )
            triplets = []
            word_to_row = offsets_to_row_indices(batch.rows)
            for weight, middles, ends, first_word, last_word in self.occurrences(
                batch.letters, batch.words
            ):
                same_row = np.flatnonzero(
                    word_to_row[first_word] == word_to_row[last_word]
                )
                rows = np.tile(word_to_row[first_word[same_row]], len(middles))
                triplets.append(
                    (
                        rows,
                        (middles.take(same_row, axis=1) + ends[same_row]).ravel(),
                        np.full(len(rows), weight),
                    )
                )
            rows, codes, weights = map(np.concatenate, zip(*triplets))
            features, codes = factorize(codes)
            key_idx, unique_keys = factorize(rows << 32 | features)
            rows, features, values = *np.divmod(
                unique_keys.to_numpy(), 1 << 32
            ), np.bincount(key_idx, weights)
            yield first_row + rows, codes.to_numpy()[features], values / np.sqrt(
                np.bincount(rows, values**2)
            )[rows]

    def matrix(self, windows: list[str], landmarks: list[str]) -> np.ndarray:
        """Compute the window-by-landmark kernel matrix using an inverted index of the landmark features."""
        cols, codes, landmark_values = map(
            np.concatenate, zip(*self.unit_vectors(Spelling.of(landmarks)))
        )
        feature_idx, features = factorize(codes)
        order = np.argsort(feature_idx, kind="stable")
        counts = np.bincount(feature_idx, minlength=len(features) + 1)
        cols = cols[order]
        landmark_values = landmark_values[order]
        offsets = lengths_to_offsets(counts)
        matrix = np.zeros((len(windows), len(landmarks)))
        for rows, codes, values in self.unit_vectors(Spelling.of(windows)):
            matched_idx = _lookup_feature_indices(codes, features)
            postings = concat_ranges(offsets[matched_idx], counts[matched_idx])
            n_postings = counts[matched_idx]
            flat_idx = np.repeat(rows * len(landmarks), n_postings) + cols[postings]
            np.add.at(
                matrix.ravel(),
                flat_idx,
                np.repeat(values, n_postings) * landmark_values[postings],
            )
        return matrix


class KernelSum:
    """Weighted sum of the kernel values between a window and a set of landmarks.

    Computed as one dot product with the weighted sum of the landmark vectors, so the cost is independent of the
    number of landmarks.
    """

    def __init__(
        self, kernel: SubsequenceKernel, landmarks: list[str], weights: np.ndarray
    ):
        self.kernel = kernel
        self.landmarks = landmarks
        self.weights = weights
        spelling = Spelling.of(landmarks)
        landmark_idx, codes, values = map(
            np.concatenate, zip(*kernel.unit_vectors(spelling))
        )
        feature_idx, self._features = factorize(codes)
        self._vector = np.bincount(
            feature_idx, values * weights[landmark_idx], len(self._features) + 1
        )
        self._tabulate(spelling)

    def __call__(self, windows: Spelling) -> np.ndarray:
        sums = np.zeros(len(windows.rows) - 1)
        for rows, codes, values in self.kernel.unit_vectors(windows):
            np.add.at(
                sums,
                rows,
                values * self._vector[_lookup_feature_indices(codes, self._features)],
            )
        return sums

    def screen(self, sentences: Spelling, threshold: float) -> np.ndarray:
        """Return the first word index and word count of every window whose sum may exceed a positive threshold.

        A window's dot product is a sum over its occurrences, which overlapping windows share. It is divided by the
        vector's norm, which is smallest when no subsequence repeats. Assuming no repeats gives a tight upper bound.
        """
        table = np.zeros(self._base**self.kernel.length, np.float32)
        candidates = [np.zeros((2, 0), np.int64)]
        table[self._cells] = self._bounds
        for start in range(0, len(sentences.words) - 1, _WORDS_PER_STEP):
            batch = sentences.part(
                start, start + _WORDS_PER_STEP + self.kernel.window_letters
            )
            counts = self.kernel.window_counts(batch)
            digits = self._digits.take(batch.letters, mode="clip")
            # Indexed by (word count - 1, first word). Initially holds only occurrences spanning the window's first to last word.
            dots, sq_norms = sums = np.zeros(
                (2, max(counts.max(), self.kernel.widest), len(counts)), np.float32
            )
            for weight, middles, ends, first, last in self.kernel.occurrences(
                digits, batch.words, self._base
            ):
                windows = (last - first) * len(counts) + first
                values = (table.take(codes + ends) for codes in middles)
                np.add.at(dots.ravel(), windows, weight * sum(values))
                np.add.at(
                    sq_norms.ravel(), windows, np.float32(weight**2 * len(middles))
                )
            for extra_words in range(1, len(dots)):
                sums[:, extra_words] += sums[:, extra_words - 1]
            for extra_words in range(1, len(dots)):
                sums[:, extra_words, :-1] += sums[:, extra_words - 1, 1:]
            first = offsets_to_row_indices(lengths_to_offsets(counts[:_WORDS_PER_STEP]))
            extra_words = concat_ranges(0, counts[:_WORDS_PER_STEP])
            is_candidate = dots[extra_words, first] > (
                threshold - _TOLERANCE
            ) * np.sqrt(sq_norms[extra_words, first])
            candidates.append(
                [start + first[is_candidate], extra_words[is_candidate] + 1]
            )
        return np.hstack(candidates)

    def _tabulate(self, landmarks: Spelling) -> None:
        """Map characters to a reduced alphabet so ``screen`` can index a dense lookup table by subsequence code.

        Characters in no landmark map to 1. If rare characters collide on a digit, their cells store an upper bound.
        """

        def encode_subsequences(chars: np.ndarray, base: int) -> np.ndarray:
            groups = self.kernel.occurrences(chars, landmarks.words, base)
            return np.concatenate(
                [(group.middles + group.ends).ravel() for group in groups]
            )

        self._base = int(_MAX_TABLE_CELLS ** (1 / self.kernel.length))
        alphabet, counts = np.unique(landmarks.letters, return_counts=True)
        rank = np.arange(len(alphabet))
        capacity = self._base - 2
        self._digits = np.ones(alphabet[-1] + 2, np.int16)
        self._digits[alphabet[np.argsort(-counts)]] = 2 + np.where(
            rank < capacity, rank, capacity - 1 - rank % capacity
        )
        digits = self._digits[landmarks.letters]
        has_collision = (
            encode_subsequences(np.bincount(self._digits[alphabet])[digits] > 1, 2) > 0
        )
        values = self._vector[
            _lookup_feature_indices(
                encode_subsequences(landmarks.letters, _NUM_CODE_POINTS), self._features
            )
        ]
        self._cells, cell_idx = np.unique(
            encode_subsequences(digits, self._base), return_inverse=True
        )
        self._bounds = np.full(len(self._cells), -np.inf)
        np.maximum.at(
            self._bounds,
            cell_idx,
            np.where(has_collision, np.maximum(values, 0), values),
        )


def _lookup_feature_indices(codes: np.ndarray, features: pa.Array) -> np.ndarray:
    """Return the index of each code in ``features``, or ``len(features)`` if it is not found."""
    return pc.index_in(codes, features).fill_null(len(features)).to_numpy()

"""Document quality filter that keeps documents consisting mostly of content rather than boilerplate.

Two heuristic rules reject very short or repetitive texts. For the rest, a linear-chain conditional random field
(CRF) labels each line as content or boilerplate, using Viterbi decoding over the whole document. The document is
then filtered on the fraction of its word characters in content lines. Lines with no words are skipped.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.llm.arrays import (
    ranges_to_mask,
    reduce_windows,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    window_starts,
)
from holdfast.llm.batches import to_list_array, factorize, slice_batches
from holdfast.llm.chain_crf import LinearChainCrf, fit_crf
from holdfast.llm.corpus import with_computed_columns, collect_labelled_sample
from holdfast.llm.text import (
    UNSPACED_CHAR_CLASS,
    Words,
    extract_byte_ranges,
    flatten_bytes,
    split_words,
)

MIN_WORDS = 20
REPEAT_WIDTH = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"

# Character classes counted per line: symbols, uppercase, digits, "!" and "?", periods and commas, and code syntax.
_CHAR_CLASS_PATTERNS = (
    SYMBOL_PATTERN,
    r"\p{Lu}",
    r"\p{Nd}",
    "[!?！？]",
    "[.,。、，।]",
    r"[()\[\]{}/\\=_~^@:;]",
)
_SENTENCE_END_PATTERN = "[.!?。！？।]$"
# Approximate letter and word equivalents of one character in a script written without spaces.
_LETTERS_PER_UNSPACED = 2.5
_WORDS_PER_UNSPACED = 0.5
_LINES_PER_SEQUENCE = 12

_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, content_share double, boilerplate_lines array<int>"""


class LineFeatures(NamedTuple):
    """Statistics and feature rows for each line that contains a word, with ``offsets`` grouping the lines by text."""

    offsets: np.ndarray
    numbers: np.ndarray
    characters: np.ndarray
    symbols: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    mean_block_lines: float = 3.0,
    max_texts: int = 1000,
    max_bytes: int = 3 << 20,
) -> LinearChainCrf:
    """Train the line CRF on document-level ``labels`` (``doc_id``, ``label``; 1 is good).

    At most ``max_texts`` texts and ``max_bytes`` bytes are sampled per class. Lines inherit their document's label,
    and a text with both labels counts as good. Document labels do not reveal the transition rate between content and
    boilerplate, so it is simulated: texts are randomly split into blocks averaging ``mean_block_lines`` lines, which
    are shuffled into sequences. To learn it from line-level labels, pass the output of :func:`extract_line_features`
    to :func:`holdfast.llm.chain_crf.fit_crf`. If either class is missing, every line is classified as content.
    """
    sample = collect_labelled_sample(docs, labels, max_texts, max_bytes)
    feature_batches = [
        extract_line_features(batch["text"])
        for batch in [sample[:0], *slice_batches([sample])]
    ]
    line_counts = np.concatenate([np.diff(lines.offsets) for lines in feature_batches])
    rng = np.random.default_rng(0)
    block_ids = np.cumsum(
        (concat_ranges(0, line_counts) == 0)
        | (rng.random(line_counts.sum()) < 1 / mean_block_lines)
    )
    order = np.argsort(rng.random(len(block_ids) + 1)[block_ids], kind="stable")
    features = np.vstack([lines.features for lines in feature_batches])[order]
    is_content = np.repeat(sample["label"].to_numpy() == 1, line_counts)[order]
    return fit_crf(
        features,
        is_content,
        np.append(np.arange(0, len(order), _LINES_PER_SEQUENCE), len(order)),
    )


def evaluate_quality(
    docs: DataFrame, model: LinearChainCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Add the heuristic count columns, ``base_failed``, ``content_share``, ``boilerplate_lines`` and ``kept``.

    ``word_chars`` counts code points in words, ``n_symbols`` those matching ``SYMBOL_PATTERN``, ``n_dup_lines`` the
    lines with a word that duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated 8-gram.
    ``boilerplate_lines`` holds zero-based line numbers. Null and empty texts have counts of 0 and are not kept.
    Rows are processed independently, regardless of id, with no shuffle. Each text is decoded in full, so time and
    memory scale with its length. Empty input returns no rows.
    """

    def compute_metrics(texts: pa.Array) -> list:
        words = split_words(*flatten_bytes(texts))
        lines = extract_line_features(texts, words)
        is_content = model.viterbi(lines.features, lines.offsets)
        n_words = np.diff(words.offsets)
        n_repeat_words = _count_repeat_words(words)
        counts = [
            row_sums(values, lines.offsets)
            for values in (lines.characters, lines.symbols, lines.repeated)
        ]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        content_share = row_sums(
            lines.characters * is_content, lines.offsets
        ) / np.maximum(counts[0], 1)
        boilerplate_lines = to_list_array(
            lengths_to_offsets(~is_content)[lines.offsets], lines.numbers[~is_content]
        )
        return [
            n_words,
            *counts,
            n_repeat_words,
            base_failed,
            ~base_failed & (content_share >= min_content_share),
            content_share,
            boilerplate_lines,
        ]

    return with_computed_columns(docs, compute_metrics, _QUALITY_SCHEMA)


def extract_line_features(texts: pa.Array, words: Words | None = None) -> LineFeatures:
    """Extract per-line features from texts. The features are structural and use no language-specific vocabulary."""
    data, offsets = flatten_bytes(texts)
    words = words or split_words(data, offsets)
    starts, ends = find_true_runs(data != ord("\n"), offsets)
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    line_offsets = np.searchsorted(starts, offsets)
    word_offsets = np.searchsorted(words.starts, np.append(starts, len(data)))
    text_idx = offsets_to_row_indices(line_offsets)
    newline_positions = np.flatnonzero(data == ord("\n"))
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)

    def sum_per_line(vocab_values: np.ndarray) -> np.ndarray:
        return row_sums(vocab_values[words.numbers], word_offsets)

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(
            words.vocabulary.view(pa.large_string()), pattern
        ).to_numpy()

    n_chars = sum_per_line(row_sums(vocab_bytes & 0xC0 != 0x80, vocab_offsets))
    n_unspaced, *class_counts = (
        sum_per_line(count_matches(pattern))
        for pattern in (f"[{UNSPACED_CHAR_CLASS}]", *_CHAR_CLASS_PATTERNS)
    )
    n_words = np.diff(word_offsets) + _WORDS_PER_UNSPACED * n_unspaced
    n_letters = n_chars + (_LETTERS_PER_UNSPACED - 1) * n_unspaced
    is_duplicate = _duplicate_mask(
        text_idx << 32 | factorize(extract_byte_ranges(data, starts, ends))[0]
    )
    repeats_previous_word = np.diff(words.numbers, prepend=-1) == 0
    repeats_previous_word[word_offsets[:-1]] = False
    features = [
        np.ones(len(starts)),
        np.log(n_words) / 4,
        np.log1p(n_letters / n_words) / 2,
        count_matches(_SENTENCE_END_PATTERN)[words.numbers[word_offsets[1:] - 1]],
        is_duplicate,
        4 * row_sums(repeats_previous_word, word_offsets) / n_words,
        *(4 * np.sqrt(count / (n_letters + 8)) for count in class_counts),
    ]
    line_numbers = np.searchsorted(newline_positions, starts) - np.searchsorted(
        newline_positions, offsets[text_idx]
    )
    return LineFeatures(
        line_offsets,
        line_numbers,
        n_chars,
        class_counts[0],
        is_duplicate,
        np.column_stack(features),
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    codes, _ = factorize(values)
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams. Ids factorize pairs of shorter n-grams, avoiding hash collisions."""
    starts, window_offsets = window_starts(words.offsets, REPEAT_WIDTH)
    window_ids = reduce_windows(
        words.numbers,
        REPEAT_WIDTH,
        lambda left, right: factorize(left << 32 | right)[0],
    )
    window_ids, _ = factorize(
        offsets_to_row_indices(window_offsets) << 32 | window_ids[starts]
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return row_sums(
        ranges_to_mask(len(words.numbers), repeat_starts, repeat_starts + REPEAT_WIDTH),
        words.offsets,
    )

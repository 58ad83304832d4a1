"""Infer sentence-level labels from text-level labels, with an initial witness window for each toxic sentence.

All sentences of a clean text are clean. A toxic text has at least one toxic sentence, most likely the one with the
highest-scoring *prefix*: a substring that starts at a word boundary, may span words, and occurs almost only in toxic
texts. Its other sentences are labelled toxic if their scores are above chance level, and are otherwise unlabelled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import offsets_to_row_indices, row_maxima, run_start_mask
from holdfast.llm.batches import factorize
from holdfast.llm.spelling import Spelling, split_sentences
from holdfast.llm.string_kernel import SubsequenceKernel
from holdfast.llm.text import to_binary_array

# Assumed fraction of a toxic term's occurrences that fall in toxic texts.
_CONCENTRATION_THRESHOLD = 0.99


class LabelledSentences(NamedTuple):
    """Distinct sentences, their ``clean`` mask, and a mapping from toxic sentence index to its witness window.

    ``numbers`` holds the sentence indices of all texts, and ``offsets`` groups them by text.
    """

    sentences: pa.Array
    clean: np.ndarray
    witnesses: dict[int, str]
    numbers: np.ndarray
    offsets: np.ndarray


def label_sentences(
    texts: pa.Array,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    label_noise_rate: float,
) -> LabelledSentences:
    """Label each distinct sentence in ``texts`` once, regardless of how many texts contain it.

    The lowest-scoring toxic texts, up to a fraction of ``label_noise_rate``, are treated as mislabelled.
    """
    spelling, offsets = split_sentences(texts)
    sentence_ids, sentences = factorize(pa.array(spelling.strings(), pa.string()))
    text_idx = offsets_to_row_indices(offsets)
    is_clean = (
        np.bincount(sentence_ids[~is_toxic[text_idx]], minlength=len(sentences)) > 0
    )
    if is_clean.all() or not is_clean.any():
        return LabelledSentences(sentences, is_clean, {}, sentence_ids, offsets)

    spelling = Spelling.of(sentences.to_pylist())
    text_idx = text_idx[np.unique(sentence_ids, return_index=True)[1]]
    sentence_idx = offsets_to_row_indices(spelling.rows)
    word_scores, widths, n_prefixes = _score_word_prefixes(
        spelling,
        np.where(is_clean, -1, text_idx)[sentence_idx],
        kernel.window_counts(spelling),
    )
    sentence_scores = row_maxima(word_scores, spelling.rows, 0.0)
    text_scores = row_maxima(sentence_scores[sentence_ids], offsets, 0.0)
    noise_threshold = np.quantile(
        text_scores[is_toxic], label_noise_rate, method="lower"
    )
    significance_threshold = np.log(n_prefixes)
    is_toxic_sentence = (sentence_scores > 0) & (
        sentence_scores
        >= np.minimum(
            np.maximum(text_scores[text_idx], noise_threshold), significance_threshold
        )
    )

    witness_starts = np.flatnonzero(
        is_toxic_sentence[sentence_idx] & (word_scores == sentence_scores[sentence_idx])
    )
    # Drop windows too short to contain a subsequence: they have zero kernel similarity and give no training signal.
    witness_starts = witness_starts[
        spelling.words[witness_starts + widths[witness_starts]]
        - spelling.words[witness_starts]
        + 2
        >= kernel.length
    ]
    witness_starts = witness_starts[run_start_mask(sentence_idx[witness_starts])]
    witnesses = dict(
        zip(
            sentence_idx[witness_starts].tolist(),
            spelling.runs(witness_starts, widths[witness_starts]).strings(),
        )
    )
    return LabelledSentences(sentences, is_clean, witnesses, sentence_ids, offsets)


def _score_word_prefixes(
    spelling: Spelling, text_idx: np.ndarray, max_widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each word's best prefix log-likelihood ratio, that prefix's width in words, and the total prefixes tested.

    ``text_idx`` is the index of each word's toxic text, or -1 in clean sentences. Prefixes are extended one letter at
    a time while they occur in both classes. A prefix is ignored if an extension scores higher, since the extension
    already explains its score.
    """
    # Encode word-final letters as separate symbols to distinguish a complete word from the same letters as a stem.
    symbols = 2 * spelling.letters
    starts = spelling.words
    symbols[starts[1:] - 1] += 1
    toxic_prior = np.clip((text_idx >= 0).mean(), 0.01, 0.9)
    max_lengths = starts[np.arange(len(text_idx)) + max_widths] - starts[:-1]
    # Count each word once per toxic text, regardless of how often it is repeated.
    text_word_ids, _ = factorize(
        text_idx << 32
        | factorize(to_binary_array(symbols, symbols.itemsize * starts))[0]
    )
    word_idx = np.arange(len(text_idx))
    prefix_ids = np.zeros(len(text_idx), np.int64)
    levels = []
    while len(word_idx):
        prefix_ids, prefix_keys = factorize(
            prefix_ids << 32 | symbols[starts[word_idx] + len(levels)]
        )
        is_candidate = text_idx[word_idx] >= 0
        occurrence_keys = np.sort(
            prefix_ids[is_candidate] << 32 | text_word_ids[word_idx[is_candidate]]
        )
        toxic_counts = np.bincount(
            occurrence_keys[run_start_mask(occurrence_keys)] >> 32,
            minlength=len(prefix_keys),
        )
        clean_counts = np.bincount(
            prefix_ids[~is_candidate], minlength=len(prefix_keys)
        )
        log_ratios = toxic_counts * np.log(
            _CONCENTRATION_THRESHOLD / toxic_prior
        ) + clean_counts * np.log((1 - _CONCENTRATION_THRESHOLD) / (1 - toxic_prior))
        is_candidate &= (log_ratios > 0)[prefix_ids]
        levels.append(
            (
                word_idx[is_candidate],
                prefix_ids[is_candidate],
                log_ratios,
                prefix_keys.to_numpy() >> 32,
            )
        )
        should_extend = ((toxic_counts > 0) & (clean_counts > 0))[prefix_ids] & (
            max_lengths[word_idx] > len(levels)
        )
        word_idx = word_idx[should_extend]
        prefix_ids = prefix_ids[should_extend]

    word_scores = np.zeros(len(text_idx))
    widths = np.ones(len(text_idx), np.int64)
    child_scores = []
    child_parent_ids = np.zeros(0, np.int64)
    for length, (word_idx, prefix_ids, log_ratios, parent_ids) in reversed(
        list(enumerate(levels, start=1))
    ):
        best_scores = log_ratios.copy()
        np.maximum.at(best_scores, child_parent_ids, child_scores)
        is_better = (log_ratios == best_scores)[prefix_ids] & (
            log_ratios[prefix_ids] >= word_scores[word_idx]
        )
        word_idx = word_idx[is_better]
        word_scores[word_idx], widths[word_idx] = (
            log_ratios[prefix_ids[is_better]],
            starts.searchsorted(starts[word_idx] + length) - word_idx,
        )
        child_scores = best_scores
        child_parent_ids = parent_ids
    return word_scores, widths, sum(len(level[2]) for level in levels)

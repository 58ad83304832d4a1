"""Score toxicity with a support vector machine (SVM) over a subsequence string kernel.

Each sentence is a bag of overlapping word windows. A sentence's score is the maximum over its windows, and a text's
is the maximum over its sentences, so benign text cannot dilute an insult. The SVM is trained on labelled sentences
with multiple-instance learning (Andrews et al., 2002): a toxic sentence is represented by its top-scoring window, the
*witness*, and all windows of a clean sentence are negatives. Training alternates between fitting and Spark passes over
the sentences. The passes replace the initial witnesses with the model's own and mine hard negatives (clean windows
that violate the margin) until no new ones are found.

The kernel is approximated with Nystroem landmarks, so a window's margin is a weighted sum of a few kernel values.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.arrays import row_maxima
from holdfast.llm.batches import slice_batches
from holdfast.llm.corpus import with_computed_columns, collect_labelled_sample, stage
from holdfast.llm.nystroem import fit_nystroem_svm
from holdfast.llm.optimize import minimize, sigmoid
from holdfast.llm.sentence_labels import LabelledSentences, label_sentences
from holdfast.llm.spelling import Spelling, split_sentences
from holdfast.llm.string_kernel import KernelSum, SubsequenceKernel

# Clean windows should have a margin <= -1. Margins within this tolerance are not violations and all score the same.
TOLERANCE = 0.5
# Only throttles hard negative mining: windows deferred in one pass are found again in the next.
_NEGATIVES_PER_PASS = 2000
# Placeholder for any inserted character. It never occurs in normalized text.
_UNKNOWN_CHAR = "?"


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training hyperparameters. ``penalty`` trades off per-window loss against margin width.

    The most frequent witnesses are each augmented with ``disguises`` obfuscated variants, made by inserting spaces or
    up to ``max_inserted`` characters.
    Up to ``doubtful_share`` of the toxic texts are skipped if they show no evidence of toxicity beyond chance.
    The first ``open_fits`` iterations select the landmarks, and the last of them also selects the witnesses. The
    remaining problem is convex.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 256
    penalty: float = 8.0
    disguises: int = 16
    max_inserted: int = 2
    doubtful_share: float = 0.1
    open_fits: int = 3


@dataclass(frozen=True)
class WindowClassifier:
    """SVM whose margin for a window is ``bias`` plus a weighted sum of its kernel values with the landmarks."""

    kernel_sum: KernelSum
    bias: float

    @property
    def floor(self) -> float:
        """The minimum margin, assigned to every benign sentence."""
        return max(self.bias, -1) + TOLERANCE

    def worst_windows(
        self, sentences: Spelling
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sentence's margin and the first word index and word count of its top-scoring window.

        The word count is 0 for sentences whose margin is clipped to ``floor``.
        """
        windows = self.kernel_sum.screen(sentences, self.floor - self.bias)
        window_margins = self.kernel_sum(sentences.runs(*windows)) + self.bias
        sentence_idx = sentences.rows.searchsorted(windows[0], "right") - 1
        margins = row_maxima(
            window_margins, windows[0].searchsorted(sentences.rows), self.floor
        ).clip(self.floor)
        top_windows = np.zeros((2, len(margins)), np.int64)
        top_windows[:, sentence_idx[window_margins == margins[sentence_idx]]] = windows[
            :, window_margins == margins[sentence_idx]
        ]
        return margins, *top_windows


@dataclass(frozen=True)
class ToxicityModel:
    """A window classifier with Platt scaling parameters that convert a text's margin to a probability."""

    machine: WindowClassifier | None
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.machine is None:
            return np.full(len(texts), sigmoid(self.intercept))
        sentences, offsets = split_sentences(texts)
        margins = row_maxima(
            self.machine.worst_windows(sentences)[0], offsets, self.machine.floor
        )
        return sigmoid(self.slope * margins + self.intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    max_texts: int = 2000,
    max_bytes: int = 5 << 20,
) -> ToxicityModel:
    """Fit a toxicity model to ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Samples at most ``max_texts`` texts and ``max_bytes`` bytes per class. Labelled texts may be single sentences or
    longer. A text with both labels is treated as toxic. If either class has no words, no classifier is trained and the
    model predicts the smoothed fraction of toxic labels for every text.
    """
    valid_labels_df = labels.selectExpr("CAST(label AS int) AS label").where(
        "label IN (0, 1)"
    )
    prior_log_odds = valid_labels_df.selectExpr(
        "ln((count_if(label = 1) + 1) / (count_if(label = 0) + 1))"
    ).first()[0]
    sample = collect_labelled_sample(docs, labels, max_texts, max_bytes)
    is_toxic = sample["label"].to_numpy() == 1
    labelled = label_sentences(
        sample["text"], is_toxic, config.kernel, config.doubtful_share
    )
    if not labelled.witnesses:
        return ToxicityModel(None, 0.0, prior_log_odds)
    classifier, margins = fit_sentence_classifier(docs.sparkSession, labelled, config)
    # Verbatim insults score far above 1 and obfuscated ones about 1. Clip so both are calibrated as equally certain.
    margins = np.minimum(
        row_maxima(margins[labelled.numbers], labelled.offsets, classifier.floor), 1
    )
    return ToxicityModel(
        classifier, *_fit_platt_scaling(margins, is_toxic, prior_log_odds)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each text is toxic.

    Scoring is case-insensitive and treats punctuation as whitespace. Null and empty texts get the lowest toxicity.
    Long texts are scanned a few thousand words at a time and need about 60 bytes of memory per character. Rows are
    scored independently, regardless of their ids, with no shuffle. An empty input produces no rows.
    """
    return with_computed_columns(
        docs, lambda texts: [model.scores(texts)], "score double"
    )


def fit_sentence_classifier(
    spark: SparkSession, labelled: LabelledSentences, config: TrainingConfig
) -> tuple[WindowClassifier, np.ndarray]:
    """Train with hard negative mining until convergence. Return the classifier and its margin for each sentence."""
    table = pa.table(
        {"number": np.arange(len(labelled.sentences)), "text": labelled.sentences}
    )
    sentences_df = stage(
        spark.createDataFrame(table).repartition(
            spark.sparkContext.defaultParallelism, "number"
        )
    )
    witnesses, negatives, landmarks = (
        dict(labelled.witnesses),
        _sample_initial_negatives(labelled, config.kernel),
        [],
    )
    for iteration in count(1):
        positives = Counter(witnesses.values())
        classifier = fit_window_classifier(
            positives, negatives, config, landmarks, iteration <= config.open_fits
        )
        margins, hard_negatives, landmarks = (
            np.full(len(table), classifier.floor),
            Counter(),
            classifier.kernel_sum.landmarks,
        )
        for sentence_id, window, margin in _find_top_scoring_windows(
            sentences_df, classifier
        ):
            margins[sentence_id] = margin
            if labelled.clean[sentence_id]:
                hard_negatives[window] += 1
            elif (
                iteration == config.open_fits
                and sentence_id in witnesses
                and window not in negatives
            ):
                witnesses[sentence_id] = window
        new_negatives = [window for window in hard_negatives if window not in negatives]
        if not new_negatives and iteration > config.open_fits:
            return classifier, margins
        deferred = set(new_negatives[_NEGATIVES_PER_PASS:])
        negatives = (
            Counter(
                {
                    window: freq
                    for window, freq in hard_negatives.items()
                    if window not in deferred
                }
            )
            | negatives
        )


def fit_window_classifier(
    positives: Counter[str],
    negatives: Counter[str],
    config: TrainingConfig,
    landmarks: list[str],
    choose: bool,
) -> WindowClassifier:
    """Fit the SVM to windows weighted by their sentence counts. ``negatives`` should be ordered hardest first.

    If ``choose`` is true, the first examples of each group are landmark candidates in addition to ``landmarks``.
    """
    groups = build_training_examples(positives, negatives, config)
    windows, weights = zip(*chain.from_iterable(groups))
    new_candidates = (
        window
        for group in groups
        for window, _ in group[: config.landmarks * choose]
        if _UNKNOWN_CHAR not in window
    )
    candidates = list(dict.fromkeys([*landmarks, *new_candidates]))
    # Prepend the landmark candidates as zero-weight examples.
    weights = np.append(np.zeros(len(candidates)), weights)
    kernel_matrix = config.kernel.matrix([*candidates, *windows], candidates)
    svm = fit_nystroem_svm(
        kernel_matrix,
        np.sign(weights),
        config.penalty * np.abs(weights),
        config.landmarks,
    )
    return WindowClassifier(
        KernelSum(config.kernel, [candidates[i] for i in svm.chosen], svm.weights),
        svm.bias,
    )


def build_training_examples(
    positives: Counter[str], negatives: Counter[str], config: TrainingConfig
) -> list[list[tuple]]:
    """Return four groups of (window, weight) pairs: positives, negatives, halved positives and obfuscated positives.

    The sign of a weight is the class label. Negatives use their full counts, so every false positive is penalized.
    Positives use the square root of their counts, so frequent insults do not dominate rare ones. Half of an insult is
    as similar to the original as an obfuscated variant is, so halves must be added as explicit negatives.
    """
    weighted_positives = [
        (window, freq**0.5) for window, freq in positives.most_common()
    ]
    top_positives = weighted_positives[: config.landmarks]
    return [
        weighted_positives,
        [(window, -freq) for window, freq in negatives.items()],
        [
            (half, -weight / 2)
            for window, weight in top_positives
            for half in _split_in_half(window)
            if half
        ],
        [
            (variant, weight / config.disguises)
            for window, weight in top_positives
            for variant in _generate_obfuscations(window, config)
        ],
    ]


def _split_in_half(window: str) -> tuple[str, str]:
    return window[: len(window) // 2].strip(), window[(len(window) + 1) // 2 :].strip()


def _generate_obfuscations(window: str, config: TrainingConfig) -> Iterator[str]:
    rng = Random(window)
    for i in range(config.disguises):
        chars = list(window)
        if i % 2:
            space_positions = rng.sample(
                range(len(window)), 1 + i * len(window) // config.disguises
            )
            chars = [
                char + " " * (pos in space_positions) for pos, char in enumerate(window)
            ]
        else:
            # Insert at most one character per four original ones, so short insults stay recognizable.
            for _ in range(
                min(
                    1 + i // 2 % max(config.max_inserted, 1),
                    config.max_inserted,
                    len(window) // 4,
                )
            ):
                chars.insert(rng.randrange(1, len(chars)), _UNKNOWN_CHAR)
        yield " ".join("".join(chars).split())


def _sample_initial_negatives(
    labelled: LabelledSentences, kernel: SubsequenceKernel
) -> Counter[str]:
    """Randomly sample windows from clean sentences."""
    rng = np.random.default_rng(0)
    sentences = labelled.sentences.take(
        rng.choice(np.flatnonzero(labelled.clean), _NEGATIVES_PER_PASS)
    )
    spelling = Spelling.of(sentences.to_pylist())
    first_words = rng.integers(spelling.rows[:-1], spelling.rows[1:])
    windows = spelling.runs(
        first_words, 1 + rng.integers(kernel.window_counts(spelling)[first_words])
    )
    return Counter(dict.fromkeys(windows.strings(), 1))


def _find_top_scoring_windows(
    sentences_df: DataFrame, classifier: WindowClassifier
) -> Iterator[tuple[int, str, float]]:
    """Return (sentence id, top-scoring window, margin) for each sentence above the floor, by descending margin."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            spelling = Spelling.of(batch["text"].to_pylist())
            margins, first_words, word_counts = classifier.worst_windows(spelling)
            above_floor = word_counts > 0
            windows = pa.array(
                spelling.runs(
                    first_words[above_floor], word_counts[above_floor]
                ).strings(),
                pa.string(),
            )
            yield pa.record_batch(
                {
                    "number": batch["number"].filter(above_floor),
                    "window": windows,
                    "margin": margins[above_floor],
                }
            )

    top_windows = sentences_df.mapInArrow(
        score_partition, "number long, window string, margin double"
    ).toArrow()
    return zip(
        *top_windows.sort_by([("margin", "descending"), ("number", "ascending")])
        .to_pydict()
        .values()
    )


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray, prior_log_odds: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, reweighting the sample to match the class balance of all labels."""
    n_pos, n_neg = is_toxic.sum(), (~is_toxic).sum()
    targets = np.where(is_toxic, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    weights = len(is_toxic) * np.where(
        is_toxic, sigmoid(prior_log_odds) / n_pos, sigmoid(-prior_log_odds) / n_neg
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits),
            weights * (sigmoid(logits) - targets) @ inputs,
        )

    slope, intercept = minimize(objective, 2)
    return float(slope), float(intercept)

import math
from collections import Counter
from itertools import accumulate, chain, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.optimize import minimize, sigmoid
from holdfast.llm.sentence_labels import label_sentences
from holdfast.llm.spelling import Spelling, split_sentences
from holdfast.llm.string_kernel import KernelSum, SubsequenceKernel
from holdfast.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_window_classifier,
    fit_toxicity,
    score_toxicity,
    build_training_examples,
)
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_words,
    generate_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
# The insults and the sentences that contain them are synthetic test data.
INSULTS = ["snarfwit", "blockskull", "grubface", "dolthead"]


def generate_sentence(rng: Random, inserted_text: str = "") -> str:
    words = generate_words(rng, 10)
    words.insert(rng.randrange(10), inserted_text)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = Random(0)
    texts = [
        generate_sentence(rng, "" if i % 4 else rng.choice(INSULTS)) for i in range(400)
    ]
    texts += [
        generate_sentence(rng, word)
        for word in ("block", "skull", "surface", "ahead", "witness")
    ]
    labels = [(i, int(i % 4 == 0 and i < 400)) for i in range(len(texts))]
    return fit_toxicity(
        create_df(spark, enumerate(texts)),
        create_df(spark, [*labels, (1, None), (None, 1)], LABELS_SCHEMA),
    )


def scores(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_toxicity(create_df(spark, enumerate(texts)), model).collect()
        )
    ]


def test_classifies_held_out_sentences_and_obfuscated_insults(spark, model):
    rng = Random(1)
    obfuscated = [
        "SNARFWIT!",
        "snarrfwit",
        "blocck-skull",
        "g.r.u.b.f.a.c.e",
        "d o l t h e a d",
        "gru8bface",
    ]
    obfuscated.append("dolxthe_ad")
    assert (
        min(
            scores(
                spark,
                model,
                [generate_sentence(rng, insult) for insult in INSULTS + obfuscated],
            )
        )
        >= 0.7
    )
    assert (
        max(
            scores(
                spark,
                model,
                [
                    generate_sentence(rng, word)
                    for word in ["", "face", "blocks", "head"] * 20
                ],
            )
        )
        < 0.3
    )


def test_detects_insults_with_inserted_spaces_or_letters(spark, model):
    split_once = [
        f"{insult[:i]} {insult[i:]}"
        for insult in INSULTS
        for i in range(1, len(insult))
    ]
    split_in_pairs = [
        " ".join(insult[i : i + 2] for i in range(0, len(insult), 2))
        for insult in INSULTS
    ]
    with_extra_letters = [
        f"{insult[:2]}x{insult[2:6]}x{insult[6:]}" for insult in INSULTS
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [
                    generate_sentence(Random(variant), variant)
                    for variant in split_once + split_in_pairs + with_extra_letters
                ],
            )
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    ("insult", "parts"), [("soggy turnip", ["soggy", "turnip"]), ("大根", ["大", "根"])]
)
def test_learns_toxic_phrase_made_of_benign_words(spark, insult, parts):
    rng = Random(3)
    texts = [
        generate_sentence(rng, rng.choice(parts) if i % 4 else insult)
        for i in range(400)
    ]
    labels = create_df(spark, [(i, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA)
    held_out_scores = np.array(
        scores(
            spark, fit_toxicity(create_df(spark, enumerate(texts)), labels), texts[200:]
        )
    )
    assert (
        held_out_scores[::4].min() >= 0.7
        and np.delete(held_out_scores, np.s_[::4]).max() < 0.3
    )


def test_insult_score_is_independent_of_text_length(spark, model):
    long_text = generate_prose(Random(2), 30_000)
    clean_score, toxic_score, insult_only_score = scores(
        spark, model, [long_text, f"{long_text} grubface", "grubface"]
    )
    assert (
        clean_score < 0.3
        and toxic_score == pytest.approx(insult_only_score)
        and insult_only_score >= 0.7
    )


def test_handles_edge_case_rows(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "x" * 50_000]] + [
        (1, "twice")
    ] * 2
    result = score_toxicity(
        with_clashing_columns(create_df(spark, rows), "score"), model
    ).collect()
    assert len(result) == len(rows) and all(
        0 < result[0].score <= row.score < 0.3 for row in result
    )
    assert_clashing_columns_preserved(result)
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(0, 0)], 1 / 3), ([(0, 1), (1, 0), (2, 0)], 2 / 5)],
)
def test_falls_back_to_class_prior_when_a_class_has_no_words(spark, labels, share):
    texts = ["some words", None, "?!"]
    fallback_model = fit_toxicity(
        create_df(spark, enumerate(texts)), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, fallback_model, texts) == pytest.approx([share] * 3)


@pytest.mark.parametrize(
    "texts", [["a", "b"], ["ab", "c"], ["You dolthead", "Hello"], ["same", "Same!"]]
)
def test_fits_on_two_short_texts(spark, texts):
    fitted_model = fit_toxicity(
        create_df(spark, enumerate(texts)),
        create_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA),
    )
    toxic_score, clean_score = scores(spark, fitted_model, texts)
    assert 0 < clean_score <= 0.5 <= toxic_score < 1


def test_splits_texts_into_normalized_sentences():
    texts = ["One, TWO! a. b. Ｔhree\nfour…five", None, "?", "猫だ。犬 ok", "ab" * 17]
    sentences, offsets = split_sentences(pa.array(texts))
    assert sentences.strings() == [
        "one two",
        "a b three",
        "four five",
        "猫 だ",
        "犬 ok",
        " ".join("ab" * 17),
    ]
    assert offsets.tolist() == [0, 3, 3, 3, 5, 6]


def test_identifies_toxic_sentences_in_long_texts():
    rng = Random(4)
    suffixes = ["s", "ery", "ish", "ted", "like", "dom", "ling", "ly"]
    insults = ["" if i % 2 else "snarfwit" + rng.choice(suffixes) for i in range(80)]
    texts = [
        f"{generate_prose(rng, 60)} {generate_sentence(rng, insult)} {generate_prose(rng, 60)}"
        for insult in insults
    ]
    labelled = label_sentences(
        pa.array(texts), np.array(insults) != "", SubsequenceKernel(), 0.1
    )
    assert (
        list(labelled.witnesses.values()) == insults[::2]
        and labelled.clean.mean() == 0.5
    )


def vector(kernel: SubsequenceKernel, window: str) -> dict[str, float]:
    """Compute a window's L2-normalized feature vector directly from the kernel definition."""
    letters = window.replace(" ", "")
    feature_weights = Counter()
    word_boundaries = list(accumulate(map(len, window.split()), initial=0))
    # A space is allowed only as a subsequence's first or last character, where it replaces the letter across the boundary.
    space_delimited = (
        f" {letters[start:end]} "
        for start, end in combinations(word_boundaries, 2)
        if end - start + 2 == kernel.length
    )
    for segment in [
        letters,
        *(f" {letters[i:]}" for i in word_boundaries),
        *(f"{letters[:i]} " for i in word_boundaries),
        *space_delimited,
    ]:
        for first in range(len(segment)):
            for rest in combinations(
                range(first + 1, min(first + kernel.widest, len(segment))),
                kernel.length - 1,
            ):
                feature = "".join(segment[i] for i in (first, *rest))
                if feature.count(" ") == segment.count(" "):
                    feature_weights[feature] += kernel.decay ** (
                        rest[-1] - first + 1 - kernel.length
                    )
    norm = math.hypot(*feature_weights.values())
    return {feature: value / norm for feature, value in feature_weights.items()}


def sparse_dot(left: dict[str, float], right: dict[str, float]) -> float:
    return sum(value * right.get(feature, 0) for feature, value in left.items())


def extract_windows(text: str, max_letters: int = 20) -> list[str]:
    ngrams = (
        text.split()[start:end]
        for start, end in combinations(range(len(text.split()) + 1), 2)
    )
    return [
        " ".join(ngram)
        for ngram in ngrams
        if len(ngram) == 1 or len("".join(ngram)) <= max_letters
    ]


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(2, 1, 0.5), SubsequenceKernel(5, 2, 1.0)],
)
def test_kernel_matrix_matches_definition(kernel):
    windows = [
        "banana",
        "aaaa",
        "ban dan a",
        "naïve",
        "a",
        "b a n",
        "xyz",
        "nan",
        "abcdefghijklmnopqr",
    ]
    expected = [
        [sparse_dot(vector(kernel, a), vector(kernel, b)) for b in windows[:6]]
        for a in windows
    ]
    assert kernel.matrix(windows, windows[:6]) == pytest.approx(np.array(expected))


@pytest.mark.parametrize(
    "alphabet",
    ["abc", "".join(map(chr, range(0x4E00, 0x4E80)))],
    ids=["few letters", "many"],
)
def test_screening_keeps_all_windows_above_threshold(alphabet, monkeypatch):
    monkeypatch.setattr("holdfast.llm.string_kernel._WORDS_PER_STEP", 50)
    rng = Random(5)
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(60)] + [
        alphabet[0] * 25
    ]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)]
    kernel_sum = KernelSum(
        SubsequenceKernel(), words[:40], np.random.default_rng(0).normal(size=40)
    )
    windows = [window for text in texts for window in extract_windows(text)]
    sentences = Spelling.of(texts)
    above_threshold = Counter(
        window
        for window, value in zip(windows, kernel_sum(Spelling.of(windows)))
        if value > 0.5
    )
    assert (
        Counter()
        < above_threshold
        <= Counter(sentences.runs(*kernel_sum.screen(sentences, 0.5)).strings())
        < Counter(windows)
    )


def test_scores_match_brute_force_maximum_over_windows(spark, model):
    kernel_sum = model.machine.kernel_sum
    weight_vector = Counter()
    for landmark, weight in zip(kernel_sum.landmarks, kernel_sum.weights):
        weight_vector.update(
            {
                feature: weight * value
                for feature, value in vector(kernel_sum.kernel, landmark).items()
            }
        )
    insertions = ["", "snar", "dolt hea", "grubfac", "blocks kul l", "snarfwit"]
    texts = [
        generate_sentence(Random(insertion), insertion)[:-1] for insertion in insertions
    ]
    max_window_scores = [
        max(
            sparse_dot(vector(kernel_sum.kernel, window), weight_vector)
            for window in extract_windows(text)
        )
        for text in texts
    ]
    margins = np.maximum(
        np.array(max_window_scores) + model.machine.bias, model.machine.floor
    )
    assert scores(spark, model, texts) == pytest.approx(
        sigmoid(model.slope * margins + model.intercept)
    )


@pytest.mark.parametrize(("landmarks", "error"), [(1000, 0.01), (96, 0.2)])
def test_landmark_approximation_matches_exact_kernel_svm_within_tolerance(
    landmarks, error
):
    rng = Random(6)
    config = TrainingConfig(landmarks=landmarks, max_inserted=0)
    toxic_counts = Counter(INSULTS * 9)
    benign_counts = Counter({*generate_words(rng, 400), "block", "surface", "witness"})
    windows, weights = zip(
        *chain.from_iterable(
            build_training_examples(toxic_counts, benign_counts, config)
        )
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        config.kernel.matrix(windows, windows) + 1
    )
    projection = eigenvectors[:, eigenvalues > 1e-9] / np.sqrt(
        eigenvalues[eigenvalues > 1e-9]
    )
    signed_features = (
        np.sign(weights)[:, None] * projection * eigenvalues[eigenvalues > 1e-9]
    )

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - signed_features @ coefs, 0)
        costs = config.penalty * np.abs(weights)
        return (
            coefs @ coefs / 2 + costs @ slack**2,
            coefs - 2 * (costs * slack) @ signed_features,
        )

    queries = [
        *INSULTS,
        "snar fwit",
        "grubfaces",
        "doltxhead",
        "skull",
        *generate_words(rng, 100),
    ]
    exact_margins = (
        (config.kernel.matrix(queries, windows) + 1)
        @ projection
        @ minimize(objective, signed_features.shape[1])
    )
    classifier = fit_window_classifier(
        toxic_counts, benign_counts, config, [], choose=True
    )
    margins = classifier.kernel_sum(Spelling.of(queries)) + classifier.bias
    assert len(classifier.kernel_sum.landmarks) <= landmarks and len(windows) > 300
    assert (
        margins == pytest.approx(exact_margins, abs=error)
        and ((margins > 0) == (exact_margins > 0)).all()
    )

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from holdfast.llm.chain_crf import LinearChainCrf, fit_crf
from holdfast.llm.quality import fit_line_model, evaluate_quality
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_df,
    generate_words,
    generate_prose,
    with_clashing_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_menu_text(rng: Random, n_lines: int) -> str:
    return "\n".join(" | ".join(generate_words(rng, 8)) for _ in range(n_lines))


def counts_by_brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCrf:
    rng = Random(0)
    docs = create_df(
        spark,
        enumerate(
            generate_prose(rng, 60) if i % 2 else generate_menu_text(rng, 5)
            for i in range(80)
        ),
    )
    return fit_line_model(
        docs, create_df(spark, [(i, i % 2) for i in range(80)], LABELS_SCHEMA)
    )


def test_counts_match_brute_force(spark, model):
    rng = Random(1)
    passage = generate_words(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 19),
        generate_prose(rng, 20),
        generate_prose(rng, 30_000, per_line=3),
        "a\n \n \na\r\na\n",
    ]
    texts += [
        " ".join([*passage, *generate_words(rng, gap), *passage]) for gap in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "#é<\t"], [8, 2, 1], k=60)) for _ in range(20)
    ] * 2
    docs = with_clashing_columns(
        create_df(spark, [(None, text) for text in texts]), "n_words", "kept"
    )
    result = evaluate_quality(docs, model).collect()
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert [tuple(row[column] for column in columns) for row in result] == list(
        map(counts_by_brute_force, texts)
    )
    assert not any(row.kept and row.base_failed for row in result)
    assert_clashing_columns_preserved(result)
    assert evaluate_quality(create_df(spark, []), model).collect() == []


def test_content_share_determines_whether_document_is_kept(spark, model):
    rng = Random(2)
    texts = [
        f"{generate_menu_text(rng, 1)}\n\n{generate_prose(rng, 60)}\n{generate_menu_text(rng, 1)}",
        f"{generate_prose(rng, 12)}\n{generate_menu_text(rng, 4)}",
    ]
    mostly_content, mostly_boilerplate = evaluate_quality(
        create_df(spark, enumerate(texts)), model
    ).collect()
    assert (mostly_content.boilerplate_lines, mostly_content.kept) == ([0, 7], True)
    assert (
        mostly_boilerplate.boilerplate_lines,
        mostly_boilerplate.kept,
        mostly_boilerplate.base_failed,
    ) == ([1, 2, 3, 4], False, False)
    assert (
        mostly_boilerplate.content_share
        == len("".join(split_words(texts[1].split("\n")[0])))
        / mostly_boilerplate.word_chars
    )


def test_distinguishes_prose_from_menus_in_non_latin_scripts(spark, model):
    russian = "Утром над рекой стоял туман, и рыбаки долго ждали у воды.\nК полудню солнце наконец вышло из-за леса."
    japanese = "朝の川には霧が立ちこめ、漁師たちは長いあいだ岸辺で待っていた。\n昼になると、ようやく森の向こうから日が差してきた。"
    menus = [
        "главная | новости | погода | спорт | вход | помощь",
        "ホーム | 天気 | 運動 | 地図 | 検索 | 設定",
    ]
    result = evaluate_quality(
        create_df(spark, enumerate([russian, japanese, *menus])), model
    ).collect()
    assert [row.content_share for row in result] == [1, 1, 0, 0]


@pytest.mark.parametrize("labels", [[], [(0, 0), (0, None), (None, 1)]])
def test_only_base_rules_apply_when_a_label_class_is_missing(spark, labels):
    docs = create_df(spark, [(0, generate_menu_text(Random(3), 5)), (1, "short")])
    result = evaluate_quality(
        docs, fit_line_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert [row.kept for row in result.collect()] == [True, False]


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    offsets = np.array([0, 1, 1, 6, 14])
    labels = crf.viterbi(features, offsets)
    for start, end in pairwise(offsets):
        emissions = features[start:end] @ crf.weights
        scores = {
            sequence: emissions @ sequence
            + sum(crf.transitions[pair] for pair in pairwise(sequence))
            for sequence in product((0, 1), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(scores, key=scores.get)


def test_crf_learns_to_use_neighbouring_lines():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(8000) < 0.05) % 2 == 1
    features = np.column_stack([np.ones(8000), labels + rng.normal(size=8000)])
    offsets = np.arange(0, 4001, 40)
    crf = fit_crf(features[:4000], labels[:4000], offsets)
    assert crf.weights[1] == pytest.approx(1, abs=0.2)
    assert np.mean((features[4000:, 1] > 0.5) == labels[4000:]) < 0.72
    assert np.mean(crf.viterbi(features[4000:], offsets) == labels[4000:]) > 0.82

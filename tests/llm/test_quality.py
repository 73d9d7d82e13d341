import random
import re
from collections import Counter

import numpy as np
import pytest

from fundmill.llm.quality import (
    QualityRules,
    QualitySignal,
    drop_low_quality,
    evaluate_quality,
    learn_thresholds,
    build_signal_sketches,
)
from tests.comparing import values
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^ \t-\r]+")


def counts_by_brute_force(text):
    words = WORD.findall(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_brute_force(frame):
    rng = random.Random(4)
    fragments = [
        "a",
        "b",
        "A",
        "é🙂",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\u00a0",
    ]
    unique_words = prose(rng, 45)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)),
        *(
            " ".join(unique_words + unique_words[:repeats])
            for repeats in (4, 5, 15, 16)
        ),
    ]
    docs = frame(
        DOCS_SCHEMA, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    quality_df = evaluate_quality(
        with_conflicting_columns(docs, "n_words", "body", "words", "kept")
    )
    expected = [
        (doc_id, *counts_by_brute_force(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[:7] for row in values(quality_df)] == expected
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert quality_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_thresholds_are_per_source_with_fallback_for_small_groups(frame):
    rng = random.Random(5)

    def generate_text(suffix=""):
        return " ".join(word + suffix for word in prose(rng, 200))

    baseline_rows = [
        (0, generate_text(suffix), "xx", source)
        for source, suffix in [("news", "")] * 90 + [("code", "&&")] * 20
    ]
    test_rows = [
        (1, generate_text("&&"), "xx", "news"),
        (2, generate_text("&&"), "xx", "code"),
        (3, generate_text("&&"), "xx", None),
        (4, generate_text(), None, None),
        (5, generate_text("ungsheit"), "yy", "news"),
    ]
    quality_df = evaluate_quality(
        frame(DOCS_SCHEMA, baseline_rows + test_rows), QualityRules(min_group_size=20)
    )
    assert values(
        quality_df.where("doc_id > 0"), "doc_id", "kept", "reasons", "learned_from"
    ) == [
        (1, False, "symbols,word_length", "source"),
        (2, True, "", "source"),
        (3, False, "symbols,word_length", "language"),
        (4, True, "", "corpus"),
        (5, False, "word_length", "corpus"),
    ]
    assert values(quality_df.where("doc_id = 0"), "kept") == [True] * 110


def test_merged_sketches_give_quartiles_of_combined_data(frame):
    samples = np.random.default_rng(1).lognormal(size=4000)
    rules = QualityRules(
        fence=0.0, signals=(QualitySignal("ratio", "x", 0.0, two_sided=True),)
    )
    first, second = (
        build_signal_sketches(
            frame("x double", zip(batch)).selectExpr(
                "x", "'xx' lang", "'a' source", "false base_failed"
            ),
            rules,
        )
        for batch in np.split(np.sort(samples), [700])
    )
    (quartiles,) = values(
        learn_thresholds(first.union(second), rules),
        "limits.ratio.low",
        "limits.ratio.high",
    )
    assert quartiles == pytest.approx(np.quantile(samples, [0.25, 0.75]), rel=0.005)


def test_thresholds_are_learned_per_group_when_quartiles_are_close_or_zero(frame):
    scores = {
        "clean": [0.0] * 200,
        "junk in the tail": [0.0] * 180 + [3.0] * 20,
        "loose": [0.0] * 180 + [0.1] * 20,
        "narrow": [0.1, 0.12] * 100,
        "rare": [0.0] * 197 + [0.04] * 3,
        "tight": [0.0] * 180 + [0.02] * 19 + [1 / 3],
    }
    signals_df = frame(
        "source string, x double",
        [(source, x) for source, xs in scores.items() for x in xs],
    )
    rules = QualityRules(signals=(QualitySignal("ratio", "x", 0.12),))
    sketches = build_signal_sketches(
        signals_df.selectExpr("*", "'xx' lang", "false base_failed"), rules
    )
    thresholds = [
        threshold
        for _, threshold in values(
            learn_thresholds(sketches, rules), "source", "limits.ratio.high"
        )
    ]
    assert thresholds == pytest.approx([0.36, 0.36, 0.3, 0.18, 0.12, 0.06], rel=0.02)


def test_filter_preserves_schema_and_evaluates_duplicate_ids_independently(frame):
    good_text = " ".join(prose(random.Random(6), 80))
    rows = [
        (1, good_text, "xx", "a"),
        (1, good_text, "xx", "a"),
        (1, "short", "xx", "a"),
        (None, good_text, None, None),
        (None,) * 4,
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows), "kept", "limits")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes and values(
        filtered_df, "doc_id", "text"
    ) == [(None, good_text), (1, good_text), (1, good_text)]


def test_tables_with_no_data_for_learning_thresholds(frame):
    assert values(evaluate_quality(frame(DOCS_SCHEMA, []))) == []
    assert values(
        evaluate_quality(frame(DOCS_SCHEMA, [(1, "short", "xx", "a")])),
        "kept",
        "reasons",
    ) == [(False, "base")]

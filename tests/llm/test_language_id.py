import random
import zlib

import numpy as np
import pytest

from fundmill.llm.language_id import (
    TrainingConfig,
    document_languages,
    identify_languages,
    train_language_model,
)
from tests.comparing import values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages that share half of their letters.
ALPHABETS = {"aa": "aeioklmn", "bb": "aeioprst", "cc": "aeioäöüß"}


def generate_text(rng, language, n_words):
    return " ".join(prose(rng, n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(14)
    rows = [
        (generate_text(rng, language, 40), language)
        for language in ["aa"] * 900 + ["bb"] * 100 + ["cc"] * 30
    ]
    return train_language_model(
        frame(LABELLED_SCHEMA, [*rows, (None, "zz"), ("123", "zz"), ("text", None)]),
        TrainingConfig(200),
    )


def test_classifies_held_out_texts_and_rejects_unknown_scripts(model):
    rng = random.Random(15)
    assert model.languages == list(ALPHABETS)
    for language in list(ALPHABETS) * 50:
        predicted, score = model.predict(generate_text(rng, language, 12).title())
        assert predicted == language and model.accept_from < score <= 1
    assert model.predict("これはまったく別の言語です")[1] <= model.accept_from


def test_prediction_uses_full_text(model):
    rng = random.Random(16)
    assert (
        model.predict(
            f"{generate_text(rng, 'aa', 5000)} {generate_text(rng, 'bb', 30_000)}"
        )[0]
        == "bb"
    )


def test_edge_case_rows(frame, model):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, [*enumerate(EDGE_CASE_TEXTS), (None, "42"), (None, "42")]),
        "score",
        "lang_pred",
    )
    actual = values(identify_languages(docs, model))
    assert [doc_id for doc_id, *rest in actual if rest == ["und", 0.0, False]] == [
        None,
        None,
        0,
        1,
        2,
        4,
    ]
    assert [
        doc_id
        for doc_id, language, score, _ in actual
        if language in ALPHABETS and 0 < score <= 1
    ] == [3, 5, 6]


def test_empty_and_single_row_tables(frame, model):
    assert train_language_model(frame(LABELLED_SCHEMA, [])).predict("text") == (
        "und",
        0.0,
    )
    assert train_language_model(frame(LABELLED_SCHEMA, [("only", "aa")])).predict(
        "text"
    ) == ("aa", 1.0)
    assert values(identify_languages(frame(DOCS_SCHEMA, []), model)) == []


def test_scores_are_calibrated_on_held_out_documents(spark, tables_dir):
    predictions_df = document_languages(spark, tables_dir).join(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id"
    )
    rows = values(predictions_df, "doc_id", "held_out", "lang = lang_pred", "score")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    is_correct, scores = zip(*(row[2:] for row in rows if row[1]), strict=True)
    assert sum(is_correct) >= 0.98 * len(is_correct) and sum(scores) == pytest.approx(
        sum(is_correct), rel=0.02
    )


def test_predictions_match_naive_ngram_embedding_average(frame, model):
    def hash_to_bucket(ngram):
        hashed = 0
        for character in ngram:
            hashed = (hashed ^ ord(character)) * 0x9E3779B1 % 2**32
        return hashed >> 15

    rng = random.Random(27)
    texts = [
        generate_text(rng, language, n_words).title()
        for language in ALPHABETS
        for n_words in (1, 5, 3000)
    ] + ["ae\nio 🙂"]
    for (_, language, score, _), text in zip(
        values(identify_languages(frame(DOCS_SCHEMA, enumerate(texts)), model)), texts
    ):
        padded = f" {text.lower()} ".replace("\n", " ")
        ngrams = [
            padded[start : start + n]
            for n in (2, 3, 4)
            for start in range(len(padded) - n + 1)
        ]
        exp_logits = np.exp(
            model.embeddings[list(map(hash_to_bucket, ngrams))].mean(
                axis=0, dtype=float
            )
            @ model.output
        )
        assert (language, score) == (
            model.languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4),
        )

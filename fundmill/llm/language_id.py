"""Language identification by averaged subword embeddings and a linear softmax.

Each text is represented by the mean embedding of its hashed character n-grams. The model is trained
with stochastic gradient descent on a bounded sample. It has a fixed size, so it is broadcast and applied
in one scan with no shuffle. Part of the sample is held out to calibrate the probabilities and to
set the confidence threshold below which a prediction is rejected.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fundmill.llm.batches import map_rows
from fundmill.llm.corpus import balanced_sample, read_table
from fundmill.llm.words import code_points

UNDETERMINED = "und"

_NGRAM_LENGTHS = range(2, 5)
_BUCKET_BITS = 17
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAMS_PER_BATCH = 1 << 14
_EXCERPT_WORDS = (2, 6, 20)
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_documents`` labelled documents are sampled, balanced across languages.

    The confidence threshold is chosen so that accepted predictions on the calibration set reach ``precision``.
    """

    max_documents: int = 2000
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.2
    precision: float = 0.99
    seed: int = 0


class _TrainingExample(NamedTuple):
    label: int
    buckets: np.ndarray
    shares: np.ndarray


def subword_buckets(text: str) -> np.ndarray:
    """Return the hash buckets of all character 2- to 4-grams in a text, with spaces marking word boundaries."""
    codepoints = code_points(f" {text.lower()} ".replace("\n", " "))
    ngram_buckets = []
    hashes = codepoints * _NGRAM_HASH_MULTIPLIER
    for length in _NGRAM_LENGTHS:
        hashes = (hashes[:-1] ^ codepoints[length - 1 :]) * _NGRAM_HASH_MULTIPLIER
        ngram_buckets.append(hashes >> (32 - _BUCKET_BITS))
    return np.concatenate(ngram_buckets)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with per-bucket ``embeddings``, ``output`` weights (dimensions x languages) and a score threshold."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    accept_from: float = 0.5

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of the full text and its probability. Ties go to the first language."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        buckets = subword_buckets(text)
        mean_embedding = 0.0
        for start in range(0, len(buckets), _NGRAMS_PER_BATCH):
            vectors = self.embeddings.take(
                buckets[start : start + _NGRAMS_PER_BATCH], axis=0
            )
            mean_embedding = (
                mean_embedding
                + np.full(len(vectors), 1 / len(buckets), np.float32) @ vectors
            )
        probabilities = _softmax(mean_embedding.astype(float) @ self.output)
        return self.languages[probabilities.argmax()], probabilities.max()


def _extract_ngram_features(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield relative n-gram frequencies for each text, plus a few excerpts so that training covers short texts."""
    for text_hash, language, text in rows:
        words, rng = text.split(), np.random.default_rng(text_hash % 2**64)
        starts = rng.integers(len(words), size=len(_EXCERPT_WORDS))
        excerpts = [
            " ".join(words[start : start + size])
            for start, size in zip(starts, _EXCERPT_WORDS, strict=True)
        ]
        for example_idx, example in enumerate(filter(_has_letter, [text, *excerpts])):
            buckets, counts = np.unique(
                subword_buckets(example).astype(np.int32), return_counts=True
            )
            yield language, text_hash, example_idx, buckets, (
                counts / counts.sum()
            ).astype(np.float32)


def _fit_gradient_descent(
    examples: Sequence[_TrainingExample],
    languages: Sequence[str],
    config: TrainingConfig,
) -> LanguageModel:
    rng = np.random.default_rng(config.seed)
    # Initialize embeddings to zero so that n-grams unseen in training do not favor any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, example_idx in enumerate(example_order):
        label, buckets, freqs = examples[example_idx]
        mean_embedding = freqs @ embeddings[buckets]
        error = _softmax(mean_embedding @ output)
        error[label] -= 1
        error *= config.learning_rate * (1 - step / len(example_order))
        # Normalize the update so that the step in the mean embedding is independent of text length.
        embeddings[buckets] -= np.outer(freqs / (freqs @ freqs), output @ error)
        output -= np.outer(mean_embedding, error) / config.dimensions
    return LanguageModel(languages, embeddings, output)


def _calibrate_model(
    model: LanguageModel, holdout: Sequence[_TrainingExample], precision: float
) -> LanguageModel:
    """Apply temperature scaling fitted on the holdout examples, then set the confidence threshold."""
    logits = (
        np.array(
            [freqs @ model.embeddings[buckets] for _, buckets, freqs in holdout], float
        )
        @ model.output
    )
    labels = np.array([example.label for example in holdout])
    # Label smoothing with one pseudo-count keeps the temperature from degenerating on perfectly separable examples.
    targets = (len(labels) * np.eye(logits.shape[1])[labels] + 1 / logits.shape[1]) / (
        len(labels) + 1
    )
    temperature = max(
        np.geomspace(0.02, 50, 80),
        key=lambda t: (targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
    )

    confidence = _softmax(logits / temperature).max(axis=1)
    confidence_order = (-confidence).argsort(kind="stable")
    precision_at_k = (logits.argmax(axis=1) == labels)[
        confidence_order
    ].cumsum() / np.arange(1, len(labels) + 1)
    num_accepted = (precision_at_k >= precision).nonzero()[0].max(initial=-1) + 1
    threshold = (
        confidence[confidence_order[num_accepted]]
        if num_accepted < len(labels)
        else 0.0
    )
    return replace(
        model,
        output=model.output / temperature,
        accept_from=max(model.accept_from, float(threshold)),
    )


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit and calibrate a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    Tasks reduce each sampled text to at most one frequency per bucket, so memory is bounded regardless of text length.
    """
    valid_docs = labelled_docs.selectExpr("string(lang) AS lang", "text").where(
        r"text RLIKE '\\p{L}'"
    )
    sample = balanced_sample(valid_docs, "lang", ["text"], config.max_documents)
    schema = "lang string, identity long, number int, buckets array<int>, shares array<float>"
    features = map_rows(
        sample.selectExpr("xxhash64(text)", "lang", "text"),
        _extract_ngram_features,
        schema,
    ).toArrow()
    features = features.sort_by(
        [(name, "ascending") for name in ("lang", "identity", "number")]
    )

    languages = features["lang"].unique().to_pylist()
    train = []
    holdout = []
    text_counts = dict.fromkeys(languages, 0)
    for language, _, example_idx, buckets, freqs in zip(
        *(column.to_numpy() for column in features.columns), strict=True
    ):
        text_counts[language] += example_idx == 0
        split = train if text_counts[language] % _CALIBRATION_INTERVAL else holdout
        split.append(_TrainingExample(languages.index(language), buckets, freqs))
    model = _fit_gradient_descent(train, languages, config)
    return _calibrate_model(model, holdout, config.precision) if holdout else model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's ``text``, returning ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated. Rows with null or duplicate ids are classified
    independently. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        local_model = LanguageModel(**broadcast_params.value)
        for doc_id, text in rows:
            language, score = local_model.predict(text)
            yield doc_id, language, score, bool(score > local_model.accept_from)

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return map_rows(docs.selectExpr("bigint(doc_id)", "text"), predict_rows, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One fifth are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out_expr = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"
    model = train_language_model(docs.where(f"NOT {held_out_expr}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "* EXCEPT (doc_id)"
    )

"""Language identification by sparse multinomial logistic regression over TF-IDF character n-grams.

The weights are learned by FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them at exactly
zero. Probabilities are calibrated by temperature scaling on a holdout set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct, when, xxhash64

from touchline.llm.frames import store
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.training import train_with_parameter_mixing
from touchline.llm.words import batch_texts, count_unique_values
from touchline.sources.files import scratch_scope

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_MODULUS = 11
_TEMPERATURES = np.geomspace(0.02, 50, 241)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. N-grams of 1 to ``max_order`` characters are hashed to ``2 ** feature_bits`` features.

    Document frequencies are computed over all labelled texts. Weights and temperature are fitted on a uniform
    sample of at most ``max_examples`` distinct, untruncated examples. ``rate``, ``smoothing``, ``l1`` and ``l2`` are
    FTRL's alpha, beta and regularization strengths.
    """

    max_examples: int = 20_000
    max_order: int = 4
    feature_bits: int = 18
    epochs: int = 3
    rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.002
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``weights`` has one column per language, one row per feature and a final intercept row."""

    languages: tuple[str, ...]
    max_order: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    labelled: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    Rows with a null ``lang`` or no letters are skipped. If no rows remain, the model has no languages.
    """
    valid_examples = labelled.filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    ).select("text", "lang")
    idf = _inverse_document_frequencies(valid_examples, config)
    with scratch_scope(labelled.sparkSession):
        hashed = valid_examples.withColumn("lot", xxhash64("text", "lang"))
        hash_cutoff = (
            hashed.select("lot")
            .distinct()
            .orderBy("lot")
            .limit(config.max_examples)
            .agg(F.max("lot"))
            .first()
        )
        sample = store(
            hashed.filter(col("lot") <= lit(hash_cutoff[0])).dropDuplicates(["lot"]),
            "language-examples",
        )
        counts = dict(sample.groupBy("lang").count().collect())
        languages = tuple(sorted(counts))

        # Exclude rare languages from the holdout set, as they need all their examples for training.
        holdout_languages = [
            language
            for language in languages
            if counts[language] >= 2 * _CALIBRATION_MODULUS
        ]
        is_holdout = col("lang").isin(holdout_languages) & (
            col("lot") % _CALIBRATION_MODULUS == 0
        )
        weights = _fit_weights(sample.filter(~is_holdout), languages, idf, config)
        temperature = _fit_temperature(
            sample.filter(is_holdout),
            LanguageModel(languages, config.max_order, idf, weights),
        )
    return LanguageModel(languages, config.max_order, idf, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score``.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the model has no
    languages. Ties go to the first language in order. Rows are scored independently, so ids and duplicates have no
    effect. Other columns pass through, and empty input gives empty output.
    """
    predictions = pack_rows(docs, verdict=_predict_language(model))
    return unpack_rows(
        predictions, lang_pred=col("verdict.language"), score=col("verdict.score")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep, unchanged, the rows where :func:`identify_language` detects a language scoring at least ``min_score``."""
    score = _predict_language(model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def ngram_counts(
    texts: pa.Array, max_order: int, num_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed n-gram feature indices and counts of each text, after lowercasing and padding with spaces."""
    unused_bits = np.uint32(33 - num_features.bit_length())
    for text in (text for chunk in batch_texts(texts) for text in chunk):
        padded = f" {text.decode(errors='replace').lower()} "
        code_points = np.maximum(
            np.frombuffer(padded.encode("utf-32-le"), np.uint32), ord(" ")
        )
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for order in range(1, max_order):
            prefixes = ngram_hashes[-1][:-1]
            ngram_hashes.append(
                ((prefixes ^ (prefixes >> np.uint32(15))) + code_points[order:])
                * _HASH_MULTIPLIER
            )
        yield count_unique_values(np.concatenate(ngram_hashes) >> unused_bits)


def _tfidf_vectors(
    texts: pa.Array, max_order: int, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse, L2-normalized TF-IDF vectors with sublinear TF, each with a 1 appended for the intercept."""
    for features, counts in ngram_counts(texts, max_order, len(idf)):
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        yield np.append(features, len(idf)), np.append(
            values / np.sqrt(values @ values), np.float32(1)
        )


def _inverse_document_frequencies(
    examples: DataFrame, config: LanguageTrainingConfig
) -> np.ndarray:
    num_features = 2**config.feature_bits

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_features, np.int32)
        for batch in batches:
            for features, _ in ngram_counts(
                batch["text"], config.max_order, num_features
            ):
                doc_counts[features] += 1
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": seen, "documents": doc_counts[seen]})

    partial_counts = examples.select("text").mapInArrow(
        count_documents, "feature long, documents int"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(num_features)
    frequencies[features.to_numpy()] = doc_counts.to_numpy()
    # Every text contains the padding space, so the highest frequency is the number of texts.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _fit_weights(
    examples: DataFrame,
    languages: tuple[str, ...],
    idf: np.ndarray,
    config: LanguageTrainingConfig,
) -> np.ndarray:
    """Fit weights with FTRL. Each feature's state is its adjusted gradient sums (z), then squared gradient sums (n)."""
    num_classes = len(languages)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-config.l1, config.l1) - z
        return soft_thresholded / (
            (config.smoothing + sqrt_n) / config.rate + config.l2
        )

    def train_batch(state: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = _tfidf_vectors(batch["text"], config.max_order, idf)
        for language, (features, values) in zip(
            batch["lang"].to_pylist(), vectors, strict=True
        ):
            feature_state = state.take(features, axis=0).T.copy()
            z = feature_state[:num_classes]
            n = feature_state[num_classes:]
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n)
            error = np.exp(_log_softmax(weights @ values))
            error[languages.index(language)] -= 1
            gradient = error[:, None] * values
            n += gradient**2
            z += gradient - (np.sqrt(n) - sqrt_n) / config.rate * weights
            state[features] = feature_state.T

    initial_state = np.zeros((len(idf) + 1, 2 * num_classes), np.float32)
    state = train_with_parameter_mixing(
        examples, initial_state, train_batch, config.epochs if num_classes > 1 else 0
    )
    return compute_weights(state[:, :num_classes], np.sqrt(state[:, num_classes:]))


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Grid-search the temperature that minimizes cross-entropy.

    Labels are smoothed as in Platt scaling; otherwise perfectly classified examples would drive it to zero.
    """
    num_examples = examples.count()
    num_classes = len(model.languages)
    if not num_examples:
        return 1.0

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = _logits(batch["text"], model)
            one_hot = np.eye(num_classes)[
                [
                    model.languages.index(language)
                    for language in batch["lang"].to_pylist()
                ]
            ]
            target = (num_examples * one_hot + 1 / num_classes) / (num_examples + 1)
            loss = [
                -(target * _log_softmax(logits / temperature)).sum()
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    losses = examples.mapInArrow(compute_losses, "temperature double, loss double")
    return min(
        losses.groupBy("temperature").sum("loss").collect(), key=lambda row: row[::-1]
    )[0]


def _predict_language(model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined

    @arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.exp(_log_softmax(_logits(texts, model) / model.temperature))
        predicted_languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_languages, probs.max(axis=1)], ["language", "score"]
        )

    return when(_has_letter(col("text")), predict("text")).otherwise(undetermined)


def _logits(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    vectors = _tfidf_vectors(texts, model.max_order, model.idf)
    logits = [
        values @ model.weights.take(features, axis=0) for features, values in vectors
    ]
    return np.array(logits, np.float64).reshape(len(texts), len(model.languages))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")

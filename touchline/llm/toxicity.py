"""Toxic span tagging with a linear-chain conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on texts annotated with toxic spans. When only document-level labels are available,
:func:`mark_cues` derives the spans first. A token is a sequence of letters, digits and non-ASCII characters. Its
features are hashes of the full token and of its byte prefixes, so that words with the same stem share weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    log,
    when,
    xxhash64,
)

from touchline.llm import crf
from touchline.llm.frames import store
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE
from touchline.llm.training import train_with_parameter_mixing
from touchline.llm.words import (
    PUNCTUATION,
    TokenizedTexts,
    batch_texts,
    mix_hash64,
    split_words,
    count_unique_values,
)
from touchline.sources.files import scratch_scope

_STEM_BYTES = (None, 4, 5, 6, 7)
_NUM_FEATURES = 2**20
# Indices of the bias and transition weights, which are stored after the feature weights.
_BIAS, _BOND = _NUM_FEATURES, _NUM_FEATURES + 1
_INITIAL_BIAS = -6.0
_STEP_BYTES = 2**14
_MAX_CUES = 100_000
_MIN_TOKEN_PROBABILITY = 0.1

_TAG_RESULT_TYPE = f"struct<evidence: array<double>, spans: {SPANS_TYPE}>"
_ARROW_TAG_RESULT_TYPE = pa.struct(
    {"evidence": pa.list_(pa.float64()), "spans": ARROW_SPANS_TYPE}
)
# Prior mean that the calibration weights shrink towards when there are few documents.
_PRIOR_CALIBRATION = np.array([-4.0, 4.0, 2.0, -0.5])


@dataclass(frozen=True)
class ToxicityModel:
    """CRF ``weights``, and the ``calibration`` coefficients that map a document's marginals to log-odds."""

    weights: np.ndarray
    calibration: np.ndarray


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return the full ``text`` and boolean ``toxic`` for a uniform sample of up to ``max_examples`` labelled ids.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Null ids, labels and texts are dropped, and rows are
    deduplicated. An id with conflicting labels is treated as toxic.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )
    return store(
        sample.withColumn("lot", xxhash64("text", "toxic"))
        .dropDuplicates(["lot"])
        .drop("lot"),
        "labelled",
    )


def mark_cues(
    labelled: DataFrame, min_precision: float = 0.6, min_llr: float = 10.0
) -> DataFrame:
    """Add a ``spans`` column covering the tokens in toxic texts that have a cue feature.

    ``labelled`` must be materialized, with ``text`` and boolean ``toxic`` columns. Rows with a null are dropped.
    Within a text, a feature is counted once per distinct token that has it. A feature is a cue if its precision
    (the share of its occurrences in toxic texts) is at least ``min_precision`` of the way from the base rate to 1,
    and its log-likelihood ratio (LLR) against the base rate is at least ``min_llr``. Only the top 100,000 cues
    by LLR are used.
    """
    labelled = labelled.select("text", "toxic").dropna()
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    feature_counts = labelled.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    feature_counts = store(
        feature_counts.groupBy("feature").agg(*sum_exprs), "feature-uses"
    )
    total_toxic, total_clean = (
        total or 0 for total in feature_counts.agg(*sum_exprs).first()
    )
    base_rate = (total_toxic + 0.5) / (total_toxic + total_clean + 1)

    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    llr = toxic * log(precision / base_rate) + coalesce(
        clean * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    cues = feature_counts.filter(
        (precision >= base_rate + min_precision * (1 - base_rate)) & (llr >= min_llr)
    )
    cues = (
        cues.orderBy(llr.desc(), "feature")
        .limit(_MAX_CUES)
        .toArrow()["feature"]
        .to_numpy()
    )

    @arrow_udf(SPANS_TYPE)
    def find_cue_spans(texts: pa.Array) -> pa.Array:
        spans = []
        for text_batch in batch_texts(texts):
            words = split_words(text_batch, PUNCTUATION)
            spans += _tags_to_spans(
                words, np.isin(_hash_features(words), cues).any(axis=0)
            )
        return pa.array(spans, ARROW_SPANS_TYPE)

    return labelled.withColumn("spans", find_cue_spans(when(toxic, col("text"))))


def train_toxicity_model(
    examples: DataFrame, epochs: int = 4, learning_rate: float = 1.0, l2: float = 0.001
) -> ToxicityModel:
    """Train a model on all rows of ``text``, toxic ``spans`` and the document-level ``toxic`` label.

    The CRF is fitted with AdaGrad to maximise the L2-regularised likelihood of the tags; a token is tagged toxic
    if it starts inside a span. Rows with a null text or label are dropped, and a model trained on no rows flags
    nothing as toxic. Calibration collects five values per example to the driver, so pass a bounded sample, such
    as one from :func:`sample_labelled_docs`.
    """

    def adagrad_update(state: np.ndarray, batch: pa.RecordBatch) -> None:
        spans = iter(batch["spans"].to_pylist())
        for text_batch in batch_texts(batch["text"], _STEP_BYTES):
            words = split_words(text_batch, PUNCTUATION)
            indices, gradient = _compute_gradient(
                words,
                _spans_to_tags(words, [next(spans) or [] for _ in text_batch]),
                state[:, 0],
            )
            gradient += l2 * state[indices, 0] * (indices < _NUM_FEATURES)
            state[indices, 1] += gradient**2
            state[indices, 0] -= learning_rate * gradient / np.sqrt(state[indices, 1])

    state = np.zeros((_NUM_FEATURES + 2, 2), np.float32)
    state[:, 1], state[_BIAS, 0] = 1.0, _INITIAL_BIAS
    with scratch_scope(examples.sparkSession):
        valid_examples = examples.select(
            "text", "spans", col("toxic").cast("boolean")
        ).dropna(subset=["text", "toxic"])
        valid_examples = store(
            valid_examples.withColumn("lot", xxhash64(*valid_examples.columns)),
            "toxicity-examples",
        )
        weights = train_with_parameter_mixing(
            valid_examples, state, adagrad_update, epochs
        )[:, 0].copy()
        calibration_data = (
            valid_examples.select(
                _tag_text(weights)["evidence"].alias("evidence"), "toxic"
            )
            .toArrow()
            .drop_null()
        )
    features = np.array(calibration_data["evidence"].to_pylist()).reshape(
        len(calibration_data), len(_PRIOR_CALIBRATION)
    )
    return ToxicityModel(
        weights, _fit_calibration(features, calibration_data["toxic"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the document-level probability that ``text`` is toxic, and ``toxic_spans``.

    Each span covers consecutive tokens with a toxicity probability above 0.5. A text that is null or has no
    tokens scores 0 and has no spans. Rows are scored independently, so ids and duplicates have no effect. Other
    columns are preserved, and empty input produces empty output.
    """
    terms = (
        col("tagged.evidence")[index] * weight
        for index, weight in enumerate(model.calibration.tolist())
    )
    score = coalesce(1 / (1 + exp(-sum(terms))), lit(0.0))
    return unpack_rows(
        pack_rows(docs, tagged=_tag_text(model.weights)),
        score=score,
        toxic_spans=col("tagged.spans"),
    )


def _tag_text(weights: np.ndarray) -> Column:
    @arrow_udf(_TAG_RESULT_TYPE)
    def tag(texts: pa.Array) -> pa.Array:
        results = []
        for text_batch in batch_texts(texts):
            words = split_words(text_batch, PUNCTUATION)
            marginals, _ = _token_marginals(
                _hash_features(words) % _NUM_FEATURES,
                _continuation_mask(words),
                weights,
            )
            doc_features = map(
                _calibration_features, np.split(marginals, words.bounds[1:-1])
            )
            results += zip(
                doc_features, _tags_to_spans(words, marginals > 0.5), strict=True
            )
        return pa.array(results, _ARROW_TAG_RESULT_TYPE)

    return tag("text")


def _calibration_features(chances: np.ndarray) -> list[float] | None:
    """Return the intercept, log expected toxic token count, maximum token probability and log text length.

    Low probabilities are excluded from the expected count, as they would otherwise inflate it for any long text.
    """
    if not len(chances):
        return None
    return [
        1.0,
        np.log1p(chances[chances > _MIN_TOKEN_PROBABILITY].sum()),
        chances.max(),
        np.log1p(len(chances) / 100),
    ]


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using the Jaakkola-Jordan curvature bound, which prevents divergence."""
    weights = _PRIOR_CALIBRATION
    for _ in range(200):
        margin = np.maximum(np.abs(features @ weights), 1e-9)
        curvature = (
            features.T * (np.tanh(margin / 2) / (2 * margin))
        ) @ features + np.eye(len(weights))
        weights = np.linalg.solve(
            curvature, features.T @ (labels - 0.5) + _PRIOR_CALIBRATION
        )
    return weights


def _compute_gradient(
    words: TokenizedTexts, tags: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient of the negative log-likelihood of ``tags``, as weight indices and values."""
    feature_indices = _hash_features(words) % _NUM_FEATURES
    is_continuation = _continuation_mask(words)
    marginals, pair_marginals = _token_marginals(
        feature_indices, is_continuation, weights
    )
    error = marginals - tags
    pair_error = ((pair_marginals - (tags[1:] & tags[:-1])) * is_continuation[1:]).sum()
    active_indices, inverse = np.unique(feature_indices.ravel(), return_inverse=True)
    gradient = np.bincount(inverse, np.tile(error, len(feature_indices)))
    return np.append(active_indices, [_BIAS, _BOND]), np.append(
        gradient, [error.sum(), pair_error]
    )


def _token_marginals(
    feature_indices: np.ndarray, is_continuation: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return crf.compute_marginals(
        weights[feature_indices].sum(axis=0) + weights[_BIAS],
        weights[_BOND] * is_continuation,
    )


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return a matrix of hashes with one row per feature template and one column per token."""
    hashes = [
        mix_hash64(words.hashes(prefix_bytes) + np.uint64(template_id))
        for template_id, prefix_bytes in enumerate(_STEM_BYTES)
    ]
    return np.stack(hashes).view(np.int64)


def _continuation_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the tokens that belong to the same text as the previous token."""
    is_continuation = np.ones(len(words.starts) + 1, bool)
    is_continuation[words.bounds] = False
    return is_continuation[:-1]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each feature's occurrences in toxic and clean texts."""
    for batch in batches:
        for label in (True, False):
            for text_batch in batch_texts(
                batch["text"].filter(np.asarray(batch["toxic"]) == label), 2**21
            ):
                words = split_words(text_batch, PUNCTUATION)
                features = _hash_features(words)
                _, unique_indices = np.unique(
                    features[0] ^ words.text_of(np.arange(len(words.starts))),
                    return_index=True,
                )
                unique_features, counts = count_unique_values(
                    features[:, unique_indices].ravel()
                )
                yield pa.record_batch(
                    {
                        "feature": unique_features,
                        "toxic": counts * label,
                        "clean": counts * (not label),
                    }
                )


def _spans_to_tags(words: TokenizedTexts, spans: list[list[dict]]) -> np.ndarray:
    tags = np.zeros(len(words.starts), bool)
    for text_offset, text_spans in zip(words.origins, spans):
        for span in text_spans:
            start, end = np.searchsorted(
                words.starts, [text_offset + span["start"], text_offset + span["end"]]
            )
            tags[start:end] = True
    return tags


def _tags_to_spans(
    words: TokenizedTexts, tags: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Merge consecutive tagged tokens into ``(start, end)`` byte spans for each text."""
    extends_span = tags & np.roll(tags, 1) & _continuation_mask(words)
    first_tokens = np.flatnonzero(tags & ~extends_span)
    last_tokens = np.flatnonzero(tags & ~np.roll(extends_span, -1))
    spans: list[list[tuple[int, int]]] = [[] for _ in words.origins[1:]]
    for text_index, start, end in zip(
        words.text_of(first_tokens),
        words.starts[first_tokens],
        words.ends[last_tokens],
        strict=True,
    ):
        spans[text_index].append(
            (start - words.origins[text_index], end - words.origins[text_index])
        )
    return spans

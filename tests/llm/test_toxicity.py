import random
from itertools import product
from statistics import mean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    cut,
    frame,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
    words,
)
from touchline.llm import crf
from touchline.llm.language import LanguageModel
from touchline.llm.model_files import load_model, save_model
from touchline.llm.spans import SPANS_TYPE
from touchline.llm.toxicity import (
    ToxicityModel,
    sample_labelled_docs,
    mark_cues,
    score_toxicity,
    train_toxicity_model,
)

# Made-up insults.
INSULTS = ["grubnik", "snörvel", "twazzle", "blorch"]
LABELS_SCHEMA = "doc_id long, toxic int"


@given(st.lists(st.tuples(st.floats(-8, 8), st.floats(-8, 8)), min_size=1, max_size=7))
def test_marginals_match_brute_force_enumeration(chain):
    emissions, transitions = np.array(chain).T
    tag_sequences = np.array(list(product([0, 1], repeat=len(chain))))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ emissions + pairs @ transitions[1:])
    unary_marginals, pairwise_marginals = crf.compute_marginals(emissions, transitions)
    assert np.allclose(unary_marginals, weights @ tag_sequences / weights.sum())
    assert np.allclose(pairwise_marginals, weights @ pairs / weights.sum())


def test_concatenated_marginals_match_per_text_marginals():
    emissions, transitions = np.random.default_rng(0).normal(0, 12, (2, 1001, 7))
    transitions[:, 0] = 0
    expected = np.concatenate(
        [crf.compute_marginals(*chain)[0] for chain in zip(emissions, transitions)]
    )
    assert np.allclose(
        crf.compute_marginals(emissions.ravel(), transitions.ravel())[0], expected
    )


def generate_samples(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        tokens = words(rng, rng.randint(1, 200))
        is_toxic = rng.random() < 0.15
        for insult in rng.choices(INSULTS, k=is_toxic * rng.randint(1, 3)):
            tokens.insert(rng.randrange(len(tokens)), insult)
        rows.append((doc_id, " ".join(tokens), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    train_df = frame(
        spark, generate_samples(0, 800), "doc_id long, text string, toxic int"
    )
    return train_toxicity_model(mark_cues(sample_labelled_docs(train_df, train_df)))


def test_model_trained_on_document_labels_predicts_held_out_scores_and_spans(
    spark, model
):
    rows = score_toxicity(
        frame(spark, generate_samples(1, 500), "doc_id long, text string, toxic int"),
        model,
    ).collect()
    assert mean((row.score >= 0.3) == row.toxic for row in rows) > 0.99
    tagged_words = [
        word
        for row in rows
        for span in row.toxic_spans
        for word in cut(row.text, span).split()
    ]
    assert tagged_words == [
        word for row in rows for word in row.text.split() if word in INSULTS
    ]


def test_model_trained_on_spans_learns_context_dependent_toxicity(spark):
    rng, examples = random.Random(2), []
    for i in range(6000):
        prefix = random_text(rng, 12)
        phrase, span_length = [("grubnik face", 12), ("face", 0), ("face", 0)][i % 3]
        span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + span_length}
        examples.append(
            (
                f"{prefix} {phrase} {random_text(rng, 12)}",
                [span] if span_length else [],
                bool(span_length),
            )
        )
    model = train_toxicity_model(
        frame(spark, examples, f"text string, spans {SPANS_TYPE}, toxic boolean")
    )
    text = "bade face fi grubnik face gohu"
    spans = score_toxicity(frame(spark, [(1, text)]), model).first().toxic_spans
    assert [cut(text, span) for span in spans] == ["grubnik face"]


def test_sampling_respects_max_examples_and_skips_invalid_labels(spark):
    docs = frame(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, None),
            (None, "b"),
            (4, "c"),
            (5, "d"),
            (6, ""),
        ],
    )
    labels = frame(
        spark,
        [(1, 0), (2, 0), (3, 1), (None, 1), (4, None), (5, 0), (5, 1), (6, 0), (7, 1)],
        LABELS_SCHEMA,
    )
    sample = sample_labelled_docs(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )
    assert sorted(map(tuple, sample.collect())) == [
        ("", False),
        ("a", False),
        ("d", True),
    ]
    assert sample_labelled_docs(docs, labels, max_examples=1).count() <= 1


def test_saved_model_round_trips_and_rejects_overwrite_and_wrong_type(
    spark, model, tmp_path
):
    model_dir = f"{tmp_path}/model"
    docs = frame(spark, [row[:2] for row in generate_samples(4, 50)])
    save_model(spark, model, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, model_dir)
    with pytest.raises(ValueError, match="holds no LanguageModel"):
        load_model(spark, LanguageModel, model_dir)
    loaded_model = load_model(spark, ToxicityModel, model_dir)
    assert (
        score_toxicity(docs, loaded_model).collect()
        == score_toxicity(docs, model).collect()
    )


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(3), 200_000)
    docs = [(1, None), (2, ""), (3, "?!"), (None, "Snörvel!"), *[(4, "bade")] * 2]
    docs += [(5, long_text), (6, long_text + " blorch ba" * 9)]
    rows = collect_checked_rows(
        score_toxicity(with_conflicting_columns(frame(spark, docs)), model)
    )
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert [row["score"] >= 0.3 for row in rows[3:]] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert [len(row["toxic_spans"]) for row in rows] == [0, 0, 0, 1, 0, 0, 0, 9]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = frame(spark, [(1, "grubnik"), (2, "word " * 100_000)])
    model = train_toxicity_model(
        mark_cues(sample_labelled_docs(docs, frame(spark, [], LABELS_SCHEMA))), epochs=1
    )
    assert all(
        row.score < 0.3 and not row.toxic_spans
        for row in score_toxicity(docs, model).collect()
    )

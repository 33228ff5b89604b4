import random
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpora import (
    frame,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from touchline.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from touchline.llm.model_files import load_model, save_model

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka li mo nu ta se ri",
    "bb": "ka li mo nu ta zo vé",
    "cc": "да не ко ми ру",
}


def generate_samples(seed: int, count: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (doc_id, random_text(rng, rng.randint(1, max_words), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "kali", "aa"),
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "kali", None),
    ]
    return train_language_model(
        with_conflicting_columns(
            frame(
                spark,
                generate_samples(0, 6000, 5) + edge_case_rows * 2,
                LABELLED_SCHEMA,
            )
        )
    )


def test_model_is_sparse_and_accurate_on_held_out_texts(spark, model):
    rows = identify_language(
        frame(spark, generate_samples(1, 600, 60), LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert mean(row.lang_pred == row.lang for row in rows) > 0.98
    assert np.count_nonzero(model.weights) < 0.02 * model.weights.size


def test_scores_are_calibrated_on_ambiguous_texts(spark, model):
    rows = identify_language(
        frame(spark, generate_samples(2, 3000, 5), LABELLED_SCHEMA), model
    ).collect()
    accuracy = mean(row.lang_pred == row.lang for row in rows)
    assert accuracy < 0.98 and mean(row.score for row in rows) == pytest.approx(
        accuracy, abs=0.025
    )
    assert model.temperature != 1


def test_l1_penalty_increases_sparsity_and_weights_are_independent_of_partitioning(
    spark,
):
    docs = frame(spark, generate_samples(3, 300, 20), LABELLED_SCHEMA)
    unregularized_config = LanguageTrainingConfig(200, epochs=1, l1=0)
    l1_config = LanguageTrainingConfig(200, epochs=1, l1=0.05)
    weights = train_language_model(docs, l1_config).weights
    assert (
        0
        < np.count_nonzero(weights)
        < 0.7
        * np.count_nonzero(train_language_model(docs, unregularized_config).weights)
    )
    assert np.array_equal(
        train_language_model(docs.repartition(3), l1_config).weights, weights
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_model(spark, LanguageModel, f"{tmp_path}/model")
    docs = frame(spark, generate_samples(5, 50, 5), LABELLED_SCHEMA)
    assert (loaded.languages, loaded.temperature) == (
        model.languages,
        model.temperature,
    )
    assert (
        identify_language(docs, loaded).collect()
        == identify_language(docs, model).collect()
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    mixed_language_text = f"{random_text(rng, 20_000, SYLLABLES['cc'][:2])} {random_text(rng, 200_000, SYLLABLES['bb'])}"
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ?! €"),
        (None, "ДАНЕ"),
        *[(4, "seri rise")] * 2,
        (5, mixed_language_text),
    ]
    docs = with_conflicting_columns(frame(spark, docs)).selectExpr(
        "*", "'old' AS score"
    )
    rows = collect_checked_rows(identify_language(docs, model))
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "cc",
        "aa",
        "aa",
        "bb",
    ]
    assert [0 < row["score"] <= 1 for row in rows] == [False] * 3 + [True] * 4
    assert [
        row["doc_id"]
        for row in collect_checked_rows(filter_by_language_score(docs, model, 0.5))
    ] == [None, 4, 4, 5]


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], ("und", 0.0)), ([(1, "kali", "aa")], ("aa", 1.0))]
)
def test_fewer_than_two_languages(spark, labelled, verdict):
    model = train_language_model(frame(spark, labelled, LABELLED_SCHEMA))
    assert (
        tuple(identify_language(frame(spark, [(1, "text")]), model).first())[2:]
        == verdict
    )

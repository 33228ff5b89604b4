import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    frame,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
    words,
)
from touchline.llm import jaccard
from touchline.llm.jaccard import (
    SimilarityRule,
    drop_near_duplicates,
    similarity_components,
)
from touchline.llm.partenum import signatures


def brute_force(texts: list[str], rule: SimilarityRule) -> list[tuple[int, int]]:
    def build_shingles(tokens):
        starts = range(max(len(tokens) - rule.shingle_words + 1, bool(tokens)))
        return {tuple(tokens[start : start + rule.shingle_words]) for start in starts}

    shingle_sets = [build_shingles(text.encode().lower().split()) for text in texts]
    labels = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and len(left & right) >= rule.threshold * len(left | right):
                min_label, max_label = sorted([labels[j], labels[i]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return list(zip(map(len, shingle_sets), labels))


def apply_random_edits(
    rng: random.Random, tokens: list[str], edit_count: int
) -> list[str]:
    tokens = list(tokens)
    for _ in range(edit_count):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return tokens


@settings(max_examples=500, deadline=None)
@given(
    shared=st.integers(1, 700),
    split=st.floats(0, 1),
    threshold=st.sampled_from(["3/4", "1/5", "9/10", "1"]),
    grades=st.integers(1, 4),
    seed=st.integers(0),
)
def test_sets_at_similarity_threshold_share_a_signature(
    shared, split, threshold, grades, seed
):
    threshold = Fraction(threshold)
    difference_count = int(shared / threshold) - shared
    features = np.random.default_rng(seed).integers(
        0, 2**64, shared + difference_count, np.uint64
    )
    left_only_count = round(split * difference_count)
    left_signatures, right_signatures = (
        signatures(subset, (subset % grades).astype(np.uint8), threshold)[0]
        for subset in (features[: left_only_count + shared], features[left_only_count:])
    )
    assert set(left_signatures) & set(right_signatures)


def test_sets_overlapping_only_in_frequent_features_share_no_signature():
    features = np.random.default_rng(0).integers(0, 2**64, (101, 150), np.uint64)
    frequency_levels = np.repeat([9, 0], 150).astype(np.uint8)
    signatures_by_set = [
        signatures(
            np.concatenate([features[0], unique_features]),
            frequency_levels,
            Fraction(3, 4),
        )[0]
        for unique_features in features[1:]
    ]
    assert max(Counter(np.concatenate(signatures_by_set)).values()) == 1


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityRule(),
        SimilarityRule(shingle_words=2, threshold=0.8, block_documents=3),
    ],
)
def test_components_match_brute_force(spark, rule):
    rng = random.Random(0)
    footer, texts = words(rng, 40), []
    for length in (1, 4, 5, 8, 20, 66, 130, 400):
        variants = [words(rng, length)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 2 + length // 20)
                )
            )
        texts += [
            " ".join(tokens + footer * (rng.random() < 0.3)) for tokens in variants
        ]
    rng.shuffle(texts)
    expected = brute_force(texts, rule)
    rows = (
        similarity_components(frame(spark, enumerate(texts)), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == expected
    assert 20 < len({label for _, label in expected}) < len(set(texts)) - 20


def test_large_near_duplicate_cluster_has_bounded_task_size_and_linear_work(
    spark, monkeypatch
):
    rng = random.Random(1)
    base_tokens = words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, base_tokens, 1)) for _ in range(3000)]
    group_sizes = Counter()
    original_verify = jaccard._verify

    def spy_verify(candidates_df, *args):
        group_sizes.update(
            (id(candidates_df), row.pool, row.meeting)
            for row in candidates_df.collect()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verify", spy_verify)
    result = similarity_components(
        frame(spark, enumerate(texts)), SimilarityRule(block_documents=200)
    )
    assert {row.component_id for row in result.collect()} == {0}
    assert max(group_sizes.values()) < 2.5 * 200 and group_sizes.total() < 10 * len(
        texts
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = random_text(random.Random(2), 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b c d e f g"),
        (5, "A b\tc d e f g h"),
        (4, "b c d e f g h"),
    ]
    docs += [
        (None, "alone"),
        *[(6, "É é")] * 2,
        (7, "é é"),
        (7, "É É"),
        (9, long_text),
        (8, f"{long_text} more"),
    ]
    return with_conflicting_columns(frame(spark, docs))


def test_assigns_components_to_edge_case_rows(odd_docs):
    rows = [
        (row["doc_id"], row["n_shingles"], row["component_id"])
        for row in collect_checked_rows(similarity_components(odd_docs))
    ]
    max_shingles = max(size for _, size, _ in rows)
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (None, 3, 4),
        (5, 4, 4),
        (4, 3, 4),
        (None, 1, None),
    ]
    assert Counter(rows) == Counter(
        [
            *expected,
            *[(6, 1, 6), (7, 1, 7)] * 2,
            (9, max_shingles - 1, 8),
            (8, max_shingles, 8),
        ]
    )
    assert max_shingles > 199_000


def test_keeps_one_row_per_component_for_edge_cases(odd_docs):
    deduplicated_rows = collect_checked_rows(drop_near_duplicates(odd_docs))
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [1, 2, 3, 4, None, 6, 7, 7, 8]
    )

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    cut,
    frame,
    plan_of,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from touchline.llm import decontamination
from touchline.llm.decontamination import (
    ContaminationRule,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(
    text: str, items: list[tuple], window_words: int
) -> tuple[int, int, list[str]]:
    def tokenize(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        size = min(window_words, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in windows
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("case", ["whole", "in parts", "colliding hashes"])
def test_hits_match_brute_force(spark, monkeypatch, case):
    if case == "colliding hashes":
        monkeypatch.setattr(
            decontamination,
            "window_hashes",
            lambda hashes, width: np.zeros_like(hashes[width - 1 :]),
        )
    rng = random.Random(0)

    def generate_text(word_count):
        words = rng.choices(["a", "B", "c1", "É", "é"], k=word_count)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, generate_text(rng.randint(2, 9))) for item_id in range(5, 17)]
    texts = [generate_text(rng.randint(0, 60)) for _ in range(60)]
    rule = ContaminationRule(
        window_words=4, broadcast_bytes=120 if case == "in parts" else 2**20
    )
    result = find_contamination(
        frame(spark, enumerate(texts)), frame(spark, items, BENCHMARK_SCHEMA), rule
    )
    rows = result.orderBy("doc_id").select("n_words", "n_hit", "item_ids").collect()
    assert list(map(tuple, rows)) == [brute_force(text, items, 4) for text in texts]


def test_documents_or_spans_are_removed_in_one_scan_without_a_shuffle(spark):
    item = " ".join(f"q{index}" for index in range(13))
    filler = "é " * 247
    benchmark = frame(spark, [(1, item)], BENCHMARK_SCHEMA)
    docs = [
        (1, filler + item.upper()),
        (2, f"{filler}{item}, end"),
        (3, item[3:]),
        (4, None),
    ]
    filtered_df, redacted_df = (
        remove(frame(spark, docs), benchmark)
        for remove in (drop_contaminated, cut_contamination)
    )
    assert sorted(map(tuple, filtered_df.collect())) == docs[1:]
    assert sorted(map(tuple, redacted_df.collect())) == [
        (1, filler),
        (2, f"{filler}, end"),
        *docs[2:],
    ]
    for plan in map(plan_of, (filtered_df, redacted_df)):
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_partitioned_benchmark_stores_only_hits_and_matches_single_broadcast_on_edge_cases(
    spark, monkeypatch
):
    stored, original_store = [], decontamination.store

    def spy_store(df, label):
        stored.append((label, original_store(df, label)))
        return stored[-1][1]

    monkeypatch.setattr(decontamination, "store", spy_store)
    benchmark = frame(
        spark,
        [(10, "X1 y1"), (9, "y1 z1"), (None, "w1"), (1, None), (2, "?!")],
        BENCHMARK_SCHEMA,
    )
    texts = [
        "x1 y1 z1",
        "x1 y1 z1",
        "w1 other",
        None,
        "",
        *(f"clean {index}" for index in range(50)),
    ]
    docs = with_conflicting_columns(frame(spark, zip(texts), "text string"))
    rules = (ContaminationRule(), ContaminationRule(broadcast_bytes=4))
    baseline_rows, partitioned_rows = (
        sorted(
            collect_checked_rows(find_contamination(docs, benchmark, rule)), key=repr
        )
        for rule in rules
    )
    assert partitioned_rows == baseline_rows and sorted(
        row["n_hit"] for row in baseline_rows
    ) == [0] * 52 + [1, 3, 3]
    hit_dfs = [df for label, df in stored if label != "benchmark"]
    assert len(hit_dfs) > 2 and all(
        df.count() <= 2 and "text" not in df.schema.simpleString() for df in hit_dfs
    )


def test_handles_edge_case_rows(spark):
    items = [
        (10, "X1 y1"),
        (10, "x1 y1"),
        (9, "y1"),
        (None, "z1"),
        (1, None),
        (2, "?!"),
    ]
    long_text = random_text(random.Random(0), 300_000) + " x1-Y1"
    docs = [
        (None, "z1 other"),
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, "x1")] * 2,
        (5, "y1"),
    ]
    rows = collect_checked_rows(
        find_contamination(
            with_conflicting_columns(frame(spark, docs)),
            with_conflicting_columns(frame(spark, items, BENCHMARK_SCHEMA)),
        )
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in rows
    ] == [
        (2, 1, [], True),
        *[(0, 0, [], False)] * 2,
        (300_002, 2, ["10", "9"], False),
        *[(1, 0, [], False)] * 2,
        (1, 1, ["9"], True),
    ]
    assert [cut(long_text, span) for span in rows[3]["hit_spans"]] == ["x1-Y1"]
    assert (
        find_contamination(frame(spark, docs[:1]), frame(spark, [], BENCHMARK_SCHEMA))
        .first()
        .n_hit
        == 0
    )

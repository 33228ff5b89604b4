import random
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    cut,
    frame,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from touchline.llm.chunk_dedup import (
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)


def brute_force(
    texts: list[str], radius: int, min_bytes: int
) -> list[list[tuple[int, int]]]:
    seen, removed_spans = set(), []
    for text in map(str.encode, texts):
        chunks = []
        for start, end in pairwise(find_chunk_boundaries(text, radius)):
            chunks.append((text[start:end] in seen, start, end))
            seen.add(text[start:end])
        duplicate_runs = [
            list(run)
            for is_duplicate, run in groupby(chunks, key=lambda chunk: chunk[0])
            if is_duplicate
        ]
        removed_spans.append(
            [
                (run[0][1], run[-1][2])
                for run in duplicate_runs
                if run[-1][2] - run[0][1] >= min_bytes
            ]
        )
    return removed_spans


@given(st.binary(max_size=80))
def test_gear_hashes_match_rolling_hash(data):
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(gear_hashes(np.array([byte], np.uint8))[0]))
            % 2**16
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == rolling_hashes[1:]


@given(
    st.lists(st.text(max_size=60) | st.sampled_from(["-" * 700, "中" * 300])).map(
        "".join
    ),
    st.integers(1, 20),
)
def test_chunks_cover_text_on_character_boundaries_with_bounded_size(text, radius):
    data = text.encode()
    chunks = [
        data[start:end] for start, end in pairwise(find_chunk_boundaries(data, radius))
    ]
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert all(0 < len(chunk) <= 5 * radius + 4 for chunk in chunks)


def test_insertion_changes_only_nearby_chunk_boundaries():
    text = random_text(random.Random(0), 2000).encode()
    before = find_chunk_boundaries(text, 16)
    after = find_chunk_boundaries(text[:5000] + b"new" + text[5000:], 16)
    changed_boundaries = set(before) ^ {
        boundary - 3 * (boundary > 5000) for boundary in after
    }
    assert len(before) > 250 and all(
        abs(boundary - 5000) <= 36 for boundary in changed_boundaries
    )


def test_removed_spans_match_brute_force_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rng = random.Random(1)
    passages = [
        random_text(rng, rng.randint(10, 90), "é ü ba de 中 fi") for _ in range(25)
    ]
    texts = [
        " ".join(
            rng.choice([*passages, random_text(rng, 40)])
            for _ in range(rng.randint(0, 5))
        )
        for _ in range(90)
    ]
    docs = frame(spark, rng.sample(list(enumerate(texts)), len(texts)))
    rows = (
        remove_repeated_passages(docs, radius=12, min_bytes=80)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.removed_spans)) for row in rows] == brute_force(
        texts, 12, 80
    )
    for row, text in zip(rows, texts, strict=True):
        removed_offsets = {
            offset for start, end in row.removed_spans for offset in range(start, end)
        }
        assert (
            row.text
            == bytes(
                byte
                for offset, byte in enumerate(text.encode())
                if offset not in removed_offsets
            ).decode()
        )


def test_removes_duplicate_51_word_passages_and_preserves_clean_texts(spark):
    rng = random.Random(2)
    passages = [random_text(rng, 51) for _ in range(199)] + [" ".join(["again"] * 51)]
    texts = [
        f"{random_text(rng, rng.randint(5, 80))} {passage} {random_text(rng, 30)}"
        for passage in passages * 2
    ]
    rows = (
        remove_repeated_passages(frame(spark, enumerate(texts)))
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
    assert [row["text"] for row in rows[:200]] == texts[:200]
    for row, text, passage in zip(rows[200:], texts[200:], passages, strict=True):
        (span,) = row["removed_spans"]
        assert cut(text, span)[12:-12] in passage


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    null_id_text = random_text(rng, 60)
    duplicate_text = random_text(rng, 60)
    other_text = random_text(rng, 60)
    long_text = random_text(rng, 300_000)
    unchanged_docs = [
        (None, null_id_text),
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        *[(5, duplicate_text)] * 2,
        (5, other_text),
        (6, long_text),
    ]
    rows = collect_checked_rows(
        remove_repeated_passages(
            with_conflicting_columns(
                frame(
                    spark,
                    [
                        *unchanged_docs,
                        (7, long_text),
                        (8, null_id_text),
                        (8, null_id_text),
                    ],
                )
            )
        )
    )
    expected = [*unchanged_docs, (7, ""), (8, ""), (8, "")]
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(repr, expected)
    )

import random
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    frame,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from touchline.llm import queries, queries_sql
from touchline.llm.line_dedup import remove_repeated_lines


def brute_force(texts: list[str], min_lines: int) -> list[list[int]]:
    first_seen, removed_by_doc = {}, []
    for doc_id, text in enumerate(texts):
        nonblank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        removed_lines = set()
        window_size = min(min_lines, len(nonblank_lines)) or 1
        for start in range(len(nonblank_lines) - window_size + 1):
            line_numbers, run = zip(*nonblank_lines[start : start + window_size])
            first_doc_id, first_start = first_seen.setdefault(run, (doc_id, start))
            if first_doc_id < doc_id or first_start + min_lines <= start:
                removed_lines.update(line_numbers)
        removed_by_doc.append(sorted(removed_lines))
    return removed_by_doc


@pytest.mark.parametrize(
    ("min_lines", "gram_lines", "alphabet"),
    [(3, 2, "abcdefghi"), (6, 2, "abc"), (2, 2, "abcdefg")],
)
def test_removed_lines_match_brute_force(
    spark, stays_in_the_jvm, min_lines, gram_lines, alphabet
):
    rng = random.Random(min_lines)
    lines = [*alphabet, "", " \t", f" {alphabet[0]}\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(80)]
    expected = brute_force(texts, min_lines)
    rows = (
        remove_repeated_lines(frame(spark, enumerate(texts)), min_lines, gram_lines)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in rows] == expected and any(expected)
    for row, text in zip(rows, texts, strict=True):
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in row.removed_lines
        )


def test_handles_edge_case_rows(spark):
    long_doc_lines = [f"line {line_no}" for line_no in range(50_000)]
    docs = [
        (None, "n1\nn2\nn3"),
        (1, None),
        (2, ""),
        *[(3, "a\nb\nc")] * 2,
        *[(4, "own\na\n\nb\nc\nn1\nn2\nn3")] * 2,
        (4, "a\nb\nother"),
        (5, "\n".join(long_doc_lines)),
        (6, "\n".join(["new", *long_doc_lines[-20_000:]])),
        (7, "\n".join(["same"] * 7)),
    ]
    rows = collect_checked_rows(
        remove_repeated_lines(with_conflicting_columns(frame(spark, docs)))
    )
    expected = [
        *docs[:5],
        (4, "own\n"),
        (4, "own\n"),
        *docs[7:9],
        (6, "new"),
        (7, "same\nsame\nsame"),
    ]
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(repr, expected)
    )


def test_query_and_reference_sql_remove_short_duplicates_and_boilerplate(
    spark, tmp_path
):
    # All texts are synthetic.
    paragraph = random_text(random.Random(0), 2_000)
    unspaced_text = "字" * 40
    cases = [
        (paragraph, paragraph),
        (paragraph, ""),
        (f"before\n{paragraph}\nafter", "before\nafter"),
        (f"other\n{paragraph}\nafter\nend", "other\nend"),
        ("one two\nthree", "one two\nthree"),
        ("head\none two\n\nthree\ntail", "head\n\ntail"),
        ("Yes.", "Yes."),
        ("Yes.", ""),
        ("Really?\nYes.", "Really?\nYes."),
        ("said once more\nsaid once more", "said once more"),
        (f"x\n{unspaced_text}", f"x\n{unspaced_text}"),
        (f"y\n{unspaced_text}", "y"),
        ("Menu\npage\nAll rights reserved", "Menu\npage\nAll rights reserved"),
        *(
            (f"Menu\npage {page_no}\nAll rights reserved", f"page {page_no}")
            for page_no in range(queries.BOILERPLATE_FROM - 1)
        ),
    ]
    documents = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, _ in cases]}
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    rows = sorted(
        map(tuple, queries.deduplicated_lines(spark, str(tmp_path)).collect())
    )
    assert [text for _, text, _ in rows] == [expected for _, expected in cases]
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        assert sorted(connection.sql(queries_sql.DEDUPLICATED_LINES).fetchall()) == rows


@pytest.mark.parametrize(
    ("min_lines", "gram_lines", "min_words"), [(3, 1, 3), (4, 2, 7)]
)
def test_removes_duplicate_runs_meeting_line_or_word_threshold(
    spark, stays_in_the_jvm, min_lines, gram_lines, min_words
):
    rng = random.Random(min_words)
    lines = [
        " ".join(letter * count)
        for letter, count in zip("abcdefghijkl", (1, 1, 1, 1, 1, 1, 2, 2, 2, 3, 4, 7))
    ]
    docs = [tuple(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(150)]
    first_end_by_run, expected = {}, []
    for doc_id, doc in enumerate(docs):
        removed_lines = set(range(len(doc))) if doc in docs[:doc_id] else set()
        for start, end in combinations(range(len(doc) + 1), 2):
            run = doc[start:end]
            is_duplicate = first_end_by_run.setdefault(run, (doc_id, end)) <= (
                doc_id,
                start,
            )
            if is_duplicate and (
                len(run) >= min_lines or len(" ".join(run).split()) >= min_words
            ):
                removed_lines.update(range(start, end))
        expected.append(sorted(removed_lines))
    deduplicated_df = remove_repeated_lines(
        frame(spark, enumerate(map("\n".join, docs))), min_lines, gram_lines, min_words
    )
    assert [
        row.removed_lines for row in deduplicated_df.orderBy("doc_id").collect()
    ] == expected

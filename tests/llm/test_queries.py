"""Tests for the built-in corpus queries and the pipeline, using sample and empty tables."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    frame,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from touchline.llm import queries, queries_sql
from touchline.llm.__main__ import main
from touchline.llm.frames import store

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES_WITH_SQL = (
    "archived_pages",
    "deduplicated_lines",
    "nearest_vectors",
    "benchmark_contamination",
    "near_duplicate_groups",
)


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def documents(corpus_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def empty_corpus_dir(corpus_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(corpus_dir, table)}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, corpus_dir), expected)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_cli_writes_query_result(spark, corpus_dir, documents, tmp_path):
    main(
        [
            "deduplicated_passages",
            "--data",
            corpus_dir,
            "--table",
            f"{tmp_path}/cleaned",
        ]
    )
    cleaned = {
        row["doc_id"]: row for row in pq.read_table(f"{tmp_path}/cleaned").to_pylist()
    }
    seen = set()
    for doc_id, text in sorted(
        (doc_id, row["text"].encode()) for doc_id, row in documents.items()
    ):
        assert len(cleaned[doc_id]["text"].encode()) + cleaned[doc_id][
            "removed_bytes"
        ] == len(text)
        assert cleaned[doc_id]["text"] == "" or text not in seen or len(text) < 120
        seen.add(text)


def test_language_id_is_accurate_on_held_out_documents(spark, corpus_dir, documents):
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in documents
    }
    assert (
        mean(
            row.lang_pred == documents[row.doc_id]["lang"]
            for row in rows
            if row.held_out
        )
        > 0.97
    )


def test_detects_held_out_toxic_documents(spark, data_root):
    rows = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_root}/sf0.1/labels.parquet").to_pylist()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_source_mix_meets_per_source_targets(spark, corpus_dir, documents):
    rows = queries.source_mix(spark, corpus_dir).collect()
    sampled_words = Counter()
    targets = {}
    for row in rows:
        assert (
            row.taken
            <= 3 * row.size
            == 3 * len(documents[row.doc_id]["text"].encode().split())
        )
        sampled_words[documents[row.doc_id]["source"]] += row.taken
        targets[documents[row.doc_id]["source"]] = row.target
    assert len(rows) == len(documents) and sampled_words == pytest.approx(
        targets, abs=0.5
    )
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))


def test_shards_are_balanced_and_colocate_duplicates(spark, corpus_dir, documents):
    rows = queries.document_shards(spark, corpus_dir).collect()
    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        text = documents[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_bytes[row.shard] += row.size
        shards_by_text[text].add(row.shard)
    assert len(rows) == len(documents) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 16)
        <= max(row.size for row in rows)
        for shard in range(16)
    )


def test_pipeline_stages_handle_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = [random_text(rng, 300) for _ in range(40)]
    benchmark_text = random_text(rng, 20)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    long_text = random_text(rng, 100_000)
    rows = [*enumerate(texts), (0, texts[0]), (None, random_text(rng, 50))]
    rows += [(50, None), (51, ""), (52, "1 2 3"), (60, texts[1])]
    rows += [
        (61, f"{texts[2]} more"),
        (70, f"{random_text(rng, 100)} {benchmark_text}"),
        (71, f"{long_text} {benchmark_text}"),
    ]
    sources = ["a", "b", None]
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id else None,
            sources[(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(
        frame(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )

    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        stage_outputs[name] = collect_checked_rows(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert id_counts["language_id"] == Counter([*range(40), 0, None, 60, 61, 70, 71])
    assert id_counts["near_duplicates"] == Counter([*range(40), None, 70, 71])
    assert id_counts["decontamination"] == Counter([*range(40), None, 71])
    assert {row["text"] for row in stage_outputs["sharding"]} <= {
        row[1] for row in rows
    }
    assert all(
        id_counts["mixing"][doc_id] == 3 for doc_id in range(40) if doc_id % 3 < 2
    )
    assert id_counts["sharding"] == id_counts["mixing"]
    assert len(
        {(row["shard"], row["slot"]) for row in stage_outputs["sharding"]}
    ) == len(stage_outputs["sharding"])


def test_pipeline_runs_on_empty_tables(spark, empty_corpus_dir):
    result = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (
        result.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result.isEmpty()
    )

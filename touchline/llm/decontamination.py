"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-gram hashes are broadcast, so the documents can be scanned without a shuffle.
Each hash match is then verified word by word to rule out hash collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
)

from touchline.llm.frames import store, integer_divide, with_cumulative_offset
from touchline.llm.rows import content_hash, pack_rows, unpack_rows, join_edits
from touchline.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, total_length, remove_spans
from touchline.llm.words import (
    PUNCTUATION,
    TokenizedTexts,
    batch_texts,
    split_words,
    window_hashes,
)

_FOUND = f"struct<n_words: long, word_spans: {SPANS_TYPE}, spans: {SPANS_TYPE}, item_ids: array<string>>"
_ARROW_FOUND = pa.struct(
    {
        "n_words": pa.int64(),
        "word_spans": ARROW_SPANS_TYPE,
        "spans": ARROW_SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)
_SLOTS_PER_WINDOW = 8


@dataclass(frozen=True)
class ContaminationRule:
    """Configuration for detecting benchmark contamination.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII. A document is contaminated if it has a match
    and matching n-grams cover at least ``min_percent`` of its words. A benchmark with more than
    ``broadcast_bytes`` of text is split into shards of that size. Each shard requires a scan of the documents
    that materializes only its hits, and a single join combines the results.
    """

    window_words: int = 13
    min_percent: int = 5
    broadcast_bytes: int = 2**23

    def __post_init__(self) -> None:
        if min(self.window_words, self.broadcast_bytes) < 1:
            raise ValueError("window_words and broadcast_bytes must be positive")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` (as sorted strings) and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null and empty texts have zero words. Rows are
    evaluated independently, so ids and duplicates do not affect the result. Items with a null id can match but
    are omitted from ``item_ids``, which is deduplicated. An empty benchmark matches nothing. Long texts are not
    truncated, other columns pass through, and empty input produces empty output.
    """
    scanned = _scan_documents(docs, benchmark, rule)
    output_columns = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    return unpack_rows(scanned, **{name: col(name) for name in output_columns})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    return unpack_rows(
        _scan_documents(docs, benchmark, rule).filter(~col("contaminated"))
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return all rows, with the ``hit_spans`` from :func:`find_contamination` removed from their ``text``."""
    return unpack_rows(
        _scan_documents(docs, benchmark, rule),
        text=remove_spans(col("row.text"), col("hit_spans")),
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    shards = _split_benchmark(benchmark, rule.broadcast_bytes)
    ngram_indexes = (
        docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(items, rule.window_words)
        )
        for items in shards
    )
    scan_udf = _make_scan_udf(next(ngram_indexes))
    # Hits depend only on the text. Hashing the rest of the row keeps duplicate texts from sharing a join key.
    join_key = struct(
        unhex(sha2("text", 256)).alias("digest"), content_hash(docs).alias("content")
    )
    rows = pack_rows(docs, key=join_key, earlier=lit(None).cast(_FOUND))
    if hits := [_materialize_hits(rows, ngram_index) for ngram_index in ngram_indexes]:
        aggregations = (
            flatten(collect_list(name)).alias(name)
            for name in ("word_spans", "item_ids")
        )
        earlier_hits = (
            reduce(DataFrame.union, hits)
            .groupBy("key")
            .agg(struct(*aggregations).alias("earlier"))
        )
        rows = join_edits(rows.drop("earlier"), store(earlier_hits, "hits"))
    rows = rows.withColumn("found", scan_udf("row.text", "earlier"))
    n_hit = total_length(col("found.word_spans"))
    n_words = col("found.n_words")
    contaminated = ((n_hit > 0) & (100 * n_hit >= rule.min_percent * n_words)).alias(
        "contaminated"
    )
    hit_spans = col("found.spans").alias("hit_spans")
    return rows.select(
        "row", n_words, n_hit.alias("n_hit"), hit_spans, "found.item_ids", contaminated
    )


def _materialize_hits(rows: DataFrame, ngram_index: Broadcast) -> DataFrame:
    """Materialize ``key``, ``word_spans`` and ``item_ids`` for rows matching one shard, then destroy its broadcast."""
    scanned = rows.select(
        "key", _make_scan_udf(ngram_index)("row.text", "earlier").alias("found")
    )
    hits = scanned.select("key", "found.word_spans", "found.item_ids").filter(
        size("word_spans") > 0
    )
    materialized = store(hits.distinct(), "hits")
    ngram_index.destroy()
    return materialized


def _split_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables, each at most ``shard_bytes`` plus one item."""
    items = benchmark.filter(F.length("text") > 0).select(
        col("item_id").cast("string"), "text"
    )
    item_bytes = (
        octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    ).cast("long")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield items.toArrow()
        return
    items_with_offsets = store(
        with_cumulative_offset(
            items.distinct(), item_bytes, struct("item_id", "text"), seed=0
        ),
        "benchmark",
    )
    for shard in range(total_bytes // shard_bytes + 1):
        if len(
            table := items_with_offsets.filter(
                integer_divide(col("offset"), shard_bytes) == shard
            ).toArrow()
        ):
            yield table


def _build_ngram_index(items: pa.Table, width: int) -> dict:
    """Build a hash-sorted index of the items' n-grams, with a bitmap prefilter that rejects most non-matches."""
    words = split_words(items["text"].cast(pa.large_binary()).to_pylist(), PUNCTUATION)
    ngram_starts = np.arange(len(words.starts))
    item_indices = words.text_of(ngram_starts)
    lengths = np.minimum(np.diff(words.bounds), width)[item_indices]
    in_bounds = ngram_starts + lengths <= words.bounds[item_indices + 1]
    ngram_starts = ngram_starts[in_bounds]
    item_indices = item_indices[in_bounds]
    lengths = lengths[in_bounds]

    distinct_lengths = np.unique(lengths).tolist()
    word_hashes = words.hashes()
    hashes = np.empty(len(ngram_starts), np.int64)
    for length in distinct_lengths:
        hashes[lengths == length] = window_hashes(word_hashes, length).view(np.int64)[
            ngram_starts[lengths == length]
        ]
    occupied = np.zeros(1 << (_SLOTS_PER_WINDOW * len(hashes)).bit_length(), bool)
    occupied[hashes & (len(occupied) - 1)] = True
    order = np.argsort(hashes)
    ngrams = np.stack(
        [
            item_indices,
            words.starts[ngram_starts],
            words.ends[ngram_starts + lengths - 1],
        ],
        axis=1,
    ).astype(np.int32)
    return {
        "lengths": distinct_lengths,
        "occupied": occupied,
        "hashes": hashes[order],
        "windows": ngrams[order],
        "text": words.data,
        "item_ids": items["item_id"].to_pylist(),
    }


def _make_scan_udf(ngram_index: Broadcast):
    """Create an Arrow UDF that matches texts against ``ngram_index`` and merges in hits from other shards."""

    @arrow_udf(_FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        earlier_hits = iter(earlier.to_pylist())
        results = []
        for batch in batch_texts(texts):
            words = split_words(batch, PUNCTUATION)
            hits = [[] for _ in batch]
            for text_index, *hit in _find_ngram_matches(words, ngram_index.value):
                hits[text_index].append(hit)
            results += [
                _summarize_hits(words, text_index, hits[text_index], next(earlier_hits))
                for text_index in range(len(batch))
            ]
        return pa.array(results, _ARROW_FOUND)

    return scan


def _find_ngram_matches(
    words: TokenizedTexts, ngram_index: dict
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield the text index, start word, end word (exclusive) and benchmark item ids of each n-gram match."""
    benchmark_hashes = ngram_index["hashes"]
    occupied = ngram_index["occupied"]

    @cache
    def find_item_ids(passage: bytes, low: int, high: int) -> frozenset:
        return frozenset(
            ngram_index["item_ids"][item_index]
            for item_index, start, end in ngram_index["windows"][low:high].tolist()
            if ngram_index["text"][start:end].split() == passage.split()
        )

    word_hashes = words.hashes()
    for length in ngram_index["lengths"]:
        hashes = window_hashes(word_hashes, length).view(np.int64)
        ngram_starts = np.flatnonzero(occupied[hashes & (len(occupied) - 1)])
        lows, highs = (
            np.searchsorted(benchmark_hashes, hashes[ngram_starts], side)
            for side in ("left", "right")
        )
        text_indices = words.text_of(ngram_starts)
        is_candidate = (lows < highs) & (
            ngram_starts + length <= words.bounds[text_indices + 1]
        )
        positions = (
            text_indices,
            ngram_starts - words.bounds[text_indices],
            words.starts[ngram_starts],
            words.ends[ngram_starts + length - 1],
        )
        for text_index, start_word, start, end, low, high in np.stack(
            [*positions, lows, highs], axis=1
        )[is_candidate].tolist():
            if item_ids := find_item_ids(words.data[start:end], low, high):
                yield text_index, start_word, start_word + length, item_ids


def _summarize_hits(
    words: TokenizedTexts, text: int, hits: list, earlier: dict | None
) -> dict:
    word_spans = [(start, end) for start, end, _ in hits]
    item_ids = set().union(*{ids for _, _, ids in hits}) - {None}
    if earlier:
        word_spans += [(span["start"], span["end"]) for span in earlier["word_spans"]]
        item_ids.update(earlier["item_ids"])

    merged: list[tuple[int, int]] = []
    for start, end in sorted(word_spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    word_offset = words.bounds[text]
    byte_offset = words.origins[text]
    return {
        "n_words": words.bounds[text + 1] - word_offset,
        "word_spans": merged,
        "spans": [
            (
                words.starts[word_offset + start] - byte_offset,
                words.ends[word_offset + end - 1] - byte_offset,
            )
            for start, end in merged
        ],
        "item_ids": sorted(item_ids),
    }

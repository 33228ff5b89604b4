"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the text's bytes, and a boundary is placed at each local minimum within
``radius`` bytes, taking the first on ties. Boundaries depend only on local content, so a passage is chunked the
same way at any offset, and an insertion affects only adjacent boundaries. Chunks average about ``2 * radius``
bytes, up to about ``5 * radius``. Boundaries favour word starts and never split a UTF-8 character.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    when,
)
from xxhash import xxh3_64_intdigest

from touchline.llm.frames import store
from touchline.llm.rows import pack_rows, row_key, unpack_rows, join_edits
from touchline.llm.spans import SPANS_TYPE, remove_spans
from touchline.llm.words import GOLDEN_GAMMA, batch_texts, mix_hash64

_GEAR_BITS = 16
_GEAR = mix_hash64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
_MID_WORD = np.uint16(0x8000)
_NO_CUT = np.uint16(0xFFFF)
_MAX_RADII = 5
_ROWS_PER_BATCH = 2**16


def remove_repeated_passages(
    docs: DataFrame, radius: int = 16, min_bytes: int = 120
) -> DataFrame:
    """Remove every run of duplicate chunks that is at least ``min_bytes`` long.

    Returns each row with its cleaned ``text`` and ``removed_spans``. Documents are ordered by ``doc_id``, with
    nulls first and ties broken by content, and a chunk's first occurrence is always kept. About one chunk at each
    end of a duplicate passage is also kept, because it overlaps the surrounding text. Null, empty and short texts
    are unchanged. Identical rows are treated as one document and all get the same result. Long texts are not
    truncated, other columns pass through, and empty input produces empty output.
    """
    if radius < 1:
        raise ValueError("radius must be positive")
    rows = pack_rows(docs, key=row_key(docs))
    chunks = _chunk_texts(rows.select("key", "row.text"), radius)

    # Chunks already marked as duplicates within their batch are salted by document to avoid skew. Each digest's
    # unsalted window then holds at most one candidate per batch, however frequent the chunk is.
    digest_window = Window.partitionBy(
        "digest", when(col("repeats_in_batch"), col("key.content"))
    )
    occurrence_rank = F.rank().over(digest_window.orderBy("key", "start"))
    duplicates = chunks.withColumn("place", occurrence_rank).filter(
        col("repeats_in_batch") | (col("place") > 1)
    )

    boundaries = duplicates.groupBy("key").agg(
        collect_set("start").alias("starts"), collect_set("end").alias("ends")
    )
    merged_spans = arrays_zip(
        sort_array(array_except("starts", "ends")),
        sort_array(array_except("ends", "starts")),
    ).cast(SPANS_TYPE)
    spans_to_remove = F.filter(
        merged_spans, lambda span: span["end"] - span["start"] >= min_bytes
    )
    edits = store(
        boundaries.select("key", spans_to_remove.alias("spans")).filter(
            size("spans") > 0
        ),
        "repeated-passages",
    )

    spans = coalesce("spans", array().cast(SPANS_TYPE))
    cleaned_text = remove_spans(col("row.text"), spans)
    return unpack_rows(join_edits(rows, edits), text=cleaned_text, removed_spans=spans)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``2 * previous + gear[byte]`` mod 2^16 at each byte, doubling the window each pass."""
    hashes, window_size = _GEAR.take(data), 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(text: bytes, radius: int) -> list[int]:
    """Return the byte offsets of the chunk boundaries in ``text``, including 0 and its length."""
    if len(text) <= 2 * radius + 1:
        return [0, len(text)] if text else [0]
    data = np.frombuffer(text, np.uint8)
    rank = (gear_hashes(data[:-1]) >> 1) | (data[:-1] > ord(" ")) * _MID_WORD
    rank |= (data[1:] & 0xC0 == 0x80) * _NO_CUT

    rolling_min, window_size = rank, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    is_boundary = (rank[radius:-radius] < rolling_min[: -radius - 1]) & (
        rank[radius:-radius] <= rolling_min[radius + 1 :]
    )
    boundaries = np.concatenate(
        [[0], is_boundary.nonzero()[0] + radius + 1, [len(text)]]
    )

    # A short repeating pattern, such as a line of dashes, is split at its start and then at fixed intervals.
    max_chunk_bytes = _MAX_RADII * radius
    forced_boundaries = [
        position + int(np.argmax(data[position : position + 4] & 0xC0 != 0x80))
        for chunk in (boundaries[1:] - boundaries[:-1] > max_chunk_bytes).nonzero()[0]
        for position in range(
            boundaries[chunk] + max_chunk_bytes,
            boundaries[chunk + 1] - 4,
            max_chunk_bytes,
        )
    ]
    return sorted(boundaries.tolist() + forced_boundaries)


def _chunk_texts(texts: DataFrame, radius: int) -> DataFrame:
    """Return one row per chunk, with ``key``, ``start``, ``end``, ``digest`` and a ``repeats_in_batch`` flag."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _chunk_batch(batch["key"], batch["text"], radius)

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_partition,
        f"key {key_type}, start int, end int, digest long, repeats_in_batch boolean",
    )


def _chunk_batch(
    keys: pa.StructArray, texts: pa.Array, radius: int
) -> Iterator[pa.RecordBatch]:
    boundaries, digests = [], []
    for text in (text for batch in batch_texts(texts) for text in batch):
        offsets = find_chunk_boundaries(text, radius)
        boundaries.append(np.array(offsets, np.int32))
        digests.append(
            np.array(
                [
                    xxh3_64_intdigest(text[start:end])
                    for start, end in pairwise(offsets)
                ],
                np.uint64,
            )
        )

    row_indices = _sorted_distinct_indices(keys)
    chunk_row_indices = np.repeat(
        row_indices, [len(digests[index]) for index in row_indices]
    )
    chunk_digests = np.concatenate([digests[index] for index in row_indices]).view(
        np.int64
    )
    is_duplicate = np.ones(len(chunk_digests), bool)
    is_duplicate[np.unique(chunk_digests, return_index=True)[1]] = False
    columns = {
        "start": np.concatenate([boundaries[index][:-1] for index in row_indices]),
        "end": np.concatenate([boundaries[index][1:] for index in row_indices]),
        "digest": chunk_digests,
        "repeats_in_batch": is_duplicate,
    }
    for batch_start in range(0, len(chunk_row_indices), _ROWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _ROWS_PER_BATCH)
        yield pa.record_batch(
            {"key": keys.take(chunk_row_indices[batch_slice])}
            | {name: values[batch_slice] for name, values in columns.items()}
        )


def _sorted_distinct_indices(keys: pa.StructArray) -> list[int]:
    """Return the first row index of each distinct key, ordered as Spark would sort the keys."""
    ids, content_hashes = keys.flatten()
    table = pa.table(
        {
            "has_id": ids.is_valid(),
            "id": ids,
            "content": content_hashes,
            "row": np.arange(len(keys)),
        }
    )
    distinct = table.group_by(["has_id", "id", "content"], use_threads=False).aggregate(
        [("row", "min")]
    )
    order = pc.sort_indices(
        distinct, [(name, "ascending") for name in ("has_id", "id", "content")]
    )
    return distinct["row_min"].take(order).to_pylist()

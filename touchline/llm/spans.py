"""Helpers for working with UTF-8 byte spans in text."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    lit,
    octet_length,
    size,
    when,
    zip_with,
)

from touchline.llm.frames import let

SPANS_TYPE = "array<struct<start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def total_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. Spans must be sorted and aligned to character boundaries."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(text)))

    def extract_gaps(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    return when(
        size(spans) > 0, array_join(let(text.cast("binary"), extract_gaps), "")
    ).otherwise(text)

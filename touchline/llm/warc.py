"""A content-addressed web archive.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256
digest. ``headers`` stores the exact bytes that precede each record's payload: the WARC header and any HTTP
header. Joining the two tables reconstructs the original records byte for byte.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    when,
)

from touchline.llm.frames import salted_join, store, with_first_occurrence, write_table

# Record terminator and identical-payload revisit profile, as defined by the WARC 1.1 standard.
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 2**23


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    crawl: str,
    crawled_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> None:
    """Create an archive with one WARC record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the lowest ``page_id`` becomes a ``response`` record and the rest become ``revisit``
    records that reference it. Record ids have the form ``urn:<crawl>:page:<page_id>``.

    Duplicate rows produce duplicate records. A null id is written as ``unnamed`` and is never referenced, a null
    URL is written as ``about:blank``, and other columns are ignored. Pages are never truncated, and empty input
    produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    page_metadata = store(
        hashed_pages.select(
            "page_id", "url", "digest", length("payload").alias("bytes")
        ),
        "pages",
    )

    is_duplicate = col("first").isNotNull() & ~col("page_id").eqNullSafe(col("first"))
    is_revisit = is_duplicate & (col("bytes") >= min_revisit_bytes)
    header = _page_header(is_revisit, crawl, crawled_at).alias("header")
    headers = with_first_occurrence(page_metadata, "digest", "page_id").select(
        header, "digest", (~is_revisit).alias("holds_payload")
    )
    _write_archive(headers, hashed_pages, archive_dir)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Create an archive from the ``header`` and ``payload`` rows returned by :func:`read_warc_files`.

    Nulls are treated as empty bytes. The job fails if a non-revisit record's payload does not match the
    hexadecimal SHA-256 digest declared in its header. A revisit with such a digest and no payload of its own is
    keyed by the declared digest.
    """
    header, payload = (coalesce(name, lit(b"")) for name in ("header", "payload"))
    hashed_records = records.select(
        header.alias("header"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    digest_field = lower(header_field(col("header"), "WARC-Payload-Digest"))
    declared_digest = nullif(
        regexp_extract(digest_field, "^sha-?256:([0-9a-f]{64})$", 1), lit("")
    )
    is_revisit = header_field(col("header"), "WARC-Type").eqNullSafe("revisit")
    is_reference = is_revisit & declared_digest.isNotNull() & (length("payload") == 0)
    digest = (
        when(is_reference, declared_digest)
        .when(
            ~is_revisit & (declared_digest != col("digest")),
            _raise_digest_error("a payload is not the declared ", declared_digest),
        )
        .otherwise(col("digest"))
    )
    _write_archive(
        hashed_records.select(
            "header", digest.alias("digest"), (~is_reference).alias("holds_payload")
        ),
        hashed_records,
        archive_dir,
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per record, with the complete ``record``, its ``header``, full ``payload`` and ``digest``.

    For a revisit, ``payload`` is the referenced payload, or null if that is stored in another archive. The job
    fails if a payload that it reads does not match its digest, or if a record's own payload is missing.
    """
    headers = spark.read.parquet(f"{archive_dir}/headers")
    digest_matches = sha2("payload", 256) == col("digest")
    verified_payload = when(digest_matches, col("payload")).otherwise(
        _raise_digest_error("damaged payload ", col("digest"))
    )
    payloads = spark.read.parquet(f"{archive_dir}/payloads").select(
        "digest", verified_payload.alias("payload")
    )

    joined = salted_join(headers, payloads, "digest", col("header"), "left")
    inline_payload = when(
        col("holds_payload"),
        coalesce("payload", _raise_digest_error("missing payload ", col("digest"))),
    )
    record = concat("header", inline_payload.otherwise(lit(b"")), lit(_RECORD_END))
    return joined.select(
        record.alias("record"),
        "header",
        inline_payload.otherwise(col("payload")).alias("payload"),
        "digest",
    )


def header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null. The HTTP header that follows is not searched."""
    warc_header = substring_index(header.cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Export the ``record`` column as standard WARC files, one per partition."""
    content = col("record").substr(lit(1), length("record") - len(_RECORD_END))
    records.select(content.cast("string")).write.text(
        output_dir, compression=compression, lineSep=_RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse plain or gzipped WARC files into rows of ``header`` and ``payload``.

    Each file must fit in a single task's memory. The job fails on non-WARC or truncated files.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = io.BytesIO(content)
            for header, payload in _parse_records(
                gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
            ):
                rows.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse, "header binary, payload binary")


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {header[:40]!r}")
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"a WARC record is cut off or has the wrong length: {header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", header)
        http_header, blank_line, payload = (
            block.partition(_RECORD_END) if is_http else (b"", b"", block)
        )
        yield header + http_header + blank_line, payload


def _write_archive(headers: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    """Write both archive tables. Headers are written last, so their presence marks the archive as complete."""
    write_table(
        payloads.select("digest", "payload").dropDuplicates(["digest"]),
        f"{archive_dir}/payloads",
    )
    write_table(headers, f"{archive_dir}/headers")


def _page_header(is_revisit: Column, crawl: str, crawled_at: str) -> Column:
    def format_record_id(id_column: str) -> Column:
        page_id = coalesce(col(id_column).cast("string"), lit("unnamed"))
        return concat(lit(f"<urn:{crawl}:page:"), page_id, lit(">"))

    uri = coalesce(nullif(col("url"), lit("")), lit("about:blank"))
    for unsafe_char in "\t\n\r ":
        uri = replace(uri, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("bytes")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": crawled_at,
        "WARC-Target-URI": uri,
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": when(is_revisit, format_record_id("first")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Fields with null values are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _raise_digest_error(message: str, digest: Column) -> Column:
    return raise_error(concat(lit(message), digest))

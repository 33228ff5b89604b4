"""Tests for the content-addressed archive. Pages and records are synthetic, and some are deliberately corrupt."""

import gzip
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import frame, with_conflicting_columns
from touchline.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 50, "x" * 99
HTML_WITH_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" + "<p>long</p>" * 200_000
)


def record(record_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def create_archive(spark, folder, content: bytes) -> str:
    (folder / "crawl.warc").write_bytes(content)
    warc.archive_records(
        warc.read_warc_files(spark, str(folder / "crawl.warc")), str(folder / "archive")
    )
    return str(folder / "archive")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = [
        (5, "http://a.example/", LARGE),
        (2, "http://b.example/ x\r\nWARC-Refers-To: forged", LARGE),
        (None, "http://c.example/", LARGE),
        (3, None, SMALL),
        (4, "", SMALL),
        (6, "http://d.example/", None),
        (7, "http://e.example/", ""),
        *[(8, "http://f.example/", HTML_WITH_WARC_HEADER)] * 2,
    ]
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    warc.archive_pages(
        with_conflicting_columns(frame(spark, pages, PAGES_SCHEMA)),
        archive_dir,
        crawl="test",
    )
    return archive_dir


def test_large_duplicate_payloads_become_revisits_of_lowest_page_id(spark, archive):
    fields = [
        warc.header_field(col("header"), f"WARC-{name}")
        for name in ("Record-ID", "Type", "Refers-To")
    ]
    rows = (
        warc.read_archive(spark, archive)
        .select(*fields, col("payload").cast("string"))
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        ("<urn:test:page:2>", "response", None, LARGE),
        ("<urn:test:page:3>", "response", None, SMALL),
        ("<urn:test:page:4>", "response", None, SMALL),
        ("<urn:test:page:5>", "revisit", "<urn:test:page:2>", LARGE),
        ("<urn:test:page:6>", "response", None, ""),
        ("<urn:test:page:7>", "response", None, ""),
        *[("<urn:test:page:8>", "response", None, HTML_WITH_WARC_HEADER)] * 2,
        ("<urn:test:page:unnamed>", "revisit", "<urn:test:page:2>", LARGE),
    ]


def test_payloads_are_deduplicated_by_digest(archive):
    payload_rows = pq.read_table(f"{archive}/payloads").to_pylist()
    assert sorted(row["payload"].decode() for row in payload_rows) == sorted(
        [LARGE, SMALL, "", HTML_WITH_WARC_HEADER]
    )
    assert all(
        row["digest"] == sha256(row["payload"]).hexdigest() for row in payload_rows
    )


def test_archive_round_trips_through_warc_files(spark, archive, tmp_path):
    original_df = warc.read_archive(spark, archive)
    warc.write_warc_files(original_df, str(tmp_path / "files"))
    warc.archive_records(
        warc.read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    assert sorted(
        warc.read_archive(spark, str(tmp_path / "again")).collect()
    ) == sorted(original_df.collect())


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    records = [
        record("warcinfo", b"software: none\r\n"),
        record(
            "response",
            b"HTTP/1.0 200 Fine\r\nX:  \xff\r\n\r\n" + image,
            "content-type:application/http",
        ),
        record(
            "resource",
            image,
            f"WARC-Payload-Digest: SHA256:{sha256(image).hexdigest().upper()}",
        ),
        record("metadata", b""),
    ]
    archive_dir = create_archive(spark, tmp_path, b"".join(map(gzip.compress, records)))
    assert sorted(
        row.record for row in warc.read_archive(spark, archive_dir).collect()
    ) == sorted(records)
    assert pq.read_table(f"{archive_dir}/payloads").num_rows == 3


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            record("resource", b"body", f"WARC-Payload-Digest: sha256:{'0' * 64}"),
            "not the declared",
        ),
        (record("resource", b"body")[:-6], "cut off"),
        (b"<html>", "not the start"),
    ],
)
def test_rejects_malformed_warc_files(spark, tmp_path, content, complaint):
    with pytest.raises(Exception, match=complaint):
        create_archive(spark, tmp_path, content)


@pytest.mark.parametrize(
    ("digest", "complaint"),
    [("a" * 64, "damaged"), (sha256(b"body").hexdigest(), "missing")],
)
def test_read_archive_raises_on_corrupt_or_missing_payload(
    spark, tmp_path, digest, complaint
):
    pq.write_table(
        pa.table({"header": [b""], "digest": ["a" * 64], "holds_payload": [True]}),
        tmp_path / "headers",
    )
    pq.write_table(
        pa.table({"digest": [digest], "payload": [b"body"]}), tmp_path / "payloads"
    )
    with pytest.raises(Exception, match=f"{complaint} payload"):
        warc.read_archive(spark, str(tmp_path)).collect()

"""Test that pages round-trip losslessly and that archives are standard WARC files."""

import gzip
import re
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cinetally.llm import queries, warc
from cinetally.storage.versions import VersionedFolder
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, collect_rows, table_rows

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. The fifth attempts CRLF injection of a WARC header and a record boundary.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (1, "http://a.example/", "<p>same</p>"),
    (None, "http://b.example/", "<p>same</p>"),
    (2, None, None),
    (
        3,
        "http://c.example/ü\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\r\n🙂\r\n\r\n",
    ),
    (4, "", ""),
    (5, "http://d.example/", generate_text(50_000, "long")),
    *[
        (n, f"http://e.example/{n}", "hot page" if n % 3 else generate_text(9, n))
        for n in range(10, 130)
    ],
]


def write(spark, folder, rows, **options) -> warc.Archives:
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS place"
    )
    return warc.Archives.write(pages_df, VersionedFolder(spark, str(folder)), **options)


def expected_records(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


def test_query_returns_metadata_for_every_page(spark, sample_data):
    expected = list(expected_records(table_rows("pages", sample_data)))
    assert_same_rows(queries.archived_pages(spark, sample_data), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_duplicate_payloads_share_one_response_record(
    spark, as_if_large, tmp_path, rows
):
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)), list(expected_records(rows))
    )


def test_index_covers_archives_with_complete_contiguous_records(spark, tmp_path):
    archives = write(
        spark, tmp_path / "with space", EDGE_CASE_PAGES, min_revisit_bytes=9
    )
    root = Path(archives.path.removeprefix("file:"))
    end_offsets = {}
    for entry in archives.index.orderBy("file", "offset").collect():
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        record = gzip.decompress(
            (root / entry.file).read_bytes()[entry.offset : end_offsets[entry.file]]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert re.findall(rb"\nWARC-Type: (\w+)", header) == [
            entry.record_type.encode()
        ]
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert f"sha1:{entry.payload_digest}".encode() in header
    assert all((root / file).stat().st_size == end for file, end in end_offsets.items())
    revisits_df = archives.index.filter("record_type = 'revisit'")
    assert_same_rows(revisits_df.select("page_id"), [(1,), (None,)])


def test_selective_read_is_unaffected_by_corrupt_unselected_record(spark, tmp_path):
    archives = write(spark, tmp_path, EDGE_CASE_PAGES)
    ((file, offset),) = collect_rows(
        archives.index.filter("page_id = 5").select("file", "offset")
    )
    with open(Path(archives.path.removeprefix("file:")) / file, "r+b") as archive:
        archive.seek(offset + 100)
        archive.write(b"damage made up for the test")

    selected_df = archives.read_pages(archives.index.filter("page_id NOT IN (5, 10)"))
    expected_pages = [row for row in EDGE_CASE_PAGES if row[0] not in (None, 5, 10)]
    assert_same_rows(
        selected_df,
        [(i, url, (html or "").encode()) for i, url, html in expected_pages],
    )
    with pytest.raises(PythonException):
        archives.read_records().collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    far_offset = 30 + warc.GAP_BYTES + 1
    ranges = [
        (0, 10),
        (10, 20),
        (25, 30),
        (far_offset, far_offset + 9),
        (far_offset + 9, far_offset + warc.STRIPE_BYTES + 1),
    ]
    assert list(warc.coalesce_ranges(ranges)) == [ranges[:3], ranges[3:4], ranges[4:]]

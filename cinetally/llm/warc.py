"""Write web pages to indexed WARC 1.1 archives and read records back through the index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
digest. Readers filter the index with ordinary DataFrame operations and fetch only the matching byte
ranges, coalescing nearby records into one read. Archives never need a full scan, and many tasks can
read the same archive in parallel.
"""

import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.ragged import lengths_to_offsets
from cinetally.llm.runtime import BATCH_BYTES, Batches, map_batches, iter_rows, stage
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import first_per_group
from cinetally.storage import filesystem
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import write_table

ARCHIVE_BYTES = 2**30
COMPRESSION_LEVEL = 3

# Tasks read whole archive stripes. Within a stripe, records at most GAP_BYTES apart share a read.
STRIPE_BYTES = 8 * 2**20
GAP_BYTES = 64 * 2**10

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_SPARK_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_STANDARD_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_PAGE_COLUMNS = ["page_id", "url", "payload_digest", "payload_bytes"]
_INDEX_DDL = (
    "page_id long, url string, payload_digest string, payload_bytes long, record_type string, "
    "record_id string, response_id string, file string, offset long, length long"
)
_RECORD_DDL = (
    "page_id long, url string, record_type string, record_id string, response_id string, "
    "refers_to long, payload binary"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(
            ["url", "record_type", "record_id", "response_id"], pa.string()
        ),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


class Archives:
    """The WARC archives and their index in the current version of a folder."""

    def __init__(self, folder: VersionedFolder):
        self.path = filesystem.qualify_path(folder.spark, folder.current())
        index_paths = [
            f"{self.path}/index/{record_type}"
            for record_type in ("response", "revisit")
        ]
        self.index = folder.spark.read.schema(_INDEX_DDL).parquet(*index_paths)

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: VersionedFolder,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> "Archives":
        """Publish one record for each row (page_id, url, html) as a new version of ``folder``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the first row by id (nulls
        last), then URL, becomes a response record. The rest, including duplicates of that row,
        become revisit records that refer to it. Null html is written as an empty payload and a null
        URL as ``about:blank``. Each task attempt writes its own files, and only indexed files are
        visible to readers.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        rows = pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload_digest(payload).alias("payload_digest"),
            F.octet_length(payload).cast("long").alias("payload_bytes"),
            payload.alias("payload"),
        )
        order = [F.asc_nulls_last("page_id"), "url"]
        is_small = (
            F.col("payload_bytes") < min_revisit_bytes
            if min_revisit_bytes
            else F.lit(False)
        )
        responses = first_per_group(rows.filter(~is_small), ["payload_digest"], order)
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        with folder.new_version() as path:
            root = filesystem.qualify_path(folder.spark, path)
            write = partial(_write_records, root=root, date=date)
            index = map_batches(
                responses.union(rows.filter(is_small)), write, _INDEX_DDL
            )
            response_index = write_table(index, f"{path}/index/response")
            originals = response_index.select(
                "payload_digest",
                F.struct("record_id", "page_id", "url").alias("original"),
            )
            duplicates = rows.select(*_PAGE_COLUMNS).exceptAll(
                response_index.select(*_PAGE_COLUMNS)
            )
            revisits = lookup_join(duplicates, originals, "payload_digest")
            write_table(
                map_batches(revisits, write, _INDEX_DDL), f"{path}/index/revisit"
            )
        return cls(folder)

    def read_records(self, selection: DataFrame | None = None) -> DataFrame:
        """Read the records for the selected index rows (all by default), as stored in the archives.

        The columns are page_id, url (percent-encoded), record_type, record_id, response_id (the
        record that holds the payload), refers_to (that record's page id, for a revisit) and payload
        (null for a revisit). A corrupt record fails the job.
        """
        ranges = (self.index if selection is None else selection).select(
            "file", "offset", "length"
        )
        stripes = ranges.repartition(
            int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "file",
            F.floor(F.col("offset") / STRIPE_BYTES),
        )
        sorted_ranges = stripes.sortWithinPartitions("file", "offset")
        return map_batches(
            sorted_ranges, partial(_read_records, root=self.path), _RECORD_DDL
        )

    def read_pages(self, selection: DataFrame) -> DataFrame:
        """Return (page_id, url, payload) for the selected index rows, reading each payload once."""
        response_ids = selection.select(
            F.col("response_id").alias("record_id")
        ).distinct()
        responses = self.read_records(
            self.index.join(response_ids, "record_id", "left_semi")
        )
        pages = selection.select("page_id", "url", "response_id")
        payloads = responses.select("response_id", "payload")
        return lookup_join(pages, payloads, "response_id").drop("response_id")


def measure_payloads(records: DataFrame, **metrics: Column) -> DataFrame:
    """Replace ``payload`` with metrics computed from it.

    A revisit inherits the metrics of its response if that response is in ``records``.
    """
    with_metrics = stage(records.withColumns(metrics).drop("payload"))
    responses = with_metrics.filter("record_type = 'response'")
    revisits = with_metrics.filter("record_type = 'revisit'").drop(*metrics)
    response_metrics = responses.select("response_id", *metrics)
    return responses.unionByName(
        lookup_join(revisits, response_metrics, "response_id", "left")
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32. Ten hex digits map to eight characters."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _SPARK_BASE_32, _STANDARD_BASE_32)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in one read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > GAP_BYTES or end - group[0][0] > STRIPE_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_records(batches: Batches, root: str, date: str) -> Batches:
    fs, folder = _open_store(root)
    batches = filter(len, batches)
    for first_batch in batches:
        file = f"archives/{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(posixpath.dirname(f"{folder}/{file}"))
        with fs.open_output_stream(f"{folder}/{file}", compression=None) as archive:
            for batch in chain([first_batch], batches):
                members, *metadata = zip(
                    *(_build_record(page, date) for page in batch.to_pylist())
                )
                lengths = list(map(len, members))
                locations = (
                    [file] * len(batch),
                    archive.tell() + lengths_to_offsets(lengths)[:-1],
                    lengths,
                )
                archive.write(b"".join(members))
                yield pa.record_batch(
                    [*batch.select(_PAGE_COLUMNS).columns, *metadata, *locations],
                    [
                        *_PAGE_COLUMNS,
                        "record_type",
                        "record_id",
                        "response_id",
                        "file",
                        "offset",
                        "length",
                    ],
                )
                if archive.tell() >= ARCHIVE_BYTES:
                    break


def _build_record(page: dict, date: str) -> tuple[bytes, str, str, str]:
    """Return a page's gzip member, record type, record id and the id of its response record."""
    original = page.get("original")
    record_type = "revisit" if original else "response"
    record_id = f"<{uuid.uuid4().urn}>"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + page.get("payload", b"")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    record = _format_header("WARC/1.1", fields) + block + _BLANK_LINE
    member = zlib.compress(record, COMPRESSION_LEVEL, _GZIP)
    return member, record_type, record_id, fields.get("WARC-Refers-To", record_id)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _read_records(batches: Batches, root: str) -> Batches:
    records, buffered_bytes = [], 0
    for member in _fetch_byte_ranges(iter_rows(batches), root):
        record = zlib.decompress(member, _GZIP)
        records.append(_parse_record(record))
        buffered_bytes += len(record)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _fetch_byte_ranges(
    locations: Iterable[tuple[str, int, int]], root: str
) -> Iterator[bytes]:
    fs, folder = _open_store(root)
    for file, file_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{folder}/{file}") as archive:
            ranges = ((offset, offset + length) for _, offset, length in file_locations)
            for group in coalesce_ranges(ranges):
                base_offset = group[0][0]
                data = archive.read_at(group[-1][1] - base_offset, base_offset)
                yield from (
                    data[start - base_offset : end - base_offset]
                    for start, end in group
                )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not one whole WARC record: {header[:200]!r}")
    is_response = fields["WARC-Type"] == "response"
    return {
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "response_id": fields.get("WARC-Refers-To", fields["WARC-Record-ID"]),
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "payload": body[:length].partition(_BLANK_LINE)[2] if is_response else None,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _open_store(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, translating ``file:`` and ``s3a:``."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)

"""Read and write web pages as byte-for-byte reproducible WARC 1.1 archives.

Each record is a separate gzip member, and each file starts with a ``warcinfo`` record. Headers,
digests and record ids are derived from the pages and the crawl date, never from the system clock or
a random source. The extension fields ``Page-ID`` and ``Refers-To-Page-ID`` store the table's ids.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import shards
from tallymill.llm.arrays import SLICE_BYTES, slices
from tallymill.llm.documents import text_or_empty
from tallymill.llm.ranges import KeyRanges
from tallymill.session import arrow_schema
from tallymill.sources.files import Location
from tallymill.sources.scratch import Scratch

MANIFEST_DDL = "file string, records bigint, bytes bigint, sha256 string"
RECORD_DDL = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary, file string"
)

# The standard WARC profile for identical-payload revisits, and the fallback for pages with no URL.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_HEADER_BYTES = 500


def write_warc(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 0,
    shard_count: int | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row, in ``page_id`` order; return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response
    record and the rest get revisit records. Files roll over before their compressed size would exceed
    ``max_file_bytes``, but each holds at least one page, however large. Pages are shuffled once; only
    digests are aggregated.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Pages with a null
    id sort first and are always responses. Ties on id are broken by digest and URL, and duplicate rows
    are kept with distinct record ids. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    target = shards.create_output_folder(spark, folder)
    date = f"{crawled_at.astimezone(UTC) if crawled_at.tzinfo else crawled_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            members = _iter_page_members(shard_rows, date)
            file_numbers = count()
            member = next(members, None)
            while member:
                name = f"pages-{shard:06d}-{next(file_numbers):06d}.warc.gz"
                record_count = 0
                with shards.new_file(target, name) as archive:
                    archive.write(_build_warcinfo_member(name, date))
                    while member and (
                        not record_count or archive.size + len(member) <= max_file_bytes
                    ):
                        archive.write(member)
                        member, record_count = next(members, None), record_count + 1
                entry = {"file": name, "records": record_count, "bytes": archive.size}
                yield pa.RecordBatch.from_pylist(
                    [entry | {"sha256": archive.digest.hexdigest()}]
                )

    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    with Scratch(spark) as scratch:
        digests_df = scratch.save(
            hashed_df.select("page_id", "digest", F.length("payload").alias("size"))
        )
        ranges = KeyRanges.balanced(
            digests_df, "page_id", F.col("size") + _HEADER_BYTES, shard_count
        )
        # Each revisit marker sorts just before its page, avoiding a join that would shuffle the pages again.
        revisits_df = _find_revisits(
            digests_df.filter(F.col("size") >= min_revisit_bytes), scratch
        )
        combined_df = hashed_df.withColumn("is_page", F.lit(True)).unionByName(
            revisits_df.withColumns({"is_page": F.lit(False), "payload": F.lit(b"")}),
            allowMissingColumns=True,
        )
        sorted_df = ranges.sort(combined_df, "page_id", "digest", "is_page", "url")
        shards.commit_manifest(
            sorted_df.mapInArrow(write_partition, MANIFEST_DDL), folder
        )
    return shards.read_manifest(spark, folder, MANIFEST_DDL)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages in a committed folder into a DataFrame with schema ``RECORD_DDL``.

    Size and digest (base32 SHA-1) describe the full payload, even for a revisit, whose ``payload`` is
    null. The read fails on a digest mismatch, or if a file's record count differs from the manifest.
    """
    source = Location(spark, folder).qualified
    schema = arrow_schema(RECORD_DDL)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            rows, buffered_bytes, record_count = [], 0, 0
            with shards.open_file(source, entry["file"]) as archive, gzip.open(
                archive
            ) as stream:
                for fields, block in _iter_records(stream):
                    if fields["WARC-Type"] != "warcinfo":
                        rows.append(
                            _parse_page_record(fields, block) | {"file": entry["file"]}
                        )
                        buffered_bytes, record_count = (
                            buffered_bytes + len(block) + _HEADER_BYTES,
                            record_count + 1,
                        )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            if record_count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} doesn't hold the records that the manifest counts"
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return shards.repartition_manifest(
        shards.read_manifest(spark, folder, MANIFEST_DDL)
    ).mapInArrow(read_partition, RECORD_DDL)


def _find_revisits(digests_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Find pages that duplicate a smaller id's payload. Materializing both join sides lets Spark split skewed keys."""
    duplicates_df = (
        digests_df.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    revisits_df = digests_df.join(scratch.save(duplicates_df), "digest").filter(
        F.col("page_id") > F.col("refers_to")
    )
    return revisits_df.select("page_id", "digest", "refers_to")


def _iter_page_members(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for _, group in groupby(rows, itemgetter("page_id", "digest")):
        refers_to, occurrences = None, count()
        for row in group:
            if row["is_page"]:
                yield _build_page_member(row, refers_to, next(occurrences), date)
            else:
                refers_to = row["refers_to"]


def _build_page_member(
    page: dict, refers_to: int | None, occurrence: int, date: str
) -> bytes:
    payload = page["payload"]
    content_hash = page["digest"].hex()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page["page_id"], content_hash, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if refers_to is None:
        return _build_gzip_member(fields, http_headers + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE_URI
    fields["WARC-Refers-To"] = _record_id(date, refers_to, content_hash, 0)
    fields["WARC-Refers-To-Date"] = date
    fields["Refers-To-Page-ID"] = refers_to
    return _build_gzip_member(fields, http_headers)


def _build_warcinfo_member(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: tallymill\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    headers = _format_headers(
        "WARC/1.1",
        fields
        | {"WARC-Block-Digest": _sha1_digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(headers + block + b"\r\n\r\n", wbits=zlib.MAX_WBITS | 16)


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a WARC record doesn't begin with its version")
        fields = _parse_headers(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _sha1_digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"the WARC record {fields['WARC-Record-ID']} doesn't match its digest"
            )
        yield fields, block


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _sha1_digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_bytes": int(
            _parse_headers(http_headers.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }

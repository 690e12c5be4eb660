"""Tests for reading and writing WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries, shards
from tallymill.llm.warc import read_warc, write_warc
from tallymill.session import create_local_df
from tests.llm.corpus import LONG_TEXT, read_files
from tests.support import to_multiset

ROWS = [
    (3, "http://example.org/a", "<p>é</p>"),
    (2, "http://example.org/a b\r\nWARC-Type: forged", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.org/long", LONG_TEXT),
    (7, "http://example.org/", "\r\n\r\nWARC/1.1\r\n"),
    (7, "http://example.org/", "\r\n\r\nWARC/1.1\r\n"),
    (None, "http://example.org/", "<p>é</p>"),
    *(
        (page_id, f"http://example.org/{page_id}", f"page {page_id % 50}")
        for page_id in range(100, 300)
    ),
]
SUMMARY = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def make_pages_df(spark, rows):
    extra_columns = dict.fromkeys(
        ["digest", "shard", "payload", "refers_to"], F.lit("extra")
    )
    return create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).withColumns(extra_columns)


def expected(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            page_id is not None
            and page_id > first_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )


def test_edge_case_pages_round_trip_and_output_is_independent_of_partitioning(
    spark, tmp_path
):
    baseline_dir = tmp_path / "one"
    repartitioned_dir = tmp_path / "with space"
    options = {"max_file_bytes": 8_000, "min_revisit_bytes": 1, "shard_count": 4}
    manifest = write_warc(
        make_pages_df(spark, ROWS), str(baseline_dir), **options
    ).collect()
    write_warc(
        make_pages_df(spark, ROWS[::-1]).repartition(3),
        str(repartitioned_dir),
        **options,
    )
    files = read_files(baseline_dir, "*.warc.gz")
    assert files == read_files(repartitioned_dir, "*.warc.gz")
    digests = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {entry.file: entry.sha256 for entry in manifest} == digests
    assert len(files) > 8 and all(
        entry.bytes <= 8_000 or entry.records == 1 for entry in manifest
    )
    assert to_multiset(
        read_warc(spark, str(repartitioned_dir)).select(*SUMMARY, "payload")
    ) == to_multiset(expected(ROWS, 1))

    text = gzip.decompress(b"".join(files.values())).decode()
    page_ids = list(map(int, re.findall(r"\nPage-ID: (\d+)", text)))
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert page_ids == sorted(page_ids) and len(set(record_ids)) == len(ROWS) + len(
        files
    )
    assert (
        set(re.findall(r"WARC-Refers-To: (\S+)", text)) < set(record_ids)
        and "\nWARC-Type: forged" not in text
    )


def test_partial_writes_are_ignored_and_corruption_is_detected(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), shards.new_file(
        tmp_path.as_uri(), "pages-000000-000000.warc.gz"
    ) as file:
        file.write(b"half a file")
        raise ZeroDivisionError
    assert read_files(tmp_path, "*.gz") == {}
    write_warc(make_pages_df(spark, ROWS[:4]), str(tmp_path))
    assert to_multiset(
        read_warc(spark, str(tmp_path)).select(*SUMMARY, "payload")
    ) == to_multiset(expected(ROWS[:4]))

    ((name, content),) = read_files(tmp_path, "*.gz").items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(Exception, match="digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_warc(make_pages_df(spark, []), str(tmp_path)).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )


def test_corpus_round_trip_matches_reference(spark, corpus_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    ]
    assert to_multiset(queries.warc_round_trip(spark, corpus_dir)) == to_multiset(
        row[:-1] for row in expected(rows)
    )

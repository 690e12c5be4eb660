"""Tests for reading CSV input files. All malformed lines are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from tallymill.operators import skew
from tallymill.schemas import RATES
from tallymill.session import create_local_df
from tallymill.sources.csv_files import CsvFiles
from tallymill.sources.line_archive import restore_files
from tallymill.sources.text_records import read_records
from tests.support import to_multiset, write_lines


def read(spark, path, *columns, **options):
    return to_multiset(
        CsvFiles.open(spark, str(path), RATES, **options)
        .records()
        .select(*columns or RATES.columns)
    )


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_maps_first_header_by_position_and_later_headers_by_name(spark, tmp_path):
    write_lines(tmp_path / "rates_2.csv", "a,b,c,d", "1,2,3,4")
    write_lines(tmp_path / "rates_10.csv", 'd,extra,"a",b,c,a', "8,x,5,6,7,y")
    write_lines(tmp_path / "rates_11.csv", "a,B,d", '9,x,"10"')
    assert read(spark, tmp_path) == to_multiset(
        ["1234", "5678", ("9", None, None, "10")]
    )


def test_aligns_columns_when_file_count_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    write_lines(tmp_path / "rates_1.csv", "a,b,c,d", "1,2,3,4")
    write_lines(tmp_path / "rates_2.csv", "d,c,b,a", "4,3,2,1")
    assert read(spark, tmp_path) == to_multiset(["1234", "1234"])


def test_parses_quoted_commas_and_literal_backslashes(spark, tmp_path):
    write_lines(tmp_path / "rates.csv", "a,b,c,d", '"x, y","say ""hi""","end\\", # ')
    assert read(spark, tmp_path) == to_multiset([("x, y", 'say "hi"', "end\\", " # ")])


def test_correctly_quoted_records_round_trip(spark, tmp_path):
    rng, alphabet = random.Random(4), '"",,  \\\t#aé'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in "abcd"]
        for _ in range(3_000)
    ]
    for index, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        with open(
            tmp_path / f"rates_{index}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, quoting=quoting).writerows(["abcd", *rows])
    write_lines(tmp_path / "rates_2.csv", "a,b,c,d,e,f")
    fields = [F.coalesce(name, F.lit("")).alias(name) for name in RATES.columns]
    assert read(spark, tmp_path, *fields, "ragged") == to_multiset(
        [*row, False] for row in rows * 2
    )


def test_ragged_records_keep_only_raw_text(spark, tmp_path):
    ragged_lines = ["1,2,3", "1,2,3,4,", '"1",2,3', '"1",2,3,4,', "\t"]
    write_lines(tmp_path / "rates_1.csv", "a,b,c,d", *ragged_lines, "", "  ")
    write_lines(tmp_path / "rates_2.csv", "a,b,c,d,e")
    actual = read(spark, tmp_path, "raw_record", "ragged", "currency_code")
    assert actual == to_multiset((text, True, None) for text in ragged_lines)


def test_repeated_header_is_read_as_data(spark, tmp_path):
    write_lines(tmp_path / "rates.csv", "a,b,c,d", "1,2,3,4", "a,b,c,d", "a,b,c,d")
    assert read(spark, tmp_path) == to_multiset(["1234", "abcd", "abcd"])


def test_handles_bom_crlf_gzip_and_special_characters_in_filenames(spark, tmp_path):
    (tmp_path / "100% rates é_1.csv").write_bytes("﻿a,b,c,d\r\n1,2,3,4\r\n".encode())
    (tmp_path / "rates_2.csv.gz").write_bytes(gzip.compress(b"b,a,c,d\n6,5,7,8"))
    (tmp_path / "rates_0.csv").write_bytes(b"")
    actual = read(spark, tmp_path / "*", "source_file", "batch_no", *RATES.columns)
    assert actual == to_multiset(
        [("100% rates é_1.csv", 1, *"1234"), ("rates_2.csv.gz", 2, *"5678")]
    )


def test_single_file_is_split_across_partitions(spark, tmp_path, small_splits):
    write_lines(tmp_path / "rates.csv", *["a,b,c,d"] * 2_001)
    partition_counts = read(spark, tmp_path, F.spark_partition_id())
    assert len(partition_counts) > 5 and partition_counts.total() == 2_000


def test_restores_archived_file_as_chunks_with_headers(spark, tmp_path):
    lines = ["d,c,b,a", *(f'4,3," 2",{n}' for n in range(25)), "d,c,b,a"]
    lines_df = create_local_df(
        spark, list(enumerate(lines, 7)), "line_no bigint, raw_line string"
    )
    restored_dir = restore_files(
        lines_df, F.lit("rates_3.csv"), str(tmp_path / "files"), lines_per_piece=10
    )
    assert CsvFiles.open(spark, restored_dir, RATES).file_count == 4
    records = read(spark, restored_dir, "source_file", "raw_record")
    assert records == to_multiset(("rates_3.csv", line) for line in lines[1:])


def test_preserves_carriage_returns_within_lines(spark, tmp_path):
    (tmp_path / "rates_1.csv").write_bytes(b'a,b\rb,c,d\r\n1,"x\ry",3\r3,4\r\r\n')
    (tmp_path / "rates_2.csv").write_bytes(b"b\rb,a,c,d\n6,5,7,8\n")
    assert read(spark, tmp_path) == to_multiset([("1", "x\ry", "3\r3", "4\r"), "5678"])


def test_multiline_preserves_quoted_newlines_across_splits(
    spark, tmp_path, small_splits
):
    rng = random.Random(5)
    fragments = ['"', ",", "\n", "\r\n", "\n\n", "a"]
    rows = [
        ["x" + "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in "abcd"]
        for _ in range(400)
    ]
    rows[200][1] = "longer than a split\n" * 300
    with open(tmp_path / "rates.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([["a", "b\nb", "c", "d"], *rows])
    assert read(spark, tmp_path, multiline=True) == to_multiset(rows)
    assert read(spark, tmp_path, "ragged")[(True,)] > 400


def test_multiline_does_not_shuffle_single_line_records(spark, tmp_path, small_splits):
    records = [
        (
            f'{n},"broken\nin\nthree",x,y'
            if n % 50 == 0
            else f'{n},"whole, ""quoted""",x,y'
        )
        for n in range(600)
    ]
    path = write_lines(tmp_path / "rates.csv", *records)

    def collect_by_partition(multiline):
        records_df = read_records(spark, [path], multiline).withColumn(
            "task", F.spark_partition_id()
        )
        grouped_df = (
            records_df.filter(F.col("raw_record").contains("whole"))
            .groupBy("task")
            .agg(F.collect_list("raw_record"))
        )
        return sorted(sorted(texts) for _, texts in grouped_df.collect())

    expected = collect_by_partition(multiline=False)
    assert len(expected) > 5 and collect_by_partition(multiline=True) == expected


def test_quotes_are_matched_per_file_and_unclosed_quote_extends_to_eof(
    spark, tmp_path, small_splits
):
    files = {
        "a.csv": [
            '"h\nh",i',
            '"1\n","2\n""\n"',
            '"1\n","2\n""\n"',
            "",
            "plain",
            '"open' + "\nrest" * 1_000,
        ],
        "b.csv": ["h,i", '"x\ny"', *["plain"] * 1_000, '"x\ny"'],
    }
    for name, records in files.items():
        write_lines(tmp_path / name, *records)
    records_df = read_records(spark, [str(tmp_path)], multiline=True).withColumn(
        "uri", F.substring_index("uri", "/", -1)
    )
    assert to_multiset(records_df) == to_multiset(
        (name, text, n == 0)
        for name, texts in files.items()
        for n, text in enumerate(texts)
    )

"""Tests for token records: binary format, round trips, shuffled reads and corruption detection."""

import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.crc32c import crc32c
from tallymill.llm.token_records import (
    LibraryTokenizer,
    frame,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    read_files,
    documents,
    generate_edge_case_texts,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return queries.tokenizer_path(queries.WORD_TOKENIZER, tokenizer_dir)


def expected_records(tokenizer_path, rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, token_ids, offset
        offset += len(token_ids)


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def test_checksums_and_framing_match_tfrecord_format():
    messages = [
        random.Random(size).randbytes(size) for size in (0, 1, 127, 128, 129, 5_000)
    ]
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, messages),
    ]

    def masked_crc32c(message):
        crc = bitwise_crc32c(message)
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32

    assert frame([b"abc"]) == [
        struct.pack(
            "<QI3sI",
            3,
            masked_crc32c(struct.pack("<Q", 3)),
            b"abc",
            masked_crc32c(b"abc"),
        )
    ]


@pytest.mark.parametrize(("by_words", "end_id"), [(True, 1), (False, 70_000)])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, path, by_words, end_id
):
    rows = EDGE_CASE_ROWS + list(enumerate(generate_edge_case_texts(2_000), start=10))
    tokenizer = LibraryTokenizer.from_file(path, by_words)
    manifest = write_token_records(
        documents(spark, rows), tokenizer, str(tmp_path), end_id, 10_000, 3
    ).collect()
    assert len(manifest) > 9 and all(
        entry.bytes <= 10_000 or entry.records == 1 for entry in manifest
    )
    actual = sorted(
        map(tuple, read_token_records(spark, str(tmp_path)).collect()),
        key=lambda row: row[2],
    )
    assert actual == list(expected_records(path, rows, end_id))


def test_shuffled_reads_are_reproducible_and_corruption_is_detected(
    spark, tmp_path, path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    write_token_records(
        documents(spark, rows), LibraryTokenizer.from_file(path), str(tmp_path), 1
    )
    first, same_seed, other_seed = (
        read_shuffled(spark, str(tmp_path), seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert sorted(map(tuple, first)) == [
        record[:2] for record in expected_records(path, rows, 1)
    ]

    # Flip one bit to simulate corruption.
    ((name, content),) = read_files(tmp_path, "*.records").items()
    (tmp_path / name).write_bytes(
        content[:23] + bytes([content[23] ^ 1]) + content[24:]
    )
    with pytest.raises(Exception, match="checksum"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_output_is_committed_and_cannot_be_overwritten(spark, tmp_path, path):
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))
    write_token_records(
        documents(spark, []), LibraryTokenizer.from_file(path), str(tmp_path), 1
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, []), LibraryTokenizer.from_file(path), str(tmp_path), 1
        )


def test_corpus_round_trip_matches_reference(spark, path, corpus_dir, corpus_rows):
    assert to_multiset(
        queries.token_record_round_trip(spark, corpus_dir)
    ) == to_multiset(
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids, offset in expected_records(path, corpus_rows, 1)
    )

"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A ``.records`` file uses TFRecord framing. All numbers are little-endian::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload
    payload: uint8 bytes per id (2 or 4) | uint8 has doc_id | int64 doc_id | token ids

A sidecar ``.index`` file stores each record's offset followed by the records file's size, as uint64.
Sorting the files by name gives document order.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm import shards
from tallymill.llm.arrays import to_list_array, slices_by_size, iter_text_slices
from tallymill.llm.crc32c import masked_crc32c
from tallymill.llm.documents import text_or_empty
from tallymill.llm.pieces import CachedPieceEncoder, cache_per_worker
from tallymill.llm.ranges import KeyRanges
from tallymill.sources.files import Location

MANIFEST_DDL = "file string, records bigint, tokens bigint, bytes bigint, sha256 string"

_PAYLOAD_HEADER_FORMAT = "<B?q"
_BYTES_BEFORE_PAYLOAD = 12
_BYTES_AFTER_PAYLOAD = 4
_PIECES_PER_CALL = 500


@dataclass(frozen=True)
class LibraryTokenizer:
    """A wrapper around a ``tokenizers`` tokenizer with special tokens, padding and truncation disabled.

    With ``by_words``, each distinct word is encoded once, which is several times faster. Enable it only
    if the tokenizer splits wherever ``pieces`` does and has no special handling for the start of a text.
    """

    definition: str
    by_words: bool = False

    @classmethod
    def from_file(cls, path: str, by_words: bool = False) -> LibraryTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"), by_words)

    def start(self) -> Callable[[pa.Array], pa.ListArray]:
        """Create an encoder that maps texts to lists of token ids, for use within a task."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        encode = partial(tokenizer.encode, add_special_tokens=False)

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            return pa.array(
                (encode(text).ids for text in texts.to_pylist()), pa.list_(pa.int32())
            )

        def encode_pieces(pieces: list[str]) -> pa.ListArray:
            ids, lengths = [], [[0]]
            for batch in batched(pieces, _PIECES_PER_CALL):
                encoding = encode(batch, is_pretokenized=True)
                ids += encoding.ids
                lengths.append(
                    np.bincount(
                        np.array(encoding.word_ids, np.intp), minlength=len(batch)
                    )
                )
            offsets = np.cumsum(np.concatenate(lengths), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

        return CachedPieceEncoder(encode_pieces) if self.by_words else encode_texts


class _Record(NamedTuple):
    shard: int
    tokens: int
    frame: bytes


def write_token_records(
    documents: DataFrame,
    tokenizer: LibraryTokenizer,
    folder: str,
    eos_id: int,
    max_file_bytes: int = 256 << 20,
    shard_count: int | None = None,
) -> DataFrame:
    """Write each document's token ids plus ``eos_id`` as a record, in ``doc_id`` order; return the manifest.

    Texts are shuffled once and tokenized by the writer tasks. A null or empty text yields only
    ``eos_id``. A null ``doc_id`` sorts first, ties are broken by text, and duplicate rows are kept.
    Records are never split: one larger than ``max_file_bytes`` gets its own file. Empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    target = shards.create_output_folder(spark, folder)
    get_encoder = cache_per_worker(tokenizer.start)

    def encode_records(batches: Iterable[pa.RecordBatch]) -> Iterator[_Record]:
        encoder = get_encoder()
        for chunk in iter_text_slices(batches):
            sequences = [
                np.append(ids.values.to_numpy(), eos_id)
                for ids in encoder(chunk["text"])
            ]
            frames = frame(
                list(map(_serialize_payload, chunk["doc_id"].to_pylist(), sequences))
            )
            yield from map(
                _Record, chunk["shard"].to_pylist(), map(len, sequences), frames
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = encode_records(batches)
        file_numbers = count()
        record = next(records, None)
        while record:
            name = f"tokens-{record.shard:06d}-{next(file_numbers):06d}"
            offsets = [0]
            token_count = 0
            with shards.new_file(target, f"{name}.records") as data_file:
                while record and (
                    not data_file.size
                    or data_file.size + len(record.frame) <= max_file_bytes
                ):
                    data_file.write(record.frame)
                    offsets.append(data_file.size)
                    token_count += record.tokens
                    record = next(records, None)
            with shards.new_file(target, f"{name}.index") as index_file:
                index_file.write(np.array(offsets, "<u8").tobytes())
            entry = {
                "file": name,
                "records": len(offsets) - 1,
                "tokens": token_count,
                "bytes": data_file.size,
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"sha256": data_file.digest.hexdigest()}]
            )

    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    sorted_df = KeyRanges.balanced(texts_df, "doc_id", F.lit(1), shard_count).sort(
        texts_df, "doc_id", "text"
    )
    shards.commit_manifest(sorted_df.mapInArrow(write_partition, MANIFEST_DDL), folder)
    return shards.read_manifest(spark, folder, MANIFEST_DDL)


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each record's ``doc_id``, ``token_ids`` and global token offset (``start``).

    With ``packed``, the ids are one binary value of little-endian uint32 rather than an array. The read
    fails on a checksum mismatch, or if a file's size or token count differs from the manifest.
    """
    source = Location(spark, folder).qualified

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            offsets = _read_index(source, entry)
            start = entry["end"] - entry["tokens"]
            with shards.open_file(source, f"{entry['file']}.records") as data_file:
                for row_slice in slices_by_size(np.diff(offsets)):
                    bounds = (
                        offsets[row_slice.start : row_slice.stop + 1]
                        - offsets[row_slice.start]
                    ).tolist()
                    content = data_file.read(bounds[-1])
                    rows = _parse_frames(
                        [content[low:high] for low, high in pairwise(bounds)]
                    )
                    starts = (
                        rows["token_ids"].offsets.to_numpy().astype(np.int64) + start
                    )
                    start = int(starts[-1])
                    if packed:
                        sequences = [
                            ids.values.to_numpy().astype("<u4").tobytes()
                            for ids in rows["token_ids"]
                        ]
                        rows = rows.set_column(
                            1, "token_ids", pa.array(sequences, pa.binary())
                        )
                    yield rows.append_column("start", pa.array(starts[:-1]))
            if start != entry["end"]:
                raise ValueError(
                    f"{entry['file']} doesn't hold the ids that the manifest counts"
                )

    # The unpartitioned window is safe because the manifest has only one small row per file.
    manifest_df = shards.read_manifest(spark, folder, MANIFEST_DDL)
    offsets_df = manifest_df.withColumn(
        "end", F.sum("tokens").over(Window.orderBy("file"))
    )
    ddl = (
        f"doc_id bigint, token_ids {'binary' if packed else 'array<int>'}, start bigint"
    )
    return shards.repartition_manifest(offsets_df).mapInArrow(read_partition, ddl)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read every record's ``doc_id`` and ``token_ids`` once, in a random order determined by ``seed``.

    Only index entries are shuffled; tasks then seek to their records.
    """
    source = Location(spark, folder).qualified

    def read_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            offsets = _read_index(source, entry)
            files = pa.repeat(entry["file"], entry["records"])
            yield pa.record_batch(
                {"file": files, "offset": offsets[:-1], "length": np.diff(offsets)}
            )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(batch["length"].to_numpy()):
                yield _parse_frames(_read_frames_at(source, batch[row_slice]))

    sort_keys = [F.xxhash64(F.lit(seed), "file", "offset"), "file", "offset"]
    return (
        shards.repartition_manifest(shards.read_manifest(spark, folder, MANIFEST_DDL))
        .mapInArrow(read_locations, "file string, offset bigint, length bigint")
        .repartitionByRange(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(fetch_records, "doc_id bigint, token_ids array<int>")
    )


def frame(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length and checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    length_crcs, payload_crcs = (
        [struct.pack("<I", crc) for crc in masked_crc32c(part)]
        for part in (lengths, payloads)
    )
    return list(map(b"".join, zip(lengths, length_crcs, payloads, payload_crcs)))


def _serialize_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    return (
        struct.pack(_PAYLOAD_HEADER_FORMAT, width, doc_id is not None, doc_id or 0)
        + ids.astype(f"<u{width}").tobytes()
    )


def _parse_frames(frames: list[bytes]) -> pa.RecordBatch:
    payloads = [
        frame_bytes[_BYTES_BEFORE_PAYLOAD:-_BYTES_AFTER_PAYLOAD]
        for frame_bytes in frames
    ]
    if frame(payloads) != frames:
        raise ValueError("a token record doesn't match its length or checksum")
    doc_ids, sequences = [], []
    for payload in payloads:
        width, has_id, doc_id = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(
                payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
            )
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "token_ids": to_list_array(sequences, np.int32),
        }
    )


def _read_frames_at(folder: str, locations: pa.RecordBatch) -> list[bytes]:
    """Return the frames at ``locations`` in input order. Each file is opened once and read in offset order."""
    requests = list(
        zip(*(locations[name].to_pylist() for name in ("file", "offset", "length")))
    )
    frames = {}
    for file, file_requests in groupby(sorted(requests), itemgetter(0)):
        with shards.open_file(folder, f"{file}.records") as data_file:
            frames |= {
                (file, offset): data_file.read_at(length, offset)
                for _, offset, length in file_requests
            }
    return [frames[file, offset] for file, offset, _ in requests]


def _read_index(folder: str, entry: dict) -> np.ndarray:
    with shards.open_file(folder, f"{entry['file']}.index") as index_file:
        offsets = np.frombuffer(index_file.read(), "<u8").astype(np.int64)
    if len(offsets) != entry["records"] + 1 or offsets[-1] != entry["bytes"]:
        raise ValueError(f"the index of {entry['file']} doesn't match the manifest")
    return offsets

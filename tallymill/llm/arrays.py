"""NumPy and Arrow helpers for processing text within a partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

# An odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slices_by_size(sizes: np.ndarray, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows of the given sizes into slices of about ``slice_bytes`` to bound memory usage."""
    starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, split by text size. The ``text`` column must be non-null."""
    for batch in batches:
        for row_slice in slices(batch["text"]):
            yield batch[row_slice]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, with each text's start offset and the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    offsets = np.concatenate([run_starts(values), [len(values)]])
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return a 64-bit hash per word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    unique_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    hashes = unique_hashes[words.indices.to_numpy()]
    empty_hash = np.uint64(xxhash.xxh3_64_intdigest(b""))
    hashes_per_text = (
        hashes[start:end] for start, end in pairwise(word_lists.offsets.to_pylist())
    )
    return [text_hashes[text_hashes != empty_hash] for text_hashes in hashes_per_text]


def ngram_hashes(hashed_words: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash for each n-gram of ``width`` words."""
    ngram_count = max(0, len(hashed_words) - width + 1)
    hashes = hashed_words[:ngram_count]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + hashed_words[offset : offset + ngram_count]
    return hashes


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert each array to an Arrow list. Unsigned values keep their bit pattern in a signed ``dtype``."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([*rows, []], dtype=dtype, casting="unsafe")
    )

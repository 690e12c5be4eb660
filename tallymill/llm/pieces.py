"""Tokenization with a piece-level cache, since a corpus repeats most of its words.

A text is split where ASCII whitespace follows a non-whitespace character, and between an ASCII letter
and a punctuation mark. Tokenizers that pre-tokenize into words never merge across these boundaries,
so concatenating the token ids of the pieces gives the token ids of the text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tallymill.llm.arrays import from_utf8_bytes, utf8_bytes

MAX_CACHED_PIECES = 1_000_000
PUNCTUATION = ",.;:!?"

_CACHE_SLOTS = 1 << 23


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs to split between. U+3000 is the highest whitespace code point."""
    whitespace_end_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    table = np.zeros((256, 256), bool)
    table[:, list(string.whitespace.encode())] = True
    table[whitespace_end_bytes] = False
    table[np.ix_(list(string.ascii_letters.encode()), list(PUNCTUATION.encode()))] = (
        True
    )
    return table.ravel()


_SPLIT_TABLE = _build_split_table()


class CachedPieceEncoder:
    """Encodes texts as lists of token ids, calling ``encode`` only for pieces that are not cached.

    Each piece hashes to a slot that stores its row index in the cache arrays; row 0 is a placeholder.
    This uses a third of the memory of a dictionary.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._encode = encode
        self._rows = np.zeros(_CACHE_SLOTS, np.int32)
        self._pieces = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, first_piece_indices = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_piece_indices), ids.values
        )

    def _look_up(self, unique_pieces: pa.Array) -> pa.ListArray:
        piece_strings = unique_pieces.to_numpy(zero_copy_only=False)
        slots = (
            np.fromiter(map(hash, piece_strings), np.int64, len(piece_strings))
            % _CACHE_SLOTS
        )
        rows = self._rows[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(rows), unique_pieces))
        empty_slot_misses = misses[rows[misses] == 0]
        rows[misses] = len(self._ids) + np.arange(len(misses))
        id_table = pa.concat_arrays(
            [self._ids, self._encode(piece_strings[misses].tolist())]
        )
        if len(self._ids) < MAX_CACHED_PIECES:
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, unique_pieces.take(misses)]),
                id_table,
            )
            self._rows[slots[empty_slot_misses]] = rows[empty_slot_misses]
        return id_table.take(rows)


def cache_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``factory`` per Python worker, so that successive tasks share an encoder and its cache."""
    shared = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create():
        if "made" not in shared.value:
            shared.value["made"] = cloudpickle.loads(shared.value["recipe"])()
        return shared.value["made"]

    return get_or_create


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces (zero-copy) and the index of each text's first piece, ending with the piece count."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _SPLIT_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return from_utf8_bytes(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )

"""Byte-level BPE encoding and decoding of columns, by a tokenization automaton.

Nothing is shuffled. The automaton is compiled once and sent to the tasks; its size depends on the
vocabulary alone. Rows are handled one by one, so repeated rows give repeated results and an empty
table an empty one. A null text or list is an empty one, and texts of any length are taken whole.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallymill.llm.arrays import slices
from tallymill.llm.automaton import TokenAutomaton
from tallymill.llm.pieces import PUNCTUATION, CachedPieceEncoder, cache_per_worker

# Byte-level vocabularies spell printable Latin-1 bytes as themselves and the rest from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)

# Encoding needs about twenty times a slice's size while it works on it.
_SLICE_BYTES = 1 << 20


class ByteBpe:
    """Gives the ids and texts that the ``tokenizers`` library does without adding special tokens.

    A special token that is written out in a text gets its id and is decoded again.
    """

    def __init__(self, definition: dict):
        _check_supported(definition)
        vocabulary = {
            _label_to_bytes(label): token
            for label, token in definition["model"]["vocab"].items()
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        ]
        self.automaton = TokenAutomaton(
            vocabulary, [list(map(_label_to_bytes, pair)) for pair in merges]
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        labels = {token: label for label, token in vocabulary.items()}
        labels |= {token: content.encode() for content, token in self._specials.items()}
        self._labels = pa.array(
            [labels.get(token, b"") for token in range(max(labels) + 2)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Compile a tokenizer saved as JSON by the ``tokenizers`` library."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: Column) -> Column:
        """The text's token ids."""
        return self._encoded(text, lambda ids: ids, "array<int>")

    def decode(self, token_ids: Column) -> Column:
        """The text that ids spell. Unknown and null ids are skipped; broken UTF-8 becomes U+FFFD."""
        labels = self._labels

        def spell(ids: pa.Array) -> pa.Array:
            return _decode_ids(ids, labels)

        return F.arrow_udf(spell, "string")(F.coalesce(token_ids, F.array()))

    def round_trip(self, text: Column) -> Column:
        """A struct of the ``token_ids`` and the text ``decoded`` from them, in one pass."""
        labels = self._labels

        def with_text(ids: pa.ListArray) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, labels)], ["token_ids", "decoded"]
            )

        return self._encoded(text, with_text, "token_ids array<int>, decoded string")

    def _encoded(
        self, text: Column, finish: Callable[[pa.ListArray], pa.Array], ddl: str
    ) -> Column:
        encoder = cache_per_worker(lambda: CachedPieceEncoder(self._walk_all))

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for part in slices(texts, _SLICE_BYTES):
                    yield finish(encoder()(texts[part]))
            pa.default_memory_pool().release_unused()

        return F.arrow_udf(encode, ddl)(F.coalesce(text, F.lit("")))

    def _walk_all(self, pieces: list[str]) -> pa.ListArray:
        return pa.array(map(self._walk, pieces), pa.list_(pa.int32()))

    def _walk(self, piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha():
            return self.automaton.path(piece.encode())
        ids = []
        for part in self._special_pattern.split(piece):
            if part in self._specials:
                ids.append(self._specials[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self.automaton.path(_label_to_bytes(word))
        return ids


def _decode_ids(ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """Emit the label of each arc. The last label is empty and stands for every unknown id."""
    unknown = len(labels) - 1
    tokens = (
        ids.flatten().fill_null(unknown).to_numpy().view(np.uint32).clip(max=unknown)
    )
    emitted = pa.ListArray.from_arrays(
        pc.subtract(ids.offsets, ids.offsets[0]), labels.take(tokens)
    )
    spelled = pc.binary_join(emitted, pa.scalar(b"")).to_pylist()
    return pa.array(
        [octets.decode(errors="replace") for octets in spelled], pa.string()
    )


def _label_to_bytes(label: str) -> bytes:
    return label.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    splitter = definition.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, options))
        or definition.get("normalizer")
    ):
        raise ValueError("only plain BPE without a normalizer can be compiled")
    if (
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or splitter.get("use_regex") is False
    ):
        raise ValueError(
            "words must be split by the byte-level pattern, without a prefix space"
        )
    for token in definition["added_tokens"]:
        like_text = token["content"].isalpha() or set(token["content"]) & set(
            string.whitespace + PUNCTUATION
        )
        if like_text or any(map(token.get, ("single_word", "lstrip", "rstrip"))):
            raise ValueError(
                f"the added token {token['content']!r} can't be told from the text around it"
            )

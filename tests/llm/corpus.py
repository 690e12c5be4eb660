"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.session import create_local_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key",
    "value",
    "name",
    "size",
    "count",
    "score",
    "position",
    "shard",
    "node",
    "label",
    "c0",
    "repeat",
)

LONG_TEXT = " ".join(f"w{i * i % 9_973}" for i in range(30_000))

# Covers nulls in every column; empty, blank and long texts; a duplicate row; and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, "one two three", "en", "a"),
    (1, "one two three", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, " \t\n", "de", "b"),
    (5, LONG_TEXT, "en", "b"),
    (6, "straße 中文 😀 \0", "de", None),
    (6, "another text under the same id", "en", "a"),
    (None, "one two three", "en", "a"),
    (-(2**63), "the smallest id", "en", "b"),
]

# Fragments that exercise tokenizer edge cases for word boundaries, whitespace, case and special tokens.
FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "᠎",
        "　",
        "\0",
    ),
    *("a", "aa", "The", "ing", "é", "é", "́", "Σ", "İ", "中", "😀", "1", "23"),
    *(
        ".",
        ",",
        "!",
        "?",
        ";",
        ":",
        "-",
        "=",
        "'",
        "'s",
        "'ll",
        "<|",
        "|>",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding columns to test name collisions."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_local_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def read_files(directory: Path, pattern: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(directory.glob(pattern))}

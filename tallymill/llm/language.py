"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language in descending frequency. The
out-of-place distance sums the differences between each n-gram's rank in the text's profile and in the
language's profile. The language with the smallest distance is predicted.

N-grams are sequences of one to three characters of the lowercased text, with each run of non-word
characters collapsed to one space. Three code points fit in one integer, so counting needs no hashing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import tally, iter_text_slices
from tallymill.session import create_local_df

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_MAX_PENDING_COUNTS = 1_000_000


class LanguageProfiles:
    """Ranked n-grams per language. An n-gram missing from a profile incurs a distance penalty of ``size``."""

    def __init__(self, profiles: Mapping[str, Sequence[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        # The last entry is a sentinel for out-of-vocabulary n-grams and sorts after every real one.
        self._grams = np.array(
            [*sorted(set().union(*profiles.values())), np.iinfo(np.int64).max]
        )
        self._ranks = np.full(
            (len(self.languages), len(self._grams)), -1, np.min_scalar_type(-size)
        )
        for ranks, language in zip(self._ranks, self.languages):
            ranks[np.searchsorted(self._grams, profiles[language])] = np.arange(
                len(profiles[language])
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new directory as a single Parquet row."""
        profiles = [
            self._grams[ranks >= 0][np.argsort(ranks[ranks >= 0])]
            for ranks in self._ranks
        ]
        schema = "size int, languages array<string>, profiles array<array<bigint>>"
        create_local_df(
            spark, [(self.size, self.languages, profiles)], schema
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        """Load profiles written by ``save``."""
        row = spark.read.parquet(path).first()
        return cls(dict(zip(row.languages, row.profiles)), row.size)

    def identify(self, text: Column, top: int = 300) -> Column:
        """Return a struct of the nearest ``lang`` and its ``score``, 1 - distance / maximum possible distance.

        N-grams are counted over the full text and the ``top`` most frequent are compared. Frequency ties
        are broken by code point and distance ties by language name. The result is ``und`` with score 0 if
        the text is null or has no letters, or if no languages were trained. Rows are processed
        independently, without a shuffle.
        """
        word_char_mask = _build_word_char_mask()

        def identify(texts: pa.Array) -> pa.Array:
            predictions = [
                self._nearest(text.as_py() or "", top, word_char_mask) for text in texts
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return F.arrow_udf(identify, "lang string, score double")(text)

    def _nearest(
        self, text: str, top: int, word_char_mask: np.ndarray
    ) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0
        ngrams, counts = _count_ngrams(text, word_char_mask)
        profile = ngrams[np.argsort(-counts, kind="stable")[: min(top, self.size)]]
        indices = np.searchsorted(self._grams, profile)
        ranks = self._ranks[:, np.where(self._grams[indices] == profile, indices, -1)]
        distances = np.where(
            ranks < 0, self.size, np.abs(ranks - np.arange(len(profile)))
        ).sum(axis=1)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def train_language_profiles(examples: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams in ``text`` for each ``lang``.

    Counts are pre-aggregated in each task before the shuffle, so a dominant language causes no skew.
    Rows with a null text or language are ignored, duplicate rows are counted each time, and empty
    input gives no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    word_char_mask = _build_word_char_mask()

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in iter_text_slices(batches):
            for language in chunk["lang"].unique():
                texts = (
                    chunk["text"].filter(pc.equal(chunk["lang"], language)).to_pylist()
                )
                ngrams, counts = map(
                    np.concatenate,
                    zip(*(_count_ngrams(text, word_char_mask) for text in texts)),
                )
                totals = _sum_counts(
                    pa.table({"gram": ngrams, "count": counts}), "gram"
                )
                pending.append(
                    totals.add_column(0, "lang", pa.repeat(language, len(totals)))
                )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from _sum_counts(
                    pa.concat_tables(pending), "lang", "gram"
                ).to_batches()
                pending = []
        if pending:
            yield from _sum_counts(
                pa.concat_tables(pending), "lang", "gram"
            ).to_batches()

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    profiles = (
        examples.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size)


def _sum_counts(counts: pa.Table, *keys: str) -> pa.Table:
    totals = counts.group_by(list(keys), use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.select([*keys, "count_sum"]).rename_columns([*keys, "count"])


def _build_word_char_mask() -> np.ndarray:
    """Build a code point mask of letters and combining marks. Code points beyond it count as neither."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(0x40000)
        ]
    )


def _count_ngrams(
    text: str, word_char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams and their counts, ordered by length and then by code point."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<i4")
    is_letter = word_char_mask.take(code_points, mode="clip")
    code_points = np.where(is_letter, code_points, _SPACE)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    bigrams = code_points[:-1].astype(np.int64) << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams, counts = zip(
        *map(tally, (code_points[code_points != _SPACE], bigrams, trigrams))
    )
    return np.concatenate(ngrams), np.concatenate(counts)

"""Read CSV files with headers whose column order may vary between files.

The first file's header maps to the table's columns by position, and the other files align to it by
name. Spark's CSV reader would map every file by position, and it doesn't preserve the raw record
for the reject table. So the files are scanned once as splittable text, and each record is parsed
using the header of its own file. Headers are read on the executors and kept in a DataFrame.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.columns import compute_once
from tallymill.operators.skew import broadcast_if_small
from tallymill.schemas import TableSpec
from tallymill.sources.files import resolve_task_filesystem
from tallymill.sources.scratch import Scratch
from tallymill.sources.text_records import read_records

Locations = str | Sequence[str]

# A file split into parts, each with a header, is stored in a directory named "file=<file name>".
PIECES_OF = "file"

# A Unicode noncharacter used to mask carriage returns from Python's CSV parser.
_CR_PLACEHOLDER = "\uffff"


class CsvFiles:
    """A set of CSV files mapped to a table's schema.

    ``headers`` has one row for each of the ``file_count`` non-empty files: its ``uri``,
    ``source_file``, ``batch_no`` (the file name's numeric suffix), header ``names``, and the 1-based
    ``positions`` of ``column_names`` in that header (null for a missing column).
    """

    def __init__(
        self,
        raw_records: DataFrame,
        headers: DataFrame,
        stats: dict,
        spec: TableSpec,
        column_names: Sequence[str],
    ):
        self.spark = raw_records.sparkSession
        self.spec = spec
        self.file_count = stats["files"]
        self.column_names = (list(column_names) + [None] * len(spec.fields))[
            : len(spec.fields)
        ]
        positions = (
            F.array_position("names", F.lit(name).cast("string")).cast("int")
            for name in self.column_names
        )
        self.headers = headers.withColumn(
            "positions", F.array(*map(F.nullifzero, positions))
        )
        self._texts = raw_records
        self._widest = stats["widest"] or 1

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        locations: Locations,
        spec: TableSpec,
        column_names: Sequence[str] | None = None,
        multiline: bool = False,
        scratch: Scratch | None = None,
    ) -> CsvFiles:
        """Open the CSV files at the given paths or URIs, each a file, directory or glob pattern.

        ``column_names`` are the header names that map to the table's columns, in table order; they
        default to the header of the lowest-numbered file. With ``multiline``, quoted fields may contain
        line breaks, at the cost of extra scans and a shuffle of the multiline records. The result
        is readable only for the lifetime of ``scratch``.
        """
        paths = [locations] if isinstance(locations, str) else list(locations)
        observation = Observation()
        first_header = F.min(
            F.struct(F.zeroifnull("batch_no").alias("number"), "uri", "names")
        )["names"]
        headers = _read_headers(spark, paths, multiline).observe(
            observation,
            F.count("*").alias("files"),
            F.max(F.size("names")).alias("widest"),
            first_header.alias("names"),
        )
        headers = (scratch or Scratch(spark)).save(headers)
        if column_names is None:
            column_names = observation.get["names"] or []
        return cls(
            read_records(spark, paths, multiline),
            headers,
            observation.get,
            spec,
            column_names,
        )

    def records(self) -> DataFrame:
        """Return one row per record, with the table's columns as raw strings.

        Also includes ``source_file``, ``batch_no``, ``raw_record`` and ``ragged``. A ragged record has
        a different field count than its header, and all its table columns are null. Columns missing
        from a file are also null. A header line repeated later in a file is treated as a record.
        """
        layouts = self.headers.withColumn("width", F.size("names")).drop("names")
        header_width = F.coalesce(
            "width", F.raise_error(F.concat(F.lit("no header was read for "), "uri"))
        )
        return self._split(
            self._texts.filter(~F.col("opens_file") & (F.trim("raw_record") != ""))
            .join(broadcast_if_small(layouts, self.file_count), "uri", "left")
            .withColumn("width", header_width)
            .drop("uri", "opens_file")
        )

    def _split(self, lines: DataFrame) -> DataFrame:
        field_names = [f"field_{index}" for index in range(self._widest)]
        line = F.col("raw_record")
        header_width = F.col("width")
        quoted = F.col("quoted")

        # Lines without quotes need only a split. The others go through the CSV parser, padded to
        # the widest header so that a single schema works for every file.
        parsed = F.from_csv(
            F.concat(line, F.repeat(F.lit(","), self._widest - header_width)),
            ", ".join(f"{name} string" for name in [*field_names, "misfit"]),
            {"escape": '"', "columnNameOfCorruptRecord": "misfit"},
        )
        fields = F.when(quoted.isNull(), F.split(line, ",")).when(
            quoted["misfit"].isNull(),
            F.slice(F.array(*(quoted[name] for name in field_names)), 1, header_width),
        )
        lines = lines.withColumn("quoted", F.when(line.contains('"'), parsed))
        lines = lines.withColumn("fields", fields)

        is_well_formed = F.array_size("fields").eqNullSafe(header_width)
        columns = {
            name: F.when(is_well_formed, _field_for(index))
            for index, name in enumerate(self.spec.columns)
        }
        parsed_records = compute_once(lines, {**columns, "ragged": ~is_well_formed})
        return parsed_records.drop("quoted", "fields", "width", "positions")


def _field_for(column_index: int) -> Column:
    return F.try_element_at("fields", F.col("positions")[column_index])


def _read_headers(spark: SparkSession, paths: list[str], multiline: bool) -> DataFrame:
    """Read the header of each non-empty file on the executors, with one short read per file."""

    def read_header_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch["uri"].to_pylist()
            names = pa.array(
                (_read_header_names(uri, multiline) for uri in uris),
                pa.list_(pa.string()),
            )
            yield pa.record_batch(
                {"uri": uris, "path": list(map(unquote, uris)), "names": names}
            ).drop_null()

    multipart_name = F.nullif(
        F.regexp_extract("path", f"/{PIECES_OF}=([^/]+)/", 1), F.lit("")
    )
    return (
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("uri"))
        .mapInArrow(read_header_batches, "uri string, path string, names array<string>")
        .withColumn(
            "source_file",
            F.coalesce(multipart_name, F.substring_index("path", "/", -1)),
        )
        .withColumn(
            "batch_no",
            F.regexp_extract("source_file", "_(-?[0-9]+)[.]", 1).try_cast("bigint"),
        )
        .drop("path")
    )


def _read_header_names(uri: str, multiline: bool) -> list[str] | None:
    """Return the header fields of a plain or compressed UTF-8 file, or None if the file is empty."""
    filesystem, path = resolve_task_filesystem(uri)
    with filesystem.open_input_stream(path) as stream:
        lines = io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="\n")
        names = next(
            csv.reader(
                map(_mask_carriage_returns, islice(lines, None if multiline else 1))
            ),
            None,
        )
    return (
        None
        if names is None
        else [name.replace(_CR_PLACEHOLDER, "\r") for name in names or [""]]
    )


def _mask_carriage_returns(line: str) -> str:
    content = line.removesuffix("\n").removesuffix("\r")
    return content.replace("\r", _CR_PLACEHOLDER) + line[len(content) :]

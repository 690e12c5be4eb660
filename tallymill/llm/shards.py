"""A commit protocol for binary shard files written by tasks, using temporary files and a manifest.

A task writes each file under a unique temporary name and renames it once complete. A retried task
produces the same bytes under the same final name, so writes are idempotent and tolerate executor loss.
The manifest is published last, in a single rename, and readers open only the files that it lists.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import Location, resolve_task_filesystem

MANIFEST = "manifest"


class ShardWriter:
    """Wraps an output stream, tracking the size and SHA-256 of the bytes written."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.size = 0
        self.digest = hashlib.sha256()

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self.digest.update(content)
        self.size += len(content)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[ShardWriter]:
    """Write to a temporary file and rename it to ``name`` only if the block exits without an error."""
    fs, root = resolve_task_filesystem(folder)
    temp_path = f"{root}/_{name}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield ShardWriter(stream)
    fs.move(temp_path, f"{root}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    fs, root = resolve_task_filesystem(folder)
    return fs.open_input_file(f"{root}/{name}")


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for shards and return its URI. Raise ``FileExistsError`` if it is already committed."""
    target = Location(spark, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds committed files")
    target.make_folder()
    return target.qualified


def commit_manifest(entries: DataFrame, folder: str) -> None:
    """Run the write tasks that produce ``entries`` and publish the rows as a JSON Lines manifest."""
    target = Location(entries.sparkSession, folder)
    temp_path = target / f"_{MANIFEST}.{uuid.uuid4().hex}.open"
    entries.write.json(str(temp_path))
    temp_path.move_to(target / MANIFEST)


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Return one row per committed file. Raise ``FileNotFoundError`` if the folder was never committed."""
    manifest = Location(spark, folder) / MANIFEST
    if not manifest.exists():
        raise FileNotFoundError(f"{folder} has no manifest")
    return spark.read.schema(schema).json(str(manifest), mode="FAILFAST")


def repartition_manifest(entries: DataFrame) -> DataFrame:
    """Repartition manifest rows across tasks, as they are too small for Spark to spread out by itself."""
    shuffle_partitions = int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return entries.repartitionByRange(
        max(1, min(shuffle_partitions, entries.count())), "file"
    )

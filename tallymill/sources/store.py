"""Table storage: a directory of plain Parquet tables, each partitioned by day.

Parquet files are immutable, and Spark's overwrite deletes a partition before its replacement is in
place. Writes therefore go to a staging directory and are then committed by renaming::

    <table>/<day column>=<day>/     live partitions, visible to readers
    _writes/<table>/<write>/new/    staged partitions
    _writes/<table>/<write>/old/    replaced partitions, retained for rollback
    _pending/<table>.json           rename manifest of the commit in progress
    _published/<table>/<write>      manifest of a completed commit, which lets readers detect it

A failure before the manifest exists leaves the table unchanged; after that, the next writer completes
the commit. This requires storage with atomic renames and a single writer per table at a time.
"""

from __future__ import annotations

import io
import json
import time
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.layout import balanced, with_day
from tallymill.schemas import LINE_REJECTS, TableSpec
from tallymill.session import arrow_schema, create_local_df, clone_session
from tallymill.sources.files import Location, ManagedFolder, Size

Layout = Callable[[DataFrame, TableSpec], DataFrame]

BATCH_ID = "batch_id"
# Parquet's standard summary file, which provides a schema even when the table is empty.
_SCHEMA_FILE = "_common_metadata"
# The partition value that Spark writes for a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"

# How long a reader waits for a pending commit before assuming that the writer has failed.
PATIENCE_SECONDS = 60
_POLL_SECONDS = 0.05

# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class UnfinishedWriteError(RuntimeError):
    """A table has an incomplete commit, so reading it could miss rows."""


class ExpiryResult(NamedTuple):
    """Expired backup directories that were ``removed``, and those left in place but ``due`` for removal."""

    removed: list[str]
    due: list[str]


class _StagedTable:
    """Base class for tables with staged commits. Directory paths are relative to the store root."""

    def __init__(self, store: Store, spec: TableSpec):
        self.spark = store.spark
        self.spec = spec
        self.path = f"{store.root}/{spec.name}"
        self._root = store.folder
        self._own_writes = store.own_writes
        self.trail = self._root / f"_writes/{spec.name}"
        self._pending = self._root / f"_pending/{spec.name}.json"

    def create(self) -> None:
        """Initialize the table so that any Parquet reader can read it, preserving existing rows."""
        self.recover()
        schema_file = self._root / f"{self.spec.name}/{_SCHEMA_FILE}"
        if not schema_file.exists():
            buffer = io.BytesIO()
            pq.write_metadata(arrow_schema(self.spec.ddl), buffer)
            if not (self._root / self.spec.name).exists():
                self._own_writes.setdefault(self.spec.name, {})
            self._put(
                buffer.getvalue(), f"_pending/{uuid.uuid4().hex}.schema", schema_file
            )

    def recover(self) -> None:
        """Complete any pending commit, such as one left by an interrupted run."""
        if self._pending.exists():
            for source, target in json.loads(self._pending.read()):
                if not (self._root / target).exists():
                    (self._root / source).move_to(self._root / target)

    def days(self) -> list[date]:
        """Return the dates that have rows, using only partition directory names."""
        return self._days_in(self.spec.name)

    def consistently[T](self, read_fn: Callable[[], T]) -> T:
        """Run ``read_fn`` against a consistent snapshot of the table, despite concurrent writes.

        Waits for any pending commit and retries if another overlaps the read. ``read_fn`` must
        therefore complete its Spark actions before returning and be safe to retry.
        """
        while True:
            self._await_swap()
            start_version = self._version()
            try:
                result = read_fn()
            except Exception:
                if start_version is not None and start_version == self._version():
                    raise
            else:
                if start_version is not None and start_version == self._version():
                    return result

    def expire(self, keep: timedelta) -> ExpiryResult:
        """Expire backups from writes started more than ``keep`` ago. Live partitions are unaffected.

        Backups are deleted only if this ``Store`` instance created the table and made all its writes.
        Otherwise they contain another run's data and are only reported, for the store's owner to delete.
        """
        self.recover()
        write_ids = self.trail.names()
        owned_writes = self._own_writes.get(self.spec.name, {})
        expired_ids = [
            write_id
            for write_id in write_ids
            if write_id < f"{datetime.now(UTC) - keep:{_TIMESTAMP_FORMAT}}"
        ]
        paths = [f"{self.trail}/{write_id}" for write_id in expired_ids]
        if not owned_writes.keys() >= set(write_ids):
            return ExpiryResult([], paths)
        for write_id in expired_ids:
            owned_writes.pop(write_id).remove()
        return ExpiryResult(paths, [])

    def _version(self) -> int | None:
        """Return the number of completed commits, or None while one is in progress."""
        published_dir = self._root / f"_published/{self.spec.name}"
        if self._pending.exists():
            return None
        return published_dir.size().files if published_dir.exists() else 0

    def _await_swap(self) -> None:
        deadline = time.monotonic() + PATIENCE_SECONDS
        while self._pending.exists():
            if time.monotonic() >= deadline:
                raise UnfinishedWriteError(
                    f"{self.path}: run the stopped job again before reading"
                )
            time.sleep(_POLL_SECONDS)

    def _scan(self, days: Iterable[date] | None, ddl: str) -> DataFrame:
        self._await_swap()
        if self.spec.day_column not in self.spec.columns:
            ddl += f", {self.spec.day_column} date"
        existing = self._partitions(self.spec.name)
        selected = existing if days is None else existing & self._day_folders(days)
        if not selected:
            return create_local_df(self.spark, [], ddl)
        paths = (
            [self.path]
            if days is None
            else [f"{self.path}/{name}" for name in sorted(selected)]
        )
        return self.spark.read.schema(ddl).option("basePath", self.path).parquet(*paths)

    def _stage(self, rows: DataFrame, layout: Layout, **subpartitions: int) -> str:
        self.create()
        write_dir = self._new_write()
        rows = rows.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.spec.fields)
        )
        rows = layout(with_day(rows, self.spec), self.spec)
        rows = rows.withColumns(
            {name: F.lit(value) for name, value in subpartitions.items()}
        )
        self._save(
            rows.write.partitionBy(self.spec.day_column, *subpartitions),
            f"{self._root}/{write_dir}/new",
        )
        return write_dir

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _swap(
        self, write_dir: str, to_remove: Iterable[str], to_add: Iterable[str]
    ) -> None:
        table_name = self.spec.name
        renames = [
            (f"{table_name}/{name}", f"{write_dir}/old/{name}")
            for name in sorted(to_remove)
        ]
        renames += [
            (f"{write_dir}/new/{name}", f"{table_name}/{name}")
            for name in sorted(to_add)
        ]
        if renames:
            renames.append(
                (
                    f"_pending/{table_name}.json",
                    write_dir.replace("_writes/", "_published/", 1),
                )
            )
            self._put(
                json.dumps(renames).encode(), f"{write_dir}/planned.json", self._pending
            )
            self.recover()

    def _put(self, content: bytes, temp_path: str, target: Location) -> None:
        """Create a small file atomically by writing it to ``temp_path`` and renaming it."""
        (self._root / temp_path).create(content)
        (self._root / temp_path).move_to(target)

    def _additions(self, write_dir: str, partitions: Iterable[str]) -> list[str]:
        """List the staged paths to move for an append: a partition's directory if new, else its entries."""
        existing = self._partitions(self.spec.name)
        paths = []
        for partition in partitions:
            entries = (
                (self._root / f"{write_dir}/new/{partition}").names()
                if partition in existing
                else None
            )
            paths += (
                [partition]
                if entries is None
                else [f"{partition}/{name}" for name in entries]
            )
        return paths

    def _new_write(self) -> str:
        write_id = f"{datetime.now(UTC):{_TIMESTAMP_FORMAT}}-{uuid.uuid4().hex[:8]}"
        write_dir = f"_writes/{self.spec.name}/{write_id}"
        if self.spec.name in self._own_writes:
            self._own_writes[self.spec.name][write_id] = ManagedFolder(
                self._root / write_dir
            )
        return write_dir

    def _day_folders(self, days: Iterable[date]) -> set[str]:
        return {f"{self.spec.day_column}={day}" for day in days}

    def _partitions(self, directory: str) -> set[str]:
        return {name for name in (self._root / directory).names() if "=" in name}

    def _days_in(self, directory: str) -> list[date]:
        values = [name.partition("=")[2] for name in self._partitions(directory)]
        return sorted(
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        )


class Table(_StagedTable):
    """A table that is updated by overwriting daily partitions or appending files to them."""

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days`` without listing files in the others."""
        return self._scan(days, self.spec.ddl).selectExpr(*self.spec.columns)

    def read_with_origin(self) -> DataFrame:
        """Read all rows with their partition date, file path hash (``file``) and row index (``position``)."""
        file_hash, row_index = F.lit(0), F.lit(0)
        if self.days():
            file_hash = F.xxhash64("_metadata.file_path")
            row_index = F.col("_metadata.row_index")
        return self._scan(None, self.spec.ddl).withColumns(
            {"file": file_hash, "position": row_index}
        )

    def read_for_update(self, days: Iterable[date] | None = None) -> DataFrame:
        """Complete any interrupted commit, then ``read``. Only the table's writer should call this."""
        self.recover()
        return self.read(days)

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[date],
        layout: Layout = balanced,
        add_to: Iterable[date] = (),
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, which may be derived from this table.

        Rows for the dates in ``add_to`` are appended to their partitions instead.
        """
        to_overwrite = self._day_folders(days)
        to_append = self._day_folders(add_to)
        if not to_overwrite | to_append:
            return
        write_dir = self._stage(rows, layout)
        staged = self._partitions(f"{write_dir}/new")
        if unexpected := staged - to_overwrite - to_append:
            raise ValueError(
                f"{self.spec.name}: rows outside the days to write: {sorted(unexpected)}"
            )
        to_add = [
            *staged & to_overwrite,
            *self._additions(write_dir, staged - to_overwrite),
        ]
        self._swap(write_dir, to_overwrite & self._partitions(self.spec.name), to_add)

    def day_size(self, day: date) -> Size:
        return self._day(self.spec.name, day).size()

    def row_counts(self, days: Iterable[date]) -> DataFrame:
        """Return the row ``count`` of each existing partition in ``days``, reading only file footers."""
        table = Store(
            clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS), str(self._root)
        ).table(self.spec)
        return table._scan(days, self.spec.ddl).groupBy(self.spec.day_column).count()

    def has_layout(self, day: date, label: str) -> bool:
        """Return whether ``rearrange`` marked the partition with ``label`` and no files were added since."""
        names = self._day(self.spec.name, day).names()
        return f"_{label}-{len(names) - 1}" in names

    def rearrange(self, days: list[date], layout: Layout, label: str) -> None:
        """Rewrite partitions in a new layout without changing their rows, adding a ``label`` marker file."""
        if days:
            write_dir = self._stage(self.read_for_update(days), layout)
            for day in days:
                staged_dir = self._day(f"{write_dir}/new", day)
                (staged_dir / f"_{label}-{len(staged_dir.names())}").create(b"")
            self._swap(write_dir, self._day_folders(days), self._day_folders(days))

    def replace_all(self, rows: DataFrame, layout: Layout = balanced) -> None:
        """Overwrite the entire table with ``rows``."""
        write_dir = self._stage(rows, layout)
        self._swap(
            write_dir,
            self._partitions(self.spec.name),
            self._partitions(f"{write_dir}/new"),
        )

    def clear(self, days: Iterable[date] | None = None) -> None:
        """Drop the partitions for ``days``, or truncate the table if ``days`` is None."""
        self.recover()
        existing = self._partitions(self.spec.name)
        self._swap(
            self._new_write(),
            existing if days is None else existing & self._day_folders(days),
            [],
        )

    def _day(self, directory: str, day: date) -> Location:
        return self._root / f"{directory}/{self.spec.day_column}={day}"


class BatchLog(_StagedTable):
    """A table that a stream appends to, partitioned by day and then by micro-batch ID."""

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self._batches(days, F.lit(True))

    def read_batch(self, batch_id: int, days: Iterable[date]) -> DataFrame:
        return self._batches(days, F.col(BATCH_ID) == batch_id)

    def read_before(self, batch_id: int, days: Iterable[date]) -> DataFrame:
        """Read the rows the writer committed before ``batch_id``, even if it is replaying that batch."""
        self.recover()
        return self._batches(days if batch_id else [], F.col(BATCH_ID) < batch_id)

    def append(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Append a micro-batch and return its partition dates. A replay overwrites the earlier attempt."""
        write_dir = self._stage(rows, balanced, **{BATCH_ID: batch_id})
        days = self._days_in(f"{write_dir}/new")
        to_add = self._additions(write_dir, self._partitions(f"{write_dir}/new"))
        replayed = [
            name
            for name in to_add
            if (self._root / f"{self.spec.name}/{name}").exists()
        ]
        self._swap(write_dir, replayed, to_add)
        return days

    def _batches(self, days: Iterable[date] | None, predicate: Column) -> DataFrame:
        df = self._scan(days, f"{self.spec.ddl}, {BATCH_ID} bigint")
        return df.filter(predicate).selectExpr(*self.spec.columns)


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.folder = Location(spark, self.root)
        # This instance's write directories, by table name and write ID. Only covers tables it created.
        self.own_writes: dict[str, dict[str, ManagedFolder]] = {}

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def log(self, spec: TableSpec) -> BatchLog:
        return BatchLog(self, spec)

    def generation(self) -> int:
        """Return the number of store resets. Streaming state for its tables is scoped to a generation."""
        return len((self.folder / "_resets").names())

    def start_generation(self) -> None:
        (self.folder / f"_resets/{self.generation() + 1}").create(b"")

    def memory(self, spec: TableSpec) -> BatchLog:
        """Return a state log that a stream derives history or the mart from. It starts empty after a reset."""
        generation = self.generation()
        return self.log(spec.named(f"{spec.name}_{generation}") if generation else spec)

    def increment(self, spec: TableSpec) -> Table:
        """Return the increment table, which holds the rows of the latest load."""
        return self.table(spec.named(f"{spec.name}_inc"))

    def withheld(self, spec: TableSpec) -> Table:
        """Return the table of rows withheld because they conflict with others that have the same key."""
        return self.table(spec.named(f"{spec.name}_withheld"))

    def rejects(self, spec: TableSpec) -> Table:
        """Return the table of CSV lines rejected during loads."""
        return self.table(LINE_REJECTS.named(f"{spec.name}_rej"))

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, kept with its tables because neither is usable alone."""
        return f"{self.root}/_streams/{name}"

"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates lineage in iterative jobs, and gives Spark
accurate size statistics, so it is only broadcast in a join when it is actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import clone_session
from tallymill.sources.files import TemporaryFolder

# A task can keep this many partition writers open before it falls back to sorting rows by partition.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def new_shared_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = _folder_for_local_mode()
    return f"{checkpoint_dir.rstrip('/')}/tallymill-{label}-{uuid.uuid4().hex}"


@cache
def _folder_for_local_mode() -> str:
    return tempfile.mkdtemp(prefix="tallymill-")


class Scratch:
    """A temporary directory for one job's intermediate results.

    It is deleted when its ``with`` block exits, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, new_shared_path(spark, "scratch"))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path that is cleaned up with this directory."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back in this object's session."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_divided(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Like ``save``, but partition by a low-cardinality column, which must not contain empty strings.

        Filters on it then use partition pruning. Apply ``with_unsorted_partition_writes`` to ``rows`` first.
        """
        path = self.new_path()
        rows.write.partitionBy(partition_column).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def with_unsorted_partition_writes(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a cloned session that writes partitioned output without sorting.

    Attach observations only after this call: they wait for an action in the session they were created in.
    """
    session = clone_session(rows.sparkSession, _OPEN_FILES)
    # A union inherits the session of its left operand.
    return session.createDataFrame([], rows.schema).limit(0).union(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage for the lifetime of the application."""
    return Scratch(rows.sparkSession).save(rows)

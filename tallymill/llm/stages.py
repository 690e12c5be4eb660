"""Run pipeline stages with checkpoints, so an interrupted run resumes after the last completed stage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.queries import read_table
from tallymill.sources.files import Location, ManagedFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    dataset_path: str,
    output_path: str,
) -> dict[str, DataFrame]:
    """Apply the stages to the dataset's documents in order and return the results by stage name.

    Each result is written atomically as Parquet to ``<output_path>/<number>_<name>``. A stage whose folder
    exists is skipped, so changed data needs a new ``output_path``. Raises ``ValueError`` if ``output_path``
    belongs to another dataset, or if a checkpoint upstream of a completed stage is missing.
    """
    root = Location(spark, output_path)
    _bind_output_to_dataset(root, Location(spark, dataset_path))
    folders = [root / f"{number}_{name}" for number, (name, _) in enumerate(stages, 1)]
    for upstream, downstream in pairwise(folders):
        if downstream.exists() and not upstream.exists():
            raise ValueError(f"{downstream} was made from {upstream}, which is gone")

    docs_df = read_table(spark, dataset_path)
    results = {}
    for (name, stage), folder in zip(stages, folders):
        if not folder.exists():
            stage_df = stage(spark, docs_df, dataset_path)
            _write_atomically(
                root, folder, lambda temp_path: stage_df.write.parquet(str(temp_path))
            )
        docs_df = results[name] = spark.read.parquet(str(folder))
    return results


def _bind_output_to_dataset(root: Location, dataset: Location) -> None:
    marker_file = root / "_dataset"
    dataset_uri = dataset.qualified.encode()
    if not marker_file.exists():
        _write_atomically(
            root, marker_file, lambda temp_path: temp_path.create(dataset_uri)
        )
    if marker_file.read() != dataset_uri:
        raise ValueError(f"{root} holds the results of {marker_file.read().decode()}")


def _write_atomically(
    root: Location, target: Location, write: Callable[[Location], None]
) -> None:
    """Write to a temporary path, then rename it to ``target`` on success."""
    staging_path = root / f"_attempt-{uuid.uuid4().hex}"
    staging_folder = ManagedFolder(staging_path)
    try:
        write(staging_path / "draft")
        (staging_path / "draft").move_to(target)
    finally:
        staging_folder.remove()

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.session import build_session
from tallymill.sources.store import Store
from tests.awkward import generate_edge_case_exports
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST exposes any step that depends on the session time zone.
    settings = {
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_exports()
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def folder_filters(monkeypatch) -> dict[str, list[str]]:
    """Capture the partition filter of each scan in each table's latest write; an empty filter is a full scan."""
    filters_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        if table_match := re.search("/_writes/([^/]+)/", path):
            plan = re.sub(
                "#[0-9]+",
                "",
                writer._df._jdf.queryExecution().executedPlan().toString(),
            )
            filters_by_table[table_match[1]] = sorted(
                re.findall(r"PartitionFilters: \[(.*?)\]", plan)
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return filters_by_table


@pytest.fixture
def tiny_tasks(spark):
    """Shrink AQE partition sizes so a few rows are split across many tasks, as a large table would be."""
    settings = ["advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"]
    for name in settings:
        spark.conf.set(f"spark.sql.adaptive.{name}", "200")
    yield
    for name in settings:
        spark.conf.unset(f"spark.sql.adaptive.{name}")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so both sides are shuffled, as large tables would be."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

"""Test scratch storage, concurrent execution and session configuration."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.queries import streams
from tallymill.session import run_concurrently, clone_session
from tallymill.sources.files import TemporaryFolder
from tallymill.sources.scratch import Scratch, new_shared_path


def test_scratch_removes_only_its_own_directory(spark):
    with Scratch(spark) as outer_scratch:
        outer_df = outer_scratch.save(spark.range(3))
        with Scratch(spark) as inner_scratch:
            inner_dir = Path(
                inner_scratch.save(spark.range(3))
                .inputFiles()[0]
                .removeprefix("file://")
            ).parents[1]
        assert not inner_dir.exists() and outer_df.count() == 3


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_path_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_shared_path(configured_session, "store").startswith(
        "hdfs:///shared/tallymill-store-"
    )
    assert Path(
        new_shared_path(make_stub_session("local[2]", {}), "store")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(make_stub_session("yarn", {}), "store")


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_step])
    assert completed


def test_jobs_do_not_modify_session_config(spark, awkward_dataset):
    original_conf = spark.conf.getAll
    cloned_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert cloned_session.conf.getAll == {
        **original_conf,
        "spark.sql.adaptive.enabled": "false",
    }
    streams.stream_status_windows(spark, awkward_dataset)
    streams.stream_stuck_operations(spark, awkward_dataset)
    assert spark.conf.getAll == original_conf

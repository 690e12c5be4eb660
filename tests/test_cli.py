"""Tests for the CLI commands as a scheduler would invoke them. The invalid record is synthetic."""

import json

import pytest

from tallymill.cli import main
from tallymill.schemas import MART, TRANSACTIONS
from tests.support import (
    RATE_HEADER,
    TRANSACTION_HEADER,
    at,
    rate,
    tx,
    write_export,
    write_lines,
)


@pytest.fixture
def run(store, capsys):
    def run_command(*args):
        main([*args, "--store", store.root])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def files(tmp_path):
    write_lines(tmp_path / "batch_1.csv", TRANSACTION_HEADER, tx(1, at(1)))
    write_lines(
        tmp_path / "batch_2.csv",
        TRANSACTION_HEADER,
        tx(2, at(2)),
        tx(3, at(9), amount="x"),
    )
    rates_path = write_lines(tmp_path / "rates.csv", RATE_HEADER, rate(420, 1, "2.000"))
    return "--transactions", str(tmp_path / "batch_*.csv"), "--rates", rates_path


def read_mart_totals(store):
    return sorted(row.amount_total for row in store.table(MART).read().collect())


def test_daily_load_steps_followed_by_correction(store, run, files, tmp_path):
    run("init")
    assert [
        report["keys_inserted"]
        for report in run("import", "--day", "2022-10-01", *files)
    ] == [1, 1]
    merge_reports = run("refresh", "--day", "2022-10-01")
    assert merge_reports == [
        {"action": "insert", "days": ["2022-10-01"], "keys": 1, "rows": 1}
    ]
    assert read_mart_totals(store) == [200]

    write_export(tmp_path / "late.parquet", "transaction_increment", [tx(7, at(1))])
    assert run("correct", "--transactions", str(tmp_path / "late.parquet")) == [
        {"refreshed": ["2022-10-01"]}
    ]
    run("compact", "--day", "2022-10-01")
    assert (
        read_mart_totals(store) == [400]
        and store.table(TRANSACTIONS).read().count() == 2
    )

    run("init", "--reset")
    assert read_mart_totals(store) == []


def test_catch_up_skips_already_loaded_days(run, files):
    date_range_args = "--day", "2022-10-01", "--through", "2022-10-03"
    run("load", "--day", "2022-10-02", *files)
    assert run("catch-up", *date_range_args, *files) == [
        {"finished": ["2022-10-01", "2022-10-03"]}
    ]
    status = run("status", *date_range_args)
    assert [(day["finished_by"], day["mart_rows"]) for day in status] == [
        (2, 1),
        (1, 1),
        (2, 0),
    ]


def test_strict_import_fails_and_reports_invalid_file(store, run, files):
    with pytest.raises(SystemExit, match="in: batch_2.csv$"):
        run("import", "--strict", "--day", "2022-10-01", *files)
    assert store.table(TRANSACTIONS).days() == []


def test_custom_null_markers_allow_country_code_na(run, files, tmp_path):
    write_lines(
        tmp_path / "batch_1.csv",
        TRANSACTION_HEADER,
        tx(1, country="NA"),
        tx(2, country=""),
    )
    report, _ = run("import", "--day", "2022-10-01", *files, "--missing", "", "NULL")
    assert (report["loaded"], report["rejected"]) == (1, 1)


def test_missing_store_or_empty_file_raises(run, files, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        run("refresh", "--day", "2022-10-01")
    write_lines(tmp_path / "rates.csv")
    with pytest.raises(FileNotFoundError, match="currencies"):
        run("load", "--day", "2022-10-01", *files)


def test_processes_feed_in_batch_and_streaming_modes(store, run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    records = [
        (n, at(2), *map(str, row)) for n, row in enumerate([tx(1), tx(2, f"{at(1)} ")])
    ]
    write_export(landing_dir / "feed.parquet", "transaction_feed", records)
    run("split-feed", "--feed", str(landing_dir))
    assert run("replay") == [{"insert": 1}]
    run("stream", "feed-to-mart", "--landing", str(landing_dir))
    assert read_mart_totals(store) == [100]


def test_query_writes_result_to_parquet(spark, awkward_dataset, tmp_path):
    main(
        [
            "query",
            "global_metrics",
            "--dataset",
            awkward_dataset,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == MART.columns

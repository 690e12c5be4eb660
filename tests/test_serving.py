"""Test SQL table registration, reads during a load, compaction and exports."""

import csv
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrameWriter

from tallymill.plans.export import control_totals_table, export_histories
from tallymill.plans.merge import merge_into
from tallymill.plans.tables import bulk_load
from tallymill.queries import serving
from tallymill.queries.sql_parts import merge_cte
from tallymill.schemas import MART, TRANSACTIONS
from tallymill.sources import scratch
from tallymill.sources.sql_names import register_tables
from tallymill.sources.store import Store
from tests.support import (
    at,
    to_multiset,
    october,
    rate,
    run_sql,
    transactions,
    tx,
    write_dataset,
)


def test_registered_tables_reflect_loads_and_prune_partitions(spark, store):
    register_tables(store, "landing_zone", "published")
    assert spark.table("published.global_metrics_inc").columns == MART.columns
    assert spark.table("landing_zone.transactions").isEmpty()

    merge_into(store, TRANSACTIONS, transactions(spark, [tx(1, at(1)), tx(2, at(2))]))
    merge_into(store, TRANSACTIONS, transactions(spark, [tx(2, at(2), amount=7)]))
    # Add a corrupt file to another partition so the query fails unless that partition is pruned.
    Path(
        store.table(TRANSACTIONS).path, "transaction_date=2022-10-01", "z.parquet"
    ).write_text("not Parquet")
    day_df = spark.newSession().sql(
        "SELECT amount FROM landing_zone.transactions WHERE transaction_date = '2022-10-02'"
    )
    assert to_multiset(day_df) == to_multiset([(7,)])


def test_export_uses_minimal_quoting_and_rerun_overwrites_only_requested_days(
    spark, store, tmp_path
):
    unquoted, quoted = ["", " pad ", "back\\", "#x", "\t"], [
        "a,b",
        'say "x"',
        "a\rb",
        "a\nb",
        "a\r\nb",
        '"',
    ]
    rows = [
        tx(n, at(1, ms=5), country=text) for n, text in enumerate(unquoted + quoted)
    ] + [tx(99, at(2))]
    bulk_load(store, {TRANSACTIONS: transactions(spark, rows)})
    export_histories(store, str(tmp_path / "out"))
    (first_day_file,) = (tmp_path / "out/transactions/export_date=2022-10-01").glob(
        "*.csv"
    )
    content = first_day_file.read_bytes().decode()
    assert all(
        f",420,{text},done,payout,100,2022-10-01 12:00:00.005\n" in content
        for text in unquoted
    )
    assert all(',"' + text.replace('"', '""') + '",' in content for text in quoted)
    assert len(list(csv.reader(first_day_file.open(newline="")))) == 11

    merge_into(
        store,
        TRANSACTIONS,
        transactions(spark, [tx(99, at(2), amount=7), tx(98, at(1))]),
    )
    export_histories(store, str(tmp_path / "out"), october(2), october(2))
    (second_day_file,) = (tmp_path / "out/transactions/export_date=2022-10-02").glob(
        "*.csv"
    )
    totals = (
        control_totals_table(Store(spark, tmp_path / "out"), TRANSACTIONS)
        .read()
        .collect()
    )
    assert sorted(map(tuple, totals)) == [
        (october(1), [first_day_file.name], 11, Decimal(1100)),
        (october(2), [second_day_file.name], 1, Decimal(7)),
    ]


def test_export_writes_multi_file_partition_without_shuffle(
    spark, store, tmp_path, monkeypatch, capsys
):
    write_csv = DataFrameWriter.csv

    def explain_and_write_csv(writer, output_dir):
        writer._df.explain()
        write_csv(writer, output_dir)

    monkeypatch.setattr(DataFrameWriter, "csv", explain_and_write_csv)
    rows = [tx(n, at(1, ms=n)) for n in range(80)]
    store.table(TRANSACTIONS).replace_all(
        transactions(spark, rows), lambda df, _: df.repartition(8)
    )
    export_histories(store, str(tmp_path / "out"))
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Exchange" not in plan

    records_by_file = {
        path.name: list(csv.reader(path.read_text().splitlines()))
        for path in (tmp_path / "out").rglob("*.csv")
    }
    assert len(records_by_file) > 1 and all(
        records == sorted(records, key=lambda r: r[-1])
        for records in records_by_file.values()
    )
    assert sorted(
        record[0] for records in records_by_file.values() for record in records
    ) == [row.operation_id for row in rows]
    totals = (
        control_totals_table(Store(spark, tmp_path / "out"), TRANSACTIONS)
        .read()
        .collect()
    )
    assert list(map(tuple, totals)) == [
        (october(1), sorted(records_by_file), 80, Decimal(8000))
    ]


def test_export_flags_partitions_with_multiline_records(spark, store, tmp_path):
    destination = str(tmp_path / "out")
    assert export_histories(store, destination) == []

    rows = [
        tx(1, at(1), country='a\r"b'),
        tx(2, at(2)),
        tx(3, at(2), country=None, status="a\nb"),
    ]
    bulk_load(store, {TRANSACTIONS: transactions(spark, rows)})
    assert export_histories(store, destination) == [
        (f"{destination}/transactions/export_date=2022-10-01", False),
        (f"{destination}/transactions/export_date=2022-10-02", True),
    ]

    store.table(TRANSACTIONS).clear()
    assert export_histories(store, destination) == []


def test_export_without_multiline_records_is_read_in_one_scan(spark, tmp_path, capsys):
    dataset = write_dataset(
        tmp_path,
        transaction_history=[tx(country='a,"b')],
        rate_history=[rate(430, 1, "0.500")],
    )
    records_df = serving.warehouse_export(spark, dataset)
    records_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan
    assert to_multiset(records_df) == to_multiset(
        run_sql(dataset, serving.WAREHOUSE_EXPORT_SQL)
    )


def test_export_read_back_handles_nulls_duplicates_and_line_breaks(spark, tmp_path):
    single_line_fields = {None: "", "": "", '"': '""""', "a\r": '"a\r"'}
    multiline_fields = single_line_fields | {"\n": '"\n"', 'a"\r\nb': '"a""\r\nb"'}
    fields_by_timestamp = {
        at(1): single_line_fields,
        at(2): multiline_fields,
        at(3).replace(year=202): multiline_fields,
    }
    cases = [
        (time, text, field)
        for time, fields in fields_by_timestamp.items()
        for text, field in fields.items()
    ] * 2
    rows = [
        tx(time=time, operation_id=None, country=text, amount=None)
        for time, text, _ in cases
    ]
    assert to_multiset(
        serving.warehouse_export(
            spark, write_dataset(tmp_path, transaction_history=rows)
        )
    ) == to_multiset(
        ("transactions", time.date(), f",1,9,420,{field},done,payout,,{time}.000")
        for time, _, field in cases
    )


def test_table_and_date_are_parsed_from_path_suffix_without_regex(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        scratch,
        "_folder_for_local_mode",
        lambda: f"{tmp_path}/other/export_date=1999-01-01",
    )
    dataset = write_dataset(
        tmp_path, transaction_history=[tx()], rate_history=[rate(430, 2, "0.500")]
    )
    partitions_df = serving.warehouse_export(spark, dataset).drop("csv_record")
    partitions_df.explain()
    assert "regexp" not in capsys.readouterr().out
    assert to_multiset(partitions_df) == to_multiset(
        [("transactions", october(1)), ("currencies", october(2))]
    )


def test_reads_during_load_see_consistent_snapshot(spark, awkward_dataset):
    result_df = serving.read_during_load(spark, awkward_dataset)
    expected_sql = f"""
        WITH {merge_cte("later", "transaction_history", "transaction_increment", TRANSACTIONS)}
        SELECT transaction_dt::DATE, count(*) - count(action), sum(if(action IS NULL, amount, 0))::BIGINT,
               count(action), sum(if(action IS NULL, 0, amount))::BIGINT, 0 AS failed, 0 AS mixed
        FROM (FROM transaction_history UNION ALL BY NAME FROM later) GROUP BY 1"""
    assert to_multiset(result_df.drop("read_count")) == to_multiset(
        run_sql(awkward_dataset, expected_sql)
    )
    assert result_df.first().read_count >= 3


def test_compaction_merges_hourly_files_into_one_sorted_file_per_day(
    spark, awkward_dataset
):
    expected_sql = """
        SELECT transaction_dt::DATE, count(*), count(DISTINCT (operation_id, transaction_dt)), sum(amount)::BIGINT,
               count(DISTINCT hour(transaction_dt)), 1 AS files, 0 AS unsorted, 0 AS split, 0 AS leftover
        FROM transaction_history GROUP BY 1"""
    assert to_multiset(serving.compact_store(spark, awkward_dataset)) == to_multiset(
        run_sql(awkward_dataset, expected_sql)
    )

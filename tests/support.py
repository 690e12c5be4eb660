"""Helpers for building test data and comparing results."""

from __future__ import annotations

from collections import Counter, namedtuple
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallymill.schemas import RATES, TRANSACTIONS
from tallymill.session import create_local_df
from tallymill.sources.dataset import EXPORTS
from tallymill.sources.files import Location

Transaction = namedtuple("Transaction", TRANSACTIONS.columns)
Rate = namedtuple("Rate", RATES.columns)

TRANSACTION_HEADER = ",".join(TRANSACTIONS.columns)
RATE_HEADER = ",".join(RATES.columns)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,3)": pa.decimal128(5, 3),
}


def october(day: int) -> date:
    return date(2022, 10, day)


def at(day: int, time_of_day: str = "12:00:00", ms: int = 0) -> datetime:
    return datetime.fromisoformat(f"{october(day)} {time_of_day}") + timedelta(
        milliseconds=ms
    )


def make_operation_id(number: int) -> str:
    return f"0000abcd-0000-4000-8000-{number:012d}"


def tx(
    number=1,
    time=None,
    sender=1,
    recipient=9,
    currency=420,
    amount=100,
    status="done",
    **other,
):
    row = Transaction(
        make_operation_id(number),
        sender,
        recipient,
        currency,
        "norland",
        status,
        "payout",
        amount,
        time or at(1),
    )
    return row._replace(**other)


def rate(currency: int, day: int, value: str, base: int = 420) -> Rate:
    return Rate(base, currency, october(day), Decimal(value))


def transactions(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, TRANSACTIONS.ddl)


def rates(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, RATES.ddl)


def line(row) -> str:
    return ",".join(map(str, row))


def write_lines(path: Path, *lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(
        (entry if isinstance(entry, str) else line(entry)) + "\n" for entry in lines
    )
    path.write_text(text, encoding="utf-8")
    return str(path)


def write_export(path: Path, name: str, rows) -> None:
    columns = [column.split() for column in EXPORTS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_dataset(dataset_dir: Path, **exports) -> str:
    """Write one Parquet file per export from the given rows; unspecified exports are empty."""
    for name in EXPORTS:
        write_export(dataset_dir / f"{name}.parquet", name, exports.get(name, []))
    return str(dataset_dir)


def run_sql(dataset_dir, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in EXPORTS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or iterable to a multiset of tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = [row.values() for row in rows.to_pylist()]
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def list_data_files(table) -> set[str]:
    """Return the relative paths of a table's data files, which change whenever a daily partition is rewritten."""
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("*.parquet")
    }


class Stop(Exception):
    """Raised to simulate a crash during a run."""


def stop_before_move(monkeypatch, should_stop) -> None:
    """Patch ``Location.move_to`` to raise ``Stop`` instead of moving when ``should_stop(source, target)`` is true."""
    original_move_to = Location.move_to

    def patched_move_to(source, target):
        if should_stop(str(source), str(target)):
            raise Stop(str(source))
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", patched_move_to)

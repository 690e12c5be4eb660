"""Table definitions: schemas, merge keys and date partition columns."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Strings that spreadsheet and DataFrame exports use to represent null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and the string constraints enforced on load."""

    name: str
    type: str
    max_bytes: int | None = None
    uuid: bool = False

    @property
    def numeric(self) -> bool:
        return self.type == "bigint" or self.type.startswith("decimal")


@dataclass(frozen=True)
class TableSpec:
    """Specification of a date-partitioned table.

    ``day_column`` holds the date of ``time_column``. They are the same column when ``time_column`` is
    a date; otherwise ``day_column`` exists only in partition paths. ``key`` always includes the time,
    so a key never changes partition and a merge needs only the partitions in its incremental batch.
    ``small_days`` marks tables whose partitions don't grow with traffic and fit in one file each.
    ``missing_markers`` are the raw strings parsed as null on load.
    """

    name: str
    fields: tuple[Field, ...]
    time_column: str
    day_column: str
    key: tuple[str, ...] = ()
    small_days: bool = False
    missing_markers: tuple[str, ...] = MISSING_MARKERS

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The non-key columns, which a merge compares and overwrites."""
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


def bigints(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "bigint") for name in names)


TRANSACTIONS = TableSpec(
    name="transactions",
    fields=(
        Field("operation_id", "string", uuid=True),
        *bigints("account_number_from", "account_number_to", "currency_code"),
        Field("country", "string", max_bytes=50),
        Field("status", "string", max_bytes=15),
        Field("transaction_type", "string", max_bytes=50),
        Field("amount", "bigint"),
        Field("transaction_dt", "timestamp_ntz"),
    ),
    time_column="transaction_dt",
    day_column="transaction_date",
    key=("operation_id", "transaction_dt"),
)

# Columns that should be identical across all rows of an operation.
OPERATION_COLUMNS = [name for name in TRANSACTIONS.values if name != "status"]

RATES = TableSpec(
    name="currencies",
    fields=(
        *bigints("currency_code", "currency_code_with"),
        Field("date_update", "date"),
        Field("currency_with_div", "decimal(5,3)"),
    ),
    time_column="date_update",
    day_column="date_update",
    key=("date_update", "currency_code", "currency_code_with"),
    small_days=True,
)

MART = TableSpec(
    name="global_metrics",
    fields=(
        Field("date_update", "date"),
        *bigints(
            "currency_from",
            "amount_total",
            "cnt_transactions",
            "avg_transactions_per_account",
            "cnt_accounts_make_transactions",
        ),
    ),
    time_column="date_update",
    day_column="date_update",
    key=("date_update", "currency_from"),
    small_days=True,
)

CORE_TABLES = (TRANSACTIONS, RATES, MART)

# The column summed for each table's control totals.
MEASURES = {
    TRANSACTIONS.name: "amount",
    RATES.name: "currency_with_div",
    MART.name: "amount_total",
}

_ARRIVAL_FIELDS = (Field("record_id", "bigint"), Field("received_at", "timestamp_ntz"))
_ERROR_FIELDS = (Field("reason", "string"), Field("bad_column", "string"))

# CSV lines rejected during a load.
LINE_REJECTS = TableSpec(
    name="line_rejects",
    fields=(
        Field("source_file", "string"),
        Field("raw_record", "string"),
        *_ERROR_FIELDS,
        Field("load_date", "date"),
    ),
    time_column="load_date",
    day_column="load_date",
)

# Raw transactions as string columns, with ingestion metadata.
FEED = TableSpec(
    name="feed",
    fields=(
        *_ARRIVAL_FIELDS,
        *(Field(name, "string") for name in TRANSACTIONS.columns),
    ),
    time_column="received_at",
    day_column="received_date",
)

FEED_ACCEPTED = replace(
    TRANSACTIONS, name="feed_accepted", fields=_ARRIVAL_FIELDS + TRANSACTIONS.fields
)

FEED_QUARANTINE = replace(
    FEED, name="feed_quarantine", fields=FEED.fields + _ERROR_FIELDS
)

# Days whose mart rows have been written, with the number of the run that wrote them.
FINISHED_DAYS = TableSpec(
    name="finished_days",
    fields=(Field("load_date", "date"), Field("finished_by", "int")),
    time_column="load_date",
    day_column="load_date",
    small_days=True,
)

# Days whose source data has changed since their mart rows were computed.
STALE_DAYS = TableSpec(
    name="stale_days",
    fields=(Field("date_update", "date"), Field("changed_table", "string")),
    time_column="date_update",
    day_column="date_update",
    small_days=True,
)

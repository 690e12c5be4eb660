"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

from __future__ import annotations

from tallymill.schemas import MISSING_MARKERS, RATES, TRANSACTIONS, Field, TableSpec

TRANSACTION_COLUMNS = ", ".join(TRANSACTIONS.columns)
TRANSACTION_VALUES = ", ".join(TRANSACTIONS.values)
IS_PAYMENT = "status = 'done' AND account_number_from > 0 AND account_number_to > 0"

PAYMENTS = f"""payments AS (
    SELECT *, transaction_dt::DATE AS date_update, currency_code AS currency_from
    FROM transaction_history WHERE {IS_PAYMENT})"""

BASE_RATES = """base_rates AS (
    SELECT date_update, currency_code_with AS currency_from, currency_with_div AS rate
    FROM rate_history WHERE currency_code = 420)"""


def mart_metrics_cte(
    name: str, transactions: str = "transaction_history", rates: str = "rate_history"
) -> str:
    """Build the CTE ``name``, which computes mart metrics, including their unrounded values."""
    return f"""{name} AS (
    SELECT t.*, r.currency_with_div AS rate,
           (amount_local::DECIMAL(30, 0) * coalesce(rate, 1.000))::DECIMAL(38, 3) AS amount_exact,
           round(amount_exact)::BIGINT AS amount_total,
           cnt_transactions / cnt_accounts_make_transactions AS avg_exact,
           round(avg_exact)::BIGINT AS avg_transactions_per_account
    FROM (SELECT transaction_dt::DATE AS date_update, currency_code AS currency_from,
                 sum(amount)::BIGINT AS amount_local, count(*) AS cnt_transactions,
                 count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
          FROM {transactions} WHERE {IS_PAYMENT} GROUP BY ALL) t
    LEFT JOIN {rates} r ON r.currency_code = 420
         AND (r.date_update, r.currency_code_with) = (t.date_update, t.currency_from))"""


MART_METRICS = mart_metrics_cte("figures")


def differing_columns_sql(columns: list[str]) -> str:
    """Build an aggregate that lists the ``columns`` with more than one distinct value in a group."""
    name_exprs = ", ".join(
        f"if(count(DISTINCT {name}) > 1, '{name}', NULL)" for name in columns
    )
    return f"concat_ws(',', {name_exprs})"


def merge_cte(name: str, history: str, increment: str, spec: TableSpec) -> str:
    """Build the CTEs ``name`` (merged rows with their action) and ``<name>_keys`` (action per key)."""
    key = ", ".join(spec.key)
    columns = ", ".join(spec.columns)
    has_changes = " OR ".join(f"h.{column} <> i.{column}" for column in spec.values)
    merged_columns = ", ".join(
        f"coalesce(i.{column}, h.{column}) AS {column}" for column in spec.columns
    )
    first_value_column = spec.values[0]
    return f"""{name}_versions AS (
    SELECT *, count(*) OVER (PARTITION BY {key}) AS versions
    FROM (SELECT DISTINCT {columns} FROM {increment})),
{name}_keys AS (
    SELECT {key}, CASE WHEN max(versions) > 1 THEN 'withheld'
                       WHEN count(h.{first_value_column}) = 0 THEN 'insert'
                       WHEN bool_or({has_changes}) THEN 'update' ELSE 'unchanged' END AS action
    FROM {name}_versions i LEFT JOIN {history} h USING ({key}) GROUP BY {key}),
{name} AS (
    SELECT {merged_columns},
           CASE WHEN i.{first_value_column} IS NULL THEN 'retained' WHEN h.{first_value_column} IS NULL THEN 'insert'
                WHEN {has_changes} THEN 'update' ELSE 'unchanged' END AS action
    FROM {history} h FULL JOIN (FROM {name}_versions WHERE versions = 1) i USING ({key}))"""


_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def is_missing_sql(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN ({_MARKERS}))"


def _format_and_value_sql(field: Field) -> tuple[str, str]:
    raw = f"raw_{field.name}"

    def matches(pattern: str) -> str:
        return f"regexp_full_match({raw}, '{pattern}')"

    if field.uuid:
        return (
            matches("[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}"),
            f"lower({raw})",
        )
    if field.type == "string":
        return "true", f"if(strlen({raw}) <= {field.max_bytes}, {raw}, NULL)"
    if field.type == "bigint":
        value_expr = f"try_cast(split_part({raw}, '.', 1) AS BIGINT)"
        return (
            matches(r" *[+-]?\d+(\.0+)? *") + f" AND {value_expr} IS NOT NULL",
            value_expr,
        )
    if field.numeric:
        truncated_expr = (
            rf"try_cast(regexp_extract({raw}, '[^.]*(\.\d{{1,4}})?') AS DECIMAL(30, 4))"
        )
        return (
            matches(r" *[+-]?\d+(\.\d+)? *"),
            f"try_cast(round({truncated_expr}, 3) AS {field.type})",
        )
    time_pattern = (
        r"([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?"
    )
    date_expr = f"try_cast({raw}[:10] AS DATE)"
    format_check = (
        matches(r"\d{4}-\d\d-\d\d" + time_pattern) + f" AND {date_expr} >= '0001-01-01'"
    )
    timestamp_expr = (
        rf"try_cast({raw}[:19] || regexp_extract({raw}, '\.\d{{1,3}}') AS TIMESTAMP)"
    )
    return format_check, date_expr if field.type == "date" else timestamp_expr


def validation_cte(
    name: str, raw_records: str, spec: TableSpec, is_ragged: str = "false"
) -> str:
    """Build the CTE ``name``, which adds typed values, ``fault_*`` and ``reason`` to ``raw_*`` fields."""
    columns = []
    for field in spec.fields:
        format_check, value_expr = _format_and_value_sql(field)
        columns += [
            f"""CASE WHEN {is_missing_sql(f"raw_{field.name}")} THEN 'missing'
                WHEN ({format_check}) IS NOT TRUE THEN 'malformed'
                WHEN {value_expr} IS NULL THEN 'oversize' END AS fault_{field.name}""",
            f"if(fault_{field.name} IS NULL, {value_expr}, NULL) AS {field.name}",
        ]
    error_columns = ", ".join(f"fault_{column}" for column in spec.columns)
    invalid_names = ", ".join(
        f"if(fault_{column} IS NULL, NULL, '{column}')" for column in spec.columns
    )
    return f"""{name} AS MATERIALIZED (
    SELECT *, if({is_ragged}, 'ragged', coalesce({error_columns})) AS reason,
           if({is_ragged}, NULL, coalesce({invalid_names})) AS bad_column, {spec.time_column}::DATE AS day
    FROM (SELECT *, {", ".join(columns)} FROM {raw_records}))"""


def _csv_records_cte(name: str, lines_query: str, spec: TableSpec) -> str:
    fields = ", ".join(
        f"if(ragged, NULL, l.fields[list_position(h.fields, h.names[{position}])]) AS raw_{column}"
        for position, column in enumerate(spec.columns, 1)
    )
    return f"""{name}_lines AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM ({lines_query})),
{name}_headers AS (
    SELECT *, first(fields) OVER (ORDER BY batch_no) AS names
    FROM (FROM {name}_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY batch_no))),
{name}_raw AS (
    SELECT l.source_file, batch_no, l.raw_line, len(l.fields) <> len(h.fields) AS ragged, {fields}
    FROM {name}_lines l JOIN {name}_headers h USING (batch_no)
    WHERE l.line_no > h.line_no AND trim(l.raw_line, ' ') <> ''),
{validation_cte(name, f"{name}_raw", spec, "ragged")}"""


BATCH_RECORDS = _csv_records_cte(
    "batch_records",
    "SELECT *, 'transactions_batch_' || batch_no || '.csv' AS source_file FROM transaction_lines",
    TRANSACTIONS,
)

RATE_RECORDS = _csv_records_cte(
    "rate_records",
    "SELECT *, 0 AS batch_no, 'currencies_history.csv' AS source_file FROM rate_lines",
    RATES,
)

_RAW_FEED_FIELDS = ", ".join(
    f"{column} AS raw_{column}" for column in TRANSACTIONS.columns
)

FEED_RECORDS = validation_cte(
    "feed_records",
    f"(SELECT record_id, received_at, {_RAW_FEED_FIELDS} FROM transaction_feed)",
    TRANSACTIONS,
)

VALID_FEED = f"""{FEED_RECORDS},
valid_feed AS (
    SELECT *, received_at > day + INTERVAL '36 hours 5 minutes' AS late
    FROM feed_records WHERE reason IS NULL)"""

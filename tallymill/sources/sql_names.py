"""Register a store's tables as SQL views for dashboards and ad hoc queries.

Each view reads the table's directory directly. Spark lists the directory on every query, so new
partitions and updated rows are visible immediately, whichever application wrote them. Filters on
the date column use partition pruning.
"""

from __future__ import annotations

from tallymill.schemas import CORE_TABLES, MART
from tallymill.sources.files import Location
from tallymill.sources.store import Store, Table


def register_tables(
    store: Store, staging_db: str = "staging", mart_db: str = "dwh"
) -> dict[str, str]:
    """Register both history tables in ``staging_db`` and the mart in ``mart_db``, each with its increment.

    Returns each table's qualified view name. Registration is idempotent, and the views last as long as
    the session's catalog. Transaction views have ``transaction_date`` after their declared columns.
    """
    view_names = {}
    for spec in CORE_TABLES:
        namespace = mart_db if spec is MART else staging_db
        store.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {{home}}",
            home=Location(
                store.spark, f"{store.root}/_namespaces/{namespace}"
            ).absolute,
        )
        for table in (store.table(spec), store.increment(spec)):
            table.create()
            view_names[table.spec.name] = view_name = (
                f"{_quote_identifier(namespace)}.{table.spec.name}"
            )
            store.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS {_build_select_sql(table)}"
            )
    return view_names


def _build_select_sql(table: Table) -> str:
    spec = table.spec
    quoted_path = _quote_identifier(Location(table.spark, table.path).absolute)
    columns = ", ".join(spec.columns)
    day_column = spec.day_column
    if day_column in spec.columns:
        return f"SELECT {columns} FROM parquet.{quoted_path}"
    # An empty table has no partition column to discover; only then does the name resolve to the lateral alias.
    subquery = f"SELECT {columns}, CAST({spec.time_column} AS DATE) AS {day_column}, {day_column} AS stored_day FROM parquet.{quoted_path}"
    return (
        f"SELECT {columns}, CAST(stored_day AS DATE) AS {day_column} FROM ({subquery})"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

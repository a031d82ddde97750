"""Read-only SQL access to a store's tables, reports and dashboard views."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerflow import schemas
from ledgerflow.jobs.reports import Reports
from ledgerflow.operators.flat_tables import FLAT_TABLES, flatten
from ledgerflow.sources.store import Store

# Expose the reports under the view and column names that dashboards depend on.
DASHBOARD_VIEWS = {
    "transactions_monthly_details": "SELECT * FROM monthly_spending_report",
    "planned_transactions_history": "SELECT * FROM planned_payment_history",
    "amortization_table": """
        SELECT loan_id AS id, * EXCEPT (loan_id, opening, due, repaid, closing),
            opening AS start_month_total_due_amount, due AS month_due_amount,
            repaid AS amount_repaid, closing AS end_month_total_due_amount
        FROM loan_amortization""",
    "securities_wallet_evolution": "SELECT * FROM portfolio_daily_valuation",
    "global_finance_data_15_month": "SELECT * FROM net_worth_15_months",
}

_STORED_TABLES = {
    table.name: table for table in (*schemas.CORE_TABLES, *schemas.AUDIT_TABLES)
}
_FLAT_TABLES_BY_NAME = {
    table.name: table for table in FLAT_TABLES if table.name not in _STORED_TABLES
}
_REPORT_TABLES = {table.name: table for table in schemas.REPORT_TABLES}

VIEW_NAMES = (*_STORED_TABLES, *_FLAT_TABLES_BY_NAME, *_REPORT_TABLES, *DASHBOARD_VIEWS)


class InvalidQuery(ValueError):
    """Raised when the SQL is not a query, fails to parse, or has an unresolved reference."""


def _words(sql: str) -> set[str]:
    return set(re.findall(r"\w+", sql.lower()))


def register_views(
    store: Store, as_of: date, names: Iterable[str] = VIEW_NAMES
) -> None:
    """Register a temp view for each table, report or dashboard view in ``names``; skip the rest."""
    requested = set(names)
    dashboard_views = {
        name: sql for name, sql in DASHBOARD_VIEWS.items() if name in requested
    }
    requested.update(*map(_words, dashboard_views.values()))
    for name in requested & _STORED_TABLES.keys():
        store.read(_STORED_TABLES[name]).createOrReplaceTempView(name)
    for name in requested & _FLAT_TABLES_BY_NAME.keys():
        flatten(_FLAT_TABLES_BY_NAME[name], store.read).createOrReplaceTempView(name)
    for name in requested & _REPORT_TABLES.keys():
        Reports(store, as_of)[_REPORT_TABLES[name]].createOrReplaceTempView(name)
    for name, sql in dashboard_views.items():
        store.spark.sql(sql).createOrReplaceTempView(name)


def run_query(store: Store, sql: str, as_of: date) -> DataFrame:
    """Run a SQL query against the store, registering only the views it references.

    The SQL is wrapped in a subquery so that Spark's parser rejects DDL and DML statements.
    """
    register_views(store, as_of, _words(sql))
    try:
        return store.spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
    except AnalysisException as error:
        reason = str(error).strip().splitlines()[0]
        raise InvalidQuery(f"not a valid read-only query: {reason}") from error

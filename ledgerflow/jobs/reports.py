"""Build the six reports from a store and publish them as tables for dashboards."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerflow import schemas
from ledgerflow.operators import balances, loans, recurring, spending, valuation, wealth
from ledgerflow.schemas import Table
from ledgerflow.session import run_concurrently
from ledgerflow.sources.store import Store

PUBLICATION = Table(
    "publication",
    ["report"],
    report="string",
    row_count="bigint",
    households="bigint",
    first_date="date",
    last_date="date",
    edition="string",
)

# Date column overrides by report. The default is ``month_last_day``.
_DATE_COLUMNS = {
    schemas.PAYMENT_HISTORY: "due_month_last_day",
    schemas.DAILY_VALUATION: "date",
}

# Display order overrides by report. The default is to sort by the report's key.
_SORT_COLUMNS = {
    schemas.PAYMENT_HISTORY: ["payee", "due_month_last_day", "plan_id"],
    schemas.DAILY_VALUATION: ["date", "isin", "account_id"],
}


class Reports:
    """Builds a store's reports as of a given date, for all households or only ``owner_id``."""

    def __init__(self, store: Store, as_of: date, owner_id: int | None = None) -> None:
        self.store = store
        self.as_of = as_of
        self.owner_id = owner_id

    def __getitem__(self, report: Table) -> DataFrame:
        builders = {
            schemas.SPENDING_REPORT: self.monthly_spending,
            schemas.PAYMENT_HISTORY: self.payment_history,
            schemas.AMORTIZATION: self.amortization,
            schemas.DAILY_VALUATION: self.daily_valuation,
            schemas.BALANCE_HISTORY: self.balance_history,
            schemas.NET_WORTH: self.net_worth,
        }
        return builders[report]()

    def monthly_spending(self, months: int | None = None) -> DataFrame:
        """Aggregate income and spending by account, month, category and payment method.

        If ``months`` is set, only transactions in that trailing window are read.
        """
        transactions = self._read(schemas.TRANSACTIONS)
        if months is not None:
            transactions = wealth.filter_trailing_months(
                transactions, self.as_of, months, day="date"
            )
        tables = schemas.CATEGORY_RULES, schemas.LOOKUPS
        return spending.monthly_spending(transactions, *map(self._read, tables))

    def payment_history(self) -> DataFrame:
        """Match each occurrence of a recurring plan against the payments made."""
        tables = schemas.PLANS, schemas.TRANSACTIONS
        return recurring.payment_history(*map(self._read, tables), self.as_of)

    def amortization(self) -> DataFrame:
        """Return each loan's monthly amortization schedule along with its terms."""
        return loans.amortization(self._read(schemas.LOANS))

    def daily_valuation(self) -> DataFrame:
        """Return the value, cost, gain and weight of each holding on each quoted day."""
        return valuation.daily_valuation(*self._portfolio(), self.as_of)

    def balance_history(self) -> DataFrame:
        """Return the month-end value of each account."""
        holding_values = valuation.compute_month_end_values(
            *self._portfolio(), self.as_of
        )
        tables = schemas.BALANCES, schemas.TRANSACTIONS
        return balances.balance_history(*map(self._read, tables), holding_values)

    def net_worth(
        self, read_report: Callable[[Table], DataFrame] | None = None
    ) -> DataFrame:
        """Return assets, debt and savings over 15 months.

        If ``read_report`` is given, upstream reports are read through it instead of recomputed.
        """
        builders = {
            schemas.SPENDING_REPORT: partial(
                self.monthly_spending, wealth.NET_WORTH_MONTHS
            ),
            schemas.BALANCE_HISTORY: self.balance_history,
            schemas.AMORTIZATION: self.amortization,
        }
        spending_report, balance_history, loan_schedule = (
            map(read_report, builders)
            if read_report
            else run_concurrently(self.store.spark, *builders.values())
        )
        accounts, lookups = map(self.store.read, (schemas.ACCOUNTS, schemas.LOOKUPS))
        savings = wealth.compute_savings_rate(spending_report, accounts, lookups)
        return wealth.net_worth(balance_history, loan_schedule, savings, self.as_of)

    def of_household(self, report: Table, owner_id: int) -> DataFrame:
        """Return a report for a single household, sorted for display."""
        df = Reports(self.store, self.as_of, owner_id)[report]
        return df.orderBy(*_SORT_COLUMNS.get(report, report.key))

    def _read(self, table: Table) -> DataFrame:
        """Read a table, filtering by ``owner_id`` early since households are independent."""
        df = self.store.read(table)
        if self.owner_id is None or "owner_id" not in table.columns:
            return df
        return df.filter(col("owner_id") == self.owner_id)

    def _portfolio(self) -> list[DataFrame]:
        return [
            *map(self._read, (schemas.OPERATIONS, schemas.PRICES, schemas.SECURITIES))
        ]


def _get_edition_store(store: Store, edition_name: str) -> Store:
    return Store(store.spark, f"{store.path}/editions/{edition_name}")


def _summarize_report(edition_store: Store, report: Table) -> DataFrame:
    date_col = _DATE_COLUMNS.get(report, "month_last_day")
    return edition_store.read(report).selectExpr(
        f"'{report.name}' AS report",
        "count(*) AS row_count",
        "count(DISTINCT owner_id) AS households",
        f"min({date_col}) AS first_date",
        f"max({date_col}) AS last_date",
    )


def publish(store: Store, as_of: date) -> DataFrame:
    """Write all reports from one store snapshot, then atomically switch readers to them.

    The edition name is derived from ``as_of``, the input data and the previous publication, so a
    retry after an interruption resumes the same edition and writes only the missing reports.
    Returns one summary row per report.
    """
    snapshot = store.working_copy()
    input_paths = [
        path
        for table in (*schemas.CORE_TABLES, PUBLICATION)
        for path in snapshot.paths(table)
    ]
    edition_name = (
        f"{as_of}-{hashlib.sha256(' '.join(input_paths).encode()).hexdigest()[:16]}"
    )
    edition_store = _get_edition_store(store, edition_name)
    reports = Reports(snapshot, as_of)

    def write_if_missing(report: Table) -> None:
        if not edition_store.paths(report):
            has_dependencies = report is schemas.NET_WORTH
            df = (
                reports.net_worth(edition_store.read)
                if has_dependencies
                else reports[report]
            )
            edition_store.replace(report, df)

    independent = [
        report for report in schemas.REPORT_TABLES if report is not schemas.NET_WORTH
    ]
    run_concurrently(
        store.spark, *(partial(write_if_missing, report) for report in independent)
    )
    write_if_missing(schemas.NET_WORTH)
    summary = reduce(
        DataFrame.union,
        (_summarize_report(edition_store, report) for report in schemas.REPORT_TABLES),
    )
    return store.replace(PUBLICATION, summary.withColumn("edition", lit(edition_name)))


def get_published_store(store: Store) -> Store:
    """Return the store holding the report tables of the latest complete publication."""
    latest = store.read(PUBLICATION).select("edition").first()
    if latest is None:
        raise LookupError(f"no reports have been published in {store.path}")
    return _get_edition_store(store, latest.edition)

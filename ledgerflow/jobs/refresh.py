"""Nightly batch job: load statements, broker exports and quotes, then update the ingest ledger."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from ledgerflow import schemas
from ledgerflow.jobs.ingest import load_exports, load_statements
from ledgerflow.jobs.quotes import refresh_quotes
from ledgerflow.jobs.routing import (
    validate_pending_files,
    record_run,
    build_run_outcomes,
)
from ledgerflow.session import run_concurrently
from ledgerflow.sources.broker import DEFAULT_SEPARATOR
from ledgerflow.sources.inbox import Inbox
from ledgerflow.sources.store import Store

LOADED_TABLES = (
    schemas.LOOKUPS,
    schemas.ACCOUNTS,
    schemas.BALANCES,
    schemas.TRANSACTIONS,
    schemas.SECURITIES,
    schemas.OPERATIONS,
    schemas.PRICES,
)


def summarize_table_changes(before: Store, after: Store) -> DataFrame:
    """Count the rows added and changed in each loaded table between two store snapshots."""

    def label_rows(table: schemas.Table) -> DataFrame:
        before_df = before.read(table)
        after_df = after.read(table)
        parts = {"before": before_df, "after": after_df}
        if table is schemas.SECURITIES:
            # The other tables are append-only, so they don't need a row-level diff.
            parts["changed"] = before_df.exceptAll(after_df)
        labelled_dfs = (
            df.selectExpr(f"'{table.name}' AS table_name", f"'{part}' AS part")
            for part, df in parts.items()
        )
        return reduce(DataFrame.union, labelled_dfs)

    names = explode(lit([table.name for table in LOADED_TABLES]))
    all_tables = after.spark.range(1).select(
        names.alias("table_name"), lit("").alias("part")
    )
    return (
        reduce(DataFrame.union, map(label_rows, LOADED_TABLES), all_tables)
        .groupBy("table_name")
        .agg(
            expr("count_if(part = 'before') AS rows_before"),
            expr("count_if(part = 'after') - count_if(part = 'before') AS rows_added"),
            expr("count_if(part = 'changed') AS rows_changed"),
            expr("count_if(part = 'after') AS rows_after"),
        )
    )


def refresh(
    store: Store,
    inbox: Inbox,
    feed: DataFrame,
    as_of: date,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """Incrementally load new data from the inbox and the quote feed.

    Previously failed files are retried and archived files are skipped. Invalid files and failed
    tickers do not abort the run. Returns the run's :func:`summarize_table_changes` result.
    """
    snapshot = store.working_copy()
    statements, exports = validate_pending_files(store, inbox, separator)
    load_statements(store, statements)
    load_exports(store, exports)
    run_concurrently(
        store.spark,
        lambda: refresh_quotes(store, feed, as_of),
        lambda: record_run(store, build_run_outcomes(store, statements, exports)),
    )
    return summarize_table_changes(snapshot, store)

"""Ingestion of bank statements and broker exports into a store.

Each step appends only rows that are not already stored, and parent tables are written before the
rows that reference them. An interrupted run can therefore be completed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerflow import schemas
from ledgerflow.operators import loading
from ledgerflow.operators.relational import assign_ids
from ledgerflow.operators.trades import explode_trades
from ledgerflow.operators.validation import (
    validate_exports,
    validate_statements,
    filter_valid_files,
    explode_violations,
)
from ledgerflow.session import run_concurrently, materialize
from ledgerflow.sources.broker import DEFAULT_SEPARATOR
from ledgerflow.sources.inbox import Inbox, read_inbox, pending_files
from ledgerflow.sources.ofx import explode_statements, explode_transactions
from ledgerflow.sources.store import Store


def quarantine_files(store: Store, validated_files: DataFrame) -> DataFrame:
    """Record and return the rule violations of files that failed validation."""
    return store.merge(schemas.QUARANTINED_FILES, explode_violations(validated_files))


def add_lookups(store: Store, account_refs: DataFrame) -> DataFrame:
    """Append and return new banks, currencies and account types."""
    lookups = loading.new_lookups(account_refs, store.read(schemas.LOOKUPS))
    return store.append(schemas.LOOKUPS, lookups)


def add_accounts(store: Store, account_refs: DataFrame) -> DataFrame:
    """Append and return new accounts. Their lookup rows must already be stored."""
    accounts = loading.new_accounts(
        account_refs, store.read(schemas.ACCOUNTS), store.read(schemas.LOOKUPS)
    )
    return store.append(schemas.ACCOUNTS, accounts)


def add_balances(store: Store, statements: DataFrame) -> DataFrame:
    """Append and return new closing balances."""
    balances = loading.get_new_balances(statements, store.read(schemas.BALANCES))
    balances_with_ids = assign_ids(
        balances, store.top(schemas.BALANCES), loading.SNAPSHOT_LOAD_KEY
    )
    return store.append(schemas.BALANCES, balances_with_ids)


def add_transactions(store: Store, parsed_transactions: DataFrame) -> DataFrame:
    """Append and return new transactions."""
    transactions = loading.get_new_transactions(
        parsed_transactions,
        store.read(schemas.TRANSACTIONS),
        store.read(schemas.CATEGORY_RULES),
    )
    return store.append(schemas.TRANSACTIONS, transactions)


def add_securities(store: Store, trades: DataFrame) -> DataFrame:
    """Append and return new securities. Their currency must already be stored."""
    securities = loading.get_new_securities(
        trades, store.read(schemas.SECURITIES), store.read(schemas.LOOKUPS)
    )
    return store.append(schemas.SECURITIES, securities)


def quarantine_securities(store: Store, trades: DataFrame) -> None:
    """Quarantine the ISINs in ``trades`` that could not be added, and clear any now stored."""
    securities = store.read(schemas.SECURITIES)
    resolved = store.read(schemas.REFUSED_SECURITIES).join(securities, "isin", "semi")
    changes = loading.refused_securities(trades, securities).unionByName(
        resolved.withColumn("admitted", lit(True)), allowMissingColumns=True
    )
    store.merge(schemas.REFUSED_SECURITIES, changes, remove=col("admitted"))


def add_operations(store: Store, trades: DataFrame) -> DataFrame:
    """Append and return new operations, rejecting trades that reference unknown securities.

    A trade is removed from the rejected operations table only after it has been stored.
    """
    flagged = loading.mark_known_securities(trades, store.read(schemas.SECURITIES))
    matched = flagged.filter("security_known")
    unmatched = flagged.filter("NOT security_known")
    operations = loading.get_new_operations(matched, store.read(schemas.OPERATIONS))
    operations_with_ids = assign_ids(
        operations, store.top(schemas.OPERATIONS), ["file_id", "line"]
    )
    appended = store.append(schemas.OPERATIONS, operations_with_ids)
    rejects_table = schemas.REJECTED_OPERATIONS
    changes = unmatched.unionByName(
        matched.join(store.read(rejects_table), rejects_table.key, "semi")
    )
    changes_with_reason = changes.withColumn("reason", lit(loading.UNKNOWN_SECURITY))
    store.merge(rejects_table, changes_with_reason, remove=col("security_known"))
    return appended


def load_statements(store: Store, validated_files: DataFrame) -> DataFrame:
    """Load valid OFX files, quarantine invalid ones, and return the appended transactions."""
    valid_files = filter_valid_files(validated_files)
    statements = explode_statements(valid_files)
    account_refs = loading.extract_statement_accounts(statements)
    run_concurrently(
        store.spark,
        lambda: quarantine_files(store, validated_files),
        lambda: add_lookups(store, account_refs),
    )
    add_accounts(store, account_refs)
    _, appended = run_concurrently(
        store.spark,
        lambda: add_balances(store, statements),
        lambda: add_transactions(store, explode_transactions(valid_files)),
    )
    return appended


def load_exports(
    store: Store, validated_files: DataFrame, retry_rejected: bool = False
) -> DataFrame:
    """Load valid CSV files, quarantine invalid ones, and return the appended operations.

    With ``retry_rejected``, operations previously rejected for an unknown security are also
    retried. Batch runs do not need this, since they reprocess those files in full.
    """
    valid_files = filter_valid_files(validated_files)
    trades = explode_trades(valid_files)
    account_refs = loading.extract_broker_accounts(valid_files)
    run_concurrently(
        store.spark,
        lambda: quarantine_files(store, validated_files),
        lambda: add_lookups(store, account_refs),
    )
    run_concurrently(
        store.spark,
        lambda: add_accounts(store, account_refs),
        lambda: add_securities(store, trades),
    )
    candidates = trades.select(*schemas.TRADE_COLUMNS)
    if retry_rejected:
        rejects_table = schemas.REJECTED_OPERATIONS
        trades_to_retry = store.read(rejects_table).join(
            candidates, rejects_table.key, "anti"
        )
        candidates = candidates.unionByName(
            trades_to_retry.select(*schemas.TRADE_COLUMNS)
        )
    _, appended = run_concurrently(
        store.spark,
        lambda: quarantine_securities(store, trades),
        lambda: add_operations(store, candidates),
    )
    return appended


def ingest_statements(store: Store, inbox: Inbox) -> DataFrame:
    """Ingest statements from an inbox DataFrame or folder and return the new transactions."""
    files = pending_files(read_inbox(store.spark, inbox))
    return load_statements(store, materialize(validate_statements(files)))


def ingest_exports(
    store: Store, inbox: Inbox, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Ingest broker exports from an inbox DataFrame or folder and return the new operations."""
    files = pending_files(read_inbox(store.spark, inbox))
    return load_exports(store, materialize(validate_exports(files, separator)))

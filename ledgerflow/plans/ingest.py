"""Inbox ingestion queries, covering both individual stages and end-to-end loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.jobs import ingest, maintenance, refresh, routing
from ledgerflow.operators import loading, payees, trades, validation
from ledgerflow.operators.lookups import CURRENCY, entries
from ledgerflow.plans.common import AS_OF, read_tables, working_copy
from ledgerflow.session import run_concurrently, materialize
from ledgerflow.sources import broker, ofx
from ledgerflow.sources.inbox import pending_files
from ledgerflow.sources.store import Store


def _read_pending_files(store: Store) -> DataFrame:
    return pending_files(store.read(schemas.INBOX_FILES))


def _read_valid_statements(store: Store) -> DataFrame:
    validated = materialize(
        validation.validate_statements(_read_pending_files(store)).drop("transactions")
    )
    return ofx.explode_statements(validation.filter_valid_files(validated))


def _read_valid_exports(store: Store) -> DataFrame:
    return validation.filter_valid_files(
        materialize(validation.validate_exports(_read_pending_files(store)))
    )


def _read_account_references(store: Store) -> DataFrame:
    bank_accounts, broker_accounts = run_concurrently(
        store.spark,
        lambda: loading.extract_statement_accounts(_read_valid_statements(store)),
        lambda: loading.extract_broker_accounts(_read_valid_exports(store)),
    )
    return bank_accounts.unionByName(broker_accounts)


def _build_store_with_ledger(spark: SparkSession, data_dir: str) -> Store:
    """Build a working copy with one run's ledger. Only the securities load affects the ledger."""
    store = working_copy(spark, data_dir)
    statements, exports = routing.validate_pending_files(
        store, store.read(schemas.INBOX_FILES)
    )
    ingest.add_securities(
        store, trades.explode_trades(validation.filter_valid_files(exports))
    )
    routing.record_run(store, routing.build_run_outcomes(store, statements, exports))
    return store


def statement_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements and broker exports pending ingestion, including retries."""
    return _read_pending_files(Store.open(spark, data_dir)).drop("content")


def ofx_account_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the account and closing balance of every inbox statement, valid or not."""
    return ofx.explode_statements(
        ofx.parse_statements(_read_pending_files(Store.open(spark, data_dir)))
    )


def ofx_transaction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transactions of every inbox statement into typed rows with signed amounts."""
    return ofx.explode_transactions(
        ofx.parse_statements(_read_pending_files(Store.open(spark, data_dir)))
    )


def broker_csv_scan(
    spark: SparkSession, data_dir: str, separator: str = broker.DEFAULT_SEPARATOR
) -> DataFrame:
    """Parse the inbox's broker exports into rows of strings with normalized column names."""
    return broker.explode_lines(
        broker.parse_exports(
            _read_pending_files(Store.open(spark, data_dir)), separator
        )
    )


def price_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broker lines that reference a security, with their type, amounts and unit prices."""
    exports = broker.parse_exports(_read_pending_files(Store.open(spark, data_dir)))
    return trades.explode_trades(trades.price_trades(exports)).drop("name")


def clean_statement_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned label for each inbox payee and whether it came from a rule."""
    (rules,) = read_tables(spark, data_dir, schemas.CATEGORY_RULES)
    raw_payees = (
        ofx_transaction_scan(spark, data_dir)
        .select("owner_id", "payee")
        .dropna()
        .distinct()
    )
    return payees.clean_payees(raw_payees, rules)


def validate_ofx_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid statements and return one row per file and violated rule."""
    store = working_copy(spark, data_dir)
    validated = validation.validate_statements(_read_pending_files(store))
    return ingest.quarantine_files(store, validated).drop("file_name", "digest")


def validate_broker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid broker exports and return one row per file and violated rule."""
    store = working_copy(spark, data_dir)
    validated = validation.validate_exports(_read_pending_files(store))
    return ingest.quarantine_files(store, validated).drop("file_name", "digest")


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after one run, with each file's status (archived or failed) and reason."""
    ledger = _build_store_with_ledger(spark, data_dir).read(schemas.INGEST_LEDGER)
    return ledger.select(*schemas.DELIVERIES.columns).drop("run")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of one run, with file counts per household and file kind."""
    return _build_store_with_ledger(spark, data_dir).read(schemas.RUN_LOG).drop("run")


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new banks, currencies and account types referenced in the inbox."""
    store = working_copy(spark, data_dir)
    inserted = ingest.add_lookups(store, _read_account_references(store))
    code = loading.lookup_code().alias("code")
    return inserted.select(
        "kind", code, "id", "name", "symbol", "country", "is_checking_account"
    )


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new bank and broker accounts referenced in the inbox."""
    store = working_copy(spark, data_dir)
    account_refs = _read_account_references(store)
    ingest.add_lookups(store, account_refs)
    inserted = ingest.add_accounts(store, account_refs)
    enriched = loading.enrich_accounts(inserted, store.read(schemas.LOOKUPS))
    identity_cols = ["id", "owner_id", "name", "bank_id"]
    return enriched.select(
        *identity_cols, "account_type", "currency", "account_type_id", "currency_id"
    )


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the closing balances of valid statements as snapshots, one per account and day."""
    store = working_copy(spark, data_dir)
    inserted = ingest.add_balances(store, _read_valid_statements(store))
    return inserted.select("account_id", "date", "id", "owner_id", "value", "file_id")


def load_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new securities referenced in valid exports and quarantine name conflicts."""
    store = working_copy(spark, data_dir)
    exports = _read_valid_exports(store)
    missing_lookups = loading.new_lookups(
        loading.extract_broker_accounts(exports), store.read(schemas.LOOKUPS)
    )
    store.append(schemas.LOOKUPS, entries(missing_lookups, CURRENCY))
    inserted = ingest.add_securities(store, trades.explode_trades(exports))
    ingest.quarantine_securities(store, trades.explode_trades(exports))
    return inserted.select(
        "isin", "name", "ticker", "type", "currency_id", "market", "file_id"
    )


def ofx_statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox's statements and return the inserted transactions."""
    store = working_copy(spark, data_dir)
    return ingest.ingest_statements(store, store.read(schemas.INBOX_FILES)).drop(
        "imported_at"
    )


def broker_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox's broker exports and return the inserted operations."""
    store = working_copy(spark, data_dir)
    return ingest.ingest_exports(store, store.read(schemas.INBOX_FILES)).drop("id")


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record statement entries that are dropped as duplicates but differ from the retained row."""
    store = working_copy(spark, data_dir)
    return maintenance.record_redelivery_conflicts(
        store, store.read(schemas.INBOX_FILES)
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the store contains every archived file's rows and return one row per file."""
    store = working_copy(spark, data_dir)
    return maintenance.reconcile_archives(store, store.read(schemas.INBOX_FILES))


def full_refresh(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Load statements, broker exports and quotes in one run and return the growth per table."""
    store = working_copy(spark, data_dir)
    inbox = store.read(schemas.INBOX_FILES)
    feed = store.read(schemas.MARKET_FEED)
    return refresh.refresh(store, inbox, feed, as_of)

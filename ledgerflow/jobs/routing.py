"""Route inbox files: discover pending files, validate them and record each file's outcome.

The nightly and continuous jobs share these steps and their state tables, so each skips files that
the other has archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerflow.operators.ledger import (
    ARCHIVED,
    get_pending_files,
    compute_file_outcomes,
    build_ledger_entries,
    summarize_run,
)
from ledgerflow.operators.loading import mark_known_securities
from ledgerflow.operators.relational import filter_by_batch_keys
from ledgerflow.operators.trades import explode_trades
from ledgerflow.operators.validation import (
    validate_exports,
    validate_statements,
    filter_valid_files,
)
from ledgerflow.schemas import (
    DELIVERIES,
    FOUND_FILES,
    INGEST_LEDGER,
    RUN_LOG,
    SECURITIES,
)
from ledgerflow.session import run_concurrently, materialize
from ledgerflow.sources.broker import DEFAULT_SEPARATOR
from ledgerflow.sources.inbox import (
    INGEST_FOLDERS,
    Inbox,
    InboxFolder,
    resolve_inbox_source,
    filter_by_folders,
    assign_file_ids,
    pending_files,
    get_superseded_ids,
)
from ledgerflow.sources.store import Store


def list_unarchived_files(store: Store, folder: InboxFolder) -> DataFrame:
    """List a folder's loadable, unarchived files without reading their contents.

    Files are identified by path, modification time and size, so a file corrected in place counts
    as a new delivery. New files get a stable ``file_id`` greater than all existing IDs, regardless
    of their timestamp. ``status`` is null until a load is attempted, and ``superseded`` is true if
    the folder also contains a later file with the same name.
    """
    listing = filter_by_folders(folder.listing(store.spark), *INGEST_FOLDERS)
    new_files = listing.join(store.read(FOUND_FILES), FOUND_FILES.key, "anti")
    if not new_files.isEmpty():
        last_id = max(
            store.highest(table, "file_id") for table in (FOUND_FILES, DELIVERIES)
        )
        store.append(FOUND_FILES, assign_file_ids(new_files, after=last_id))
    files = listing.join(store.read(FOUND_FILES), FOUND_FILES.key)
    return materialize(
        files.join(
            store.read(DELIVERIES).select("file_id", "status"), "file_id", "left"
        )
        .filter(f"status IS DISTINCT FROM '{ARCHIVED}'")
        .join(
            get_superseded_ids(files).withColumn("superseded", lit(True)),
            "file_id",
            "left",
        )
        .fillna({"superseded": False})
    )


def validate_files(
    store: Store, files: DataFrame, separator: str = DEFAULT_SEPARATOR
) -> list[DataFrame]:
    """Validate the pending statements and exports in loadable ``files``, parsing each once."""
    deliveries = store.read(DELIVERIES)
    if store.paths(DELIVERIES):
        deliveries = filter_by_batch_keys(deliveries, files, DELIVERIES.key)
    pending = get_pending_files(files, deliveries)
    return run_concurrently(
        store.spark,
        lambda: materialize(validate_statements(pending)),
        lambda: materialize(validate_exports(pending, separator)),
    )


def validate_pending_files(
    store: Store, inbox: Inbox, separator: str = DEFAULT_SEPARATOR
) -> list[DataFrame]:
    """Run :func:`validate_files` on the latest file per name, without reading archived files."""
    source = resolve_inbox_source(inbox)
    if isinstance(source, InboxFolder):
        source = source.open(
            list_unarchived_files(store, source).filter("NOT superseded")
        )
    return validate_files(store, pending_files(source), separator)


def build_run_outcomes(
    store: Store, statements: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return the outcome of each validated file, tagged with the next ``run`` number.

    Call this after the files' rows have been loaded into the store.
    """
    trades = mark_known_securities(
        explode_trades(filter_valid_files(exports)), store.read(SECURITIES)
    )
    outcomes = compute_file_outcomes(
        statements, exports, trades.filter("NOT security_known")
    )
    return materialize(
        outcomes.withColumn("run", lit(store.highest(DELIVERIES, "run") + 1))
    )


def record_run(store: Store, outcomes: DataFrame) -> None:
    """Upsert a run's counts into the run log and its files into the ingest ledger.

    Run numbers come from the deliveries table, which is written last. A run interrupted before
    that write is retried under the same number and logged only once.
    """
    history = outcomes
    if store.paths(DELIVERIES):
        prior_deliveries = filter_by_batch_keys(
            store.read(DELIVERIES), outcomes, INGEST_LEDGER.key
        )
        history = outcomes.unionByName(
            prior_deliveries.join(outcomes, DELIVERIES.key, "anti")
        )
    run_concurrently(
        store.spark,
        lambda: store.merge(RUN_LOG, summarize_run(outcomes)),
        lambda: store.merge(INGEST_LEDGER, build_ledger_entries(history)),
    )
    store.merge(DELIVERIES, outcomes)

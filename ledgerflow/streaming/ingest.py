"""Streaming ingestion of inbox files, from a stream of inbox rows or from polled folders.

Each micro-batch runs through the batch loaders, which deduplicate by key against the stored tables.
No streaming state or watermark is needed: a statement may arrive years late, and replaying a batch
is idempotent. All these jobs write lookups and accounts, so run only one at a time per store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.jobs.ingest import load_exports, load_statements
from ledgerflow.jobs.routing import (
    validate_files,
    record_run,
    build_run_outcomes,
    list_unarchived_files,
)
from ledgerflow.operators.ledger import FAILED
from ledgerflow.operators.relational import filter_by_batch_keys, hint_hash_join
from ledgerflow.operators.validation import validate_exports, validate_statements
from ledgerflow.schemas import DELIVERIES, FAILED_FILES, INGEST_LEDGER
from ledgerflow.session import materialize
from ledgerflow.sources.broker import DEFAULT_SEPARATOR
from ledgerflow.sources.inbox import (
    BROKER_EXPORT_KIND,
    FILE_KINDS,
    INGEST_FOLDERS,
    STATEMENT_KIND,
    Inbox,
    InboxFolder,
    resolve_inbox_source,
    file_kind,
    filter_by_folders,
    get_loadable_files,
)
from ledgerflow.sources.store import Store
from ledgerflow.streaming.runner import start_polling, start_stream


def start_statement_ingest(
    inbox: Inbox, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest bank statements from an inbox as they arrive."""
    source = resolve_inbox_source(inbox)
    if isinstance(source, InboxFolder):
        return _start_inbox_polling(
            source, store, [STATEMENT_KIND], interval, DEFAULT_SEPARATOR
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_statements(
            store, materialize(validate_statements(get_loadable_files(batch_df)))
        )

    return start_stream(
        source, store, f"ingest_{STATEMENT_KIND}", process_batch, interval
    )


def start_broker_ingest(
    inbox: Inbox,
    store: Store,
    interval: str | None = None,
    separator: str = DEFAULT_SEPARATOR,
) -> StreamingQuery:
    """Ingest broker exports as they arrive, retrying operations once a file adds their security."""
    source = resolve_inbox_source(inbox)
    if isinstance(source, InboxFolder):
        return _start_inbox_polling(
            source, store, [BROKER_EXPORT_KIND], interval, separator
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exports_df = materialize(
            validate_exports(get_loadable_files(batch_df), separator)
        )
        load_exports(store, exports_df, retry_rejected=True)

    return start_stream(
        source, store, f"ingest_{BROKER_EXPORT_KIND}", process_batch, interval
    )


def start_inbox_routing(
    inbox: Inbox,
    store: Store,
    interval: str | None = None,
    separator: str = DEFAULT_SEPARATOR,
) -> StreamingQuery:
    """Ingest statements and broker exports as they arrive, updating the ledger and the run log.

    Each micro-batch with new files is one run. It also retries every failed file not superseded by
    a later file of the same name; failed rows from a stream are saved in ``failed_files`` for this.
    """
    source = resolve_inbox_source(inbox)
    if isinstance(source, InboxFolder):
        return _start_inbox_polling(source, store, FILE_KINDS, interval, separator)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = filter_by_folders(FAILED_FILES.conform(batch_df), *INGEST_FOLDERS)
        recorded_ids_df = filter_by_batch_keys(
            store.read(DELIVERIES), incoming_df, DELIVERIES.key
        ).select("file_id")
        new_files_df = materialize(
            incoming_df.join(hint_hash_join(recorded_ids_df), "file_id", "anti")
        )
        if new_files_df.isEmpty():
            return
        prior_failures_df = store.read(INGEST_LEDGER).filter(f"status = '{FAILED}'")
        retry_ids_df = prior_failures_df.join(
            new_files_df, INGEST_LEDGER.key, "anti"
        ).select("file_id")
        retry_files_df = store.read(FAILED_FILES).join(
            hint_hash_join(retry_ids_df), "file_id", "semi"
        )
        outcomes_df = _ingest_files(
            store, new_files_df.unionByName(retry_files_df), separator
        )
        failed_ids_df = hint_hash_join(
            outcomes_df.filter(f"status = '{FAILED}'").select("file_id")
        )
        store.merge(FAILED_FILES, new_files_df.join(failed_ids_df, "file_id", "semi"))
        record_run(store, outcomes_df)

    return start_stream(source, store, "inbox_routing", process_batch, interval)


def _start_inbox_polling(
    folder: InboxFolder,
    store: Store,
    kinds: Sequence[str],
    interval: str | None,
    separator: str,
) -> StreamingQuery:
    """On every trigger, compare the folders with the store's records and ingest pending files.

    Spark's built-in file source is unsuitable: it ignores files more than a week old and never
    rereads a path.
    """

    def poll(batch_id: int) -> None:
        files_df = list_unarchived_files(store, folder).filter(file_kind().isin(*kinds))
        pending_df = files_df.filter("status IS NULL OR NOT superseded")
        # Failed files alone trigger a run only on the first poll, when settings may have changed.
        if not (
            pending_df.filter("status IS NULL") if batch_id else pending_df
        ).isEmpty():
            record_run(store, _ingest_files(store, folder.open(pending_df), separator))

    return start_polling(store.spark, poll, interval)


def _ingest_files(store: Store, inbox: DataFrame, separator: str) -> DataFrame:
    """Ingest the loadable files in ``inbox``, statements first, and return their outcomes."""
    statements_df, exports_df = validate_files(
        store, get_loadable_files(inbox), separator
    )
    if not statements_df.isEmpty():
        load_statements(store, statements_df)
    if not exports_df.isEmpty():
        load_exports(store, exports_df, retry_rejected=True)
    return build_run_outcomes(store, statements_df, exports_df)

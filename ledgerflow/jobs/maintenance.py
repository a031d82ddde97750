"""Maintenance jobs that keep a store and its derived tables consistent between loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from ledgerflow import schemas
from ledgerflow.conventions import ARCHIVE_FOLDER
from ledgerflow.jobs.spending import mark_stale
from ledgerflow.operators.archives import compute_archive_status, get_delivered_keys
from ledgerflow.operators.audit import AuditRule, find_violations, summarize_violations
from ledgerflow.operators.loading import redelivery_conflicts
from ledgerflow.operators.payees import get_relabelled_transactions
from ledgerflow.operators.validation import (
    validate_exports,
    validate_statements,
    filter_valid_files,
)
from ledgerflow.session import run_concurrently, materialize
from ledgerflow.sources.broker import DEFAULT_SEPARATOR
from ledgerflow.sources.inbox import (
    Inbox,
    get_archived_files,
    read_inbox,
    pending_files,
)
from ledgerflow.sources.ofx import explode_transactions
from ledgerflow.sources.store import Store


def reapply_payee_rules(store: Store) -> DataFrame:
    """Relabel stored transactions using the current rules and return the changed rows."""
    relabelled = materialize(
        get_relabelled_transactions(
            store.read(schemas.TRANSACTIONS), store.read(schemas.CATEGORY_RULES)
        )
    )
    mark_stale(store, schemas.TRANSACTIONS, relabelled)
    store.merge(schemas.TRANSACTIONS, relabelled)
    return relabelled


def record_redelivery_conflicts(store: Store, inbox: Inbox) -> DataFrame:
    """Record and return statement entries that conflict with the retained transaction by id."""
    validated_files = validate_statements(pending_files(read_inbox(store.spark, inbox)))
    parsed_transactions = explode_transactions(
        filter_valid_files(materialize(validated_files))
    )
    conflicts = redelivery_conflicts(
        parsed_transactions, store.read(schemas.TRANSACTIONS)
    )
    return store.merge(schemas.REJECTED_TRANSACTIONS, conflicts)


def reconcile_archives(
    store: Store, inbox: Inbox, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Reconcile archived files against the stored tables and return one status row per file.

    Keys missing from the store are written to ``missing_archived_keys``.
    """
    files = get_archived_files(read_inbox(store.spark, inbox, [ARCHIVE_FOLDER]))
    statements, exports = run_concurrently(
        store.spark,
        lambda: materialize(validate_statements(files)),
        lambda: materialize(validate_exports(files, separator)),
    )
    keys = materialize(get_delivered_keys(statements, exports, store.read))
    store.replace(schemas.MISSING_KEYS, keys.filter("missing"))
    return compute_archive_status(statements, exports, keys)


def audit(store: Store, rules: Sequence[AuditRule]) -> DataFrame:
    """Write rows that violate ``rules`` to ``store_violations`` and return the count per rule."""
    read_table = cache(store.read)
    violations = store.replace(schemas.VIOLATIONS, find_violations(rules, read_table))
    return summarize_violations(rules, violations, read_table)

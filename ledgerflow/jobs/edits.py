"""Manual inserts, updates and deletes for data such as tags, rules and tickers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    now,
    struct,
    when,
)

from ledgerflow import schemas
from ledgerflow.jobs.spending import mark_stale
from ledgerflow.operators.audit import REQUIRED_COLUMNS
from ledgerflow.operators.relational import filter_by_batch_keys
from ledgerflow.schemas import Table
from ledgerflow.session import run_concurrently, materialize
from ledgerflow.sources.store import Store

# Optional boolean column that flags a row for deletion.
DELETE_COLUMN = "delete"

# Default SQL expressions for columns omitted from an inserted row.
_COLUMN_DEFAULTS = {"user_ignore_transaction": "false", "early_payments": "array()"}


class EditResult(NamedTuple):
    """The changed rows (new values, or last known values if deleted) and the rejected edits."""

    changed: DataFrame
    refused: DataFrame


def apply_edits(store: Store, table: Table, edits: DataFrame) -> EditResult:
    """Upsert or delete rows. ``edits`` must have the key; other columns and ``delete`` are optional.

    Existing rows keep their values for omitted columns, and new keys are inserted; new
    transactions get the current timestamp. An edit that would leave a required column null is
    rejected and recorded in ``refused_edits``. The operation is idempotent. Changes are picked up
    by the next refresh of the maintained spending report.
    """
    joined = materialize(_join_stored_rows(store, table, _cast_edits(table, edits)))
    required_columns = REQUIRED_COLUMNS[table].split()
    null_checks = (
        when(isnull(name) & ~col(DELETE_COLUMN), name) for name in required_columns
    )
    validated = joined.withColumn("nulls", concat_ws(", ", *null_checks))
    rejections = validated.filter("nulls <> ''").selectExpr(
        f"'{table.name}' AS table_name",
        f"concat_ws(' ', {', '.join(table.key)}) AS row_id",
        "'required: ' || nulls AS reason",
    )
    is_changed = ~col("stored").eqNullSafe(
        when(~col(DELETE_COLUMN), struct(*table.columns))
    )
    changes = validated.filter("nulls = ''").filter(is_changed)
    # Mark stale before merging, while the old values of updated and deleted rows are available.
    affected_rows = changes.select(*table.columns).union(
        changes.select("stored.*").dropna(how="all")
    )
    rejected, _ = run_concurrently(
        store.spark,
        lambda: store.merge(schemas.REFUSED_EDITS, rejections),
        lambda: mark_stale(store, table, affected_rows),
    )
    return EditResult(store.merge(table, changes, remove=col(DELETE_COLUMN)), rejected)


def _cast_edits(table: Table, edits: DataFrame) -> DataFrame:
    column_types = {**table.columns, DELETE_COLUMN: "boolean"}
    if not set(table.key) <= set(edits.columns) <= set(column_types):
        raise ValueError(
            f"edits of {table.name} need {table.key} and may add {[*column_types]}"
        )
    typed_edits = edits.withColumns(
        {name: edits[name].cast(column_types[name]) for name in edits.columns}
    )
    if not typed_edits.groupBy(*table.key).count().filter("count > 1").isEmpty():
        raise ValueError(f"edits of {table.name} repeat a key")
    is_delete = (
        col(DELETE_COLUMN).eqNullSafe(True)
        if DELETE_COLUMN in edits.columns
        else lit(False)
    )
    return typed_edits.withColumn(DELETE_COLUMN, is_delete)


def _join_stored_rows(store: Store, table: Table, edits: DataFrame) -> DataFrame:
    """Return each row with its edit applied, plus the existing row as a ``stored`` struct."""
    existing = filter_by_batch_keys(store.read(table), edits, table.key, exact=False)
    existing_by_key = existing.select(
        *table.key, struct(*table.columns).alias("stored")
    )
    joined = edits.join(existing_by_key, table.key, "left").withColumns(
        {
            name: expr(
                f"IF(stored IS NULL, {_COLUMN_DEFAULTS.get(name, 'NULL')}, stored.{name})"
            )
            for name in table.columns
            if name not in edits.columns
        }
    )
    if "imported_at" in table.columns:
        joined = joined.withColumn("imported_at", coalesce("stored.imported_at", now()))
    return table.conform(joined, "stored", f"`{DELETE_COLUMN}`")

"""Incrementally maintain the spending report: merge new imports and recompute stale rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    isnull,
    last_day,
    lit,
    timestamp_micros,
    trunc,
)

from ledgerflow import schemas
from ledgerflow.jobs.totals import merge_increment
from ledgerflow.operators.relational import broadcast_if_small, skew_join
from ledgerflow.operators.spending import diff_spending_reports, monthly_spending
from ledgerflow.schemas import Table
from ledgerflow.sources.store import Store

MAINTAINED_SPENDING = Table(
    "maintained_spending",
    schemas.SPENDING_REPORT.key,
    **schemas.SPENDING_REPORT.columns,
    imported_through="timestamp",
)

# Household-months invalidated by edits. A null matches all months or all households.
STALE_SPENDING = Table(
    "stale_spending",
    ["owner_id", "month_last_day"],
    owner_id="bigint",
    month_last_day="date",
)

# Per source table, SQL expressions for the household and month that an edited row invalidates.
_INVALIDATION_SCOPES = {
    schemas.TRANSACTIONS: ("owner_id", "last_day(date)"),
    schemas.CATEGORY_RULES: ("owner_id", "NULL"),
    schemas.LOOKUPS: ("NULL", "NULL"),
}


def mark_stale(store: Store, table: Table, changed_rows: DataFrame) -> None:
    """Flag the report rows affected by ``changed_rows`` for recomputation on the next refresh."""
    if table in _INVALIDATION_SCOPES and store.paths(MAINTAINED_SPENDING):
        stale_keys = changed_rows.selectExpr(*_INVALIDATION_SCOPES[table]).toDF(
            *STALE_SPENDING.key
        )
        store.merge(STALE_SPENDING, STALE_SPENDING.conform(stale_keys).distinct())


def refresh_spending(store: Store, before: datetime | None = None) -> DataFrame:
    """Incrementally refresh the maintained spending report and return it.

    First merges the transactions imported since the last call, including late-arriving data for
    old months. The report's ``imported_through`` column is the watermark, and ``before`` is an
    exclusive upper bound on import time. Then recomputes the rows invalidated by edits. Both steps
    are idempotent, so retrying an interrupted run never double-counts.
    """
    imported_at = coalesce("imported_at", timestamp_micros(lit(0)))
    transactions = increment = store.read(schemas.TRANSACTIONS)
    if before is not None:
        increment = increment.filter(imported_at < before)
    watermark = _get_watermark(store)
    if watermark is not None:
        increment = increment.filter(col("imported_at") > watermark)
    new_watermark = increment.agg(F.max(imported_at)).scalar()
    totals = _build_spending_report(store, increment).withColumn(
        "imported_through", new_watermark
    )
    merge_increment(store, MAINTAINED_SPENDING, totals, ["amount"], "imported_through")

    stale_keys = store.read(STALE_SPENDING)
    if not stale_keys.isEmpty() and (watermark := _get_watermark(store)) is not None:
        processed = transactions.filter(imported_at <= watermark)
        recomputed = _build_spending_report(
            store, _filter_stale_rows(processed, stale_keys, last_day("date"))
        )
        existing = _filter_stale_rows(
            store.read(MAINTAINED_SPENDING), stale_keys, col("month_last_day")
        )
        corrections = diff_spending_reports(existing, recomputed).withColumns(
            {
                "month_first_day": trunc("month_last_day", "month"),
                "imported_through": watermark,
            }
        )
        store.merge(MAINTAINED_SPENDING, corrections, remove=isnull("amount"))
        store.replace(STALE_SPENDING, stale_keys.limit(0))
    return store.read(MAINTAINED_SPENDING)


def _build_spending_report(store: Store, transactions: DataFrame) -> DataFrame:
    rules = store.read(schemas.CATEGORY_RULES)
    lookups = store.read(schemas.LOOKUPS)
    return monthly_spending(transactions, rules, lookups)


def _get_watermark(store: Store) -> Column | None:
    report = store.read(MAINTAINED_SPENDING)
    micros = report.agg(expr("unix_micros(max(imported_through))")).first()[0]
    return None if micros is None else timestamp_micros(lit(micros))


def _filter_stale_rows(
    df: DataFrame, stale_keys: DataFrame, month: Column
) -> DataFrame:
    if not stale_keys.filter("owner_id IS NULL").isEmpty():
        return df
    households = stale_keys.groupBy("owner_id").agg(
        expr("any(month_last_day IS NULL) AS _all"),
        expr("collect_set(month_last_day) AS _months"),
    )
    joined = skew_join(df, broadcast_if_small(households), ["owner_id"])
    return joined.filter(col("_all") | array_contains("_months", month)).drop(
        "_all", "_months"
    )

"""Idempotent merges for tables of running totals and latest values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, isnull, struct

from ledgerflow.operators.relational import filter_by_batch_keys
from ledgerflow.schemas import Table
from ledgerflow.session import materialize
from ledgerflow.sources.store import Store


def merge_increment(
    store: Store,
    table: Table,
    increment: DataFrame,
    sum_cols: Sequence[str],
    watermark_col: str,
) -> DataFrame:
    """Add the ``sum_cols`` of ``increment`` to the rows of ``table`` with the same key.

    ``watermark_col`` must increase with each increment. It is written atomically with the totals,
    so a replayed increment is detected and has no effect. Returns the affected rows with their
    totals.
    """
    if not store.paths(table):
        return store.replace(table, increment)
    join_key = struct(*table.key).alias("_key")
    keyed = materialize(increment.select("*", join_key))
    stored = store.read(table).select(
        join_key, struct(watermark_col, *sum_cols).alias("_stored")
    )
    totals = {
        name: expr(
            f"IF(_stored.{watermark_col} >= {watermark_col}, _stored.{name}, coalesce(_stored.{name}, 0) + {name})"
        )
        for name in sum_cols
    }
    joined = keyed.join(filter_by_batch_keys(stored, keyed, ["_key"]), "_key", "left")
    new_watermark = greatest(watermark_col, f"_stored.{watermark_col}")
    return store.merge(
        table, joined.withColumns({**totals, watermark_col: new_watermark})
    )


def upsert_latest(
    store: Store, table: Table, updates: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates``, skipping rows older than the stored row according to ``order_cols``.

    ``updates`` must have one row per key. Replayed rows are merged again with no effect. Returns
    the merged rows.
    """
    if not store.paths(table):
        return store.replace(table, updates)
    updates = materialize(updates)
    version = struct(*order_cols)
    stored = filter_by_batch_keys(store.read(table), updates, table.key)
    joined = updates.join(
        stored.select(*table.key, version.alias("_stored")), table.key, "left"
    )
    return store.merge(
        table, joined.filter(isnull("_stored") | (version >= col("_stored")))
    )

"""Data migration between a store and flat tables used by dashboards or a relational database."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerflow import schemas
from ledgerflow.operators.flat_tables import FLAT_TABLES, assemble_table, flatten
from ledgerflow.operators.relational import repartition_by_row_count
from ledgerflow.schemas import Table
from ledgerflow.session import run_concurrently
from ledgerflow.sources.store import Store

# A callable that reads a flat table by name.
TableSource = Callable[[str], DataFrame]

# Default SQL expressions for columns that may be missing from a source.
_MISSING_COLUMN_DEFAULTS = {
    "imported_at": "now()",
    "file_id": "NULL",
    "line": "NULL",
    "image_url": "NULL",
}


def jdbc_source(
    spark: SparkSession,
    url: str,
    options: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> TableSource:
    """Return a JDBC source for flat tables. ``options``, such as ``user``, go to Spark's reader.

    Tables keyed by ``id`` are read in parallel over ``num_partitions`` connections.
    """
    id_predicates = [
        f"MOD(ABS(id), {num_partitions}) = {partition}"
        for partition in range(num_partitions)
    ]
    predicates = {
        table.name: id_predicates for table in FLAT_TABLES if table.key == ["id"]
    }
    properties = dict(options or {})
    return lambda name: spark.read.jdbc(
        url, name, predicates=predicates.get(name), properties=properties
    )


def exported_source(export_store: Store) -> TableSource:
    """Return a source that reads the flat tables written by :func:`export_tables`."""
    tables_by_name = {table.name: table for table in FLAT_TABLES}
    return lambda name: export_store.read(tables_by_name[name])


def export_tables(store: Store, path: str) -> Store:
    """Export a snapshot of ``store`` to ``path`` as flat tables and register them as temp views."""
    snapshot = store.working_copy()
    export_store = Store(store.spark, path)

    def export_table(flat_table: Table) -> None:
        export_store.replace(
            flat_table, flatten(flat_table, snapshot.read)
        ).createOrReplaceTempView(flat_table.name)

    run_concurrently(
        store.spark, *(partial(export_table, flat_table) for flat_table in FLAT_TABLES)
    )
    return export_store


def import_tables(
    store: Store, source: TableSource, owner_id: int | None = None
) -> None:
    """Copy flat tables into a new ``store``, preserving all rows and ids.

    Pass ``owner_id`` for a single-household source that lacks that column; the store must then
    contain no other household. Tables that were already written are skipped, so the import is
    idempotent and an interrupted run can be resumed.
    """
    defaults = dict(_MISSING_COLUMN_DEFAULTS)
    if owner_id is not None:
        defaults["owner_id"] = str(owner_id)
        if (
            not store.read(schemas.ACCOUNTS)
            .filter(col("owner_id") != owner_id)
            .isEmpty()
        ):
            raise ValueError(f"{store.path} already holds another household")

    def read_flat_table(flat_table: Table) -> DataFrame:
        df = source(flat_table.name)
        default_exprs = (
            f"{defaults[name]} AS {name}" for name in defaults if name not in df.columns
        )
        return flat_table.conform(df.selectExpr("*", *default_exprs))

    def import_table(table: Table) -> None:
        store.replace(table, assemble_table(table, read_flat_table))

    missing_tables = [table for table in schemas.CORE_TABLES if not store.paths(table)]
    run_concurrently(
        store.spark, *(partial(import_table, table) for table in missing_tables)
    )


def compare_exports(old_export: Store, new_export: Store) -> DataFrame:
    """Count the rows, keys and images in ``new_export`` and the differing rows, per flat table."""

    def compare_table(flat_table: Table) -> DataFrame:
        before = old_export.read(flat_table)
        after = new_export.read(flat_table)
        combined = before.selectExpr("*", "-1 AS sign").union(
            after.selectExpr("*", "1")
        )
        # Repartition first: duplicates are rare within an export, so map-side aggregation would
        # only make each task buffer its entire input.
        partitioned = repartition_by_row_count(
            combined, max(before.count(), after.count()), *flat_table.key
        )
        row_counts = partitioned.groupBy(*flat_table.columns).agg(
            expr("count_if(sign > 0) AS copies"), expr("abs(sum(sign)) AS surplus")
        )
        image_expr = "image_url" if "image_url" in flat_table.columns else "NULL"
        key_counts = row_counts.groupBy(*flat_table.key).agg(
            expr("sum(copies) AS copies"),
            expr(f"sum(IF({image_expr} IS NULL, 0, copies)) AS images"),
            expr("sum(surplus) AS surplus"),
        )
        return key_counts.selectExpr(
            f"'{flat_table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            f"count_if(copies > 0 AND {flat_table.key[0]} IS NOT NULL) AS distinct_keys",
            "coalesce(sum(images), 0) AS images",
            "coalesce(sum(surplus), 0) AS rows_changed",
        )

    summaries = run_concurrently(
        old_export.spark,
        *(partial(compare_table, flat_table) for flat_table in FLAT_TABLES),
    )
    return reduce(DataFrame.union, summaries)

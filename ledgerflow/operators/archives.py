"""Reconcile archived files against the records in the store.

A partially failed load or a manual move can leave a file archived without its rows being loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerflow import schemas
from ledgerflow.operators.loading import OPERATION_LOAD_KEY, SNAPSHOT_LOAD_KEY
from ledgerflow.operators.relational import skew_join, filter_by_batch_keys
from ledgerflow.operators.trades import explode_trades
from ledgerflow.operators.validation import filter_valid_files
from ledgerflow.schemas import Table
from ledgerflow.sources.ofx import explode_statements, explode_transactions

_TABLES_BY_RECORD_TYPE = {
    "transactions": schemas.TRANSACTIONS,
    "snapshots": schemas.BALANCES,
    "operations": schemas.OPERATIONS,
}


def get_delivered_keys(
    statements: DataFrame, exports: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the distinct load keys of each valid file, flagging any ``missing`` from the store."""

    def flag_missing_keys(df: DataFrame, table: Table, key: list[str]) -> DataFrame:
        stored_keys = (
            filter_by_batch_keys(read_table(table), df, key)
            .selectExpr(*key, "false AS missing")
            .distinct()
        )
        joined = skew_join(
            df.select("file_id", *key).distinct(), stored_keys, key, "left"
        )
        return joined.fillna({"missing": True}).withColumn(
            "table_name", lit(table.name)
        )

    statements = filter_valid_files(statements)
    exports = filter_valid_files(exports)
    transactions = explode_transactions(statements).withColumnRenamed(
        "transaction_id", "id"
    )
    key_dfs = [
        flag_missing_keys(transactions, schemas.TRANSACTIONS, ["id"]),
        flag_missing_keys(
            explode_statements(statements), schemas.BALANCES, SNAPSHOT_LOAD_KEY
        ),
        flag_missing_keys(
            explode_trades(exports), schemas.OPERATIONS, OPERATION_LOAD_KEY
        ),
    ]
    delivered_keys = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs
    )
    return delivered_keys.withColumnRenamed("id", "transaction_id")


def compute_archive_status(
    statements: DataFrame, exports: DataFrame, delivered_keys: DataFrame
) -> DataFrame:
    """Classify each validated file as ``complete``, ``incomplete`` or ``invalid``, with key counts."""
    conditions = {
        f"{prefix}{name}": f"table_name = '{table.name}' AND {predicate}"
        for prefix, predicate in (("", "true"), ("missing_", "missing"))
        for name, table in _TABLES_BY_RECORD_TYPE.items()
    }
    counts = delivered_keys.groupBy("file_id").agg(
        expr("any(missing) AS lacks_any"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
    )
    id_columns = ["file_id", "owner_id", "kind"]
    file_exprs = [*id_columns, "size(violations) = 0 AS valid"]
    files = statements.selectExpr(*file_exprs).union(exports.selectExpr(*file_exprs))
    return files.join(counts, "file_id", "left").selectExpr(
        *id_columns,
        "IF(valid, IF(lacks_any, 'incomplete', 'complete'), 'invalid') AS status",
        *(f"IF(valid, coalesce({name}, 0), NULL) AS {name}" for name in conditions),
    )

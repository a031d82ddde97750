"""Convert between the core tables and the sixteen flat, array-free tables that dashboards read."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit

from ledgerflow import schemas
from ledgerflow.operators import lookups
from ledgerflow.operators.relational import assign_ids
from ledgerflow.schemas import MONEY, Table

TableReader = Callable[[Table], DataFrame]


def _project_table(table: Table, name: str, columns: str) -> Table:
    return Table(
        name,
        table.key[-1:],
        **{column: table.columns[column] for column in columns.split()},
    )


_LOOKUP_TABLES = {
    lookups.BANK: _project_table(schemas.LOOKUPS, "banks", "id name country"),
    lookups.CURRENCY: _project_table(
        schemas.LOOKUPS, "currency", "id name abbreviation symbol"
    ),
    lookups.ACCOUNT_TYPE: _project_table(
        schemas.LOOKUPS, "account_type", "id name is_checking_account"
    ),
    lookups.CATEGORY: _project_table(
        schemas.LOOKUPS, "categories", "id name parent_id image_url"
    ),
    lookups.PAYMENT_METHOD: _project_table(
        schemas.LOOKUPS, "payment_methods", "id name"
    ),
}
_PATTERN_LINKS = Table(
    "payment_methods_transaction_link",
    ["id"],
    id="bigint",
    payment_method_id="bigint",
    transaction_memo_pattern="string",
)
_LOAN = _project_table(
    schemas.LOANS,
    "loan",
    " ".join(
        column for column in schemas.LOANS.columns if "early_payment" not in column
    ),
)
_EARLY_PAYMENTS = Table(
    "loan_early_payments",
    ["id"],
    id="bigint",
    loan_id="bigint",
    owner_id="bigint",
    date="date",
    amount=MONEY,
)
_FLAT_TABLE_NAMES = {
    schemas.TRANSACTIONS: "transactions",
    schemas.CATEGORY_RULES: "categories_transaction_link",
}
_PASSTHROUGH_TABLES = {
    table: Table(_FLAT_TABLE_NAMES.get(table, table.name), table.key, **table.columns)
    for table in schemas.CORE_TABLES
    if table not in (schemas.LOOKUPS, schemas.LOANS)
}

FLAT_TABLES = (
    *_LOOKUP_TABLES.values(),
    _PATTERN_LINKS,
    _LOAN,
    _EARLY_PAYMENTS,
    *_PASSTHROUGH_TABLES.values(),
)


def flatten(flat_table: Table, read_table: TableReader) -> DataFrame:
    """Build one of ``FLAT_TABLES`` from the core tables returned by ``read_table``.

    Arrays are exploded to one row per element. Each element keeps its imported id if it has one,
    and is otherwise assigned an id greater than all imported ids.
    """
    kind_by_table = {table: kind for kind, table in _LOOKUP_TABLES.items()}
    if flat_table in kind_by_table:
        df = lookups.entries(read_table(schemas.LOOKUPS), kind_by_table[flat_table])
    elif flat_table is _PATTERN_LINKS:
        methods = lookups.entries(read_table(schemas.LOOKUPS), lookups.PAYMENT_METHOD)
        df = _explode_entries(methods, "memo_patterns", "memo_pattern_ids").selectExpr(
            "id", "parent AS payment_method_id", "entry AS transaction_memo_pattern"
        )
    elif flat_table is _EARLY_PAYMENTS:
        payments = _explode_entries(
            read_table(schemas.LOANS), "early_payments", "early_payment_ids"
        )
        df = payments.selectExpr("id", "parent AS loan_id", "owner_id", "entry.*")
    else:
        source_tables = {_LOAN: schemas.LOANS} | {
            flat: core for core, flat in _PASSTHROUGH_TABLES.items()
        }
        df = read_table(source_tables[flat_table])
    return flat_table.conform(df)


def assemble_table(table: Table, read_table: TableReader) -> DataFrame:
    """Rebuild a core table from the flat tables returned by ``read_table``."""
    if table is schemas.LOANS:
        payments = _collect_entries(
            read_table(_EARLY_PAYMENTS), "loan_id", "struct(date, amount)"
        )
        parts = (
            "coalesce(entries, array()) AS early_payments",
            "ids AS early_payment_ids",
        )
        return table.conform(
            read_table(_LOAN).join(payments, "id", "left").selectExpr("*", *parts)
        )
    if table is schemas.LOOKUPS:
        parts = {
            kind: read_table(flat).withColumn("kind", lit(kind))
            for kind, flat in _LOOKUP_TABLES.items()
        }
        links = _collect_entries(
            read_table(_PATTERN_LINKS), "payment_method_id", "transaction_memo_pattern"
        )
        patterns = links.toDF("id", "memo_patterns", "memo_pattern_ids")
        parts[lookups.PAYMENT_METHOD] = parts[lookups.PAYMENT_METHOD].join(
            patterns, "id", "left"
        )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return table.conform(reduce(union, parts.values()))
    return table.conform(read_table(_PASSTHROUGH_TABLES[table]))


def _explode_entries(parents: DataFrame, entries_col: str, ids_col: str) -> DataFrame:
    exploded = (
        parents.withColumnRenamed("id", "parent")
        .selectExpr("*", f"posexplode({entries_col}) AS (position, entry)")
        .withColumn("kept_id", get(ids_col, col("position")))
    )
    with_ids = assign_ids(
        exploded, exploded.selectExpr("kept_id AS id"), ["parent", "position"]
    )
    return with_ids.withColumn("id", coalesce("kept_id", "id"))


def _collect_entries(df: DataFrame, parent_col: str, entry_expr: str) -> DataFrame:
    """Collect child rows into ``entries`` and ``ids`` arrays per parent, sorted by child id."""
    sorted_entries = expr(
        f"sort_array(collect_list(struct(id, {entry_expr} AS entry))) AS listed"
    )
    grouped = df.groupBy(parent_col).agg(sorted_entries)
    return grouped.selectExpr(
        f"{parent_col} AS id", "listed.entry AS entries", "listed.id AS ids"
    )

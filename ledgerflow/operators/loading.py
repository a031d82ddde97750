"""Compute the rows to insert into each table: incoming rows whose keys are not yet stored.

All tables are first-write-wins. Existing rows are never updated, and incoming rows with the same
key are deduplicated in favour of the earliest file. Loading is therefore idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, struct

from ledgerflow import conventions
from ledgerflow.functions.numbers import signed_amount
from ledgerflow.functions.text import fold
from ledgerflow.operators.graph import greedy_matching
from ledgerflow.operators.lookups import (
    ACCOUNT_TYPE,
    BANK,
    CURRENCY,
    entries,
    find_lookup_id,
)
from ledgerflow.operators.payees import clean_payees
from ledgerflow.operators.relational import (
    first_per_key,
    with_surrogate_key,
    skew_join,
    filter_by_batch_keys,
)

# Deduplication key for operations. Type and amounts are not part of the key.
OPERATION_LOAD_KEY = ["account_id", "date", "isin", "quantity"]

SNAPSHOT_LOAD_KEY = ["account_id", "date"]

# Fields that must match across deliveries of the same transaction.
DELIVERY_FIELDS = ("account_id", "date", "amount", "payee", "memo")

# Rejection reason for an operation, which also fails its file.
UNKNOWN_SECURITY = "unknown_security"

_FILE_ORDER = ["file_id", "position"]


def extract_statement_accounts(statements: DataFrame) -> DataFrame:
    """Return the accounts referenced by statements, with an ``arrival`` sort key."""
    return statements.selectExpr(
        "struct(0 AS stage, file_id, position) AS arrival",
        "owner_id",
        "account_id",
        "bank_id",
        "account_type",
        "currency",
    )


def extract_broker_accounts(exports: DataFrame) -> DataFrame:
    """Return the accounts of non-empty exports; their ``arrival`` sorts after all statements."""
    return exports.filter("line_count > 0").select(
        expr("struct(1 AS stage, file_id, 1 AS position) AS arrival"),
        "owner_id",
        "account_id",
        lit(conventions.BROKER_BANK_ID).cast("bigint").alias("bank_id"),
        lit(conventions.BROKER_ACCOUNT_TYPE).alias("account_type"),
        lit(conventions.BROKER_CURRENCY).alias("currency"),
    )


def lookup_code() -> Column:
    """Return the natural key that files use for a bank, currency or account type in ``lookups``."""
    return expr(
        f"CASE kind WHEN '{BANK}' THEN STRING(id) WHEN '{CURRENCY}' THEN abbreviation ELSE name END"
    )


def _with_lookup_code(lookups: DataFrame) -> DataFrame:
    return lookups.withColumn("code", lookup_code()).withColumn(
        "code_key", fold("code")
    )


def new_lookups(account_refs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the referenced banks, currencies and account types missing from ``lookups``.

    A bank's id is its bank number. Other kinds get descending negative ids, so they cannot collide
    with banks added later.
    """
    candidates = account_refs.selectExpr(
        "arrival",
        f"stack(3, '{BANK}', STRING(bank_id), '{CURRENCY}', currency, "
        f"'{ACCOUNT_TYPE}', account_type) AS (kind, code)",
    ).withColumn("code_key", fold("code"))
    deduplicated = candidates.groupBy("kind", "code_key").agg(
        expr("min_by(code, arrival) AS code")
    )
    missing = deduplicated.join(
        _with_lookup_code(lookups), ["kind", "code_key"], "anti"
    )
    min_id = lookups.agg(expr("least(min(id), 0L)")).scalar()
    numbered = with_surrogate_key(missing, ["kind", "code_key"], "number").withColumn(
        "lowest", min_id
    )
    return numbered.selectExpr(
        f"IF(kind = '{BANK}', BIGINT(code), lowest - number) AS id",
        "kind",
        f"IF(kind = '{ACCOUNT_TYPE}', code, '{conventions.UNDEFINED}') AS name",
        "BIGINT(NULL) AS parent_id",
        "CAST(NULL AS array<string>) AS memo_patterns",
        f"IF(kind = '{ACCOUNT_TYPE}', code ILIKE '%checking%', NULL) AS is_checking_account",
        f"IF(kind = '{CURRENCY}', code, NULL) AS abbreviation",
        f"IF(kind = '{CURRENCY}', '{conventions.DEFAULT_SYMBOL}', NULL) AS symbol",
        f"IF(kind = '{BANK}', '{conventions.DEFAULT_COUNTRY}', NULL) AS country",
        "STRING(NULL) AS image_url",
        "CAST(NULL AS array<bigint>) AS memo_pattern_ids",
    )


def new_accounts(
    account_refs: DataFrame, accounts: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the referenced accounts not yet stored, with type and currency resolved to ids."""
    deduplicated = first_per_key(account_refs, ["account_id"], ["arrival"])
    missing = deduplicated.withColumnRenamed("account_id", "id").join(
        accounts, "id", "anti"
    )
    lookup_ids = (
        _with_lookup_code(lookups)
        .groupBy("kind", "code_key")
        .agg(F.min("id").alias("id"))
    )
    for kind in (ACCOUNT_TYPE, CURRENCY):
        id_mapping = entries(lookup_ids, kind).selectExpr(
            f"code_key AS {kind}", f"id AS {kind}_id"
        )
        missing = skew_join(
            missing.withColumn(kind, fold(kind)), id_mapping, [kind], "left"
        )
    return missing.selectExpr(
        "id",
        "owner_id",
        f"'{conventions.UNDEFINED}' AS name",
        "STRING(NULL) AS abbreviation",
        "account_type_id",
        "currency_id",
        "bank_id",
    )


def enrich_accounts(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add each account's type name and currency abbreviation."""
    with_codes = lookups.withColumn("code", lookup_code())
    for kind in (ACCOUNT_TYPE, CURRENCY):
        code_mapping = entries(with_codes, kind).selectExpr(
            f"id AS {kind}_id", f"code AS {kind}"
        )
        accounts = skew_join(accounts, code_mapping, [f"{kind}_id"], "left")
    return accounts


def extract_closing_balances(statements: DataFrame) -> DataFrame:
    """Return the balance from each account's last statement in each file."""
    last_statements = first_per_key(
        statements, ["file_id", "account_id"], [desc("position")]
    )
    return last_statements.selectExpr(
        "account_id", "date", "owner_id", "balance AS value", "file_id"
    )


def get_new_balances(statements: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the closing balances that have no stored snapshot for their account and date."""
    key = SNAPSHOT_LOAD_KEY
    earliest = first_per_key(extract_closing_balances(statements), key, ["file_id"])
    return earliest.join(filter_by_batch_keys(balances, statements, key), key, "anti")


def normalize_transactions(incoming: DataFrame) -> DataFrame:
    """Map statement entries to the transactions schema: unsigned, untagged and not ignored."""
    return incoming.selectExpr(
        "transaction_id AS id",
        "owner_id",
        "account_id",
        "date",
        "payee",
        "memo",
        "abs(amount) AS amount",
        "amount <= 0 AS is_expense",
        "BIGINT(NULL) AS user_tag_category_id",
        "false AS user_ignore_transaction",
        "file_id",
        "current_timestamp() AS imported_at",
    )


def _get_redelivered_transactions(
    transactions: DataFrame, incoming: DataFrame
) -> DataFrame:
    return filter_by_batch_keys(
        transactions, incoming.selectExpr("transaction_id AS id"), ["id"]
    )


def get_new_transactions(
    incoming: DataFrame, transactions: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the first delivery of each transaction id not yet stored, with its payee cleaned."""
    deduplicated = normalize_transactions(
        first_per_key(incoming, ["transaction_id"], _FILE_ORDER)
    )
    missing = deduplicated.join(
        _get_redelivered_transactions(transactions, incoming), "id", "anti"
    )
    return clean_payees(missing, rules).drop("known")


def redelivery_conflicts(incoming: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the entries dropped as duplicates whose values differ from the retained record."""
    compared_fields = struct(*DELIVERY_FIELDS)
    deduplicated = first_per_key(incoming, ["transaction_id"], _FILE_ORDER)
    stored = _get_redelivered_transactions(transactions, incoming).withColumn(
        "amount", signed_amount()
    )
    retained = (
        deduplicated.select("transaction_id", compared_fields.alias("delivered"))
        .join(
            stored.select(
                expr("id AS transaction_id"), compared_fields.alias("stored")
            ),
            "transaction_id",
            "left",
        )
        .selectExpr(
            "transaction_id",
            "IF(stored IS NULL, 'inbox', 'store') AS kept_from",
            "coalesce(stored, delivered) AS kept",
        )
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> kept.{name}, NULL, '{name}')" for name in DELIVERY_FIELDS
    )
    return (
        skew_join(incoming, retained, ["transaction_id"], "left")
        .selectExpr(
            *_FILE_ORDER,
            "transaction_id",
            "kept_from",
            f"concat_ws(',', {diff_exprs}) AS differing",
            "CAST(amount - kept.amount AS decimal(24,2)) AS amount_difference",
        )
        .filter("differing <> ''")
    )


def _get_unknown_securities(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Return the first trade line per ISIN and name, for ISINs missing from ``securities``."""
    first_lines = trades.groupBy("isin", fold("name").alias("name_key")).agg(
        expr("min(struct(file_id, line, name)) AS first_line")
    )
    return skew_join(first_lines, securities, ["isin"], "anti")


def get_new_securities(
    trades: DataFrame, securities: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the securities to insert, taking in order each line whose ISIN and name are unused.

    A renamed security is therefore not inserted again, and a new ISIN whose name is already in use
    is skipped until it appears with an unused name.
    """
    existing_names = securities.select(fold("name").alias("name_key"))
    candidates = skew_join(
        _get_unknown_securities(trades, securities),
        existing_names,
        ["name_key"],
        "anti",
    )
    currency_id = find_lookup_id(
        lookups, CURRENCY, conventions.BROKER_CURRENCY, "abbreviation"
    )
    return (
        greedy_matching(candidates, "isin", "name_key", "first_line")
        .withColumn("currency_id", currency_id)
        .selectExpr(
            "isin",
            "first_line.name",
            f"'{conventions.UNDEFINED}' AS ticker",
            f"'{conventions.UNDEFINED}' AS type",
            "currency_id",
            "STRING(NULL) AS market",
            "first_line.file_id",
        )
    )


def refused_securities(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Return the ISINs still missing after a load because all their names are already in use."""
    first_lines = first_per_key(
        _get_unknown_securities(trades, securities), ["isin"], ["first_line"]
    )
    return first_lines.selectExpr(
        "isin", "first_line.name", "first_line.file_id", "'name_taken' AS reason"
    )


def mark_known_securities(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Add a ``security_known`` flag that is true if the trade's ISIN is in ``securities``."""
    known_isins = securities.selectExpr("isin", "true AS security_known")
    return skew_join(trades, known_isins, ["isin"], "left").fillna(
        {"security_known": False}
    )


def get_new_operations(trades: DataFrame, operations: DataFrame) -> DataFrame:
    """Return all lines from the earliest file for each load key not yet stored.

    Identical lines within a file are separate fills; the same lines in a later file are duplicates
    from overlapping exports.
    """
    key = OPERATION_LOAD_KEY
    earliest = first_per_key(trades, key, ["file_id"], with_ties=True)
    stored_keys = filter_by_batch_keys(operations, trades, key).select(*key).distinct()
    return earliest.join(stored_keys, key, "anti")

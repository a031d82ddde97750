"""Data-quality rules for the stored tables.

Parquet enforces no constraints and much of the data is entered manually, so the checks that a
database would run on every insert run here as a batch job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from ledgerflow import schemas
from ledgerflow.functions.text import fold, is_any_of
from ledgerflow.operators.lookups import (
    ACCOUNT_TYPE,
    BANK,
    CATEGORY,
    CURRENCY,
    PAYMENT_METHOD,
)
from ledgerflow.operators.relational import skew_join
from ledgerflow.schemas import Table

TableReader = Callable[[Table], DataFrame]
Check = Callable[[DataFrame, TableReader], DataFrame]


class AuditRule(NamedTuple):
    """A named check that returns the violating rows of a table."""

    name: str
    table: Table
    check: Check


def check_condition(condition: str) -> Check:
    """Flag rows that match a SQL condition."""
    return lambda df, read_table: df.filter(condition)


def check_not_null(columns: str) -> Check:
    """Flag rows with a null in any of the space-separated ``columns``."""
    return check_condition(" OR ".join(f"{name} IS NULL" for name in columns.split()))


def check_max_length(**limits: int) -> Check:
    """Flag rows where a string column exceeds its maximum length in characters."""
    return check_condition(
        " OR ".join(f"length({name}) > {limit}" for name, limit in limits.items())
    )


def check_accepted_values(column: str, *values: str) -> Check:
    """Flag rows where ``column`` is not one of ``values``, ignoring case and accents."""
    return lambda df, read_table: df.filter(~is_any_of(column, *values))


def check_unique(*key: str) -> Check:
    """Flag every row with a duplicate ``key``."""

    def check(df: DataFrame, read_table: TableReader) -> DataFrame:
        return skew_join(df, df.groupBy(*key).count().filter("count > 1"), key, "semi")

    return check


def check_lookup_kind(kind: str, check: Check) -> Check:
    """Apply ``check`` to one kind of lookup, adding a case- and accent-folded ``folded_name``."""
    return lambda df, read_table: check(
        df.filter(col("kind") == kind).withColumn("folded_name", fold("name")),
        read_table,
    )


def check_foreign_key(
    parent: Table, parent_filter: str = "true", **key_mapping: str
) -> Check:
    """Flag rows whose non-null foreign key has no match in ``parent``.

    ``key_mapping`` maps each foreign key column to the parent column it references.
    """

    def check(df: DataFrame, read_table: TableReader) -> DataFrame:
        key_exprs = (
            f"{parent_column} AS {column}"
            for column, parent_column in key_mapping.items()
        )
        parent_keys = read_table(parent).filter(parent_filter).selectExpr(*key_exprs)
        return skew_join(
            df.dropna(subset=list(key_mapping)), parent_keys, list(key_mapping), "anti"
        )

    return check


def check_lookup_ids(**kinds: str) -> Check:
    """Flag rows that reference a missing lookup id; ``kinds`` maps columns to lookup kinds."""

    def check(df: DataFrame, read_table: TableReader) -> DataFrame:
        violation_dfs = [
            check_foreign_key(schemas.LOOKUPS, f"kind = '{kind}'", **{column: "id"})(
                df, read_table
            ).select("id")
            for column, kind in kinds.items()
        ]
        return (
            reduce(DataFrame.union, violation_dfs).distinct()
            if len(kinds) > 1
            else violation_dfs[0]
        )

    return check


_ACCOUNT_FK_CHECK = check_foreign_key(
    schemas.ACCOUNTS, account_id="id", owner_id="owner_id"
)
_SECURITY_FK_CHECK = check_foreign_key(schemas.SECURITIES, isin="isin")
_LOOKUP_FK_CHECK = check_lookup_ids(
    account_type_id=ACCOUNT_TYPE, currency_id=CURRENCY, bank_id=BANK
)
_OPERATION_TYPE_CHECK = check_condition(
    "operation_type NOT IN ('purchase', 'sale', 'tax')"
)
_TEXT_LENGTH_CHECK = check_max_length(payee=256, memo=256, clean_payee=128)

# Integrity constraints whose violations also distort the reports.
_SHARED_RULES = [
    AuditRule(
        "transaction_tag",
        schemas.TRANSACTIONS,
        check_lookup_ids(user_tag_category_id=CATEGORY),
    ),
    AuditRule("transaction_length", schemas.TRANSACTIONS, _TEXT_LENGTH_CHECK),
    AuditRule("account_lookup", schemas.ACCOUNTS, _LOOKUP_FK_CHECK),
    AuditRule("operation_security", schemas.OPERATIONS, _SECURITY_FK_CHECK),
    AuditRule("operation_type", schemas.OPERATIONS, _OPERATION_TYPE_CHECK),
]


def build_report_rules(as_of: date) -> list[AuditRule]:
    """Build the rules for broken references and invalid values that silently distort reports."""
    transactions = schemas.TRANSACTIONS
    operations = schemas.OPERATIONS
    return [
        *_SHARED_RULES,
        AuditRule("transaction_account", transactions, _ACCOUNT_FK_CHECK),
        AuditRule(
            "transaction_future",
            transactions,
            check_condition(f"date > DATE '{as_of}'"),
        ),
        AuditRule("balance_account", schemas.BALANCES, _ACCOUNT_FK_CHECK),
        AuditRule(
            "operation_repeated",
            operations,
            check_unique("account_id", "date", "isin", "quantity"),
        ),
        AuditRule("price_missing", schemas.PRICES, check_not_null("close_price")),
        AuditRule(
            "plan_dates", schemas.PLANS, check_condition("end_date < start_date")
        ),
        AuditRule(
            "plan_frequency",
            schemas.PLANS,
            check_accepted_values("frequency", "monthly", "yearly"),
        ),
        AuditRule("loan_rate", schemas.LOANS, check_not_null("flat_rate_value")),
    ]


# Non-nullable columns and maximum string lengths (in characters) per table.
REQUIRED_COLUMNS = {
    schemas.LOOKUPS: "id kind name",
    schemas.ACCOUNTS: "id owner_id name account_type_id currency_id",
    schemas.BALANCES: "id owner_id account_id date value",
    schemas.TRANSACTIONS: "id owner_id account_id date amount is_expense user_ignore_transaction",
    schemas.CATEGORY_RULES: "id owner_id payee is_expense category_id",
    schemas.PLANS: "id owner_id is_expense amount start_date due_day frequency",
    schemas.LOANS: "id owner_id description amount currency_id is_flat_rate subscription_date "
    "first_installment_date total_month_duration early_payments",
    schemas.SECURITIES: "isin ticker name type currency_id",
    schemas.OPERATIONS: "id owner_id account_id date isin operation_type quantity net_amount "
    "gross_amount net_unit_price",
    schemas.PRICES: "id isin date",
}
TEXT_LIMITS = {
    schemas.ACCOUNTS: dict(name=128, abbreviation=16),
    schemas.CATEGORY_RULES: dict(payee=256),
    schemas.PLANS: dict(frequency=32, payee=128),
    schemas.LOANS: dict(description=128),
    schemas.SECURITIES: dict(isin=12, ticker=32, name=128, type=32, market=64),
    schemas.OPERATIONS: dict(isin=12),
    schemas.PRICES: dict(isin=12),
}

# Non-nullable columns and maximum string lengths per lookup kind.
REQUIRED_COLUMNS_BY_LOOKUP_KIND = {
    BANK: "country",
    CURRENCY: "abbreviation symbol",
    ACCOUNT_TYPE: "is_checking_account",
}
TEXT_LIMITS_BY_LOOKUP_KIND = {
    BANK: dict(name=128, country=64),
    CURRENCY: dict(name=16, abbreviation=4, symbol=4),
    ACCOUNT_TYPE: dict(name=45),
    CATEGORY: dict(name=64),
    PAYMENT_METHOD: dict(name=64),
}
MAX_PATTERN_LENGTH = 128


def build_integrity_rules() -> list[AuditRule]:
    """Build the unique, not-null, length, domain and foreign key rules a database would enforce."""
    lookups = schemas.LOOKUPS
    operations = schemas.OPERATIONS
    account_id_check = check_foreign_key(schemas.ACCOUNTS, account_id="id")
    invalid_pattern_sql = (
        f"exists(memo_patterns, it -> it IS NULL OR length(it) > {MAX_PATTERN_LENGTH})"
    )
    invalid_payment_sql = (
        "exists(early_payments, it -> it.date IS NULL OR it.amount IS NULL)"
    )
    return [
        *_SHARED_RULES,
        *(
            AuditRule(f"{table.name}_key", table, check_unique(*table.key))
            for table in schemas.CORE_TABLES
        ),
        *(
            AuditRule(f"{table.name}_required", table, check_not_null(columns))
            for table, columns in REQUIRED_COLUMNS.items()
        ),
        *(
            AuditRule(f"{table.name}_length", table, check_max_length(**limits))
            for table, limits in TEXT_LIMITS.items()
        ),
        *(
            AuditRule(
                f"{kind}_required",
                lookups,
                check_lookup_kind(kind, check_not_null(columns)),
            )
            for kind, columns in REQUIRED_COLUMNS_BY_LOOKUP_KIND.items()
        ),
        *(
            AuditRule(
                f"{kind}_length",
                lookups,
                check_lookup_kind(kind, check_max_length(**limits)),
            )
            for kind, limits in TEXT_LIMITS_BY_LOOKUP_KIND.items()
        ),
        *(
            AuditRule(f"{table.name}_account", table, account_id_check)
            for table in (schemas.BALANCES, schemas.TRANSACTIONS, operations)
        ),
        AuditRule(
            "method_repeated",
            lookups,
            check_lookup_kind(PAYMENT_METHOD, check_unique("folded_name")),
        ),
        AuditRule(
            "method_pattern",
            lookups,
            check_lookup_kind(PAYMENT_METHOD, check_condition(invalid_pattern_sql)),
        ),
        AuditRule(
            "early_payment_required",
            schemas.LOANS,
            check_condition(invalid_payment_sql),
        ),
        AuditRule(
            "balance_repeated", schemas.BALANCES, check_unique("account_id", "date")
        ),
        AuditRule("price_repeated", schemas.PRICES, check_unique("isin", "date")),
        AuditRule("price_security", schemas.PRICES, _SECURITY_FK_CHECK),
        AuditRule(
            "category_parent", schemas.LOOKUPS, check_lookup_ids(parent_id=CATEGORY)
        ),
        AuditRule(
            "rule_category",
            schemas.CATEGORY_RULES,
            check_lookup_ids(category_id=CATEGORY),
        ),
        AuditRule(
            "loan_currency", schemas.LOANS, check_lookup_ids(currency_id=CURRENCY)
        ),
        AuditRule(
            "security_currency",
            schemas.SECURITIES,
            check_foreign_key(
                schemas.LOOKUPS, f"kind = '{CURRENCY}'", currency_id="id"
            ),
        ),
    ]


def find_violations(rules: Sequence[AuditRule], read_table: TableReader) -> DataFrame:
    """Return the rule name, table name and ``row_id`` of every violation."""
    violation_dfs = [
        rule.check(read_table(rule.table), read_table).selectExpr(
            f"'{rule.name}' AS rule",
            f"'{rule.table.name}' AS table_name",
            f"STRING({rule.table.key[-1]}) AS row_id",
        )
        for rule in rules
    ]
    return reduce(DataFrame.union, violation_dfs)


def summarize_violations(
    rules: Sequence[AuditRule], violations: DataFrame, read_table: TableReader
) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` per rule, including rules that pass."""
    row_count_dfs = [
        read_table(table)
        .agg(expr("count(*) AS checked"))
        .withColumn(
            "rule", explode(lit([rule.name for rule in rules if rule.table is table]))
        )
        for table in dict.fromkeys(rule.table for rule in rules)
    ]
    violation_counts = violations.groupBy("rule").agg(expr("count(*) AS violations"))
    return (
        reduce(DataFrame.union, row_count_dfs)
        .join(violation_counts, "rule", "left")
        .fillna({"violations": 0})
    )

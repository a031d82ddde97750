"""Validate parsed files against the store's types, length limits and required fields.

Each file is validated within its own row and gets a ``violations`` array. Only files with no
violations are loaded, so an invalid file is skipped entirely without failing the load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from ledgerflow.operators.trades import price_trades
from ledgerflow.sources.broker import DEFAULT_SEPARATOR, parse_exports
from ledgerflow.sources.ofx import parse_statements

UNREADABLE = "unreadable"


def _count_violations_sql(array_column: str, violation_condition: str) -> str:
    return f"size(filter({array_column}, it -> {violation_condition}))"


# Map each rule name to a SQL expression that counts its violations in a file.
STATEMENT_RULES = {
    "bad_statement": _count_violations_sql(
        "statements",
        "server_date IS NULL OR it.bank_id IS NULL OR it.account_id IS NULL OR it.balance IS NULL "
        "OR (length(it.account_type) <= 45 AND length(it.currency) <= 4) IS NOT TRUE",
    ),
    "bad_id": _count_violations_sql("transactions", "it.transaction_id IS NULL"),
    "bad_date": _count_violations_sql("transactions", "it.date IS NULL"),
    "bad_amount": _count_violations_sql("transactions", "it.amount IS NULL"),
    "too_long": _count_violations_sql(
        "transactions", "length(it.payee) > 256 OR length(it.memo) > 256"
    ),
}
EXPORT_RULES = {
    "no_account": "INT(account_id IS NULL)",
    "bad_date": _count_violations_sql("trades", "it.date IS NULL"),
    "bad_label": _count_violations_sql("trades", "it.operation_type IS NULL"),
    "bad_quantity": _count_violations_sql(
        "trades", "it.quantity IS NULL OR it.quantity = 0"
    ),
    "bad_amount": _count_violations_sql("trades", "it.gross_amount IS NULL"),
    "bad_security": _count_violations_sql(
        "trades", "length(it.isin) > 12 OR it.name IS NULL OR length(it.name) > 128"
    ),
}


def _with_violations(
    parsed_files: DataFrame, is_readable_sql: str, rules: Mapping[str, str]
) -> DataFrame:
    def build_result_sql(rule: str, count_sql: str) -> str:
        return f"named_struct('rule', '{rule}', 'violations', BIGINT({count_sql}))"

    results_sql = ", ".join(
        build_result_sql(rule, rules[rule]) for rule in sorted(rules)
    )
    violations_sql = f"filter(array({results_sql}), tally -> tally.violations > 0)"
    return parsed_files.withColumn(
        "violations",
        expr(
            f"IF({is_readable_sql}, {violations_sql}, array({build_result_sql(UNREADABLE, '1')}))"
        ),
    )


def validate_statements(files: DataFrame) -> DataFrame:
    """Parse the OFX files in ``files`` and add their ``violations``, sorted by rule name."""
    is_readable_sql = "complete AND size(statements) > 0"
    return _with_violations(parse_statements(files), is_readable_sql, STATEMENT_RULES)


def validate_exports(files: DataFrame, separator: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Parse and price the CSV files in ``files`` and add ``violations``, sorted by rule name."""
    priced_exports = price_trades(parse_exports(files, separator))
    with_line_count = priced_exports.withColumn("line_count", size("lines")).drop(
        "lines"
    )
    return _with_violations(with_line_count, "complete", EXPORT_RULES)


def filter_valid_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that have no violations.

    Materialize ``validated_files`` first, or Spark will repeat the parsing inside this filter.
    """
    return validated_files.filter("size(violations) = 0")


def explode_violations(validated_files: DataFrame) -> DataFrame:
    """Return one row per file and violated rule."""
    exploded = validated_files.selectExpr(
        "file_id", "owner_id", "file_name", "digest", "inline_outer(violations)"
    )
    return exploded.filter("rule IS NOT NULL")

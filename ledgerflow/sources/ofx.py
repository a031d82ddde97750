"""Parser for OFX bank statements, in either SGML (unclosed leaf tags) or XML format.

Each file is kept in a single row and parsed into arrays of statements and transactions, so parsing
and validation need no shuffle. Malformed values become null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
)

from ledgerflow.functions.dates import parse_compact_date
from ledgerflow.operators.relational import ensure_parallelism
from ledgerflow.schemas import MONEY
from ledgerflow.sources.inbox import STATEMENT_KIND, filter_by_kind

# Replace "&amp;" last to avoid double unescaping.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}


def _blocks(text: Column, tag: str) -> Column:
    """Extract closed ``tag`` blocks, stopping at an unclosed one to keep matching linear-time."""
    return array_remove(
        regexp_extract_all(text, lit(f"(?s)<{tag}>(?:(.*?</{tag}>)|.*)")), ""
    )


def _extract_field(block: Column, tag: str, pattern: str = r"[^<]*[^<\s]") -> Column:
    """Extract the trimmed value of the first ``tag``; empty if it does not match ``pattern``."""
    return regexp_extract(block, rf"(?U)<{tag}>\s*+(?:({pattern})\s*+(?![^<]))?", 1)


def _extract_text(block: Column, tag: str) -> Column:
    text = _extract_field(block, tag)
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return get(array_remove(array(text), ""), 0)


def _number(block: Column, tag: str) -> Column:
    return _extract_field(block, tag, "[0-9]+").try_cast("bigint")


def _extract_amount(block: Column, tag: str) -> Column:
    raw_amount = _extract_field(block, tag, "[+-]?[0-9]+(?:[.,][0-9]+)?")
    return replace(raw_amount, lit(","), lit(".")).try_cast(MONEY)


def _parse_statement(block: Column) -> Column:
    return struct(
        _number(block, "BANKID").alias("bank_id"),
        _number(block, "ACCTID").alias("account_id"),
        _extract_text(block, "ACCTTYPE").alias("account_type"),
        _extract_text(block, "CURDEF").alias("currency"),
        _extract_amount(get(_blocks(block, "LEDGERBAL"), 0), "BALAMT").alias("balance"),
    )


def _parse_transaction(block: Column, account_id: Column) -> Column:
    return struct(
        account_id.alias("account_id"),
        _number(block, "FITID").alias("transaction_id"),
        parse_compact_date(_extract_field(block, "DTPOSTED")).alias("date"),
        _extract_amount(block, "TRNAMT").alias("amount"),
        _extract_text(block, "NAME").alias("payee"),
        _extract_text(block, "MEMO").alias("memo"),
    )


def _parse_transactions(statement_blocks: Column) -> Column:
    """Parse all transactions in file order, extracting the account id once per statement."""
    accounts = transform(
        statement_blocks,
        lambda block: struct(
            _number(block, "ACCTID").alias("id"),
            _blocks(block, "STMTTRN").alias("entries"),
        ),
    )
    transactions_by_account = transform(
        accounts,
        lambda account: transform(
            account["entries"], lambda entry: _parse_transaction(entry, account["id"])
        ),
    )
    return flatten(transactions_by_account)


def parse_statements(files_df: DataFrame) -> DataFrame:
    """Parse each OFX file into one row, replacing ``content`` with its statements and transactions.

    ``complete`` indicates whether the file contains its closing tag. ``server_date`` is the date
    the bank generated the file, and is the as-of date for the balances in ``statements``.
    """
    content = col("content")
    blocks_df = ensure_parallelism(
        filter_by_kind(files_df, STATEMENT_KIND)
    ).withColumns(
        {
            "complete": content.contains("</OFX>").eqNullSafe(True),
            "server_date": parse_compact_date(_extract_field(content, "DTSERVER")),
            "_blocks": _blocks(coalesce(content, lit("")), "STMTRS"),
        }
    )
    blocks = col("_blocks")
    return blocks_df.withColumns(
        {
            "statements": transform(blocks, _parse_statement),
            "transactions": _parse_transactions(blocks),
        }
    ).drop("content", "_blocks")


def _explode_with_position(
    parsed_df: DataFrame, array_column: str, *extra_columns: str
) -> DataFrame:
    exploded_df = parsed_df.selectExpr(
        "*", f"posexplode_outer({array_column}) AS (_index, _entry)"
    )
    return exploded_df.filter("_index IS NOT NULL").selectExpr(
        "file_id", "_index + 1 AS position", "owner_id", "_entry.*", *extra_columns
    )


def explode_statements(parsed_df: DataFrame) -> DataFrame:
    """Return one row per statement, with its account and closing balance as of the file's date."""
    return _explode_with_position(parsed_df, "statements", "server_date AS date")


def explode_transactions(parsed_df: DataFrame) -> DataFrame:
    """Return one row per transaction, with its signed amount and 1-based position in the file."""
    return _explode_with_position(parsed_df, "transactions")

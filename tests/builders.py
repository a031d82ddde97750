"""Builders for small test inputs. All names, numbers and files are synthetic."""

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow import schemas

TODAY = date(2025, 6, 20)
NOON = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
EXPORT_HEADER = "Date;Opération;Valeur;ISIN;Quantité;Montant Net;Frais"

day = date.fromisoformat

# Defaults for columns that a test omits; all other columns are null.
_COMMON_DEFAULTS = dict(
    owner_id=1, account_id=1, is_expense=True, currency_id=11, isin="XX1"
)
_COMMON_DEFAULTS |= dict(received_at=NOON, fetched_at=NOON, imported_at=NOON)
_TABLE_DEFAULTS = {
    schemas.INBOX_FILES: dict(folder="to_process"),
    schemas.ACCOUNTS: dict(name="Undefined", account_type_id=21),
    schemas.TRANSACTIONS: dict(
        date="2024-01-10", amount=10, memo="CARTE X", user_ignore_transaction=False
    ),
    schemas.PLANS: dict(due_day=5, frequency="monthly"),
    schemas.LOANS: dict(description="Loan", is_flat_rate=True, early_payments=[]),
    schemas.SECURITIES: dict(ticker="AAA", name="Fund", type="ETF"),
    schemas.OPERATIONS: dict(
        operation_type="purchase", net_amount=0, gross_amount=0, net_unit_price=0
    ),
}

WITHDRAWALS, UNCATEGORIZED, TRANSFERS, FOOD, GROCERIES, TRAVEL = range(101, 107)
CARD, CASH = 41, 42
LOOKUPS = [
    dict(id=11, kind="currency", name="Euro", abbreviation="EUR", symbol="€"),
    dict(id=21, kind="account_type", name="CHECKING", is_checking_account=True),
    dict(id=22, kind="account_type", name="SAVINGS", is_checking_account=False),
    dict(id=CARD, kind="payment_method", name="CARTE", memo_patterns=["CARTE %"]),
    dict(id=CASH, kind="payment_method", name="RETRAIT", memo_patterns=["RETRAIT%"]),
    dict(id=WITHDRAWALS, kind="category", name="Retrait"),
    dict(id=UNCATEGORIZED, kind="category", name="Non catégorisé"),
    dict(id=TRANSFERS, kind="category", name="Virements internes"),
    dict(id=FOOD, kind="category", name="Food"),
    dict(id=GROCERIES, kind="category", name="Groceries", parent_id=FOOD),
    dict(id=TRAVEL, kind="category", name="Travel"),
]


def _coerce_value(value, kind):
    if value is None:
        return None
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_date(kind) and isinstance(value, str):
        return day(value)
    if pa.types.is_list(kind):
        return [_coerce_value(item, kind.value_type) for item in value]
    if pa.types.is_struct(kind):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in kind
        }
    return value


def build_arrow_table(table, rows):
    """Build an Arrow table with ``table``'s schema. Ids start at 1; dates may be ISO strings."""
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    rows_with_defaults = [
        {
            schema.names[0]: row_id,
            **_COMMON_DEFAULTS,
            **_TABLE_DEFAULTS.get(table, {}),
            **row,
        }
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows_with_defaults], schema
    )


def frame(spark, table, *rows):
    return spark.createDataFrame(build_arrow_table(table, rows), table.ddl)


def write_tables(output_dir, tables):
    for table, rows in tables.items():
        pq.write_table(
            build_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def drop(root, name, content, arrival=0):
    """Write an inbox file with an mtime of ``arrival`` seconds after a fixed time in 2023."""
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (1_700_000_000 + arrival,) * 2)


def ofx_tags(closed=False, **fields):
    return "".join(
        f"<{tag}>{value}" + (f"</{tag}>" if closed else "\n")
        for tag, value in fields.items()
        if value is not None
    )


def entry(
    fitid, amount="-5.00", posted="20240305", name="SHOP", memo="CARTE X", closed=False
):
    fields = ofx_tags(
        closed, DTPOSTED=posted, TRNAMT=amount, FITID=fitid, NAME=name, MEMO=memo
    )
    return f"<STMTTRN>{fields}</STMTTRN>"


def ofx_statement(
    *entries, account=111, bank=10001, kind="CHECKING", currency="EUR", balance="100.00"
):
    return (
        f"<STMTRS>{ofx_tags(CURDEF=currency, BANKID=bank, ACCTID=account, ACCTTYPE=kind)}"
        f"<BANKTRANLIST>{''.join(entries)}</BANKTRANLIST><AVAILBAL><BALAMT>1.23</AVAILBAL>"
        f"<LEDGERBAL>{ofx_tags(BALAMT=balance)}</LEDGERBAL></STMTRS>"
    )


def ofx(*statements, served="20240320120000"):
    body = f"<SONRS>{ofx_tags(DTSERVER=served)}</SONRS>{''.join(statements)}"
    return f"OFXHEADER:100\n\n<OFX>{body}</OFX>"


def trade_line(
    isin="XX1", name="Fund", quantity=10, trade_date="2024-01-02", label="ACHAT"
):
    return f"{trade_date};{label};{name};{isin};{quantity};-1 005,00 €;5,00 €"


def export(*lines, account="22222222222", header=EXPORT_HEADER, newline="\n"):
    return newline.join(["Relevé", "", f"Compte {account}", "-", header, *lines, ""])


def answer(ticker, closes, **columns):
    """Build a quote provider response whose five series all use ``closes`` (date to value)."""
    series_names = ("Open", "Close", "High", "Low", "Volume")
    series = [
        dict(name=f"{name}_{ticker}", points=list(closes.values()))
        for name in series_names
    ]
    return dict(ticker=ticker, dates=list(closes), series=series, **columns)

"""Parse broker export lines into typed, priced operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from ledgerflow.functions.dates import parse_day
from ledgerflow.schemas import MONEY, PRICE
from ledgerflow.sources.broker import explode_lines

# Keywords that identify the operation type in a broker label. Purchase takes precedence over sale.
PURCHASE_KEYWORD = "ACHAT"
SALE_KEYWORD = "VENTE"


def operation_type(label: Column) -> Column:
    """Classify a label as ``purchase``, ``sale`` or, for any other non-null label, ``tax``."""
    upper_label = upper(label)
    return (
        when(upper_label.contains(PURCHASE_KEYWORD), "purchase")
        .when(upper_label.contains(SALE_KEYWORD), "sale")
        .when(label.isNotNull(), "tax")
    )


def parse_unsigned_amount(text: Column) -> Column:
    """Parse the first number in a string such as ``-1 005,00 EUR``, ignoring sign and currency."""
    digits = regexp_extract(
        regexp_replace(text, r"(?U)\s", ""), "[0-9]+(?:[.,][0-9]+)?", 0
    )
    return replace(digits, lit(","), lit(".")).try_cast("decimal(38,29)")


def _parse_trade_line(line: Column) -> Column:
    quantity = regexp_extract(line["quantity_text"], r"^[+-]?[0-9]+\z", 0)
    fees = parse_unsigned_amount(coalesce(line["fees_text"], lit("0")))
    return struct(
        line["line"].alias("line"),
        line["name"].alias("name"),
        parse_day(line["date_text"]).alias("date"),
        line["isin"].alias("isin"),
        operation_type(line["label"]).alias("operation_type"),
        quantity.try_cast("int").alias("quantity"),
        bround(parse_unsigned_amount(line["net_text"]), 4)
        .try_cast(PRICE)
        .alias("net_amount"),
        bround(fees, 2).try_cast(MONEY).alias("fees"),
    )


def _with_trade_prices(trade: Column) -> Column:
    net, fees = trade["net_amount"], trade["fees"]
    before_fees = when(trade["operation_type"] == "sale", net + fees).otherwise(
        net - fees
    )
    gross = before_fees.try_cast(PRICE)

    def unit_price(amount: Column) -> Column:
        return bround(try_divide(amount, trade["quantity"]), 4).try_cast(PRICE)

    return (
        trade.withField("gross_amount", gross)
        .withField("net_unit_price", unit_price(net))
        .withField("gross_unit_price", unit_price(gross))
    )


def price_trades(exports: DataFrame) -> DataFrame:
    """Add a ``trades`` array to each parsed export by parsing and pricing lines with an ISIN."""
    trade_lines = expr("filter(lines, line -> line.isin IS NOT NULL)")
    return exports.withColumn(
        "trades",
        transform(transform(trade_lines, _parse_trade_line), _with_trade_prices),
    )


def explode_trades(exports: DataFrame) -> DataFrame:
    """Explode priced exports to one row per trade, keeping the file's security ``name``."""
    return explode_lines(exports, "trades")

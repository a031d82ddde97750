"""Account positions and cost basis over time, derived from trades alone.

Trades are aggregated by day first, so each window partition has only one row per trading day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, lead, lit, when

from ledgerflow.functions.numbers import precise_quotient, signed_quantity
from ledgerflow.operators.relational import skew_join
from ledgerflow.schemas import VALUATION

HOLDING_KEY = ["owner_id", "account_id", "isin"]

_COST_BASIS_KEY = ["owner_id", "isin", "date"]


def filter_trades(operations: DataFrame) -> DataFrame:
    """Return purchases and sales, excluding tax operations."""
    return operations.filter("operation_type IN ('purchase', 'sale')")


def compute_running_positions(operations: DataFrame) -> DataFrame:
    """Compute each holding's quantity change and running ``total_quantity`` per trading day."""
    running_window = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    return (
        filter_trades(operations)
        .groupBy(*HOLDING_KEY, "date")
        .agg(F.sum(signed_quantity()).alias("quantity_change"))
        .withColumn("total_quantity", F.sum("quantity_change").over(running_window))
    )


def compute_purchase_totals(operations: DataFrame) -> DataFrame:
    """Compute cumulative ``bought`` and ``spent`` per household, security and trading day.

    The average cost is ``spent / bought``. It covers all of the household's accounts, includes
    fees, and is never reset by a sale. Both totals are kept so that derived amounts are exact.
    """
    purchased_quantity = expr("IF(operation_type = 'purchase', quantity, 0)")
    running_window = Window.partitionBy("owner_id", "isin").orderBy("date")
    return (
        filter_trades(operations)
        .groupBy(*_COST_BASIS_KEY)
        .agg(
            F.sum(purchased_quantity).alias("bought"),
            F.sum(purchased_quantity * col("net_unit_price")).alias("spent"),
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("bought", "spent")}
        )
    )


def with_cost_basis(df: DataFrame, operations: DataFrame) -> DataFrame:
    """Add the purchase totals and the average ``unit_cost_price`` as of each row's ``date``."""
    joined = skew_join(df, compute_purchase_totals(operations), _COST_BASIS_KEY, "left")
    return joined.withColumn(
        "unit_cost_price", expr("try_divide(DOUBLE(spent), bought)")
    )


def cost_basis(quantity: Column) -> Column:
    """Return the cost of ``quantity`` units at average cost, precise enough to round correctly."""
    return precise_quotient(quantity * col("spent"), col("bought"))


def compute_position_changes(operations: DataFrame) -> DataFrame:
    """Compute the quantity held and the average cost at the end of each trading day."""
    return with_cost_basis(compute_running_positions(operations), operations).select(
        *HOLDING_KEY, "date", "quantity_change", "total_quantity", "unit_cost_price"
    )


def build_constant_quantity_periods(operations: DataFrame, as_of: date) -> DataFrame:
    """Build the periods of constant, positive quantity, from ``date`` through ``valid_to``.

    The day a position is closed is still included, at the previous quantity.
    """
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    next_trade_date = lead("date").over(holding_window)
    is_closed_next = lead("total_quantity").over(holding_window) == 0
    period_end = when(is_closed_next, next_trade_date).otherwise(
        date_sub(next_trade_date, 1)
    )
    return (
        compute_running_positions(operations.filter(col("date") <= as_of))
        .withColumn("valid_to", coalesce(period_end, lit(as_of)))
        .filter("total_quantity > 0")
        .drop("quantity_change")
    )


def build_holding_intervals(operations: DataFrame, as_of: date) -> DataFrame:
    """Build the periods of constant quantity, each with the average cost on its start date."""
    return with_cost_basis(
        build_constant_quantity_periods(operations, as_of), operations
    ).selectExpr(
        *HOLDING_KEY,
        "date AS valid_from",
        "valid_to",
        "total_quantity",
        "unit_cost_price",
    )


def realized_gains(operations: DataFrame) -> DataFrame:
    """Compute yearly realized gains using the average cost method, with fees and taxes paid."""
    is_sale = col("operation_type") == "sale"
    return (
        with_cost_basis(operations, operations)
        .withColumns(
            {
                "is_sale": is_sale,
                "cost": when(is_sale, cost_basis(col("quantity")).cast(VALUATION)),
            }
        )
        .groupBy("owner_id", "isin", expr("year(date) AS year"))
        .agg(
            expr("sum(IF(is_sale, quantity, 0)) AS quantity_sold"),
            expr("sum(IF(is_sale, net_amount, 0))::decimal(28,4) AS proceeds"),
            expr("sum(coalesce(net_amount - cost, 0))::decimal(28,4) AS realized_gain"),
            expr("count_if(is_sale AND cost IS NULL) AS uncosted_sales"),
            expr("sum(coalesce(fees, 0))::decimal(24,2) AS fees"),
            expr(
                "sum(IF(operation_type = 'tax', net_amount, 0))::decimal(28,4) AS taxes"
            ),
        )
    )

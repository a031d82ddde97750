"""Household-level metrics: savings, net worth, debt service and cash projections.

Amounts are summed without currency conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgerflow.conventions import TRANSFER_CATEGORIES
from ledgerflow.functions.dates import month_end_after, calendar_months_between
from ledgerflow.functions.numbers import rounded_ratio, ticks
from ledgerflow.functions.text import is_any_of
from ledgerflow.operators.balances import get_latest_balances
from ledgerflow.operators.loans import aggregate_monthly_total
from ledgerflow.operators.lookups import ACCOUNT_TYPE, CATEGORY, entries
from ledgerflow.operators.ranks import with_cumulative_counts
from ledgerflow.operators.recurring import months_per_occurrence
from ledgerflow.operators.relational import prevent_broadcast, skew_join
from ledgerflow.schemas import NET_WORTH, VALUATION
from ledgerflow.session import materialize

NET_WORTH_MONTHS = 15

# Ratios have eight decimal places, so a band of this width holds at most 100,000 distinct values.
_RATIO_BAND_WIDTH = 0.001

_OWNER_MONTH_KEY = ["owner_id", "month_last_day"]


def compute_savings_rate(
    spending: DataFrame, accounts: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute each household's monthly income, expenses and savings rate from checking accounts.

    Transfer and savings categories are excluded. If a month has no income or no expense rows,
    that total and all columns derived from it are null.
    """
    checking_types = entries(lookups, ACCOUNT_TYPE).filter("is_checking_account")
    checking_accounts = accounts.join(
        checking_types.selectExpr("id AS account_type_id"), "account_type_id", "semi"
    ).selectExpr("id AS account_id")
    included_categories = entries(lookups, CATEGORY).filter(
        ~is_any_of("name", *TRANSFER_CATEGORIES)
    )
    return (
        spending.join(checking_accounts, "account_id", "semi")
        .join(
            included_categories.selectExpr("id AS parent_category_id"),
            "parent_category_id",
            "semi",
        )
        .groupBy(*_OWNER_MONTH_KEY)
        .agg(
            expr("sum(IF(is_expense, NULL, amount))::decimal(24,2) AS credit_value"),
            expr("sum(IF(is_expense, amount, NULL))::decimal(24,2) AS expense_value"),
        )
        .selectExpr(
            "*",
            "(credit_value - expense_value)::decimal(24,2) AS saving_value",
            "try_divide(DOUBLE(saving_value), DOUBLE(credit_value)) AS saving_rate",
        )
    )


def compute_gross_assets(balance_history: DataFrame) -> DataFrame:
    """Sum month-end account values per household."""
    total = F.sum("value").cast(VALUATION)
    return balance_history.groupBy(*_OWNER_MONTH_KEY).agg(
        total.alias("gross_asset_value")
    )


def filter_trailing_months(
    df: DataFrame,
    as_of: date,
    months: int = NET_WORTH_MONTHS,
    day: str = "month_last_day",
) -> DataFrame:
    """Keep rows whose ``day`` is in the trailing ``months`` months up to ``as_of``, or later."""
    return df.filter(col(day) > month_end_after(lit(as_of), -months))


def net_worth(
    balance_history: DataFrame,
    loan_schedule: DataFrame,
    savings: DataFrame,
    as_of: date,
    months: int = NET_WORTH_MONTHS,
) -> DataFrame:
    """Compute assets, debt, net worth and savings for each recent month of the balance history."""
    debt = aggregate_monthly_total(loan_schedule, "closing")
    return NET_WORTH.conform(
        filter_trailing_months(compute_gross_assets(balance_history), as_of, months)
        .join(debt, _OWNER_MONTH_KEY, "left")
        .join(savings, _OWNER_MONTH_KEY, "left")
        .selectExpr(
            "*",
            "trunc(month_last_day, 'month') AS month_first_day",
            "coalesce(total, 0) AS loaned_amount",
            "round(gross_asset_value - loaned_amount, 2) AS net_asset_value",
        )
    )


def compute_debt_service_ratio(savings: DataFrame, repayments: DataFrame) -> DataFrame:
    """Compute each household's instalment-to-income ratio and its percentile within the month."""
    ratio = rounded_ratio(ticks("total"), ticks("credit_value"), 8)
    debt_service = materialize(
        savings.join(
            aggregate_monthly_total(repayments, "due"), _OWNER_MONTH_KEY
        ).select(
            *_OWNER_MONTH_KEY,
            "loans",
            expr("DOUBLE(total) AS instalments"),
            "credit_value",
            when(col("credit_value") > 0, ratio).alias("ratio"),
        )
    )
    histogram = (
        debt_service.filter("ratio IS NOT NULL")
        .groupBy("month_last_day", "ratio")
        .count()
    )
    percentiles = with_cumulative_counts(
        histogram, ["month_last_day"], "ratio", _RATIO_BAND_WIDTH
    ).selectExpr("month_last_day", "ratio", "at_most / total AS percentile")
    ranked = skew_join(debt_service, percentiles, ["month_last_day", "ratio"], "left")
    return ranked.select(*debt_service.columns, "percentile")


def cash_projection(
    balances: DataFrame,
    plans: DataFrame,
    repayments: DataFrame,
    as_of: date,
    months: int = 12,
) -> DataFrame:
    """Project each household's month-end cash, assuming its plans and loans run as scheduled."""

    def explode_future_months(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", f"explode(sequence(1, {months})) AS ahead")
        return exploded.withColumn(
            "month_last_day", month_end_after(lit(as_of), col("ahead"))
        )

    months_since_start = calendar_months_between("start_date", "month_last_day")
    planned_flows = (
        plans.withColumn("step", months_per_occurrence())
        .transform(explode_future_months)
        .filter((months_since_start >= 0) & (months_since_start % col("step") == 0))
        .filter("end_date IS NULL OR month_last_day <= last_day(end_date)")
        .groupBy(*_OWNER_MONTH_KEY)
        .agg(expr("sum(IF(is_expense, -amount, amount)) AS planned"))
    )
    cumulative_window = Window.partitionBy("owner_id").orderBy("month_last_day")
    return (
        get_latest_balances(balances)
        .groupBy("owner_id")
        .agg(expr("sum(snapshot_value)::decimal(24,2) AS starting_cash"))
        .transform(explode_future_months)
        .join(prevent_broadcast(planned_flows), _OWNER_MONTH_KEY, "left")
        .join(aggregate_monthly_total(repayments, "due"), _OWNER_MONTH_KEY, "left")
        .fillna(0, ["planned", "total"])
        .withColumn("change", F.sum(expr("planned - total")).over(cumulative_window))
        .selectExpr(
            *_OWNER_MONTH_KEY,
            "starting_cash",
            "planned::decimal(24,2) AS planned_flow",
            "DOUBLE(total) AS loan_due",
            "DOUBLE(starting_cash + change) AS projected_cash",
        )
    )

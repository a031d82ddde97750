"""Time-series trends and category rollups of the monthly spending report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    try_divide,
)

from ledgerflow.functions.dates import month_end_after, calendar_months_between
from ledgerflow.operators.lookups import get_category_ancestors
from ledgerflow.operators.relational import skew_join
from ledgerflow.schemas import MONEY_TOTAL


def compute_category_trend(spending: DataFrame) -> DataFrame:
    """Compute monthly expenses per parent category, with changes, moving average and budget share.

    Months without spending are filled with zero. The windows run over a household's monthly
    totals, so partition size is bounded by categories times months, regardless of transaction
    volume.
    """
    key = ["owner_id", "parent_category_id"]
    monthly_totals = (
        spending.filter("is_expense")
        .groupBy(*key, "month_last_day")
        .agg(F.sum("amount").alias("spent"))
    )
    category_window = Window.partitionBy(*key).orderBy("month_last_day")
    end_month_exclusive = add_months(
        F.max("month_last_day").over(Window.partitionBy("owner_id")), 1
    )
    next_month = coalesce(lead("month_last_day").over(category_window), "after_last")
    gap_filled = (
        monthly_totals.withColumn("after_last", end_month_exclusive)
        .withColumn(
            "quiet_months", calendar_months_between("month_last_day", next_month) - 1
        )
        .selectExpr("*", "explode(sequence(0, quiet_months)) AS offset")
        .select(
            *key,
            month_end_after("month_last_day", col("offset")).alias("month_last_day"),
            expr("IF(offset = 0, spent, 0)").cast(MONEY_TOTAL).alias("amount"),
        )
    )
    amount = col("amount")
    trailing_12m_window = category_window.rowsBetween(-11, 0)
    trailing_12m_total = F.sum(amount).over(trailing_12m_window).cast("double")
    month_total = F.sum(amount).over(Window.partitionBy("owner_id", "month_last_day"))
    return gap_filled.withColumns(
        {
            "month_change": (amount - lag(amount, 1).over(category_window)).cast(
                MONEY_TOTAL
            ),
            "year_change": (amount - lag(amount, 12).over(category_window)).cast(
                MONEY_TOTAL
            ),
            "average_12m": trailing_12m_total / count(amount).over(trailing_12m_window),
            "share": try_divide(amount.cast("double"), month_total.cast("double")),
        }
    )


def compute_category_rollup(spending: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute yearly totals per category, both excluding and including its descendants."""
    ancestors = get_category_ancestors(lookups)
    depths = ancestors.groupBy(expr("category_id AS ancestor_id")).agg(
        expr("INT(count(*) - 1) AS depth")
    )
    yearly_totals = spending.groupBy(
        "owner_id", expr("year(month_last_day) AS year"), "is_expense", "category_id"
    ).agg(F.sum("amount").alias("amount"))
    return (
        skew_join(yearly_totals, ancestors.join(depths, "ancestor_id"), ["category_id"])
        .groupBy("owner_id", "year", "is_expense", "ancestor_id", "depth")
        .agg(
            expr(
                "sum(IF(category_id = ancestor_id, amount, 0))::decimal(24,2) AS own_amount"
            ),
            expr("sum(amount)::decimal(24,2) AS total_amount"),
        )
        .withColumnRenamed("ancestor_id", "category_id")
    )

"""Detect internal transfers, duplicate charges and outlier expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, date_sub, expr, struct, unix_date

from ledgerflow.operators.ranks import MONEY_BAND, with_median
from ledgerflow.operators.relational import skew_join, top_n_per_key
from ledgerflow.schemas import MONEY_TOTAL
from ledgerflow.session import materialize

MAX_TRANSFER_DAYS = 3

# An outlier must exceed both thresholds, and its payee must have at least MIN_EXPENSES expenses.
MEDIAN_MULTIPLE = "1.5"
DEVIATION_MULTIPLE = "10"
MIN_EXPENSES = 8


def match_internal_transfers(transactions: DataFrame) -> DataFrame:
    """Match expenses to incomes of the same amount on another account of the same household.

    A pair must be a mutual best match, ranked by nearest date and then lowest id. On any day, only
    an account's lowest id can therefore be the best match, and only for the top two accounts: the
    second is the fallback when the other side is on the same account as the first. This limits a
    transaction to eight candidates, regardless of how many share its amount.
    """
    day_key = ["owner_id", "amount", "date"]
    first_per_account = (
        transactions.filter("amount > 0")
        .groupBy(*day_key, "is_expense", "account_id")
        .agg(F.min("id").alias("id"))
    )
    candidates = top_n_per_key(first_per_account, [*day_key, "is_expense"], ["id"], 2)
    transfer_window = (
        Window.partitionBy("owner_id", "amount")
        .orderBy(unix_date("date"))
        .rangeBetween(-MAX_TRANSFER_DAYS, MAX_TRANSFER_DAYS)
    )
    best_match_sql = """
        array_min(transform(
            filter(nearby, other -> other.is_expense <> is_expense
                AND other.account_id <> account_id
                AND IF(is_expense, other.date >= date, other.date <= date)),
            other -> struct(abs(datediff(other.date, date)) AS lag_days, other.id AS id)))
    """
    best_matches = (
        candidates.withColumn(
            "nearby",
            collect_list(struct("id", "account_id", "date", "is_expense")).over(
                transfer_window
            ),
        )
        .filter("size(nearby) > 1")
        .withColumn("preferred", expr(best_match_sql))
        .filter("preferred IS NOT NULL")
    )
    return (
        best_matches.groupBy(
            expr("IF(is_expense, id, preferred.id) AS expense_id"),
            expr("IF(is_expense, preferred.id, id) AS income_id"),
            "owner_id",
            "amount",
            "preferred.lag_days",
        )
        .agg(
            expr("max(account_id) FILTER (WHERE is_expense) AS from_account_id"),
            expr("max(account_id) FILTER (WHERE NOT is_expense) AS to_account_id"),
            expr("min(date) AS date"),
        )
        .filter("from_account_id IS NOT NULL AND to_account_id IS NOT NULL")
        .selectExpr("* EXCEPT (amount, lag_days)", "amount", "lag_days")
    )


def duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find runs of charges with the same account, payee and amount, at most one day apart."""
    charge_key = ["owner_id", "account_id", "clean_payee", "amount"]
    daily_charges = (
        transactions.filter(
            "is_expense AND NOT user_ignore_transaction AND amount > 0 AND clean_payee IS NOT NULL"
        )
        .groupBy(*charge_key, "date")
        .agg(expr("count(*) AS charges"), expr("min(id) AS first_id"))
    )
    row_number = F.row_number().over(Window.partitionBy(*charge_key).orderBy("date"))
    return (
        daily_charges.withColumn("origin", date_sub("date", row_number))
        .groupBy(*charge_key, "origin")
        .agg(
            expr("min_by(first_id, date) AS first_id"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("sum(charges) AS charges"),
        )
        .filter("charges > 1")
        .withColumn("excess_amount", expr("amount * (charges - 1)").cast(MONEY_TOTAL))
        .select(
            "first_id",
            *charge_key,
            "first_date",
            "last_date",
            "charges",
            "excess_amount",
        )
    )


def unusual_expenses(transactions: DataFrame) -> DataFrame:
    """Find high outliers per household and payee by exact median and median absolute deviation."""
    payee_key = ["owner_id", "clean_payee"]
    expenses = transactions.filter(
        "is_expense AND NOT user_ignore_transaction AND clean_payee IS NOT NULL"
    )
    histogram = expenses.groupBy(*payee_key, "amount").count()
    deviations = materialize(
        with_median(histogram, payee_key, "amount", "median_amount", MONEY_BAND)
        .filter(col("total") >= MIN_EXPENSES)
        .withColumn("distance", expr("abs(amount - median_amount)"))
        .drop("total")
    )
    outliers = with_median(
        deviations, payee_key, "distance", "deviation", MONEY_BAND
    ).filter(
        f"amount > {MEDIAN_MULTIPLE} * median_amount "
        f"AND amount > median_amount + {DEVIATION_MULTIPLE} * deviation"
    )
    return skew_join(expenses, outliers, [*payee_key, "amount"]).selectExpr(
        "id AS transaction_id",
        *payee_key,
        "date",
        "amount",
        "median_amount",
        "deviation",
    )

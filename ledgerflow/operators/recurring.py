"""Recurring bills and income: due dates, payment matching and arrears.

Transactions are aggregated by payee and day before being joined to plans. Window partitions are
therefore bounded by the days or months of one plan, regardless of its number of transactions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_format,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from ledgerflow.conventions import STATUS_PAID, STATUS_PAID_IN, STATUS_PENDING
from ledgerflow.functions.dates import month_end_after, calendar_months_between
from ledgerflow.functions.text import is_any_of
from ledgerflow.operators.ranks import MONEY_BAND, compute_median_bounds
from ledgerflow.operators.relational import (
    first_per_key,
    prevent_broadcast,
    skew_join,
    filter_by_batch_keys,
)
from ledgerflow.operators.spending import PAYEE_KEY, with_payee_key
from ledgerflow.schemas import MONEY_TOTAL, PAYMENT_HISTORY

# Per frequency: (min number of gaps between payments, min regular gap days, max regular gap days).
FREQUENCY_THRESHOLDS = {"monthly": (5, 25, 35), "yearly": (2, 350, 380)}
MIN_REGULAR_PERCENT = 70

_PAYEE_DAY_KEY = [*PAYEE_KEY, "date"]


def months_per_occurrence() -> Column:
    """Return the months between a plan's occurrences: 1 if it is monthly, otherwise 12."""
    return when(is_any_of("frequency", "monthly"), 1).otherwise(12)


def expand_plan_occurrences(
    plans: DataFrame, as_of: date, *extra_cols: str
) -> DataFrame:
    """Explode each plan into due months up to its end or ``as_of``, with the cumulative amount due.

    A partial final period is rounded up, and even a plan that has not started has one occurrence.
    """
    months = calendar_months_between("start_date", coalesce("end_date", lit(as_of)))
    return (
        plans.withColumns({"step": months_per_occurrence(), "months": months})
        .selectExpr(
            "*", "explode(sequence(0, greatest(0, INT(ceil(months / step))))) AS number"
        )
        .select(
            expr("id AS plan_id"),
            month_end_after("start_date", expr("number * step")).alias(
                "due_month_last_day"
            ),
            "owner_id",
            expr("amount AS due_amount"),
            expr("amount * (number + 1)").cast(MONEY_TOTAL).alias("total_due_amount"),
            *extra_cols,
        )
    )


def filter_to_planned_payees(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the payee key and keep transactions matching a plan's household, payee and direction."""
    return filter_by_batch_keys(
        with_payee_key(transactions, "clean_payee"), with_payee_key(plans), PAYEE_KEY
    )


def aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments by payee key and day, keeping the amount of the day's first payment."""
    return payments.groupBy(*_PAYEE_DAY_KEY).agg(
        expr("count(*) AS payments"),
        expr("sum(amount) AS day_amount"),
        expr("min_by(amount, id) AS first_amount"),
    )


def assign_plans(daily_payments: DataFrame, plans: DataFrame, as_of: date) -> DataFrame:
    """Add the matching ``plan_id`` to daily payments, dropping those that match no plan.

    A plan accepts payments until a month after its end. If several plans match, an open-ended one
    takes priority, then the one that ends first. The join is by month, and plans covering the same
    date range within a month are deduplicated by priority beforehand, so the fan-out per day is
    bounded regardless of the number of plans.
    """
    cutoff_date = coalesce(add_months("end_date", 1), lit(as_of))
    month_offsets = sequence(lit(0), calendar_months_between("start_date", cutoff_date))
    month_end = month_end_after("start_date", col("step"))
    plan_periods = (
        with_payee_key(plans)
        .filter(col("start_date") <= cutoff_date)
        .withColumn("step", explode(month_offsets))
        .groupBy(
            *PAYEE_KEY,
            month_end.alias("_month"),
            greatest("start_date", trunc(month_end, "month")).alias("_from"),
            least(cutoff_date, month_end).alias("_to"),
        )
        .agg(expr("min(struct(end_date, id)) AS _plan"))
    )
    join_keys = [*PAYEE_KEY, "_month"]
    payments_with_month = daily_payments.withColumn("_month", last_day("date"))
    joined = payments_with_month.join(prevent_broadcast(plan_periods), join_keys)
    # Including the month in the window keys reuses the join's partitioning and avoids a shuffle.
    candidates = joined.filter("date BETWEEN _from AND _to")
    best_matches = first_per_key(candidates, [*join_keys, "date"], ["_plan"])
    return best_matches.select(*daily_payments.columns, expr("_plan.id AS plan_id"))


def with_cumulative_paid(plan_payments: DataFrame) -> DataFrame:
    """Add each plan's running ``total_paid_amount`` to its daily payments."""
    running_total = F.sum("day_amount").over(
        Window.partitionBy("plan_id").orderBy("date")
    )
    return plan_payments.withColumn(
        "total_paid_amount", running_total.cast(MONEY_TOTAL)
    )


def compute_daily_plan_payments(
    plans: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the amount paid per plan and day, with the running total."""
    daily_payments = aggregate_daily_payments(
        filter_to_planned_payees(transactions, plans)
    )
    return with_cumulative_paid(assign_plans(daily_payments, plans, as_of))


def match_plan_payments(
    plans: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Match transactions to the plans they pay. Same-day payments share one running total."""
    payments = filter_to_planned_payees(transactions, plans)
    daily_payments = with_cumulative_paid(
        assign_plans(aggregate_daily_payments(payments), plans, as_of)
    )
    return skew_join(payments, daily_payments, _PAYEE_DAY_KEY).selectExpr(
        "id AS transaction_id",
        "plan_id",
        "owner_id",
        "date",
        "amount AS paid_amount",
        "total_paid_amount",
    )


def match_dues_to_payments(dues: DataFrame, daily_payments: DataFrame) -> DataFrame:
    """Match each occurrence to the first ``payment`` whose running total covers its total due.

    This is an as-of join on cumulative amount. Dues and payments are unioned and sorted by total
    descending, so an occurrence's window frame holds exactly the payments that cover it.
    ``plan_paid`` is the sum of all the plan's payments.
    """
    payments = daily_payments.selectExpr(
        "plan_id",
        "total_paid_amount AS level",
        "day_amount",
        "struct(date, first_amount, total_paid_amount) AS payment",
    )
    dues_and_payments = dues.withColumn("level", col("total_due_amount")).unionByName(
        payments, allowMissingColumns=True
    )
    descending_window = Window.partitionBy("plan_id").orderBy(desc("level"))
    plan_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        dues_and_payments.withColumns(
            {
                "payment": F.min("payment").over(descending_window),
                "plan_paid": F.sum("day_amount").over(plan_window),
            }
        )
        .filter("due_month_last_day IS NOT NULL")
        .drop("level", "day_amount")
    )


def payment_status() -> Column:
    """Return an occurrence's status: pending, paid in its due month, or paid in another month."""
    paid_month = col("paid_month_last_day")
    return (
        when(paid_month.isNull(), STATUS_PENDING)
        .when(paid_month == col("due_month_last_day"), STATUS_PAID)
        .otherwise(concat(lit(STATUS_PAID_IN), date_format(paid_month, "MM/yyyy")))
    )


def payment_history(
    plans: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return every plan occurrence with its status and the payment that settled it."""
    # Repartition by plan id before the explode, to co-partition occurrences with their payments.
    dues = expand_plan_occurrences(
        plans.repartition("id"), as_of, "is_expense", "payee"
    )
    matched_dues = match_dues_to_payments(
        dues, compute_daily_plan_payments(plans, transactions, as_of)
    ).selectExpr(
        "*",
        "payment.first_amount AS paid_amount",
        "payment.total_paid_amount",
        "last_day(payment.date) AS paid_month_last_day",
    )
    return PAYMENT_HISTORY.conform(matched_dues.withColumn("status", payment_status()))


def compute_plan_arrears(
    plans: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return the plans with overdue occurrences and the amount outstanding on each."""
    dues = expand_plan_occurrences(plans, as_of, "is_expense", "payee", "due_day")
    due_date = expr(
        "date_add(trunc(due_month_last_day, 'month'), "
        "least(greatest(due_day, 1), day(due_month_last_day)) - 1)"
    )
    as_of_date = lit(as_of)
    outstanding = expr(
        "max_by(total_due_amount - coalesce(plan_paid, 0), due_month_last_day)"
    )
    return (
        match_dues_to_payments(
            dues, compute_daily_plan_payments(plans, transactions, as_of)
        )
        .filter(isnull("payment") & (due_date < as_of_date))
        .groupBy("plan_id", "owner_id", "is_expense", "payee")
        .agg(
            expr("count(*) AS overdue_count"),
            F.min(due_date).alias("oldest_due_date"),
            datediff(as_of_date, F.min(due_date)).alias("days_overdue"),
            outstanding.cast(MONEY_TOTAL).alias("arrears"),
        )
    )


def plan_overruns(plans: DataFrame, transactions: DataFrame, as_of: date) -> DataFrame:
    """Return the months in which a bill exceeded its maximum, with the consecutive-month streak."""
    plan_limits = plans.filter("is_expense").selectExpr(
        "id AS plan_id", "maximum_amount"
    )
    overruns = (
        compute_daily_plan_payments(plans, transactions.filter("is_expense"), as_of)
        .groupBy("plan_id", expr("last_day(date) AS month_last_day"), "owner_id")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("day_amount").cast(MONEY_TOTAL).alias("paid_amount"),
        )
        .join(plan_limits, "plan_id")
        .filter("paid_amount > maximum_amount")
        .withColumn("excess", expr("paid_amount - maximum_amount").cast(MONEY_TOTAL))
    )
    row_number = F.row_number().over(
        Window.partitionBy("plan_id").orderBy("month_last_day")
    )
    streak = F.row_number().over(
        Window.partitionBy("plan_id", "origin").orderBy("month_last_day")
    )
    return (
        overruns.withColumn("origin", month_end_after("month_last_day", -row_number))
        .withColumn("streak", streak)
        .drop("origin")
    )


def compute_plan_status(
    plans: DataFrame, daily_payments: DataFrame, as_of: date
) -> DataFrame:
    """Summarize each plan's payments and the number of occurrences they have settled."""
    payment_totals = (
        assign_plans(daily_payments, plans, as_of)
        .groupBy("plan_id")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("day_amount").alias("paid"),
            F.max("date").alias("last_paid_date"),
        )
    )
    return (
        expand_plan_occurrences(plans, as_of)
        .join(payment_totals, "plan_id", "left")
        .withColumn("covered", expr("(total_due_amount <= paid) IS TRUE"))
        .groupBy("plan_id", "owner_id")
        .agg(
            expr("coalesce(max(payments), 0) AS payments"),
            expr("coalesce(max(paid), 0)::decimal(24,2) AS total_paid_amount"),
            expr("max(last_paid_date) AS last_paid_date"),
            expr("count(*) AS occurrences"),
            expr("count_if(covered) AS settled"),
            expr(
                "min(due_month_last_day) FILTER (WHERE NOT covered) AS next_due_month"
            ),
        )
    )


def detect_recurring_payments(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Detect monthly or yearly expenses and income by household and payee, and flag planned ones."""
    keys = ["owner_id", "is_expense", "clean_payee"]
    eligible = transactions.filter(
        "NOT user_ignore_transaction AND clean_payee IS NOT NULL"
    )
    gap_days = datediff(
        "date", lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    )
    frequency_cases = " ".join(
        f"WHEN count(gap) >= {min_gaps} AND 100 * count_if(gap BETWEEN {min_days} AND {max_days}) "
        f">= {MIN_REGULAR_PERCENT} * count(gap) THEN '{frequency}'"
        for frequency, (min_gaps, min_days, max_days) in FREQUENCY_THRESHOLDS.items()
    )
    recurring = (
        eligible.select(*keys, "date")
        .distinct()
        .withColumn("gap", gap_days)
        .groupBy(*keys)
        .agg(
            expr(f"CASE {frequency_cases} END AS frequency"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
        .filter("frequency IS NOT NULL")
    )
    medians = compute_median_bounds(
        eligible.groupBy(*keys, "amount").count(), keys, "amount", MONEY_BAND
    )
    recurring_with_amount = recurring.join(
        medians.selectExpr(*keys, "lower AS typical_amount"), keys
    )
    planned_payees = (
        with_payee_key(plans).selectExpr(*PAYEE_KEY, "true AS planned").distinct()
    )
    return (
        with_payee_key(recurring_with_amount, "clean_payee")
        .join(planned_payees, PAYEE_KEY, "left")
        .selectExpr(*recurring_with_amount.columns, "planned IS TRUE AS planned")
    )

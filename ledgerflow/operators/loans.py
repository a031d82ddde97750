"""Loan schedules: a deferral period compounded yearly, then an annuity recomputed every month.

Loans are independent and each month depends on the previous one, so balances are accumulated in
an array on each loan's row and then exploded to one row per month. This requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    lit,
    posexplode,
    reverse,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from ledgerflow.functions.dates import month_end_after, calendar_months_between
from ledgerflow.functions.numbers import find_root, round_double
from ledgerflow.operators.relational import prevent_broadcast, ensure_parallelism
from ledgerflow.schemas import MONEY_TOTAL

DEFERRAL = "deferral"
REPAYMENT = "repayment"

SCHEDULE_AMOUNT_COLUMNS = ("opening", "interest", "due", "repaid", "closing")
LOAN_TERM_COLUMNS = (
    "amount_loaned",
    "flat_rate_value",
    "subscription_date",
    "first_installment_date",
    "total_month_duration",
)

# Search interval for the effective monthly rate.
MONTHLY_RATE_RANGE = (-0.05, 1.0)

# The month of the first instalment also counts as deferred if the instalment is more than one month
# after the previous month-end or, when that month starts a new loan year, more than one year after
# the end of the previous loan year's first month.
_DEFERRED_MONTHS_SQL = """
    greatest(1, months_to_first + INT(
        add_months(last_day(add_months(subscription_date, months_to_first - stride)), stride)
        < first_installment_date))
"""

# Prepayments summed per schedule month, as an array of (month, amount).
_PREPAYMENTS_SQL = """
    transform(
        array_sort(array_distinct(dated_payments.month)),
        month -> struct(month, aggregate(
            filter(dated_payments, payment -> payment.month = month),
            0::decimal(24,2),
            (total, payment) -> (total + coalesce(payment.amount, 0))::decimal(24,2)) AS amount))
"""

# An array of (opening, interest) per deferral year. The first is prorated by the instalment's day.
_DEFERRAL_YEARS_SQL = """
    aggregate(
        array_repeat(0, INT((deferred - 1) DIV 12)),
        array(struct(principal AS opening, (11 + stub) * principal * rate / 12 AS interest)),
        (years, unused) -> concat(years, transform(
            slice(years, -1, 1),
            year -> struct(
                year.opening + year.interest AS opening,
                (year.opening + year.interest) * rate AS interest))))
"""


def _prepayment_in_month(month: Column) -> Column:
    """Return the total prepayment in a schedule month, or zero if there is none."""
    return coalesce(try_element_at("prepaid_by_month", month), lit(0.0))


def _sum_prepayments_between(first_month: str, last_month: str) -> Column:
    """Return the exact decimal sum of the prepayments in an inclusive range of months."""
    return expr(
        f"aggregate(filter(prepayments, it -> it.month BETWEEN {first_month} AND {last_month}), "
        f"0::{MONEY_TOTAL}, (total, it) -> (total + it.amount)::{MONEY_TOTAL})"
    )


def _with_deferral(loans: DataFrame) -> DataFrame:
    """Return each loan with its prepayments, ``deferred`` month count and deferral ``years``."""
    dated_payments = transform(
        expr("filter(early_payments, payment -> payment.date IS NOT NULL)"),
        lambda payment: struct(
            (calendar_months_between("subscription_date", payment["date"]) + 1).alias(
                "month"
            ),
            payment["amount"].alias("amount"),
        ),
    )
    return (
        ensure_parallelism(loans)
        .withColumns(
            {
                "months_to_first": calendar_months_between(
                    "subscription_date", "first_installment_date"
                ),
                "dated_payments": dated_payments,
            }
        )
        .selectExpr(
            "id AS loan_id",
            "owner_id",
            "amount AS amount_loaned",
            *LOAN_TERM_COLUMNS[1:],
            "DOUBLE(amount) AS principal",
            "flat_rate_value AS rate",
            "(day(first_installment_date) - day(subscription_date)) "
            "/ day(last_day(subscription_date)) AS stub",
            "IF(months_to_first % 12 = 0, 12, 1) AS stride",
            f"{_DEFERRED_MONTHS_SQL} AS deferred",
            "greatest(total_month_duration, deferred + 1) AS last_month",
            f"{_PREPAYMENTS_SQL} AS prepayments",
        )
        .selectExpr(
            "*",
            "map_from_entries(prepayments)::map<int,double> AS prepaid_by_month",
            f"{_DEFERRAL_YEARS_SQL} AS years",
        )
    )


def _repayment_amounts(
    opening: Column, month: Column, prepayment: Column
) -> dict[str, Column]:
    """Return a repayment month's amounts. The first month is charged a full year's interest."""
    rate = col("rate")
    monthly_rate = expr("rate / 12")
    remaining_months = expr("BIGINT(total_month_duration) + 1") - month
    monthly_interest = opening * monthly_rate
    annuity = try_divide(
        monthly_interest, 1 - F.pow(1 + monthly_rate, -remaining_months)
    )
    due = when(rate == 0, try_divide(opening, remaining_months)).otherwise(annuity)
    interest = when(month == expr("deferred + 1"), opening * rate).otherwise(
        monthly_interest
    )
    return {
        "opening": opening,
        "interest": interest,
        "due": due,
        "repaid": due - monthly_interest + prepayment,
        "closing": opening + interest - prepayment - due,
    }


def _repayment_opening_balances(prepay: bool = True) -> Column:
    """Return an array of a loan's opening balances, one per repayment month."""

    def get_prepayment(month: Column) -> Column:
        return _prepayment_in_month(month) if prepay else lit(0.0)

    def append_next_balance(balances: Column, month: Column) -> Column:
        amounts = _repayment_amounts(
            element_at(balances, -1), month, get_prepayment(month)
        )
        return concat(balances, array(amounts["closing"]))

    initial_balance = expr("element_at(years, -1).opening") - get_prepayment(
        col("deferred")
    )
    months_except_last = expr(
        "array_remove(sequence(deferred + 1, last_month), last_month)"
    )
    return aggregate(months_except_last, array(initial_balance), append_next_balance)


def _repayment_series(opening_balances: Column, amount_name: str) -> Column:
    """Map an array of opening balances to the corresponding ``interest`` or ``due`` amounts."""
    return transform(
        opening_balances,
        lambda opening, index: _repayment_amounts(
            opening, expr("deferred + 1") + index, lit(0.0)
        )[amount_name],
    )


def _select_schedule_columns(
    months: DataFrame, phase: str, amounts: dict[str, Column]
) -> DataFrame:
    return months.select(
        "loan_id",
        expr("month AS month_duration"),
        "owner_id",
        month_end_after("subscription_date", expr("month - 1")).alias("month_last_day"),
        lit(phase).alias("phase"),
        *(amounts[name].alias(name) for name in SCHEDULE_AMOUNT_COLUMNS),
        *LOAN_TERM_COLUMNS,
    )


def _build_deferral_rows(prepared_loans: DataFrame) -> DataFrame:
    months = prepared_loans.selectExpr(
        "*", "explode(sequence(1, deferred)) AS month"
    ).selectExpr(
        "*",
        "month - (month - 1) % 12 AS year_start",
        "years[INT((month - 1) DIV 12)] AS year",
    )
    opening = col("year.opening")
    capitalized_interest = expr(
        "IF(month % 12 = 0 AND month < deferred, year.interest, 0D)"
    )
    amounts = {
        "opening": opening,
        "interest": expr("year.interest / 12"),
        "due": _prepayment_in_month(col("year_start")),
        "repaid": _sum_prepayments_between("year_start + 1", "month").cast("double"),
        "closing": opening - _prepayment_in_month(col("month")) + capitalized_interest,
    }
    return _select_schedule_columns(months, DEFERRAL, amounts)


def _build_repayment_rows(prepared_loans: DataFrame) -> DataFrame:
    months = prepared_loans.select(
        "*", posexplode(_repayment_opening_balances()).alias("index", "opening")
    ).withColumn("month", expr("deferred + 1 + index"))
    month = col("month")
    amounts = _repayment_amounts(col("opening"), month, _prepayment_in_month(month))
    return _select_schedule_columns(months, REPAYMENT, amounts)


def _round_schedule(schedule: DataFrame) -> DataFrame:
    return schedule.withColumns(
        {name: round_double(col(name), 4) for name in SCHEDULE_AMOUNT_COLUMNS}
    )


def build_yearly_deferral_schedule(loans: DataFrame) -> DataFrame:
    """Return one row per full or partial deferral year of each loan, with the interest accrued."""
    years = _with_deferral(loans).selectExpr(
        "*", "posexplode_outer(years) AS (index, year)"
    )
    return years.selectExpr(
        "loan_id",
        "index + 1 AS deferral_year",
        "owner_id",
        "last_day(add_months(subscription_date, 12 * index)) AS month_last_day",
        "year.opening",
        "year.interest",
        "year.opening + year.interest AS closing",
    )


def build_monthly_deferral_schedule(loans: DataFrame) -> DataFrame:
    """Return the unrounded monthly schedule before each loan's first instalment."""
    return _build_deferral_rows(_with_deferral(loans)).drop("phase", *LOAN_TERM_COLUMNS)


def build_repayment_schedule(loans: DataFrame) -> DataFrame:
    """Return the monthly schedule from each loan's first instalment onward, with the loan terms.

    Amounts are rounded to four decimal places. A prepayment reduces later instalments and does not
    shorten the term.
    """
    return _round_schedule(_build_repayment_rows(_with_deferral(loans)))


def amortization(loans: DataFrame) -> DataFrame:
    """Return each loan's full monthly schedule, rounded to four decimals, with the loan terms."""
    prepared_loans = _with_deferral(loans)
    return _round_schedule(
        _build_deferral_rows(prepared_loans).unionByName(
            _build_repayment_rows(prepared_loans)
        )
    )


def aggregate_monthly_total(schedule: DataFrame, amount_col: str) -> DataFrame:
    """Return a four-decimal column's exact ``total`` and ``loans`` count by household and month."""
    return prevent_broadcast(
        schedule.groupBy("owner_id", "month_last_day")
        .agg(
            expr(f"count({amount_col}) AS loans"),
            expr(
                f"sum(try_cast(rint({amount_col} * 10000) AS bigint)::decimal(19,0)) AS ticks"
            ),
        )
        .filter("loans > 0")
        .selectExpr("owner_id", "month_last_day", "loans", "ticks * 0.0001 AS total")
    )


def _array_sum(amounts: Column) -> Column:
    return aggregate(amounts, lit(0.0), lambda total, amount: total + amount)


def compute_prepayment_savings(loans: DataFrame) -> DataFrame:
    """Compare each loan's total instalment interest with and without its prepayments."""
    interest_totals = _with_deferral(loans).withColumns(
        {
            "paid": _array_sum(
                _repayment_series(_repayment_opening_balances(), "interest")
            ),
            "without": _array_sum(
                _repayment_series(_repayment_opening_balances(prepay=False), "interest")
            ),
        }
    )
    return interest_totals.select(
        "loan_id",
        "owner_id",
        month_end_after("subscription_date", expr("last_month - 1")).alias(
            "last_month"
        ),
        _sum_prepayments_between("1", "last_month").alias("prepaid"),
        round_double(col("paid"), 4).alias("interest_paid"),
        round_double(col("without"), 4).alias("interest_without"),
        round_double(expr("without - paid"), 4).alias("interest_saved"),
    )


def compute_effective_rate(loans: DataFrame) -> DataFrame:
    """Return each loan's internal rate of return (IRR) as an annual factor; 1.04 means 4%."""
    instalments = concat(
        expr("array_repeat(0D, deferred)"),
        transform(
            _repayment_series(_repayment_opening_balances(), "due"),
            lambda due: round_double(due, 4),
        ),
    )
    payments = transform(
        instalments, lambda due, index: due + _prepayment_in_month(index + 1)
    )
    cash_flows = _with_deferral(loans).withColumn("latest_first", reverse(payments))

    def net_present_value(monthly_rate: Column) -> Column:
        growth_factor = 1 + monthly_rate
        present_value = aggregate(
            "latest_first", lit(0.0), lambda acc, payment: payment + acc / growth_factor
        )
        return present_value - col("principal")

    min_rate, max_rate = MONTHLY_RATE_RANGE
    is_solvable = (
        expr("forall(latest_first, paid -> paid >= 0)")
        & expr("exists(slice(latest_first, 1, last_month - 1), paid -> paid > 0)")
        & (net_present_value(lit(min_rate)) >= 0)
        & (net_present_value(lit(max_rate)) <= 0)
    )
    return cash_flows.select(
        "loan_id",
        "owner_id",
        round_double(_array_sum(col("latest_first")), 4).alias("total_paid"),
        when(
            is_solvable, F.pow(1 + find_root(net_present_value, min_rate, max_rate), 12)
        ).alias("annual_factor"),
    )

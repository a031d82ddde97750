"""Loan schedule and borrowing cost queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import loans
from ledgerflow.plans.common import read_tables, register_report_view
from ledgerflow.schemas import AMORTIZATION, LOANS


def loan_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's monthly schedule. The SQL view of the same name adds the loan terms."""
    return register_report_view(spark, data_dir, AMORTIZATION).drop(
        *loans.LOAN_TERM_COLUMNS
    )


def loan_deferral_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's yearly compounding schedule before its first instalment."""
    return loans.build_yearly_deferral_schedule(*read_tables(spark, data_dir, LOANS))


def loan_deferral_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly interest accrued before each loan's first instalment."""
    return loans.build_monthly_deferral_schedule(*read_tables(spark, data_dir, LOANS))


def loan_prepayment_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's total interest and the interest saved by prepayments."""
    return loans.compute_prepayment_savings(*read_tables(spark, data_dir, LOANS))


def loan_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's effective annual rate, accounting for deferral and prepayments."""
    return loans.compute_effective_rate(*read_tables(spark, data_dir, LOANS))

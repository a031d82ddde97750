"""Queries that reconcile recurring bills and income with their matching transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import recurring
from ledgerflow.plans.common import AS_OF, read_tables, register_report_view
from ledgerflow.schemas import PAYMENT_HISTORY, PLANS, TRANSACTIONS


def planned_payment_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every plan occurrence with its status and the payment that settled it."""
    return register_report_view(spark, data_dir, PAYMENT_HISTORY, as_of)


def plan_occurrences(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Expand each plan into the months it falls due, with the cumulative amount due."""
    return recurring.expand_plan_occurrences(
        *read_tables(spark, data_dir, PLANS), as_of
    )


def match_plan_payments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Match transactions to the plans they pay, with the cumulative amount paid."""
    return recurring.match_plan_payments(
        *read_tables(spark, data_dir, PLANS, TRANSACTIONS), as_of
    )


def plan_arrears(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return overdue plans with the outstanding amount and the date they became overdue."""
    return recurring.compute_plan_arrears(
        *read_tables(spark, data_dir, PLANS, TRANSACTIONS), as_of
    )


def plan_overruns(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find the months in which a bill exceeded its planned maximum."""
    return recurring.plan_overruns(
        *read_tables(spark, data_dir, PLANS, TRANSACTIONS), as_of
    )


def recurring_payment_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions, bills and salaries in transactions and flag those that have a plan."""
    return recurring.detect_recurring_payments(
        *read_tables(spark, data_dir, TRANSACTIONS, PLANS)
    )

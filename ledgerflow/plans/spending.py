"""Spending queries: categorization, trends, rule quality and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import maintenance
from ledgerflow.jobs.spending import refresh_spending
from ledgerflow.operators import anomalies, payees, popularity, spending, trends
from ledgerflow.plans.common import (
    INCREMENT_FROM,
    read_tables,
    register_report_view,
    working_copy,
)
from ledgerflow.schemas import CATEGORY_RULES, LOOKUPS, SPENDING_REPORT, TRANSACTIONS

_CATEGORIZATION_TABLES = (TRANSACTIONS, CATEGORY_RULES, LOOKUPS)


def monthly_spending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate income and spending by account, month, category and payment method."""
    return register_report_view(spark, data_dir, SPENDING_REPORT)


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in the monthly report, each with the source of its category."""
    return spending.categorize_transactions(
        *read_tables(spark, data_dir, *_CATEGORIZATION_TABLES)
    )


def incremental_spending_refresh(
    spark: SparkSession, data_dir: str, increment_from: datetime = INCREMENT_FROM
) -> DataFrame:
    """Write the monthly report as of ``increment_from``, then merge later imports into it."""
    store = working_copy(spark, data_dir)
    initial_report = refresh_spending(store, before=increment_from)
    current_report = refresh_spending(store)
    return spending.with_previous_amounts(current_report, initial_report).drop(
        "imported_through"
    )


def category_spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly expenses per parent category, with changes, average and budget share."""
    report = spending.monthly_spending(
        *read_tables(spark, data_dir, *_CATEGORIZATION_TABLES)
    )
    return trends.compute_category_trend(report)


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly totals to every level of the category hierarchy."""
    transactions, rules, lookups = read_tables(spark, data_dir, *_CATEGORIZATION_TABLES)
    return trends.compute_category_rollup(
        spending.monthly_spending(transactions, rules, lookups), lookups
    )


def approx_spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper expense quantiles per category and month for peer comparison."""
    return spending.compute_spending_quantiles(
        *read_tables(spark, data_dir, *_CATEGORIZATION_TABLES)
    )


def payment_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts the monthly report omits or double-counts due to patterns and rules."""
    return spending.compute_pattern_coverage(
        *read_tables(spark, data_dir, *_CATEGORIZATION_TABLES)
    )


def category_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all category rules, flagging those that are conflicting, duplicated or unused."""
    return spending.audit_rules(
        *read_tables(spark, data_dir, CATEGORY_RULES, TRANSACTIONS)
    )


def top_uncategorized_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's ten uncategorized payees that would benefit most from a rule."""
    tables = read_tables(spark, data_dir, TRANSACTIONS, CATEGORY_RULES)
    return spending.top_uncategorized_payees(*tables)


def reapply_payee_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel stored transactions with the current rules and return one row per changed label."""
    return maintenance.reapply_payee_rules(working_copy(spark, data_dir)).selectExpr(
        "id AS transaction_id",
        "owner_id",
        "old_clean_payee",
        "clean_payee AS new_clean_payee",
    )


def payee_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each household's variants of a payee (branches, typos) so one rule can cover them."""
    return payees.payee_variant_groups(*read_tables(spark, data_dir, TRANSACTIONS))


def approx_payee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households per payee and year. Year 0 holds the all-time count."""
    return popularity.estimate_payee_reach(*read_tables(spark, data_dir, TRANSACTIONS))


def frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payees that account for at least 0.5% of transactions across all households."""
    return popularity.frequent_payees(*read_tables(spark, data_dir, TRANSACTIONS))


def internal_transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the debit and credit of each transfer between a household's own accounts."""
    return anomalies.match_internal_transfers(
        *read_tables(spark, data_dir, TRANSACTIONS)
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated within a day under different ids, which deduplication by id misses."""
    return anomalies.duplicate_charges(*read_tables(spark, data_dir, TRANSACTIONS))


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier expenses far above the household's typical amount for that payee."""
    return anomalies.unusual_expenses(*read_tables(spark, data_dir, TRANSACTIONS))

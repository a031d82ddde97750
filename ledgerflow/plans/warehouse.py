"""Store-wide queries: audits, ad-hoc SQL and report publishing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import catalog, maintenance, reports
from ledgerflow.operators.audit import build_integrity_rules, build_report_rules
from ledgerflow.plans.common import AS_OF, working_copy
from ledgerflow.sources.store import Store

DEPOSITS_BY_BANK_SQL = """
    WITH latest AS (
        SELECT account_id, max_by(value, struct(date, id)) AS value
        FROM balances
        GROUP BY account_id
    ),
    totals AS (
        SELECT bank_id, account_type_id, currency_id,
            count(*) AS accounts,
            count(DISTINCT owner_id) AS households,
            CAST(coalesce(sum(value), 0) AS decimal(24,2)) AS deposits
        FROM accounts LEFT JOIN latest ON latest.account_id = accounts.id
        GROUP BY bank_id, account_type_id, currency_id
    )
    SELECT bank_id, account_type_id, currency_id,
        banks.name AS bank_name, account_type.name AS account_type,
        currency.abbreviation AS currency, accounts, households, deposits
    FROM totals
    LEFT JOIN banks ON banks.id = bank_id
    LEFT JOIN account_type ON account_type.id = account_type_id
    LEFT JOIN currency ON currency.id = currency_id
"""


def table_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = DEPOSITS_BY_BANK_SQL,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run read-only SQL against the tables and reports. Defaults to deposits per bank."""
    return catalog.run_query(Store.open(spark, data_dir), sql, as_of)


def store_audit(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Record broken references and anomalous values that distort reports; one row per rule."""
    return maintenance.audit(working_copy(spark, data_dir), build_report_rules(as_of))


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record uniqueness, not-null, length and foreign key violations; one row per rule."""
    return maintenance.audit(working_copy(spark, data_dir), build_integrity_rules())


def publish_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the six reports as tables for dashboards and return one summary row per report."""
    return reports.publish(working_copy(spark, data_dir), as_of).drop("edition")

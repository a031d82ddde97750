"""Defaults and small helpers shared by the named queries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.reports import Reports
from ledgerflow.schemas import Table
from ledgerflow.sources.store import Store

# Named queries never read the system clock, which keeps their results reproducible. These default
# dates apply unless the caller overrides them.
AS_OF = date(2025, 6, 20)
HOLDOUT_FROM = date(2025, 1, 1)
INCREMENT_FROM = datetime(2025, 5, 1, tzinfo=timezone.utc)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from the store in ``data_dir``."""
    store = Store.open(spark, data_dir)
    return [store.read(table) for table in tables]


def working_copy(spark: SparkSession, data_dir: str) -> Store:
    """Open a writable copy of the store in ``data_dir``, leaving the original unchanged."""
    return Store.open(spark, data_dir).working_copy()


def register_report_view(
    spark: SparkSession, data_dir: str, report: Table, as_of: date = AS_OF
) -> DataFrame:
    """Build one of the six reports, register it as a temp view under its name and return it."""
    report_df = Reports(Store.open(spark, data_dir), as_of)[report]
    report_df.createOrReplaceTempView(report.name)
    return report_df

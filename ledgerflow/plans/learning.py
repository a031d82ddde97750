"""Machine learning queries: suggestions and forecasts based on transaction history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import learning
from ledgerflow.learning.memos import suggest_patterns
from ledgerflow.plans.common import HOLDOUT_FROM, read_tables, working_copy
from ledgerflow.schemas import LOOKUPS, TRANSACTIONS


def predict_category(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_FROM
) -> DataFrame:
    """Train on manual labels before ``cutoff`` and predict categories for the remaining rows."""
    return learning.train_category_model(working_copy(spark, data_dir), cutoff)


def forecast_monthly_spending(
    spark: SparkSession, data_dir: str, first_month: date = HOLDOUT_FROM
) -> DataFrame:
    """Forecast each household's expenses for a quarter and return them with the actuals."""
    return learning.backtest_forecast(working_copy(spark, data_dir), first_month)


def household_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster households into segments with similar spending distributions."""
    return learning.build_segments(working_copy(spark, data_dir), segments)


def suggest_memo_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest memo patterns and payment methods for transactions the spending report omits."""
    return suggest_patterns(*read_tables(spark, data_dir, TRANSACTIONS, LOOKUPS))

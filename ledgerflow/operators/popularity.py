"""Payee popularity across all households, used to find candidates for shared default rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, hll_sketch_agg, lit

ALL_YEARS = 0

# 2^14 HyperLogLog registers give a relative error of about 0.8% on household counts.
_HLL_LG_CONFIG_K = 14


def _filter_labelled_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        "NOT user_ignore_transaction AND clean_payee IS NOT NULL"
    )


def estimate_payee_reach(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct households paying each payee, per year and overall (``ALL_YEARS``).

    Households are counted with HyperLogLog sketches. Yearly sketches are merged for the overall
    count, so transactions are scanned once and household ids are never shuffled.
    """
    yearly_stats = (
        _filter_labelled_transactions(transactions)
        .filter("is_expense")
        .groupBy("clean_payee", expr("year(date) AS year"))
        .agg(
            expr("count(*) AS transactions"),
            expr("sum(amount) AS amount"),
            hll_sketch_agg("owner_id", _HLL_LG_CONFIG_K).alias("payers"),
        )
    )
    return (
        yearly_stats.withColumn("year", explode(array("year", lit(ALL_YEARS))))
        .groupBy("clean_payee", "year")
        .agg(
            expr("sum(transactions) AS transactions"),
            expr("sum(amount)::decimal(24,2) AS amount"),
            expr("hll_sketch_estimate(hll_union_agg(payers)) AS households"),
        )
    )


def frequent_payees(transactions: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the payees that appear in at least ``1 / one_in`` of transactions.

    Counts are exact. With map-side partial aggregation, even a frequent payee shuffles only one
    row per task.
    """
    counts = (
        _filter_labelled_transactions(transactions)
        .groupBy("clean_payee")
        .agg(expr("count(*) AS transactions"))
    )
    total = _filter_labelled_transactions(transactions).agg(expr("count(*)")).scalar()
    return counts.withColumn("total", total).filter(f"transactions * {one_in} >= total")

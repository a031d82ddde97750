"""Join-ready views of the five kinds of reference data in the ``lookups`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, expr, when

from ledgerflow.conventions import WITHDRAWAL_METHOD
from ledgerflow.functions.text import fold, is_any_of, like_pattern
from ledgerflow.session import materialize_with_stats

BANK = "bank"
CURRENCY = "currency"
ACCOUNT_TYPE = "account_type"
CATEGORY = "category"
PAYMENT_METHOD = "payment_method"


def entries(lookups: DataFrame, kind: str) -> DataFrame:
    """Return the lookup entries of the given ``kind``."""
    return lookups.filter(f"kind = '{kind}'")


def find_lookup_id(
    lookups: DataFrame, kind: str, value: str, column: str = "name"
) -> Column:
    """Return the lowest id whose ``column`` equals ``value`` ignoring case and accents, or null."""
    return (
        entries(lookups, kind)
        .agg(F.min(when(is_any_of(column, value), col("id"))))
        .scalar()
    )


def get_category_parents(lookups: DataFrame) -> DataFrame:
    """Return each category's ``id`` and ``parent_id``, with dangling parent ids set to null."""
    categories = entries(lookups, CATEGORY)
    category_ids = categories.agg(collect_set("id")).scalar()
    parent_id = when(array_contains(category_ids, col("parent_id")), col("parent_id"))
    return categories.select("id", parent_id.alias("parent_id"))


def get_category_ancestors(lookups: DataFrame) -> DataFrame:
    """Return the transitive closure of the hierarchy as ``category_id``, ``ancestor_id`` pairs.

    Each category is also its own ancestor. The depth covered doubles with each iteration. Cycles
    are safe because iteration stops once no new pairs are found.
    """
    pairs = materialize_with_stats(
        get_category_parents(lookups)
        .selectExpr("id AS category_id", "explode(array(id, parent_id)) AS ancestor_id")
        .dropna()
        .distinct()
    )
    pair_count = pairs.count()
    while True:
        two_hop_paths = pairs.toDF("category_id", "via").join(
            pairs.toDF("via", "ancestor_id"), "via"
        )
        pairs = materialize_with_stats(two_hop_paths.drop("via").distinct())
        previous_count = pair_count
        pair_count = pairs.count()
        if pair_count == previous_count:
            return pairs


def memo_patterns(lookups: DataFrame) -> DataFrame:
    """Return one row per payment method and memo pattern, normalized for use with ``LIKE``."""
    return (
        entries(lookups, PAYMENT_METHOD)
        .selectExpr("id", "name", "posexplode(memo_patterns) AS (index, pattern)")
        .filter("pattern IS NOT NULL")
        .select(
            expr("id AS payment_method_id"),
            expr("index + 1 AS pattern_position"),
            is_any_of("name", WITHDRAWAL_METHOD).alias("is_withdrawal"),
            like_pattern(fold("pattern")).alias("pattern"),
        )
    )

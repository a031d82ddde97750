"""Suggest memo patterns for transactions that the spending report does not cover.

Memos that differ only in their numbers share a pattern. Each pattern's payment method is chosen
by weighted vote: a transaction votes for the methods its household otherwise uses for that payee,
and for the methods of covered memos with the same first word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    regexp_extract,
    regexp_replace,
    row_number,
    try_divide,
    when,
)

from ledgerflow.functions.text import fold, like_literal
from ledgerflow.operators.lookups import PAYMENT_METHOD, entries
from ledgerflow.operators.relational import (
    first_per_key,
    repartition_for_explode,
    skew_join,
)
from ledgerflow.operators.spending import (
    PAYEE_KEY,
    like_join,
    match_payment_methods,
    with_payee_key,
)
from ledgerflow.session import materialize


def _aggregate_memo_usage(transactions: DataFrame) -> DataFrame:
    """Aggregate non-ignored transactions by payee and normalized memo."""
    eligible = transactions.filter("NOT user_ignore_transaction AND memo IS NOT NULL")
    return (
        with_payee_key(eligible, "clean_payee")
        .groupBy(*PAYEE_KEY, fold("memo").alias("memo"))
        .agg(expr("count(*) AS transactions"), F.sum("amount").alias("amount"))
        .withColumn("first_word", regexp_extract("memo", r"\p{L}+", 0))
    )


def _compute_method_votes(
    uncovered: DataFrame, covered: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Split each uncovered transaction's vote by method usage in the matching covered rows."""
    counts = covered.groupBy(*join_keys, "payment_method_id").agg(
        F.sum("transactions").alias("uses")
    )
    shares = counts.withColumn(
        "share", col("uses") / F.sum("uses").over(Window.partitionBy(*join_keys))
    )
    return skew_join(uncovered, shares, join_keys).selectExpr(
        "pattern", "payment_method_id", "transactions * share AS votes"
    )


def _select_top_methods(uncovered: DataFrame, covered: DataFrame) -> DataFrame:
    """Return each pattern's top-voted payment method, with its vote share as ``confidence``."""
    vote_totals = (
        _compute_method_votes(uncovered, covered, PAYEE_KEY)
        .union(
            _compute_method_votes(
                uncovered, covered.filter("first_word <> ''"), ["first_word"]
            )
        )
        .groupBy("pattern", "payment_method_id")
        .agg(expr("round(sum(votes), 6) AS votes"))
    )
    confidence = try_divide("votes", F.sum("votes").over(Window.partitionBy("pattern")))
    return first_per_key(
        vote_totals.withColumn("confidence", confidence),
        ["pattern"],
        [desc("votes"), "payment_method_id"],
    )


def _find_overlapping_candidates(candidates: DataFrame, memos: DataFrame) -> DataFrame:
    """Find the candidate patterns that would double-count a memo.

    A candidate overlaps if it matches a memo that is already covered, or one that is also matched
    by a candidate with more transactions.
    """
    matches = like_join(repartition_for_explode(memos, "memo"), candidates, "memo")
    rank_window = Window.partitionBy("memo").orderBy(desc("transactions"), "pattern")
    ranked = matches.withColumn("place", row_number().over(rank_window))
    return (
        ranked.filter("covered OR place > 1")
        .selectExpr("pattern", "true AS overlaps")
        .distinct()
    )


def suggest_patterns(transactions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Suggest patterns for uncovered memos, with the transaction count and amount each would add.

    The payment method is null for patterns with no votes. A memo without letters becomes a literal
    pattern, since a wildcard for it would match everything. ``overlaps`` flags patterns that would
    double-count a transaction; all other patterns are safe to add together.
    """
    usage = materialize(_aggregate_memo_usage(transactions))
    covered = match_payment_methods(usage, lookups)
    covered_memos = covered.selectExpr("memo", "true AS covered").distinct()
    flagged = materialize(skew_join(usage, covered_memos, ["memo"], "left"))
    wildcard_pattern = regexp_replace(
        like_literal("memo"), r"[0-9]+(?:[ ./-]+[0-9]+)*+", "%"
    )
    pattern = when(col("first_word") == "", like_literal("memo")).otherwise(
        wildcard_pattern
    )
    uncovered = flagged.filter("covered IS NULL").withColumn("pattern", pattern)
    candidates = materialize(
        uncovered.groupBy("pattern").agg(
            expr("sum(transactions) AS transactions"),
            expr("count(DISTINCT owner_id) AS households"),
            expr("sum(amount)::decimal(24,2) AS amount"),
            expr("min(memo) AS example_memo"),
        )
    )
    overlapping = _find_overlapping_candidates(
        candidates, flagged.select("memo", "covered").distinct()
    )
    method_names = entries(lookups, PAYMENT_METHOD).selectExpr(
        "id AS payment_method_id", "name AS payment_method"
    )
    methods = _select_top_methods(uncovered, covered).join(
        method_names, "payment_method_id"
    )
    suggestion_cols = ["payment_method_id", "payment_method", "confidence", "overlaps"]
    suggestions = candidates.join(overlapping, "pattern", "left").join(
        methods, "pattern", "left"
    )
    return suggestions.select(*candidates.columns, *suggestion_cols).fillna(
        {"overlaps": False}
    )

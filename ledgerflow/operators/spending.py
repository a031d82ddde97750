"""Payment method matching, transaction categorization and the monthly spending report.

A transaction is counted once per combination of matching memo pattern and category rule, and is
dropped if no pattern matches. :func:`compute_pattern_coverage` measures the effect on the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    last_day,
    percentile_approx,
    struct,
    trunc,
    when,
)

from ledgerflow.conventions import DEFAULT_CATEGORY, WITHDRAWAL_CATEGORY
from ledgerflow.functions.text import fold
from ledgerflow.operators.lookups import (
    CATEGORY,
    get_category_parents,
    find_lookup_id,
    memo_patterns,
)
from ledgerflow.operators.relational import containment_join, skew_join, top_n_per_key
from ledgerflow.schemas import SPENDING_REPORT

# Maximum number of memo patterns to inline as literals in the query plan; above this, use a join.
MAX_COMPILED_PATTERNS = 64

# Join key between a transaction and a category rule or recurring plan.
PAYEE_KEY = ["owner_id", "is_expense", "payee_key"]


def with_payee_key(df: DataFrame, payee: str = "payee") -> DataFrame:
    """Add ``payee_key``, the given payee column normalized for case and accents."""
    return df.withColumn("payee_key", fold(payee))


def like_join(df: DataFrame, patterns: DataFrame, text: str) -> DataFrame:
    """Join ``df`` to ``patterns`` where the ``text`` column matches the SQL LIKE ``pattern``.

    Each pattern is evaluated only on rows that contain its longest literal substring.
    """
    literals_sql = (
        r"transform(split(pattern, r'[%_\\]'), run -> struct(length(run), run))"
    )
    patterns_with_literal = patterns.withColumn(
        "_plain", expr(f"array_max({literals_sql}).run")
    )
    candidates = containment_join(df, patterns_with_literal, text, "_plain")
    return candidates.filter(f"{text} LIKE pattern").drop("_plain")


def match_payment_methods(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per input row and matching memo pattern, with the pattern's payment method."""
    patterns = memo_patterns(lookups)
    memos = df.withColumn("_memo", fold("memo"))
    pattern_rows = patterns.take(MAX_COMPILED_PATTERNS + 1)
    if not 0 < len(pattern_rows) <= MAX_COMPILED_PATTERNS:
        return like_join(memos, patterns, "_memo").drop("_memo", "pattern")
    memo = col("_memo")
    match_exprs = [
        when(
            memo.like(row.pattern),
            expr(
                f"struct({row.payment_method_id}L AS payment_method_id, "
                f"{row.pattern_position} AS pattern_position, "
                f"{bool(row.is_withdrawal)} AS is_withdrawal)"
            ),
        )
        for row in pattern_rows
    ]
    candidates = memos.select("*", inline(array(*match_exprs)))
    return candidates.filter("payment_method_id IS NOT NULL").drop("_memo")


def attach_category_rules(
    df: DataFrame, rules: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Left join transactions to rules on ``PAYEE_KEY`` and look up the tag and rule categories."""
    keyed_transactions = with_payee_key(df, "clean_payee")
    df = keyed_transactions.join(
        rules.withColumnRenamed("category_id", "_ruled"), PAYEE_KEY, "left"
    )
    categories = get_category_parents(lookups)
    for source, join_key in (("tag", "user_tag_category_id"), ("rule", "_ruled")):
        category_lookup = categories.selectExpr(
            f"id AS {join_key}",
            f"id AS {source}_category",
            f"parent_id AS {source}_parent",
        )
        df = skew_join(df, category_lookup, [join_key], "left")
    return df


def resolve_categories(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve each row's category and parent by precedence: withdrawal, tag, rule, default."""
    withdrawal_id = find_lookup_id(lookups, CATEGORY, WITHDRAWAL_CATEGORY)
    default_id = find_lookup_id(lookups, CATEGORY, DEFAULT_CATEGORY)
    withdrawal_override = when(col("is_withdrawal"), withdrawal_id)
    return df.withColumns(
        {
            "category_id": withdrawal_override.otherwise(
                coalesce("tag_category", "rule_category", default_id)
            ),
            "parent_category_id": withdrawal_override.otherwise(
                coalesce("tag_parent", "rule_parent", "rule_category", default_id)
            ),
            "source": expr(
                "CASE WHEN is_withdrawal THEN 'withdrawal' "
                "WHEN tag_category IS NOT NULL THEN 'tag' "
                "WHEN rule_category IS NOT NULL THEN 'rule' ELSE 'default' END"
            ),
        }
    )


def _categorize_transactions(
    transactions: DataFrame, rules: DataFrame, lookups: DataFrame
) -> DataFrame:
    matched = match_payment_methods(
        transactions.filter("NOT user_ignore_transaction"), lookups
    )
    return resolve_categories(attach_category_rules(matched, rules, lookups), lookups)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to avoid join fan-out, keeping the original row count in ``copies``."""
    return (
        with_payee_key(rules)
        .groupBy(*PAYEE_KEY, "category_id")
        .agg(expr("count(*) copies"))
    )


def categorize_transactions(
    transactions: DataFrame, rules: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the monthly report's detail: one row per transaction, matching pattern and rule."""
    keyed_rules = with_payee_key(rules).selectExpr(
        *PAYEE_KEY, "category_id", "id AS rule_id"
    )
    return _categorize_transactions(transactions, keyed_rules, lookups).selectExpr(
        "id AS transaction_id",
        "payment_method_id",
        "pattern_position",
        "rule_id",
        "owner_id",
        "account_id",
        "date",
        "is_expense",
        "amount",
        "category_id",
        "parent_category_id",
        "source",
    )


def monthly_spending(
    transactions: DataFrame, rules: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Aggregate income and spending by account, month, category and payment method."""
    totals = (
        _categorize_transactions(transactions, _deduplicate_rules(rules), lookups)
        .withColumn("month_last_day", last_day("date"))
        .groupBy(*SPENDING_REPORT.key)
        .agg(expr("sum(amount * coalesce(copies, 1)) AS amount"))
    )
    return SPENDING_REPORT.conform(
        totals.withColumn("month_first_day", trunc("month_last_day", "month"))
    )


def compute_spending_quantiles(
    transactions: DataFrame, rules: DataFrame, lookups: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute p50, p90 and p99 expense amounts per category and month, across all households.

    Quantiles are approximated with mergeable sketches, with a relative rank error of at most
    ``1 / accuracy``.
    """
    expenses = _categorize_transactions(
        transactions.filter("is_expense"), _deduplicate_rules(rules), lookups
    )
    return (
        expenses.selectExpr(
            "id", "category_id", "last_day(date) AS month_last_day", "amount"
        )
        .distinct()
        .groupBy("category_id", "month_last_day")
        .agg(
            expr("count(*) AS transactions"),
            percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
        )
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def _count_rules_per_payee(rules: DataFrame) -> DataFrame:
    return with_payee_key(rules).groupBy(*PAYEE_KEY).agg(expr("count(*) AS rules"))


def compute_pattern_coverage(
    transactions: DataFrame, rules: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute the amounts that the monthly report drops or counts more than once."""
    included = transactions.filter("NOT user_ignore_transaction")
    matched_memos = match_payment_methods(included.select("memo").distinct(), lookups)
    pattern_counts = matched_memos.groupBy("memo").agg(expr("count(*) AS patterns"))
    with_pattern_counts = skew_join(
        with_payee_key(included, "clean_payee"), pattern_counts, ["memo"], "left"
    )
    return (
        skew_join(with_pattern_counts, _count_rules_per_payee(rules), PAYEE_KEY, "left")
        .withColumn("times", expr("coalesce(patterns, 0) * coalesce(rules, 1)"))
        .groupBy("owner_id", expr("last_day(date) AS month_last_day"), "is_expense")
        .agg(
            expr("count(*) AS transactions"),
            expr("sum(amount)::decimal(24,2) AS amount"),
            expr("count_if(times = 0) AS dropped"),
            expr("sum(IF(times = 0, amount, 0))::decimal(24,2) AS dropped_amount"),
            expr("count_if(times > 1) AS multiplied"),
            expr(
                "sum(IF(times > 1, amount * (times - 1), 0))::decimal(24,2) AS excess_amount"
            ),
        )
    )


def audit_rules(rules: DataFrame, transactions: DataFrame) -> DataFrame:
    """Report each category rule's usage and flag conflicting, duplicate and unused rules."""
    keyed_rules = with_payee_key(rules)
    rule_stats = keyed_rules.groupBy(*PAYEE_KEY).agg(
        expr("min(id) AS first_id"),
        expr("min(category_id) <> max(category_id) AS disagree"),
    )
    usage = (
        with_payee_key(transactions, "clean_payee")
        .groupBy(*PAYEE_KEY)
        .agg(expr("count(*) AS matches"), expr("max(date) AS last_match_date"))
    )
    return skew_join(
        keyed_rules, rule_stats.join(usage, PAYEE_KEY, "left"), PAYEE_KEY
    ).selectExpr(
        "id AS rule_id",
        "owner_id",
        "coalesce(matches, 0) AS matches",
        "last_match_date",
        "CASE WHEN disagree THEN 'conflict' WHEN first_id < id THEN 'repeat' "
        "WHEN matches IS NULL THEN 'unused' ELSE 'ok' END AS status",
    )


def top_uncategorized_payees(
    transactions: DataFrame, rules: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each household's top payees by amount that have neither a rule nor a manual tag."""
    untagged = transactions.filter(
        "NOT user_ignore_transaction AND user_tag_category_id IS NULL AND clean_payee IS NOT NULL"
    )
    payees = untagged.groupBy("owner_id", "clean_payee", "is_expense").agg(
        expr("count(*) AS transactions"),
        expr("sum(amount)::decimal(24,2) AS amount"),
        expr("max(date) AS last_date"),
    )
    with_rule_counts = with_payee_key(payees, "clean_payee").join(
        _count_rules_per_payee(rules), PAYEE_KEY, "left"
    )
    order_by = [desc("amount"), desc("is_expense"), "clean_payee"]
    return top_n_per_key(
        with_rule_counts.filter("rules IS NULL"), ["owner_id"], order_by, top_n
    ).select("owner_id", "place", *payees.columns[1:])


def with_previous_amounts(report: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``previous_amount`` from an earlier spending report, or null if the key is new."""
    join_key = struct(*SPENDING_REPORT.key)
    previous_amounts = previous.select(
        join_key.alias("_key"), expr("amount AS previous_amount")
    )
    return (
        report.withColumn("_key", join_key)
        .join(previous_amounts, "_key", "left")
        .drop("_key")
    )


def diff_spending_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the report keys that were changed, added or removed; a missing amount is null."""
    key = SPENDING_REPORT.key
    # Keys are unique on each side, so partial aggregation before the shuffle would only waste
    # memory. A side that was just aggregated by this key is not shuffled again.
    before, after = (
        df.select(*key, "amount").repartition(*key) for df in (previous, current)
    )
    combined = before.withColumnRenamed("amount", "previous_amount").unionByName(
        after, allowMissingColumns=True
    )
    amount_aggs = (F.max(name).alias(name) for name in ("previous_amount", "amount"))
    paired = combined.groupBy(*key).agg(*amount_aggs)
    return paired.filter("previous_amount IS DISTINCT FROM amount")

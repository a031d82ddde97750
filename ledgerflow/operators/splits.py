"""Infer stock splits from price history, since no table records them.

After a split, the provider divides the entire price history by the split ratio. A split is
therefore detected when a feed response's closes differ by a common split ratio from an earlier
version of the same days, either stored or from the feed. Dividends also restate prices, but only
downwards and by a few percent.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ledgerflow.functions.numbers import round_double, signed_quantity
from ledgerflow.operators.positions import HOLDING_KEY, filter_trades
from ledgerflow.operators.quotes import filter_listed_securities
from ledgerflow.operators.relational import first_per_key, skew_join
from ledgerflow.session import materialize
from ledgerflow.sources.feed import explode_bars

# Common split ratios, in new shares per old share. Reverse splits use the reciprocals.
SPLIT_RATIOS = (
    1.25,
    4 / 3,
    1.5,
    2,
    2.5,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    12,
    15,
    20,
    25,
    30,
    40,
    50,
    100,
)

# Relative tolerance for matching a split ratio: below it for rounding, above it for dividends.
ROUNDING_TOLERANCE = 0.01
DIVIDEND_TOLERANCE = 0.05

# Closes that deviate from the surrounding price level for at most this many days are outliers.
MAX_OUTLIER_DAYS = 3

# Minimum number of days at a constant ratio needed as evidence of a restatement.
MIN_RESTATED_DAYS = 3

# Log of the smallest price ratio that could indicate a split.
_MIN_LOG_STEP = math.log(1.15)

_VERSION_KEY = ["isin", "version"]
_VERSION_PAIR_KEY = [*_VERSION_KEY, "compared_with"]


def _is_step_change(ratio: Column) -> Column:
    return F.abs(log(ratio)) > _MIN_LOG_STEP


def _is_closer_to_ratio(change: Column, ratio: Column) -> Column:
    """Check whether ``change`` is closer to ``ratio`` than to 1 (no change) on a log scale."""
    return try_divide(log(change), log(ratio)) > 0.5


def _median(values: Column) -> Column:
    return get(sort_array(values), floor(size(values) / 2).cast("int"))


def _match_split_ratio(change: Column) -> Column:
    """Return the split ratio matching ``change``, allowing for rounding and dividends, or null."""
    ratios = lit([float(ratio**power) for ratio in SPLIT_RATIOS for power in (1, -1)])
    bounds = (1 - ROUNDING_TOLERANCE, 1 + DIVIDEND_TOLERANCE)
    return get(F.filter(ratios, lambda ratio: (change / ratio).between(*bounds)), 0)


def _build_close_price_versions(
    securities: DataFrame, prices: DataFrame, feed: DataFrame
) -> DataFrame:
    """Collect positive closes into a ``days`` array per security and version, removing outliers.

    The stored version sorts first.
    """
    tickers = filter_listed_securities(securities).select("isin", "ticker")
    feed_closes = skew_join(explode_bars(feed), tickers, ["ticker"]).selectExpr(
        "isin",
        "date",
        "close_price",
        "struct(fetched_at, response_id) AS version",
        "point",
    )
    stored_closes = prices.selectExpr(
        "isin",
        "date",
        "close_price",
        "struct(TIMESTAMP(NULL) AS fetched_at, BIGINT(NULL) AS response_id) AS version",
        "0 AS point",
    )

    def is_inlier(day: Column, index: Column) -> Column:
        width = 2 * MAX_OUTLIER_DAYS + 1
        start = greatest(least(index - MAX_OUTLIER_DAYS, size("days") - width), lit(0))
        return ~_is_step_change(
            day["close"] / _median(F.slice("days", start + 1, width)["close"])
        )

    return (
        feed_closes.unionByName(stored_closes)
        .filter("close_price > 0")
        .groupBy(*_VERSION_KEY, "date")
        .agg(expr("DOUBLE(max_by(close_price, point)) AS close"))
        .groupBy(*_VERSION_KEY)
        .agg(expr("sort_array(collect_list(struct(date, close))) AS days"))
        .withColumn("days", F.filter("days", is_inlier))
    )


def _find_constant_ratio_runs(versions: DataFrame) -> DataFrame:
    """Find runs of days where a response has a constant price ratio to the previous version.

    A response quotes all days on the same share basis. If the ratio changes because of a jump in
    the response rather than in the previous version, the response is invalid and the comparison
    is discarded.
    """
    day_window = Window.partitionBy("isin", "date").orderBy("version")
    pair_window = Window.partitionBy(*_VERSION_PAIR_KEY).orderBy("date")
    ratio_shift = lag("change").over(pair_window) / col("change")
    price_move = col("close") / lag("close").over(pair_window)
    return (
        versions.selectExpr(
            *_VERSION_KEY, "array_max(days.date) AS reach", "inline(days)"
        )
        .withColumn("compared_with", lag("version").over(day_window))
        .withColumn("change", lag("close").over(day_window) / col("close"))
        .filter("change IS NOT NULL")
        .withColumns(
            {
                "turns": _is_step_change(ratio_shift),
                "jumps": _is_closer_to_ratio(price_move, ratio_shift),
            }
        )
        .withColumn("stretch", count_if("turns").over(pair_window))
        .groupBy(*_VERSION_PAIR_KEY, "reach", "stretch")
        .agg(
            expr("sort_array(collect_list(struct(date, change))).change AS changes"),
            expr("max(date) AS last_day"),
            expr("max_by(close, date) AS new_close"),
            expr("count_if(turns AND jumps) AS jumps"),
        )
        .withColumn(
            "jumps", F.sum("jumps").over(Window.partitionBy(*_VERSION_PAIR_KEY))
        )
        .filter(f"jumps = 0 AND size(changes) >= {MIN_RESTATED_DAYS}")
    )


def _find_restatements(runs: DataFrame) -> DataFrame:
    """Find each ``step`` in a response's price ratio to the latest earlier version it overlaps."""
    run_length = size("changes")
    end_ratio = _median(F.slice("changes", -MIN_RESTATED_DAYS, MIN_RESTATED_DAYS))
    start_ratio = _median(F.slice("changes", 1, MIN_RESTATED_DAYS))
    restated_days = F.sum(when(_is_step_change(end_ratio), run_length)).over(
        Window.partitionBy(*_VERSION_KEY)
    )
    with_counts = runs.withColumn("restated_days", restated_days)
    latest_runs = first_per_key(
        with_counts, _VERSION_KEY, [desc("compared_with")], with_ties=True
    )
    run_window = Window.partitionBy(*_VERSION_KEY).orderBy("last_day")
    with_steps = latest_runs.withColumn(
        "step", end_ratio / lead(start_ratio, 1, 1.0).over(run_window)
    )
    # A split restates all earlier days, so it cannot follow a run where the versions match.
    unchanged_run_count = count_if(~_is_step_change(end_ratio)).over(run_window)
    return (
        with_steps.withColumn("agreed", unchanged_run_count)
        .filter("agreed = 0")
        .filter(_is_step_change(col("step")))
    )


def _filter_confirmed_restatements(restatements: DataFrame) -> DataFrame:
    """Drop restatements that are duplicates, retractions, retracted or match no split ratio."""
    order_by = ["version", "last_day"]
    extent = struct("reach", "restated_days").alias("extent")
    event = struct("version", "compared_with", "step", extent)
    security_window = Window.partitionBy("isin").orderBy(*order_by)
    ratio_window = Window.partitionBy("isin", "ratio").orderBy(*order_by)

    def is_reversal(later: Column, earlier: Column) -> Column:
        is_inverse = ~_is_step_change(later["step"] * earlier["step"])
        return (is_inverse & (later["compared_with"] == earlier["version"])).eqNullSafe(
            True
        )

    prev_event, next_event, second_next_event = (
        lead(event, offset).over(security_window) for offset in (-1, 1, 2)
    )
    next_covers_event = next_event["extent"] >= event["extent"]
    is_retracted = (
        is_reversal(next_event, event)
        & next_covers_event
        & ~is_reversal(second_next_event, next_event)
    )
    prev_version = lag("version").over(ratio_window)
    is_duplicate = (prev_version > col("compared_with")) & (
        prev_version < col("version")
    )
    flagged = restatements.withColumn(
        "spurious", is_duplicate | is_retracted | is_reversal(event, prev_event)
    )
    return flagged.filter("spurious IS NOT TRUE AND ratio IS NOT NULL")


def detect_splits(
    securities: DataFrame, prices: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return one row per detected split, with its ``ratio`` of new shares to old.

    The split took effect after ``last_old_day``, the last day the earlier version quotes at
    pre-split prices, and no later than ``first_new_day``. ``new_close`` is a split-adjusted close
    from around that time.

    A split already detected in an intermediate response is not counted again. A response that
    immediately reverts to the earlier prices is not treated as a reverse split. It retracts the
    split if it covers the same or newer days and is not itself reverted; otherwise it is stale.
    """
    versions = materialize(_build_close_price_versions(securities, prices, feed))
    restatements = _find_restatements(_find_constant_ratio_runs(versions))
    splits = _filter_confirmed_restatements(
        restatements.withColumn("ratio", _match_split_ratio(col("step")))
    )
    earlier_versions = versions.selectExpr("isin", "version AS compared_with", "days")

    def is_split_day(day: Column, index: Column) -> Column:
        price_ratio = get("days", index - 1)["close"] / day["close"]
        return (day["date"] > col("last_day")) & _is_closer_to_ratio(
            price_ratio, col("ratio")
        )

    split_date = array_min(F.filter("days", is_split_day)["date"])
    return (
        splits.join(earlier_versions, ["isin", "compared_with"])
        .withColumn("stepped_on", split_date)
        .selectExpr(
            "isin",
            "array_max(filter(days.date, day -> (day >= stepped_on) IS NOT TRUE)) AS last_old_day",
            "greatest(coalesce(stepped_on, DATE(version.fetched_at)), date_add(last_old_day, 1)) "
            "AS first_new_day",
            "ratio",
            "new_close",
            "restated_days",
            "version.response_id",
        )
    )


def adjust_holdings(operations: DataFrame, splits: DataFrame, as_of: date) -> DataFrame:
    """Return each open holding's quantity and average cost, both as recorded and split-adjusted.

    A trade's quantity is multiplied by the ratios of all later splits whose ``last_old_day`` is
    before ``as_of``. The total cost is unchanged, so the average cost scales inversely. For trades
    between ``last_old_day`` and ``first_new_day``, the trade price determines whether the trade is
    pre-split or post-split.
    """
    splits_by_security = (
        splits.filter(col("last_old_day") < as_of)
        .groupBy("isin")
        .agg(
            expr(
                "collect_set(struct(last_old_day, first_new_day, ratio, new_close)) AS splits"
            )
        )
    )

    def apply_split(factor: Column, split: Column) -> Column:
        has_pre_split_price = _is_closer_to_ratio(
            col("net_unit_price") / split["new_close"], split["ratio"]
        )
        is_pre_split = (col("date") <= split["last_old_day"]) | (
            (col("date") < split["first_new_day"]) & has_pre_split_price
        )
        return when(is_pre_split, factor * split["ratio"]).otherwise(factor)

    trades = filter_trades(operations).filter(col("date") <= as_of)
    factor = coalesce(aggregate(sort_array("splits"), lit(1.0), apply_split), lit(1.0))
    trades_with_factor = skew_join(
        trades, splits_by_security, ["isin"], "left"
    ).withColumn("factor", factor)
    holdings = trades_with_factor.groupBy(*HOLDING_KEY).agg(
        F.sum(signed_quantity()).alias("total_quantity"),
        round_double(F.sum(signed_quantity() * col("factor")), 6).alias(
            "adjusted_quantity"
        ),
        expr("min_by(factor, struct(date, id)) AS split_factor"),
    )
    total_cost = expr("DOUBLE(sum(quantity * net_unit_price))")
    unit_costs = (
        trades_with_factor.filter("operation_type = 'purchase'")
        .groupBy("owner_id", "isin")
        .agg(
            try_divide(total_cost, F.sum("quantity")).alias("unit_cost_price"),
            try_divide(total_cost, expr("sum(quantity * factor)")).alias(
                "adjusted_unit_cost_price"
            ),
        )
    )
    open_holdings = holdings.filter("adjusted_quantity > 0")
    return skew_join(open_holdings, unit_costs, ["owner_id", "isin"], "left").select(
        *HOLDING_KEY,
        "total_quantity",
        "unit_cost_price",
        "split_factor",
        "adjusted_quantity",
        "adjusted_unit_cost_price",
    )

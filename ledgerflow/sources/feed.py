"""Market data provider responses: listings and wide-format series named by ticker."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    expr,
    inline,
    lit,
    max_by,
    struct,
    xxhash64,
)

from ledgerflow.functions.text import fold
from ledgerflow.operators.relational import first_per_key
from ledgerflow.schemas import BAR_COLUMNS, MARKET_FEED, PRICE

# Maps each OHLCV bar column to the provider's name for it. Series are named "<name>_<ticker>".
SERIES_NAMES = {
    "open_price": "Open",
    "close_price": "Close",
    "high": "High",
    "low": "Low",
    "volume": "Volume",
}

# Ordering used to deduplicate bars per ticker and date; the bar with the highest values is kept.
BAR_RECENCY_COLUMNS = ("fetched_at", "response_id", "point")


def unpivot_download(
    wide_df: DataFrame, fetched_at: datetime, date_column: str = "Date"
) -> DataFrame:
    """Unpivot a download with one column per series, such as ``Close_ABC``, into feed rows.

    Each ticker becomes one response, with one data point per date in the download.
    """
    prefixes = tuple(f"{name}_" for name in SERIES_NAMES.values())
    series_columns = [name for name in wide_df.columns if name.startswith(prefixes)]
    if not series_columns:
        raise ValueError(f"no column is named like Close_<ticker>: {wide_df.columns}")
    values = array(*(col(f"`{name}`").try_cast("double") for name in series_columns))
    return (
        wide_df.select(
            col(date_column).try_cast("date").alias("date"),
            inline(arrays_zip(lit(series_columns), values)).alias("name", "point"),
        )
        .groupBy("name")
        .agg(expr("sort_array(collect_list(struct(date, point))) AS days"))
        .groupBy(expr("substr(name, instr(name, '_') + 1) AS ticker"))
        .agg(
            expr("first(days.date) AS dates"),
            expr(
                "sort_array(collect_list(struct(name, days.point AS points))) AS series"
            ),
        )
        .withColumn("fetched_at", lit(fetched_at))
        .withColumn("response_id", xxhash64("ticker", "fetched_at"))
        .withColumns(dict.fromkeys(["error", "quote_type", "exchange"], lit(None)))
        .transform(MARKET_FEED.conform)
    )


def explode_bars(feed_df: DataFrame) -> DataFrame:
    """Explode responses that have all five series into typed bars; invalid values become null."""
    series_df = feed_df.filter("error IS NULL").withColumns(
        {
            column: expr(
                f"get(filter(series, entry -> entry.name = '{name}_' || ticker), 0)"
            )
            for column, name in SERIES_NAMES.items()
        }
    )
    has_all_series = " AND ".join(f"{column} IS NOT NULL" for column in SERIES_NAMES)
    exploded_df = series_df.selectExpr(
        "ticker",
        "fetched_at",
        "response_id",
        f"IF({has_all_series}, dates, NULL) AS date",
        *(f"coalesce({column}.points, array()) AS {column}" for column in SERIES_NAMES),
    ).selectExpr(
        "ticker",
        "fetched_at",
        "response_id",
        f"posexplode(arrays_zip(date, {', '.join(SERIES_NAMES)})) AS (point, bar)",
    )
    price_columns = [column for column, dtype in BAR_COLUMNS.items() if dtype == PRICE]
    return exploded_df.filter("bar.date IS NOT NULL").selectExpr(
        "ticker",
        "bar.date",
        *(f"try_cast(bar.{column} AS {PRICE}) AS {column}" for column in price_columns),
        "IF(abs(bar.volume) < pow(2, 63), BIGINT(round(bar.volume)), NULL) AS volume",
        *BAR_RECENCY_COLUMNS,
    )


def deduplicate_bars(bars_df: DataFrame, per: str = "ticker") -> DataFrame:
    """Keep the latest bar for each ``per`` key and date, without mixing values across bars."""
    latest_bar = max_by(
        struct(*BAR_COLUMNS, "response_id", "fetched_at"), struct(*BAR_RECENCY_COLUMNS)
    )
    return (
        bars_df.groupBy(per, "date")
        .agg(latest_bar.alias("bar"))
        .select(per, "date", "bar.*")
    )


def get_daily_bars(feed_df: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and date."""
    return deduplicate_bars(explode_bars(feed_df)).drop("fetched_at")


def get_latest_listings(feed_df: DataFrame) -> DataFrame:
    """Return the provider's latest ``quote_type`` and ``exchange`` for each ``ticker_key``."""
    responses_df = feed_df.filter("error IS NULL AND quote_type IS NOT NULL")
    latest_df = first_per_key(
        responses_df.withColumn("ticker_key", fold("ticker")),
        ["ticker_key"],
        [desc("fetched_at"), desc("response_id")],
    )
    return latest_df.select("ticker_key", "quote_type", "exchange")

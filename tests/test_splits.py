"""Test that each split in synthetic price histories is detected once, with no false positives."""

from datetime import timedelta
from statistics import median

import pytest

from ledgerflow.operators import splits
from ledgerflow.plans import portfolio, quotes
from ledgerflow.schemas import MARKET_FEED, OPERATIONS, PRICES, SECURITIES
from tests.builders import TODAY, answer, day
from tests.compare import collect_column, connect_duckdb, collect_rows

DAYS = [day("2024-01-01") + timedelta(offset) for offset in range(12)]

# For each security: its stored closes, then the closes of each feed response in arrival order.
PRICE_HISTORIES = {
    "DOUBLE": [[100] * 6, [50] * 9],
    "REVERSE": [[1] * 4 + [10] * 4, [10] * 8],
    "DIVIDEND": [[100] * 6, [97] * 6],
    "BOTH": [[150] * 6, [98] * 6],
    "BAD_POINTS": [[100] * 8, [100, 50, 100, float("nan"), 100, 50, 0, None]],
    "SEEN_TWICE": [[100] * 8, [None] * 4 + [50] * 4, [50] * 4],
    "TWO_SPLITS": [[120] * 4 + [60] * 4 + [20] * 4, [20] * 12],
    "IN_TURN": [[120] * 4, [60] * 8, [30] * 12],
    "FEED_ONLY": [[], [90] * 5, [30] * 6],
    "STALE": [[100] * 8, [50] * 8, [None] * 5 + [100] * 4, [None] * 5 + [50] * 5],
    "WITHDRAWN": [[100] * 8, [50] * 8, [100] * 8],
    "RESTORED": [[100] * 6, [19.7] * 8, [100] * 8, [19.7] * 10],
    "ABSURD": [[100] * 12, [100] * 5 + [0.01] * 3 + [100] * 4],
    "WRONG_START": [[100] * 12, [10] * 5 + [100] * 7],
    "WRONG_END": [[100] * 8 + [1000] * 4, [100] * 12],
    "LARGE": [[100] * 6, [4.85] * 6],
    "EARLY_DAYS": [[100] * 12, [50] * 4],
    "LATER_STEP": [[100] * 8 + [50] * 4, [50] * 4],
}


@pytest.fixture
def found(frame):
    prices = [
        dict(isin=isin, date=date, close_price=close)
        for isin, (stored, *_) in PRICE_HISTORIES.items()
        for date, close in zip(DAYS, stored)
    ]
    responses = [
        answer(isin, dict(zip(DAYS, closes)))
        for isin, (_, *feed_closes) in PRICE_HISTORIES.items()
        for closes in feed_closes
    ]
    securities = frame(
        SECURITIES, *(dict(isin=isin, ticker=isin) for isin in PRICE_HISTORIES)
    )
    feed = frame(MARKET_FEED, *responses)
    return splits.detect_splits(securities, frame(PRICES, *prices), feed.union(feed))


def test_detects_synthetic_splits(found):
    assert collect_rows(found, "isin", "last_old_day", "ratio") == [
        ("BOTH", "2024-01-06", 1.5),
        ("DOUBLE", "2024-01-06", 2),
        ("EARLY_DAYS", "2024-01-12", 2),
        ("FEED_ONLY", "2024-01-05", 3),
        ("IN_TURN", "2024-01-04", 2),
        ("IN_TURN", "2024-01-08", 2),
        ("LARGE", "2024-01-06", 20),
        ("LATER_STEP", "2024-01-08", 2),
        ("RESTORED", "2024-01-06", 5),
        ("REVERSE", "2024-01-04", 0.1),
        ("SEEN_TWICE", "2024-01-08", 2),
        ("STALE", "2024-01-08", 2),
        ("TWO_SPLITS", "2024-01-04", 2),
        ("TWO_SPLITS", "2024-01-08", 3),
    ]


def test_adjusts_only_pre_split_trades(found, frame):
    operations = frame(
        OPERATIONS,
        dict(isin="DOUBLE", date="2023-05-05", quantity=10, net_unit_price=100),
        dict(isin="DOUBLE", date="2024-01-07", quantity=15, operation_type="sale"),
        dict(isin="TWO_SPLITS", date="2024-01-04", quantity=1, net_unit_price=120),
        dict(isin="TWO_SPLITS", date="2024-01-05", quantity=1, net_unit_price=60),
        dict(isin="REVERSE", date="2024-01-02", quantity=30, net_unit_price=1),
        dict(isin="REVERSE", date="2024-01-07", quantity=3, operation_type="sale"),
        dict(isin="EARLY_DAYS", date="2024-01-08", quantity=1, net_unit_price=100),
        dict(isin="LARGE", date="2024-02-01", quantity=1, net_unit_price=100),
        dict(isin="LARGE", date="2024-02-02", quantity=1, net_unit_price=5),
        dict(isin="DIVIDEND", date="2024-01-02", quantity=4, net_unit_price=100),
    )
    holdings = splits.adjust_holdings(operations, found, TODAY)
    assert collect_rows(holdings.drop("owner_id", "account_id")) == [
        ("DIVIDEND", 4, 100, 1, 4, 100),
        ("DOUBLE", -5, 100, 2, 5, 50),
        ("EARLY_DAYS", 1, 100, 2, 2, 50),
        ("LARGE", 2, 52.5, 20, 21, 5),
        ("TWO_SPLITS", 2, 90, 6, 9, 20),
    ]
    pre_split_holdings = splits.adjust_holdings(operations, found, day("2024-01-04"))
    assert set(collect_column(pre_split_holdings, "split_factor")) == {1}


def compute_restatement_ratios(data_dir, feed_table, stored):
    """Return each ISIN's cumulative split ratio from first to latest response.

    Small restatements are treated as dividend adjustments and ignored.
    """
    closes = connect_duckdb(data_dir).sql(
        f"""
        WITH answers AS (
            SELECT DISTINCT isin, fetched_at, response_id, dates,
                list_filter(series, lambda it: it.name = 'Close_' || ticker)[1].points AS closes
            FROM {feed_table} JOIN securities USING (ticker)
            WHERE error IS NULL AND list_has_all([it.name FOR it IN series],
                [it || '_' || ticker FOR it IN ['Open', 'Close', 'High', 'Low', 'Volume']])
            UNION ALL
            SELECT isin, NULL, NULL, list(date), list(close_price::DOUBLE) FROM security_prices
            WHERE {stored} GROUP BY isin)
        SELECT isin, dates, closes FROM answers ORDER BY fetched_at NULLS FIRST, response_id"""
    )
    rebased_closes, net_ratios = {}, {}
    for isin, dates, points in closes.fetchall():
        valid_closes = {
            (isin, date): close
            for date, close in zip(dates, points)
            if (close or 0) > 0
        }
        ratios = [
            rebased_closes[key] / valid_closes[key]
            for key in valid_closes
            if key in rebased_closes
        ]
        if len(ratios) >= 3 and not 0.87 < median(ratios) / net_ratios[isin] < 1.15:
            net_ratios[isin] = median(ratios)
        scale = net_ratios.setdefault(isin, 1)
        rebased_closes |= {key: close * scale for key, close in valid_closes.items()}
    return {
        isin: ratio for isin, ratio in net_ratios.items() if not 0.87 < ratio < 1.15
    }


def compute_net_split_ratios(detected_splits):
    net_ratios = {}
    for isin, ratio in detected_splits:
        net_ratios[isin] = net_ratios.get(isin, 1) * ratio
    return {
        isin: ratio for isin, ratio in net_ratios.items() if ratio != pytest.approx(1)
    }


def test_detects_varied_ratios_despite_stale_responses_and_bad_closes(
    spark, large_dir, frame
):
    feed = spark.read.parquet(f"{large_dir}/earlier_feed.parquet")
    securities = spark.read.parquet(f"{large_dir}/securities.parquet")
    detected = collect_rows(
        splits.detect_splits(securities, frame(PRICES), feed), "isin", "ratio"
    )
    expected = compute_restatement_ratios(large_dir, "earlier_feed", stored=False)
    assert len(expected) > 50 and compute_net_split_ratios(detected) == pytest.approx(
        expected, rel=0.08
    )


def test_detected_splits_match_halved_closes_in_generated_data(spark, large_dir):
    detected = collect_rows(quotes.share_splits(spark, large_dir), "isin", "ratio")
    expected = compute_restatement_ratios(large_dir, "market_feed", stored=True)
    assert detected == sorted((isin, round(ratio)) for isin, ratio in expected.items())

    holdings = portfolio.split_adjusted_holdings(spark, large_dir).collect()
    adjusted = [row for row in holdings if row.adjusted_quantity != row.total_quantity]
    assert adjusted and all(
        (row.isin, row.split_factor) in detected for row in adjusted
    )

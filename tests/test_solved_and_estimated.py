"""Check results with no SQL equivalent against their defining equations and error bounds."""

import bisect

import pytest

from ledgerflow.plans import loans, portfolio, spending
from ledgerflow.plans.sql import build_duckdb_sql
from tests.compare import connect_duckdb, run_reference_sql

parametrize_stores = pytest.mark.parametrize("store", ["medium_dir", "odd_dir"])


def changes_sign_near(func, root):
    return func(root * (1 - 1e-9)) * func(root * (1 + 1e-9)) <= 0


@parametrize_stores
def test_loan_npv_is_zero_at_effective_rate(spark, request, store):
    data_dir = request.getfixturevalue(store)
    schedules = connect_duckdb(data_dir).sql(f"""
        SELECT a.loan_id, amount::DOUBLE, list(coalesce(prepaid, 0)
            + CASE WHEN phase = 'repayment' THEN due ELSE 0 END ORDER BY month_duration)
        FROM ({build_duckdb_sql("loan_amortization")}) a JOIN loans ON id = a.loan_id
        LEFT JOIN ({build_duckdb_sql("loan_prepayments")}) p ON p.loan_id = id AND k = month_duration
        GROUP BY ALL""")
    results = {
        row.loan_id: row for row in loans.loan_effective_rate(spark, data_dir).collect()
    }
    assert any(row.annual_factor for row in results.values())
    for loan_id, amount, payments in schedules.fetchall():
        row = results.pop(loan_id)
        if None in payments:
            assert row.total_paid is None and row.annual_factor is None
            continue

        def npv(monthly_factor):
            return (
                sum(paid / monthly_factor**month for month, paid in enumerate(payments))
                - amount
            )

        assert row.total_paid == pytest.approx(sum(payments), abs=1e-6)
        if min(payments) >= 0 and max(payments[1:]) > 0 and npv(0.95) >= 0 >= npv(2):
            assert changes_sign_near(npv, row.annual_factor ** (1 / 12))
        else:
            assert row.annual_factor is None
    assert not results


@parametrize_stores
def test_net_future_value_is_zero_at_money_weighted_return(spark, request, store):
    data_dir = request.getfixturevalue(store)
    investments = connect_duckdb(data_dir).sql(
        """
        SELECT owner_id, isin,
            sum(CASE operation_type WHEN 'purchase' THEN quantity WHEN 'sale' THEN -quantity END),
            list((DATE '2025-06-20' - date, CASE WHEN operation_type = 'sale' THEN net_amount
                WHEN operation_type IN ('purchase', 'tax') THEN -net_amount ELSE 0 END::DOUBLE)),
            (SELECT arg_max(close_price, p.date) FROM security_prices p
             WHERE p.isin = o.isin AND p.date <= DATE '2025-06-20')
        FROM security_operations o WHERE date <= DATE '2025-06-20' GROUP BY owner_id, isin"""
    )
    results = {
        row[:2]: row
        for row in portfolio.money_weighted_return(spark, data_dir).collect()
    }
    assert any(row.annual_factor for row in results.values())
    for owner_id, isin, quantity, flows, close in investments.fetchall():
        row = results.pop((owner_id, isin))
        if quantity > 0 and close is None:
            assert row.final_value is None and row.annual_factor is None
            continue

        def net_future_value(factor):
            return float(row.final_value) + sum(
                cash * factor ** (age / 365) for age, cash in flows
            )

        assert row.final_value == (quantity * close if quantity > 0 else 0)
        if net_future_value(0.01) * net_future_value(100) < 0:
            assert changes_sign_near(net_future_value, row.annual_factor)
        else:
            assert row.annual_factor is None
    assert not results


@pytest.mark.parametrize("store", ["large_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, store):
    data_dir = request.getfixturevalue(store)
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT category_id, last_day(date), list(amount ORDER BY amount)
        FROM (SELECT DISTINCT transaction_id, category_id, date, amount
              FROM ({build_duckdb_sql("categorize_transactions")}) WHERE is_expense)
        GROUP BY ALL""")
    result = spending.approx_spending_quantiles(spark, data_dir)
    estimates = {row[:2]: row for row in result.collect()}
    for category_id, month, amounts in groups.fetchall():
        row, size = estimates.pop((category_id, month)), len(amounts)
        assert row.transactions == size
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect.bisect_left(amounts, value), bisect.bisect_right(amounts, value)
            )
            assert any(
                abs(rank + 1 - quantile * size) <= 0.005 * size + 1 for rank in ranks
            )
    assert not estimates


@pytest.mark.parametrize("store", ["large_dir", "odd_dir"])
def test_household_counts_are_within_tolerance_and_totals_are_exact(
    spark, request, store
):
    data_dir = request.getfixturevalue(store)
    estimates = {
        row[:2]: row for row in spending.approx_payee_reach(spark, data_dir).collect()
    }
    for exact in run_reference_sql("exact_payee_reach", data_dir).to_pylist():
        row = estimates.pop((exact["clean_payee"], exact["year"]))
        assert (row.transactions, row.amount) == (
            exact["transactions"],
            exact["amount"],
        )
        assert row.households >= 1
        assert abs(row.households - exact["households"]) <= max(
            1, 0.05 * exact["households"]
        )
    assert not estimates

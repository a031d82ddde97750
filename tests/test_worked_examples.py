"""Small test cases with hand-computed expected results."""

import pytest

from ledgerflow.operators import (
    balances,
    loans,
    quotes,
    recurring,
    spending,
    valuation,
    wealth,
)
from ledgerflow.schemas import (
    ACCOUNTS,
    BALANCES,
    CATEGORY_RULES,
    LOANS,
    LOOKUPS,
    OPERATIONS,
    PLANS,
    PRICES,
    SECURITIES,
    TRANSACTIONS,
)
from tests import builders
from tests.builders import FOOD, GROCERIES, TODAY, TRANSFERS, TRAVEL, UNCATEGORIZED, day
from tests.compare import collect_column, collect_rows

LOAN = dict(
    amount=1200,
    flat_rate_value=0.12,
    subscription_date="2024-01-05",
    first_installment_date="2024-03-05",
    total_month_duration=5,
)


def test_category_precedence(frame):
    transactions = frame(
        TRANSACTIONS,
        dict(memo="Retrait DAB", user_tag_category_id=GROCERIES),
        dict(clean_payee="ÉPICERIE"),
        dict(clean_payee="TRAIN"),
        dict(clean_payee="ÉPICERIE", user_tag_category_id=TRAVEL),
        dict(user_tag_category_id=TRAVEL),
        dict(clean_payee="TRAIN", owner_id=2),
        dict(memo="NO PATTERN"),
        dict(user_ignore_transaction=True),
    )
    rules = frame(
        CATEGORY_RULES,
        dict(payee="epicerie", category_id=GROCERIES),
        dict(payee="TRAIN", category_id=TRAVEL),
    )
    lookups = frame(LOOKUPS, *builders.LOOKUPS)
    categorized = spending.categorize_transactions(transactions, rules, lookups)
    assert collect_rows(
        categorized, "transaction_id", "category_id", "parent_category_id", "source"
    ) == [
        (1, builders.WITHDRAWALS, builders.WITHDRAWALS, "withdrawal"),
        (2, GROCERIES, FOOD, "rule"),
        (3, TRAVEL, TRAVEL, "rule"),
        (4, TRAVEL, FOOD, "tag"),
        (5, TRAVEL, UNCATEGORIZED, "tag"),
        (6, UNCATEGORIZED, UNCATEGORIZED, "default"),
    ]


def test_one_payment_settles_two_occurrences(frame):
    plans = frame(
        PLANS,
        dict(payee="Rent", amount=100, start_date="2024-01-05", end_date="2024-04-05"),
    )
    payments = frame(
        TRANSACTIONS,
        dict(clean_payee="RENT", date="2024-01-06", amount=100),
        dict(clean_payee="RENT", date="2024-03-06", amount=200),
    )
    history = recurring.payment_history(plans, payments, TODAY)
    assert collect_rows(history, "due_month_last_day", "status") == [
        ("2024-01-31", "Payé"),
        ("2024-02-29", "Payé en 03/2024"),
        ("2024-03-31", "Payé"),
        ("2024-04-30", "En attente"),
    ]
    arrears = recurring.compute_plan_arrears(plans, payments, day("2024-04-15"))
    assert collect_rows(arrears, "oldest_due_date", "days_overdue", "arrears") == [
        ("2024-04-05", 10, 100)
    ]


def test_yearly_plan_rounds_up_partial_final_period(frame):
    plan = dict(
        amount=1, frequency="yearly", start_date="2022-03-01", end_date="2023-06-01"
    )
    occurrences = recurring.expand_plan_occurrences(frame(PLANS, plan), TODAY)
    assert collect_column(occurrences, "due_month_last_day") == [
        "2022-03-31",
        "2023-03-31",
        "2024-03-31",
    ]


def test_loan_amortization_with_and_without_prepayment(frame):
    prepaid_loan = dict(LOAN, early_payments=[dict(date="2024-04-09", amount=50)] * 2)
    schedule = loans.amortization(frame(LOANS, LOAN, prepaid_loan))
    months = collect_rows(
        schedule, "loan_id", "month_last_day", *loans.SCHEDULE_AMOUNT_COLUMNS
    )
    assert [month[1:] for month in months[:5]] == [
        ("2024-01-31", 1200, 11, 0, 0, 1200),
        ("2024-02-29", 1200, 11, 0, 0, 1200),
        ("2024-03-31", 1200, 144, 408.0265, 396.0265, 935.9735),
        ("2024-04-30", 935.9735, 9.3597, 475.0182, 465.6584, 470.3150),
        ("2024-05-31", 470.3150, 4.7032, 475.0182, 470.3150, 0),
    ]
    assert months[-1][2:] == (370.3150, 3.7032, 374.0182, 370.3150, 0)
    savings = loans.compute_prepayment_savings(frame(LOANS, LOAN, prepaid_loan))
    assert collect_rows(savings, "prepaid", "interest_saved") == [(0, 0), (100, 1)]


def test_daily_valuation_from_purchase_to_liquidation(frame):
    operations = frame(
        OPERATIONS,
        dict(date="2024-01-02", quantity=10, net_unit_price=100),
        dict(date="2024-01-04", quantity=10, net_unit_price=120),
        dict(date="2024-01-05", quantity=5, operation_type="sale"),
        dict(date="2024-01-08", quantity=15, operation_type="sale"),
    )
    closes = {2: 100, 3: 110, 4: 121, 5: 132, 8: 143, 9: 150}
    price_rows = (
        dict(date=f"2024-01-0{n}", close_price=close) for n, close in closes.items()
    )
    prices = frame(PRICES, *price_rows)
    valuations = valuation.daily_valuation(
        operations, prices, frame(SECURITIES, {}), TODAY
    )
    columns = (
        "total_quantity",
        "unit_cost_price",
        "capital_value",
        "capital_gain_rate",
    )
    assert collect_rows(
        valuations, "date", *columns, "global_gain_rate_since_yesterday"
    ) == [
        ("2024-01-02", 10, 100, 1000, 0, 0),
        ("2024-01-03", 10, 100, 1100, 0.1, 0.1),
        ("2024-01-04", 20, 110, 2420, 0.1, 0),
        ("2024-01-05", 15, 110, 1980, 0.2, 0.1),
        ("2024-01-08", 15, 110, 2145, 0.3, 0.1),
    ]


def test_largest_storable_trade_is_valued_without_precision_loss(frame):
    trade = dict(date="2024-01-02", quantity=2**31 - 1, net_unit_price="999999.9999")
    prices = frame(PRICES, dict(date="2024-01-02", close_price="999999.9998"))
    row = valuation.daily_valuation(
        frame(OPERATIONS, trade, trade, trade), prices, frame(SECURITIES, {}), TODAY
    ).first()
    assert row.cost_price * 10_000 == 3 * (2**31 - 1) * 9_999_999_999
    assert row.capital_gain_value * 10_000 == -3 * (2**31 - 1)


def test_net_worth_uses_reconstructed_balance_history(frame):
    lookups = frame(LOOKUPS, *builders.LOOKUPS)
    transactions = frame(
        TRANSACTIONS,
        dict(date="2024-01-10", amount=2000, is_expense=False),
        dict(date="2024-01-11", amount=1500),
        dict(date="2024-02-10", amount=200, user_ignore_transaction=True),
        dict(date="2024-03-05", amount=50, clean_payee="SELF"),
    )
    empty_valuations = valuation.compute_month_end_values(
        *map(frame, (OPERATIONS, PRICES, SECURITIES)), TODAY
    )
    snapshots = frame(
        BALANCES, dict(date="2024-03-20", value=1000), dict(date="2024-02-01", value=7)
    )
    history = balances.balance_history(snapshots, transactions, empty_valuations)
    rules = frame(CATEGORY_RULES, dict(payee="SELF", category_id=TRANSFERS))
    report = spending.monthly_spending(transactions, rules, lookups)
    savings = wealth.compute_savings_rate(report, frame(ACCOUNTS, {}), lookups)
    schedule = loans.amortization(frame(LOANS, LOAN, LOAN))
    net_worth = wealth.net_worth(history, schedule, savings, day("2025-02-10"))
    assert collect_rows(
        net_worth,
        "month_last_day",
        "gross_asset_value",
        "net_asset_value",
        "saving_rate",
    ) == [
        ("2023-12-31", 750, 750, None),
        ("2024-01-31", 1250, -1150, 0.25),
        ("2024-02-29", 1050, -1350, None),
        ("2024-03-31", 1000, -871.95, None),
    ]


@pytest.mark.parametrize(
    ("sold", "windows"), [(1, [("2024-02-15", "2024-03-21")]), (2, [])]
)
def test_import_windows_cover_only_holding_periods(frame, sold, windows):
    operations = frame(
        OPERATIONS,
        dict(date="2024-01-02", quantity=2),
        dict(date="2024-02-10", quantity=sold, operation_type="sale"),
    )
    spans = quotes.compute_holding_spans(
        frame(SECURITIES, {}), operations, day("2024-03-20")
    )
    import_windows = quotes.compute_import_windows(
        spans, frame(PRICES, dict(date="2024-02-15"))
    )
    assert (
        collect_rows(import_windows, "start_import_date", "end_import_date") == windows
    )

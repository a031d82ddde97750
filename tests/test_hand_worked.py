"""Test named queries against hand-computed results on small inputs with ties, nulls or boundaries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import NamedTuple

import pytest

from ledgerflow.schemas import (
    ACCOUNTS,
    BALANCES,
    CATEGORY_RULES,
    INBOX_FILES,
    LOANS,
    LOOKUPS,
    OPERATIONS,
    PLANS,
    PRICES,
    SECURITIES,
    TRANSACTIONS,
)
from tests import builders
from tests.builders import (
    FOOD,
    GROCERIES,
    TRAVEL,
    UNCATEGORIZED,
    day,
    entry,
    ofx,
    ofx_statement,
)
from tests.compare import collect_rows
from tests.test_against_sql import QUERIES


class Case(NamedTuple):
    tables: dict
    columns: str
    expected: list


def listed(columns, *rows, **shared_values):
    """Build row dicts from space-separated column names, one tuple per row, and shared values."""
    return [dict(zip(columns.split(), row), **shared_values) for row in rows]


def make_periodic_rows(interval_days, count, **columns):
    """Build ``count`` rows spaced ``interval_days`` apart, starting on 2020-01-01."""
    return [
        dict(date=day("2020-01-01") + timedelta(interval_days * i), **columns)
        for i in range(count)
    ]


def quoted(isin, closes):
    return [
        dict(row, close_price=close)
        for row, close in zip(make_periodic_rows(1, 99, isin=isin), closes)
    ]


def make_interest_free_loan(subscription_date, first_installment_date, **columns):
    """Build an interest-free loan of 200 that is repaid in two installments."""
    dates = dict(
        subscription_date=subscription_date,
        first_installment_date=first_installment_date,
    )
    return dict(
        dates, amount=200, flat_rate_value=0.0, total_month_duration=3, **columns
    )


CASES = {
    "category_spending_trend": Case(
        {
            TRANSACTIONS: listed(
                "date amount user_tag_category_id",
                ("2024-01-31", 30, GROCERIES),
                ("2024-03-01", 15, GROCERIES),
                ("2024-03-02", 5, None),
            )
        },
        "parent_category_id month_last_day amount month_change year_change average_12m share",
        [
            (UNCATEGORIZED, "2024-03-31", 5, None, None, 5, 0.25),
            (FOOD, "2024-01-31", 30, None, None, 30, 1),
            (FOOD, "2024-02-29", 0, -30, None, 15, None),
            (FOOD, "2024-03-31", 15, 15, None, 15, 0.75),
        ],
    ),
    "category_tree_rollup": Case(
        {
            LOOKUPS: builders.LOOKUPS
            + listed("id parent_id", (1, 2), (2, 1), kind="category"),
            TRANSACTIONS: listed(
                "amount user_tag_category_id", (3, GROCERIES), (4, FOOD), (9, 1)
            ),
        },
        "category_id depth own_amount total_amount",
        [(1, 1, 9, 9), (2, 1, 0, 9), (FOOD, 0, 4, 7), (GROCERIES, 1, 3, 3)],
    ),
    "category_rule_audit": Case(
        {
            CATEGORY_RULES: listed(
                "payee category_id",
                *[
                    ("café", FOOD),
                    ("CAFE", FOOD),
                    ("cafe ", FOOD),
                    ("bus", FOOD),
                    ("bus", TRAVEL),
                ],
            ),
            TRANSACTIONS: [dict(clean_payee="Cafe", user_ignore_transaction=True), {}],
        },
        "rule_id matches last_match_date status",
        [
            (1, 1, "2024-01-10", "ok"),
            (2, 1, "2024-01-10", "repeat"),
            (3, 0, None, "unused"),
            (4, 0, None, "conflict"),
            (5, 0, None, "conflict"),
        ],
    ),
    "top_uncategorized_payees": Case(
        {
            CATEGORY_RULES: [dict(payee="ruled", category_id=FOOD)],
            TRANSACTIONS: [
                *(dict(clean_payee=name) for name in [*"aBCDEFGH", "RULED", None]),
                *listed("clean_payee", "0", "1", is_expense=False),
                *[dict(clean_payee="z", amount=6, memo=None)] * 2,
                dict(clean_payee="tagged", amount=99, user_tag_category_id=FOOD),
            ],
        },
        "place clean_payee",
        list(enumerate("zBCDEFGHa0", start=1)),
    ),
    "payee_variant_groups": Case(
        {
            TRANSACTIONS: [
                dict(clean_payee=name)
                for name in [
                    "BOULANGE",
                    "BOULANGE 2",
                    *["BOULANGÉ"] * 2,
                    "BOULANG",
                    None,
                ]
            ]
        },
        "clean_payee transactions canonical_payee group_size",
        [
            ("BOULANG", 1, "BOULANG", 1),
            ("BOULANGE", 1, "BOULANGÉ", 3),
            ("BOULANGE 2", 1, "BOULANGÉ", 3),
            ("BOULANGÉ", 2, "BOULANGÉ", 3),
        ],
    ),
    "duplicate_charges": Case(
        {
            TRANSACTIONS: [
                *make_periodic_rows(1, 3, clean_payee="A"),
                *make_periodic_rows(2, 2, clean_payee="B"),
                *make_periodic_rows(0, 2, clean_payee="C", amount=0),
                *make_periodic_rows(0, 2),
            ]
        },
        "first_id first_date last_date charges excess_amount",
        [(1, "2020-01-01", "2020-01-03", 3, 20)],
    ),
    "unusual_expenses": Case(
        {
            TRANSACTIONS: [
                *(
                    dict(clean_payee="A", amount=amount)
                    for amount in [10] * 6 + [15, 15.01]
                ),
                *(dict(clean_payee="B", amount=amount) for amount in [10] * 6 + [999]),
            ]
        },
        "transaction_id median_amount deviation",
        [(8, 10, 0)],
    ),
    "plan_overruns": Case(
        {
            PLANS: [
                dict(payee="gas", amount=5, maximum_amount=10, start_date="2024-01-01")
            ],
            TRANSACTIONS: listed(
                "date amount",
                *[("2024-01-05", 6), ("2024-01-05", 6), ("2024-02-29", 11)],
                *[("2024-03-05", 10), ("2024-04-05", 13)],
                clean_payee="GAS",
            ),
        },
        "month_last_day payments excess streak",
        [("2024-01-31", 2, 2, 1), ("2024-02-29", 1, 1, 2), ("2024-04-30", 1, 3, 1)],
    ),
    "recurring_payment_discovery": Case(
        {
            PLANS: [dict(payee="à", amount=1, start_date="2030-01-01")],
            TRANSACTIONS: [
                *(
                    dict(row, amount=i)
                    for i, row in enumerate(make_periodic_rows(35, 6, clean_payee="A"))
                ),
                *make_periodic_rows(350, 3, clean_payee="B"),
                *make_periodic_rows(36, 6, clean_payee="TOO SLOW"),
                *make_periodic_rows(30, 5, clean_payee="TOO FEW") * 2,
            ],
        },
        "clean_payee frequency last_date typical_amount planned",
        [
            ("A", "monthly", "2020-06-24", 2, True),
            ("B", "yearly", "2021-12-01", 10, False),
        ],
    ),
    "loan_deferral_years": Case(
        {
            LOANS: listed(
                "flat_rate_value first_installment_date",
                *[(0.1, "2021-06-15"), (None, "2020-02-15")],
                amount=1200,
                subscription_date="2020-01-15",
                total_month_duration=60,
            )
        },
        "loan_id deferral_year month_last_day opening interest closing",
        [
            (1, 1, "2020-01-31", 1200, 110, 1310),
            (1, 2, "2021-01-31", 1310, 131, 1441),
            (2, 1, "2020-01-31", 1200, None, None),
        ],
    ),
    "asset_allocation": Case(
        {
            SECURITIES: listed(
                "isin type", ("A", "ETF"), ("B", "ETF"), ("C", "BOND"), ("D", "X")
            ),
            OPERATIONS: listed("isin", *"BACD", date="2020-01-01", quantity=1),
            PRICES: sum(map(quoted, "ABCD", [[1, 3], [1, 3], [1, 2], [9]]), []),
        },
        "type securities value share largest_isin",
        [("BOND", 1, 2, 0.25, "C"), ("ETF", 2, 6, 0.75, "A")],
    ),
    "realized_gains": Case(
        {
            OPERATIONS: listed(
                "date operation_type quantity net_unit_price net_amount fees",
                ("2023-12-31", "sale", 1, 5, 5, None),
                ("2024-01-01", "purchase", 1, 10, 10, 1),
                ("2024-01-02", "purchase", 2, 20, 40, 1),
                ("2024-01-02", "sale", 1, 30, 30, None),
                ("2024-02-01", "tax", 1, 2, 2, None),
            )
        },
        "year quantity_sold proceeds realized_gain uncosted_sales fees taxes",
        [(2023, 1, 5, 0, 1, 0, 0), (2024, 1, 30, 13.3333, 0, 2, 2)],
    ),
    "security_risk": Case(
        {
            PRICES: quoted("A", [100, 0, 50, None, 75])
            + quoted("B", [2, 3])
            + quoted("C", [0])
        },
        "isin quotes growth volatility max_drawdown",
        [("A", 3, 0.75, 126**0.5, 0.5), ("B", 2, 1.5, None, 0)],
    ),
    "holding_correlations": Case(
        {
            OPERATIONS: [
                dict(owner_id=owner, isin=isin, date="2020-01-01", quantity=1)
                for owner, holdings in enumerate(["AB", "AB", "AC", "AD", "AE"])
                for isin in holdings
            ],
            PRICES: [
                *quoted("A", [1, 2] * 15 + [1]),
                *quoted("B", [2, 1] * 15 + [2]),
                *quoted("C", [0.0001 * 2**power for power in range(31)]),
                *quoted("D", [1, 2] * 15),
            ],
        },
        "isin_a isin_b households common_days correlation",
        [
            ("A", "B", 2, 30, -1),
            ("A", "C", 1, 30, None),
            ("A", "D", 1, 29, None),
            ("A", "E", 1, 0, None),
        ],
    ),
    "portfolio_daily_return": Case(
        {
            SECURITIES: [{}],
            OPERATIONS: [dict(date="2020-01-01", quantity=2, net_unit_price=10)],
            PRICES: quoted("XX1", [12, 9, None]),
        },
        "date capital_value cost_price global_gain_rate global_gain_rate_since_yesterday drawdown",
        [
            ("2020-01-01", 24, 20, 0.2, 0, 0),
            ("2020-01-02", 18, 20, -0.1, -0.3, 0.3),
            ("2020-01-03", None, 20, None, 0, None),
        ],
    ),
    "quote_gaps": Case(
        {
            PRICES: listed(
                "isin date close_price",
                *[
                    ("A", "2024-01-29", 1),
                    ("A", "2024-02-01", None),
                    ("A", "2024-02-02", 1),
                ],
                *[
                    ("B", "2024-01-30", 1),
                    ("B", "2024-02-02", 1),
                    ("B", "2024-02-05", 1),
                ],
            )
        },
        "isin gap_start gap_end missing_days hits_month_end",
        [
            ("A", "2024-01-30", "2024-02-01", 2, True),
            ("B", "2024-02-01", "2024-02-01", 1, False),
        ],
    ),
    "balance_reconciliation": Case(
        {
            BALANCES: [
                dict(row, value=value)
                for row, value in zip(make_periodic_rows(2, 3), [100, 80, 85])
            ],
            TRANSACTIONS: make_periodic_rows(1, 3, user_ignore_transaction=True),
        },
        "date previous_date transactions net_flow difference",
        [
            ("2020-01-03", "2020-01-01", 2, -20, 0),
            ("2020-01-05", "2020-01-03", 0, 0, 5),
        ],
    ),
    "overdraft_episodes": Case(
        {
            BALANCES: [dict(date="2024-01-10", value=-3)],
            TRANSACTIONS: listed(
                "date amount is_expense",
                *[("2024-01-01", 1, True), ("2024-01-04", 5, False)],
                *[("2024-01-09", 3, True), ("2024-01-11", 99, False)],
            ),
        },
        "start_date end_date days lowest_balance ongoing",
        [
            ("2024-01-01", "2024-01-03", 3, -5, False),
            ("2024-01-09", "2024-01-10", 2, -3, True),
        ],
    ),
    "debt_service_ratio": Case(
        {
            ACCOUNTS: [{}],
            LOANS: [
                make_interest_free_loan("2023-12-05", "2024-01-05", owner_id=owner)
                for owner in range(4)
            ],
            TRANSACTIONS: listed(
                "owner_id amount", *enumerate([400, 400, 200, 0]), is_expense=False
            ),
        },
        "owner_id instalments ratio percentile",
        [
            (0, 100, 0.25, 2 / 3),
            (1, 100, 0.25, 2 / 3),
            (2, 100, 0.5, 1),
            (3, 100, None, None),
        ],
    ),
    "cash_projection": Case(
        {
            BALANCES: listed("date value", ("2020-01-01", 5), ("2020-01-02", 1000)),
            LOANS: [make_interest_free_loan("2025-05-05", "2025-06-05")],
            PLANS: [
                *[dict(amount=10, start_date="2025-01-31", end_date="2025-08-01")] * 2,
                dict(
                    amount=500,
                    start_date="2021-06-30",
                    frequency="annual",
                    is_expense=False,
                ),
            ],
        },
        "planned_flow loan_due projected_cash",
        [(-20, 0, 860), (-20, 100, 880), *[(0, 0, 860)] * 9, (500, 0, 1360)],
    ),
    "redelivery_conflicts": Case(
        {
            TRANSACTIONS: [
                dict(account_id=111, date="2024-03-05", amount=5, payee="SHOP")
            ],
            INBOX_FILES: listed(
                "file_name content",
                (
                    "a.ofx",
                    ofx(
                        ofx_statement(
                            entry(1), entry(1, 5, name="shop"), entry(2, memo=None)
                        )
                    ),
                ),
                (
                    "b.ofx",
                    ofx(
                        ofx_statement(entry(2, memo=None), entry(2, posted="20240306"))
                    ),
                ),
            ),
        },
        "file_id position transaction_id kept_from differing amount_difference",
        [(1, 2, 1, "store", "amount,payee", 10), (2, 2, 2, "inbox", "date,memo", 0)],
    ),
    "store_audit": Case(
        {
            ACCOUNTS: [{}, dict(bank_id=11)],
            TRANSACTIONS: [
                dict(date="2025-06-20", memo="é" * 256),
                dict(
                    date="2025-06-21",
                    clean_payee="x" * 129,
                    owner_id=2,
                    user_tag_category_id=11,
                ),
            ],
            OPERATIONS: listed(
                "operation_type", ["tax"], ["Tax"], date="2024-01-01", quantity=1
            ),
            PLANS: [
                dict(
                    start_date="2024-01-02", end_date="2024-01-02", frequency="MÖNTHLY"
                )
            ],
            LOANS: [{}],
        },
        "rule checked violations",
        [
            ("account_lookup", 2, 1),
            ("balance_account", 0, 0),
            ("loan_rate", 1, 1),
            ("operation_repeated", 2, 2),
            ("operation_security", 2, 2),
            ("operation_type", 2, 1),
            ("plan_dates", 1, 0),
            ("plan_frequency", 1, 0),
            ("price_missing", 0, 0),
            ("transaction_account", 2, 1),
            ("transaction_future", 2, 1),
            ("transaction_length", 2, 1),
            ("transaction_tag", 2, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    items = (item for item in request.session.items if item.path == request.path)
    selected_names = [item.callspec.params["name"] for item in items]

    def run_case(name, tmp_dir):
        data_dir = builders.write_tables(
            tmp_dir, {LOOKUPS: builders.LOOKUPS, **CASES[name].tables}
        )
        return collect_rows(
            QUERIES[name](spark, data_dir), *CASES[name].columns.split()
        )

    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_rows(results, name):
    assert results[name].result() == [
        pytest.approx(row) for row in CASES[name].expected
    ]

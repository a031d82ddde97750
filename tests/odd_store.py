"""Synthetic store data sampled from small pools of edge cases to force ties and key collisions.

Some statements and exports are intentionally malformed.
"""

import random
from datetime import date, datetime, timedelta, timezone

from ledgerflow import schemas
from tests import builders

OWNERS = [1, 1, 1, 2, 2, 3]
ACCOUNTS = [111, 112, 113, 22222222222]
PAYEES = [
    "CAFÉ DU PORT",
    "Cafe du port",
    "CAFE\u0301 DU PORT",
    "CAFÉ DU PORT ",
    "CAFÉ DU PORT NORD",
    "CAFÉ DU FORT",
    "CAFÉ DU PORTE",
    "LOYER",
    "loyer",
    "PORT",
    "商店 🎂 ΑΘΉΝΑ",
    "商店 🎁 ΑΘΉΝΑ",
]
RAW_PAYEES = [
    *PAYEES,
    "x1234 epicerie  centrale 12/03 14h30",
    "VIR INST DE M.OU MME\u00a0\u00a0STRAßE",
    " X1234 MR ZED",
    "MC ZED 01/02 ",
    "A &amp;amp; B &lt;3",
    "",
    None,
]
MEMOS = [
    "CARTE X",
    "carté y",
    "Retrait dab",
    "CARTE RETRAIT",
    "CHQ 🎂2",
    "5% X",
    "a\nb",
    "",
    None,
]
CATEGORIES = [101, 102, 103, 104, 105, 106, 107, 108, 109, 110, 41, 999]
AMOUNTS = [0, 10, 10, 10, 10.01, 20, 20, 35.5, -10, 900]
ISINS = ["XX1", "XX2", "XX3", "XX4", "xx1", "XX5"]
NEW_ISINS = ["YY1", "YY2", "YY3", "YY4", "YY5"]
LABELS = ["Achat", "VENTE", "Rachat après vente", "TTF"]
TICKERS = ["AAA", "aaa", "B_B", "Undefined", "UNDÉFINED", "GONE"]
DAYS = [
    date(year, month, 1) + timedelta(offset)
    for year, month in [
        (2023, 3),
        (2024, 3),
        (2025, 1),
        (2025, 3),
        (2025, 4),
        (2025, 5),
    ]
    for offset in (-2, -1, 0, 1)
] + [date(2025, 6, 19), date(2025, 6, 20), date(2025, 6, 21), date(2025, 7, 31)]
TIMESTAMPS = [
    datetime(2025, 5, 1, tzinfo=timezone.utc) + timedelta(microseconds=offset)
    for offset in (-(10**12), -1, 0, 1)
]

LOOKUPS = [
    *builders.LOOKUPS,
    dict(id=12, kind="currency", name="Again", abbreviation="eur"),
    dict(id=13, kind="currency", name="Nameless"),
    dict(id=23, kind="account_type", name="Épargne"),
    dict(id=10001, kind="bank", name="Bank"),
    dict(
        id=43,
        kind="payment_method",
        name="ODD",
        memo_patterns=[None, "CHQ __", r"_\% %", "a_b"],
    ),
    dict(
        id=44,
        kind="payment_method",
        name="rétrait",
        memo_patterns=["%RETRAIT", r"%RETRA\IT"],
    ),
    dict(id=45, kind="payment_method", name="BLANK", memo_patterns=["", "%é y"]),
    dict(id=46, kind="payment_method", name="NONE"),
    dict(id=107, kind="category", name="ÉPARGNE", parent_id=108),
    dict(id=108, kind="category", name="Loop", parent_id=107),
    dict(id=109, kind="category", name="Orphan", parent_id=41),
    dict(id=110, kind="category", name="RETRAIT", parent_id=105),
]


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, rare_values, one_in=30):
        return self.choice(
            rare_values if self.randrange(one_in) == 0 else common_values
        )

    def table(self, count, **pools):
        return [
            {name: self.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def entry(self):
        return builders.entry(
            self.mostly(range(880, 940), ["x1", "-4", "9" * 19, None], 60),
            self.mostly(
                ["-5.00", "+7,005", "0", "-0.004"], ["1e3", ".5", "123456789", None], 60
            ),
            self.mostly(
                ["20240229", "20250601235959[-5:EST]"], ["20230229", "2024", None], 60
            ),
            self.mostly(RAW_PAYEES, ["é" * 256, "é" * 257]),
            self.choice(MEMOS),
            closed=self.random() < 0.5,
        )

    def statement_file(self):
        statements = [
            builders.ofx_statement(
                *(self.entry() for _ in range(self.randrange(5))),
                account=self.mostly([*ACCOUNTS, 114, "0115"], ["FR76", None]),
                bank=self.choice([10001, 10002, 21]),
                kind=self.mostly(
                    ["checking", "EPARGNE", "My Checking", "MY CHECKING"], ["t" * 46]
                ),
                currency=self.mostly(["EUR", "chf", "CHF"], ["EUROS", None]),
                balance=self.mostly(["100.00", "-3,5", "7"], ["n/a", None]),
            )
            for _ in range(self.mostly([1, 1, 2, 3], [0]))
        ]
        text = builders.ofx(
            *statements, served=self.mostly(["20250301", "20250622"], ["?", None])
        )
        return self.mostly([text], [text[:-40], "", None], 12)

    def export_file(self):
        headers = [*builders.EXPORT_HEADER.split(";"), "", "Devise"]
        self.shuffle(headers)
        lines = []
        for _ in range(self.randrange(7)):
            cells = {
                "Date": self.mostly(
                    ["2025-03-01", "01/03/2025", "20/06/2025"], ["31/04/2025", ""]
                ),
                "Opération": self.mostly(LABELS, ['""'], 60),
                "Valeur": self.mostly(
                    ["Fund", "Né", "NE", "N2", "N3", '"A;""B"""'], ["", '"x']
                ),
                "ISIN": self.mostly([*ISINS[:2], *NEW_ISINS, ""], ["Y" * 13]),
                "Quantité": self.mostly(
                    ["3", "+8", "-8", "32"], ["0", "1,5", "3000000000"], 60
                ),
                "Montant Net": self.mostly(
                    ["-1\u202f005,01 €", "0.00125", "12"], ["€", "1000000"]
                ),
                "Frais": self.choice(["", "0,125", "0.135 EUR", "20"]),
            }
            line = ";".join(cells.get(name, "") for name in headers)
            lines.append(self.mostly([line], ["", ";"]))
        text = builders.export(
            *lines,
            account=self.mostly(["22222222222", "n°1 3333333333344"], ["123"]),
            header=self.mostly([";".join(headers)], ["Date;ISIN"]),
            newline=self.choice(["\n", "\r\n"]),
        )
        return self.mostly([text], ["\ufeffRelevé\n", None], 20)

    def inbox_file(self):
        extension = self.choice([".ofx", ".OFX", ".csv", ".Csv"])
        return dict(
            owner_id=self.choice([*OWNERS, 5]),
            folder=self.mostly(
                ["to_process", "error"], ["archives", "to_process/old", "Error"], 8
            ),
            file_name=f"f{self.randrange(9)}{extension}{self.mostly([''], ['.bak'])}",
            content=(
                self.statement_file()
                if extension.lower() == ".ofx"
                else self.export_file()
            ),
        )

    def answer(self, response_id):
        ticker = self.choice(TICKERS[:4])
        num_points = self.randrange(7)
        edge_case_points = [None, float("nan"), float("inf"), 1e6, 1e30, -0.03125]
        series = [
            dict(
                name=f"{name}_{ticker}",
                points=[
                    self.mostly([10.5, 25.6, 7.03125], edge_case_points, 5)
                    for _ in range(num_points + self.mostly([0], [-1, 1], 5))
                ],
            )
            for name in ["Open", "Close", "Close", "High", "Low", "Volume", "Adj Close"]
        ]
        series = [
            self.mostly([item], [None, {**item, "points": None}]) for item in series
        ]
        self.shuffle(series)
        return dict(
            response_id=response_id,
            ticker=ticker,
            fetched_at=self.choice(TIMESTAMPS),
            error=self.mostly([None], ["timeout"], 6),
            quote_type=self.choice(["ETF", "EQUITY", None]),
            exchange=self.choice(["PAR", None]),
            dates=self.mostly(
                [[self.mostly(DAYS, [None], 9) for _ in range(num_points)]], [None]
            ),
            series=self.mostly([series], [None]),
        )

    def loan(self):
        subscription_date = self.choice(DAYS[:12])
        deferral_days = self.choice([-40, 0, 29, 31, 61, 364, 365, 366, 400, 731, 1100])
        payments = self.table(
            self.randrange(6),
            date=[
                None,
                *(
                    subscription_date + timedelta(days)
                    for days in (-50, 0, 35, 340, 370, 500)
                ),
            ],
            amount=[None, 100, 250.55, 5000],
        )
        return dict(
            owner_id=self.choice(OWNERS),
            amount=self.choice([1200, 15000.37, 0]),
            flat_rate_value=self.choice([0.0, 0.0311111, 0.1234567, -0.0071234, None]),
            subscription_date=subscription_date,
            first_installment_date=subscription_date + timedelta(deferral_days),
            total_month_duration=self.choice([0, 1, 2, 12, 13, 25, 40]),
            early_payments=[self.mostly([payment], [None], 9) for payment in payments],
        )

    def prices(self):
        days = sorted(
            {*DAYS, *(date(2025, 1, 5) + timedelta(offset) for offset in range(50))}
        )
        close_prices = [10.5, 25.6, 7.0313, 99.9999]
        return [
            dict(
                isin=isin,
                date=quote_date,
                open_price=self.choice([1, None]),
                close_price=self.mostly(
                    [5] if isin == "XX3" else close_prices, [None, 0, -1], 12
                ),
            )
            for isin in ISINS[:5]
            for quote_date in days[self.randrange(4) : len(days) - self.randrange(14)]
            if self.randrange(10)
        ]


def generate_edge_case_tables(seed):
    """Generate rows for every table, deterministically for a given ``seed``."""
    rng = _RandomDataGenerator(seed)
    booleans = [True, False]
    key_pools = dict(owner_id=OWNERS, account_id=ACCOUNTS)
    snapshots = rng.table(
        40, **key_pools | dict(owner_id=[1, 2, 4]), date=DAYS, value=[-20, 0, 30]
    )
    responses = [rng.answer(response_id) for response_id in range(40)]
    return {
        schemas.INBOX_FILES: [rng.inbox_file() for _ in range(70)],
        schemas.MARKET_FEED: responses + responses[:5],
        schemas.LOOKUPS: LOOKUPS,
        schemas.ACCOUNTS: [
            dict(id=111, bank_id=10001),
            dict(id=112, owner_id=2),
            dict(id=113, account_type_id=23, currency_id=21, bank_id=7),
        ],
        schemas.BALANCES: list(
            {(row["account_id"], row["date"]): row for row in snapshots}.values()
        ),
        schemas.TRANSACTIONS: rng.table(
            900,
            **key_pools,
            date=DAYS,
            payee=RAW_PAYEES,
            clean_payee=[*PAYEES, "LOYER", "LOYER", "", None],
            memo=MEMOS,
            amount=AMOUNTS,
            user_tag_category_id=[*CATEGORIES, *[None] * 20],
            user_ignore_transaction=[True, *[False] * 9],
            is_expense=booleans,
            imported_at=TIMESTAMPS,
        )
        + [
            dict(clean_payee="GYM", date=date(2024, month, 3), amount=month)
            for month in range(1, 7)
        ],
        schemas.CATEGORY_RULES: rng.table(
            24,
            owner_id=[1, 2],
            payee=PAYEES,
            is_expense=booleans,
            category_id=CATEGORIES,
        ),
        schemas.PLANS: rng.table(
            50,
            owner_id=OWNERS,
            is_expense=booleans,
            amount=AMOUNTS,
            maximum_amount=[None, 10, 20],
            start_date=DAYS,
            due_day=[-1, 19, 20, 31],
            end_date=[*DAYS, *[None] * 10],
            frequency=["monthly", "MÖNTHLY", "monthly ", "yearly"],
            payee=[*PAYEES, None],
        ),
        schemas.LOANS: [rng.loan() for _ in range(60)],
        schemas.SECURITIES: [
            dict(
                isin=isin,
                ticker=ticker,
                type=rng.choice(["ETF", "undefined"]),
                market=rng.choice([None, "PAR"]),
            )
            for isin, ticker in zip(
                [*ISINS[:4], "XX6", "XX7"], ["AAA", *rng.sample(TICKERS, 5)]
            )
        ],
        schemas.OPERATIONS: rng.table(
            260,
            **key_pools,
            date=DAYS,
            isin=ISINS,
            operation_type=[
                "purchase",
                "purchase",
                "purchase",
                "sale",
                "sale",
                "tax",
                "Sale",
            ],
            quantity=[0, 1, 3, 3, 3, 8, -3],
            net_amount=[0, 30.0001, 250],
            net_unit_price=[0, 10.0001, 25.6, 33.3333],
            fees=[None, 1.5],
        ),
        schemas.PRICES: rng.prices(),
    }

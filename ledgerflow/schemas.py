"""Table definitions for the store: names, primary keys and column types."""

from __future__ import annotations

from pyspark.sql import DataFrame

MONEY = "decimal(10,2)"
PRICE = "decimal(10,4)"
MONEY_TOTAL = "decimal(24,2)"
VALUATION = "decimal(28,4)"


class Table:
    """A table definition: its name, primary key columns, and column names with SQL types."""

    def __init__(self, name: str, key: list[str], /, **columns: str) -> None:
        self.name = name
        self.key = key
        self.columns = columns

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the table's columns in schema order, followed by ``extra_columns``."""
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_columns)


BAR_COLUMNS = dict(
    open_price=PRICE, close_price=PRICE, high=PRICE, low=PRICE, volume="bigint"
)
TRADE_COLUMNS = dict(
    file_id="bigint",
    line="int",
    owner_id="bigint",
    account_id="bigint",
    date="date",
    isin="string",
    operation_type="string",
    quantity="int",
    net_amount=PRICE,
    fees=MONEY,
    gross_amount=PRICE,
    net_unit_price=PRICE,
    gross_unit_price=PRICE,
)

# Raw input tables

INBOX_FILES = Table(
    "inbox_files",
    ["file_id"],
    file_id="bigint",
    owner_id="bigint",
    folder="string",
    file_name="string",
    received_at="timestamp",
    content="string",
)
MARKET_FEED = Table(
    "market_feed",
    ["response_id"],
    response_id="bigint",
    ticker="string",
    fetched_at="timestamp",
    error="string",
    quote_type="string",
    exchange="string",
    dates="array<date>",
    series="array<struct<name:string,points:array<double>>>",
)

# Core tables. ``file_id`` and ``line`` record lineage and are null for manually entered rows.
# The ``_ids`` arrays hold the original ids of array elements that were nested from flat tables.

LOOKUPS = Table(
    "lookups",
    ["kind", "id"],
    id="bigint",
    kind="string",
    name="string",
    parent_id="bigint",
    memo_patterns="array<string>",
    is_checking_account="boolean",
    abbreviation="string",
    symbol="string",
    country="string",
    image_url="string",
    memo_pattern_ids="array<bigint>",
)
ACCOUNTS = Table(
    "accounts",
    ["id"],
    id="bigint",
    owner_id="bigint",
    name="string",
    abbreviation="string",
    account_type_id="bigint",
    currency_id="bigint",
    bank_id="bigint",
)
BALANCES = Table(
    "balances",
    ["id"],
    id="bigint",
    owner_id="bigint",
    account_id="bigint",
    date="date",
    value=MONEY,
    file_id="bigint",
)
TRANSACTIONS = Table(
    "bank_transactions",
    ["id"],
    id="bigint",
    owner_id="bigint",
    account_id="bigint",
    date="date",
    payee="string",
    clean_payee="string",
    memo="string",
    amount=MONEY,
    is_expense="boolean",
    user_tag_category_id="bigint",
    user_ignore_transaction="boolean",
    file_id="bigint",
    imported_at="timestamp",
)
CATEGORY_RULES = Table(
    "category_rules",
    ["id"],
    id="bigint",
    owner_id="bigint",
    payee="string",
    is_expense="boolean",
    category_id="bigint",
)
PLANS = Table(
    "planned_transactions",
    ["id"],
    id="bigint",
    owner_id="bigint",
    is_expense="boolean",
    amount=MONEY,
    maximum_amount=MONEY,
    start_date="date",
    due_day="int",
    end_date="date",
    frequency="string",
    payee="string",
)
LOANS = Table(
    "loans",
    ["id"],
    id="bigint",
    owner_id="bigint",
    description="string",
    amount=MONEY,
    currency_id="bigint",
    is_flat_rate="boolean",
    flat_rate_value="double",
    subscription_date="date",
    first_installment_date="date",
    total_month_duration="int",
    bank_loan_id="bigint",
    early_payments=f"array<struct<date:date,amount:{MONEY}>>",
    early_payment_ids="array<bigint>",
)
SECURITIES = Table(
    "securities",
    ["isin"],
    isin="string",
    ticker="string",
    name="string",
    type="string",
    currency_id="bigint",
    market="string",
    file_id="bigint",
)
OPERATIONS = Table("security_operations", ["id"], id="bigint", **TRADE_COLUMNS)
PRICES = Table(
    "security_prices", ["id"], id="bigint", isin="string", date="date", **BAR_COLUMNS
)

CORE_TABLES = (
    LOOKUPS,
    ACCOUNTS,
    BALANCES,
    TRANSACTIONS,
    CATEGORY_RULES,
    PLANS,
    LOANS,
    SECURITIES,
    OPERATIONS,
    PRICES,
)

# Audit tables

FOUND_FILES = Table(
    "found_files",
    ["path", "received_at", "length"],
    file_id="bigint",
    path="string",
    received_at="timestamp",
    length="bigint",
)
DELIVERIES = Table(
    "deliveries",
    ["file_id"],
    file_id="bigint",
    owner_id="bigint",
    file_name="string",
    kind="string",
    digest="string",
    status="string",
    reason="string",
    attempt="int",
    run="bigint",
)
INGEST_LEDGER = Table(
    "ingest_ledger",
    ["owner_id", "file_name"],
    **DELIVERIES.columns,
    deliveries="bigint",
    corrected="boolean",
    attempts="bigint",
)
FAILED_FILES = Table("failed_files", INBOX_FILES.key, **INBOX_FILES.columns)
RUN_LOG = Table(
    "run_log",
    ["run", "owner_id", "kind"],
    run="bigint",
    owner_id="bigint",
    kind="string",
    files="bigint",
    retried="bigint",
    succeeded="bigint",
    failed="bigint",
    recovered="bigint",
)
QUARANTINED_FILES = Table(
    "quarantined_files",
    ["file_id", "rule"],
    file_id="bigint",
    rule="string",
    owner_id="bigint",
    violations="bigint",
    file_name="string",
    digest="string",
)
REFUSED_SECURITIES = Table(
    "refused_securities",
    ["isin"],
    isin="string",
    name="string",
    file_id="bigint",
    reason="string",
)
REJECTED_OPERATIONS = Table(
    "rejected_operations", ["file_id", "line"], **TRADE_COLUMNS, reason="string"
)
REJECTED_TRANSACTIONS = Table(
    "rejected_transactions",
    ["file_id", "position"],
    file_id="bigint",
    position="int",
    transaction_id="bigint",
    kept_from="string",
    differing="string",
    amount_difference=MONEY_TOTAL,
)
FAILED_TICKERS = Table("failed_tickers", ["ticker"], ticker="string", reason="string")
VIOLATIONS = Table(
    "store_violations",
    ["rule", "row_id"],
    rule="string",
    table_name="string",
    row_id="string",
)
REFUSED_EDITS = Table(
    "refused_edits",
    ["table_name", "row_id"],
    table_name="string",
    row_id="string",
    reason="string",
)
MISSING_KEYS = Table(
    "missing_archived_keys",
    [
        "file_id",
        "table_name",
        "transaction_id",
        "account_id",
        "date",
        "isin",
        "quantity",
    ],
    file_id="bigint",
    table_name="string",
    transaction_id="bigint",
    account_id="bigint",
    date="date",
    isin="string",
    quantity="int",
)

AUDIT_TABLES = (
    FOUND_FILES,
    DELIVERIES,
    INGEST_LEDGER,
    FAILED_FILES,
    RUN_LOG,
    QUARANTINED_FILES,
    REFUSED_SECURITIES,
    REJECTED_OPERATIONS,
    REJECTED_TRANSACTIONS,
    FAILED_TICKERS,
    VIOLATIONS,
    REFUSED_EDITS,
    MISSING_KEYS,
)

# Report tables

SPENDING_REPORT = Table(
    "monthly_spending_report",
    [
        "owner_id",
        "account_id",
        "month_last_day",
        "is_expense",
        "category_id",
        "parent_category_id",
        "payment_method_id",
    ],
    owner_id="bigint",
    account_id="bigint",
    month_last_day="date",
    month_first_day="date",
    is_expense="boolean",
    category_id="bigint",
    parent_category_id="bigint",
    payment_method_id="bigint",
    amount=MONEY_TOTAL,
)
PAYMENT_HISTORY = Table(
    "planned_payment_history",
    ["plan_id", "due_month_last_day"],
    plan_id="bigint",
    due_month_last_day="date",
    owner_id="bigint",
    is_expense="boolean",
    payee="string",
    due_amount=MONEY,
    total_due_amount=MONEY_TOTAL,
    paid_amount=MONEY,
    total_paid_amount=MONEY_TOTAL,
    paid_month_last_day="date",
    status="string",
)
AMORTIZATION = Table(
    "loan_amortization",
    ["loan_id", "month_duration"],
    loan_id="bigint",
    month_duration="int",
    owner_id="bigint",
    month_last_day="date",
    phase="string",
    opening="double",
    interest="double",
    due="double",
    repaid="double",
    closing="double",
    amount_loaned=MONEY,
    flat_rate_value="double",
    subscription_date="date",
    first_installment_date="date",
    total_month_duration="int",
)
DAILY_VALUATION = Table(
    "portfolio_daily_valuation",
    ["owner_id", "account_id", "isin", "date"],
    owner_id="bigint",
    account_id="bigint",
    isin="string",
    date="date",
    name="string",
    type="string",
    total_quantity="bigint",
    unit_cost_price=VALUATION,
    cost_price=VALUATION,
    open_price=PRICE,
    close_price=PRICE,
    capital_value=VALUATION,
    capital_gain_value=VALUATION,
    capital_rate="double",
    capital_gain_rate="double",
    global_gain_rate="double",
    global_gain_rate_since_yesterday="double",
)
BALANCE_HISTORY = Table(
    "balance_history",
    ["owner_id", "account_id", "month_last_day", "value"],
    owner_id="bigint",
    account_id="bigint",
    month_last_day="date",
    month_first_day="date",
    value=VALUATION,
)
NET_WORTH = Table(
    "net_worth_15_months",
    ["owner_id", "month_last_day"],
    owner_id="bigint",
    month_last_day="date",
    month_first_day="date",
    gross_asset_value=VALUATION,
    loaned_amount="double",
    net_asset_value="double",
    credit_value=MONEY_TOTAL,
    expense_value=MONEY_TOTAL,
    saving_value=MONEY_TOTAL,
    saving_rate="double",
)

REPORT_TABLES = (
    SPENDING_REPORT,
    PAYMENT_HISTORY,
    AMORTIZATION,
    DAILY_VALUATION,
    BALANCE_HISTORY,
    NET_WORTH,
)

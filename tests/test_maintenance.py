"""Tests for jobs that update a store in place, publish its reports or run SQL queries on it."""

import pytest

from ledgerflow import Store, schemas
from ledgerflow.jobs import catalog, maintenance, migrate, quotes, reports
from ledgerflow.operators.audit import build_integrity_rules
from ledgerflow.operators.flat_tables import FLAT_TABLES
from ledgerflow.plans import loans, warehouse
from tests.builders import (
    LOOKUPS,
    TODAY,
    answer,
    entry,
    export,
    ofx,
    ofx_statement,
    trade_line,
)
from tests.compare import (
    assert_same_table,
    collect_column,
    collect_rows,
    run_reference_sql,
)


def test_flat_views_round_trip_through_import(spark, small_dir, make_store):
    original = Store.open(spark, small_dir)
    imported = make_store()
    catalog.register_views(original, TODAY, [table.name for table in FLAT_TABLES])
    for _ in range(2):
        migrate.import_tables(
            imported, lambda name: spark.table(name).drop("owner_id"), 9
        )
    assert len(imported.paths(schemas.LOANS)) == 1 and not imported.superseded(
        schemas.LOANS
    )

    def collect_normalized_rows(store, table):
        array_exprs = {
            "early_payments": "sort_array(early_payments)",
            "memo_patterns": "sort_array(coalesce(memo_patterns, array()))",
        }
        columns = [
            name
            for name in table.columns
            if name != "owner_id" and not name.endswith("_ids")
        ]
        return collect_rows(
            store.read(table).selectExpr(
                *(array_exprs.get(name, name) for name in columns)
            )
        )

    for table in schemas.CORE_TABLES:
        assert collect_normalized_rows(imported, table) == collect_normalized_rows(
            original, table
        )
    with pytest.raises(ValueError, match="another household"):
        migrate.import_tables(imported, spark.table, 10)


def test_array_elements_get_unique_ids_preserved_on_import(spark, make_store, tmp_path):
    payment = dict(date="2024-01-02", amount=5)
    store = make_store(
        {
            schemas.LOOKUPS: [
                dict(kind="payment_method", memo_patterns=["A%", None, "A%"]),
                dict(
                    kind="payment_method",
                    memo_patterns=["B%", "C%"],
                    memo_pattern_ids=[70],
                ),
                dict(kind="category", image_url="icons/3.png"),
            ],
            schemas.LOANS: [
                dict(early_payments=[payment, payment, None], owner_id=4),
                {},
            ],
        }
    )
    first_export = migrate.export_tables(store, f"{tmp_path}/first")
    imported = make_store()
    migrate.import_tables(imported, migrate.exported_source(first_export))
    second_export = migrate.export_tables(imported, f"{tmp_path}/second")
    comparison = collect_rows(migrate.compare_exports(first_export, second_export))
    assert len(comparison) == 16 and [row for row in comparison if any(row[1:])] == [
        ("categories", 1, 1, 1, 0),
        ("loan", 2, 2, 0, 0),
        ("loan_early_payments", 3, 3, 0, 0),
        ("payment_methods", 2, 2, 0, 0),
        ("payment_methods_transaction_link", 5, 5, 0, 0),
    ]
    assert collect_rows(spark.table("payment_methods_transaction_link"))[0] == (
        70,
        2,
        "B%",
    )


def test_archived_files_are_reconciled_with_stored_tables(make_store, frame):
    store = make_store(
        {
            schemas.TRANSACTIONS: [dict(id=1, owner_id=9)],
            schemas.BALANCES: [dict(account_id=111, date="2024-03-20")],
        }
    )
    contents = {
        "whole.OFX": ofx(ofx_statement(entry(1), entry(1))),
        "half.ofx": ofx(ofx_statement(entry(1), entry(2))),
        "lost.csv": export(trade_line(), trade_line()),
        "cut.ofx": "<OFX>",
    }
    files = [
        dict(folder="archives", file_name=name, content=text)
        for name, text in contents.items()
    ]
    inbox = frame(schemas.INBOX_FILES, *files, dict(file_name="new.ofx"))
    assert collect_rows(
        maintenance.reconcile_archives(store, inbox).drop("owner_id")
    ) == [
        (1, "ofx", "complete", 1, 1, 0, 0, 0, 0),
        (2, "ofx", "incomplete", 2, 1, 0, 1, 0, 0),
        (3, "csv", "incomplete", 0, 0, 1, 0, 0, 1),
        (4, "ofx", "invalid", *[None] * 6),
    ]
    missing_keys = collect_rows(
        store.read(schemas.MISSING_KEYS), "file_id", "transaction_id", "isin"
    )
    assert missing_keys == [(2, 2, None), (3, None, "XX1")]


def test_reapply_payee_rules_updates_only_clean_payee_and_is_idempotent(make_store):
    transactions = [
        dict(payee="cb shop 12", clean_payee="CB SHOP 12", user_tag_category_id=5),
        dict(payee="other", clean_payee="OTHER", user_ignore_transaction=True),
    ]
    rules = [
        dict(payee="SHOP", category_id=5),
        dict(payee="OTH", category_id=5, owner_id=2),
    ]
    store = make_store(
        {schemas.TRANSACTIONS: transactions, schemas.CATEGORY_RULES: rules}
    )
    before = collect_rows(store.read(schemas.TRANSACTIONS).drop("clean_payee"))
    assert collect_column(maintenance.reapply_payee_rules(store), "id") == [1]
    assert maintenance.reapply_payee_rules(store).isEmpty()
    assert collect_column(store.read(schemas.TRANSACTIONS), "clean_payee") == [
        "OTHER",
        "SHOP",
    ]
    assert collect_rows(store.read(schemas.TRANSACTIONS).drop("clean_payee")) == before


def test_restate_prices_preserves_ids_and_fills_gaps_within_stored_range(
    make_store, frame
):
    prices = [
        dict(date="2024-01-02", close_price=9),
        dict(date="2024-01-04", close_price=9),
    ]
    store = make_store({schemas.SECURITIES: [{}], schemas.PRICES: prices})
    closes = {
        "2024-01-01": 1.0,
        "2024-01-02": 2.0,
        "2024-01-03": 3.0,
        "2024-01-04": None,
    }
    feed = frame(schemas.MARKET_FEED, answer("AAA", closes))
    assert collect_column(quotes.restate_prices(store, feed), "action") == [
        "insert",
        "update",
    ]
    assert quotes.restate_prices(store, feed).isEmpty()
    updated, unchanged, inserted = collect_rows(
        store.read(schemas.PRICES), "id", "date", "close_price"
    )
    assert (updated, unchanged) == ((1, "2024-01-02", 2), (2, "2024-01-04", 9))
    assert inserted[1:] == ("2024-01-03", 3)


def test_audit_records_each_constraint_violation(make_store):
    invalid_lookups = [
        dict(id=1, kind="bank", name="B" * 129),
        dict(id=2, kind="currency", name="Krona", abbreviation="KRONA"),
        dict(id=3, kind="account_type", name="T" * 46),
        dict(id=4, kind="payment_method", name="Carté", memo_patterns=[None]),
        dict(id=5, kind="payment_method", name="M" * 65, memo_patterns=["%" * 129]),
        dict(id=7, kind="category", name="L" * 65, parent_id=11),
    ]
    dates = dict.fromkeys(["subscription_date", "first_installment_date"], "2024-01-02")
    loan = dict(
        dates, amount=1, total_month_duration=1, early_payments=[dict(amount=1)]
    )
    store = make_store(
        {
            schemas.LOOKUPS: [*LOOKUPS, *invalid_lookups],
            schemas.LOANS: [loan],
            schemas.OPERATIONS: [dict(date="2024-01-02", quantity=1)],
            schemas.SECURITIES: [
                dict(ticker="T" * 33),
                dict(isin="XX2", currency_id=21),
            ],
            schemas.PRICES: [dict(id=1, date="2024-01-02")] * 2
            + [dict(id=3, isin="XX9")],
        }
    )
    summary = maintenance.audit(store, build_integrity_rules())
    assert collect_rows(store.read(schemas.VIOLATIONS), "rule", "row_id") == [
        ("account_type_length", "3"),
        ("account_type_required", "3"),
        ("bank_length", "1"),
        ("bank_required", "1"),
        ("category_length", "7"),
        ("category_parent", "7"),
        ("currency_length", "2"),
        ("currency_required", "2"),
        ("early_payment_required", "1"),
        ("method_pattern", "4"),
        ("method_pattern", "5"),
        ("method_repeated", "4"),
        ("method_repeated", "41"),
        ("payment_method_length", "5"),
        *[("price_repeated", "1")] * 2,
        ("price_security", "3"),
        ("securities_length", "XX1"),
        ("security_currency", "XX2"),
        ("security_operations_account", "1"),
        *[("security_prices_key", "1")] * 2,
        ("security_prices_required", "3"),
    ]
    counts = collect_rows(summary)
    assert len(counts) == len(build_integrity_rules())
    assert {("accounts_key", 0, 0), ("price_repeated", 3, 2)} < set(counts)


def test_valid_store_has_no_constraint_violations(spark, small_dir):
    assert set(
        collect_column(warehouse.validate_constraints(spark, small_dir), "violations")
    ) == {0}


def test_publish_is_atomic_and_resumes_after_interruption(
    spark, small_dir, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    store = Store.open(spark, small_dir).working_copy()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports.Reports, "net_worth", interrupt)
        reports.publish(store, TODAY)
    with pytest.raises(LookupError):
        reports.get_published_store(store)

    with monkeypatch.context() as patch:
        patch.setattr(reports.Reports, "daily_valuation", interrupt)
        manifest = {row.report: row for row in reports.publish(store, TODAY).collect()}
    first_edition = reports.get_published_store(store)
    for report in schemas.REPORT_TABLES:
        expected = run_reference_sql(report.name, small_dir)
        actual = first_edition.read(report).select(expected.column_names)
        assert_same_table(actual.toArrow(), expected)
        date_col = next(
            name
            for name in expected.column_names
            if name.endswith(("month_last_day", "date"))
        )
        dates = expected[date_col].to_pylist()
        num_households = len(expected["owner_id"].unique())
        assert manifest[report.name][1:5] == (
            len(dates),
            num_households,
            min(dates),
            max(dates),
        )

    store.replace(schemas.LOANS, store.read(schemas.LOANS).limit(0))
    second_manifest = collect_rows(reports.publish(store, TODAY).drop("edition"))
    assert ("loan_amortization", 0, 0, None, None) in second_manifest
    assert reports.get_published_store(store).read(schemas.AMORTIZATION).isEmpty()
    assert not first_edition.read(schemas.AMORTIZATION).isEmpty()


def test_household_report_is_filtered_by_owner_and_sorted(spark, small_dir):
    report_builder = reports.Reports(Store.open(spark, small_dir), TODAY)
    history = report_builder.of_household(schemas.PAYMENT_HISTORY, 1).collect()
    sort_keys = [(row.payee or "", row.due_month_last_day) for row in history]
    assert sort_keys == sorted(sort_keys) and {row.owner_id for row in history} == {1}


def test_report_is_registered_as_sql_view(spark, small_dir):
    schedule = loans.loan_amortization(spark, small_dir)
    view_df = spark.sql("SELECT * FROM loan_amortization WHERE amount_loaned > 0")
    assert view_df.count() == schedule.count()


def test_every_view_can_be_queried(spark, small_dir):
    store = Store.open(spark, small_dir)
    catalog.register_views(store, TODAY)
    assert all(spark.table(name).columns for name in catalog.VIEW_NAMES)
    sql = """
        WITH first_months AS (SELECT * FROM Amortization_Table WHERE month_duration = 1)
        SELECT id, start_month_total_due_amount = amount AS opens_at_principal
        FROM first_months JOIN loan USING (id) ORDER BY id DESC;"""
    actual = [tuple(row) for row in catalog.run_query(store, sql, TODAY).collect()]
    assert actual == [
        (loan_id, True)
        for loan_id in reversed(collect_column(store.read(schemas.LOANS), "id"))
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "SELEC 1",
        "SELECT nothing FROM accounts",
        "SELECT * FROM nowhere",
        "DROP VIEW accounts",
        "INSERT INTO accounts SELECT * FROM accounts",
        "SELECT 1); DROP VIEW accounts; SELECT (1",
    ],
)
def test_run_query_rejects_invalid_sql_and_write_statements(make_store, sql):
    with pytest.raises(catalog.InvalidQuery):
        catalog.run_query(make_store(), sql, TODAY)

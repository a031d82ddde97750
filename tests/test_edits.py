"""Test manual edits and the incremental refresh of the spending report after imports and edits."""

from datetime import timedelta

import pytest

from ledgerflow import schemas
from ledgerflow.jobs.edits import apply_edits
from ledgerflow.jobs.spending import refresh_spending
from tests.builders import FOOD, LOOKUPS, NOON, UNCATEGORIZED
from tests.compare import collect_column, collect_rows


def test_incremental_refresh_applies_new_rows_exactly_once(make_store, frame):
    store = make_store(
        {schemas.LOOKUPS: LOOKUPS, schemas.TRANSACTIONS: [dict(amount=1)]}
    )
    refresh_spending(store)
    imported_at = NOON + timedelta(microseconds=1)
    late_df = frame(
        schemas.TRANSACTIONS,
        dict(id=2, amount=20, imported_at=imported_at),
        dict(id=3, amount=300, imported_at=imported_at, date="2020-05-05"),
    )
    store.append(schemas.TRANSACTIONS, late_df)
    for _ in range(2):
        report_df = refresh_spending(store)
        assert collect_rows(report_df, "month_last_day", "amount") == [
            ("2020-05-31", 300),
            ("2024-01-31", 21),
        ]


def test_edit_updates_only_provided_columns(make_store, spark):
    store = make_store({schemas.TRANSACTIONS: [dict(user_tag_category_id=5)] * 3})
    tags_df = spark.sql(
        "VALUES ('1', '7'), ('2', NULL) AS edits (id, user_tag_category_id)"
    )
    apply_edits(store, schemas.TRANSACTIONS, tags_df)
    stored_rows = collect_rows(
        store.read(schemas.TRANSACTIONS), "id", "user_tag_category_id", "amount"
    )
    assert stored_rows == [(1, 7, 10), (2, None, 10), (3, 5, 10)]
    for invalid_df in (
        tags_df.union(tags_df),
        tags_df.drop("id"),
        tags_df.toDF("id", "tag"),
    ):
        with pytest.raises(ValueError):
            apply_edits(store, schemas.TRANSACTIONS, invalid_df)


def test_report_applies_inserts_updates_and_deletes_exactly_once(make_store, spark):
    expenses = [
        dict(amount=1, clean_payee="SHOP"),
        dict(amount=20, date="2024-02-01"),
        dict(amount=7),
    ]
    store = make_store(
        {
            schemas.LOOKUPS: LOOKUPS,
            schemas.TRANSACTIONS: expenses,
            schemas.CATEGORY_RULES: [dict(payee="shop", category_id=FOOD)],
        }
    )
    refresh_spending(store)
    edits_df = spark.sql("""
        SELECT *, 1 owner_id, 1 account_id, true is_expense, 'CARTE X' memo FROM VALUES
            (2, '2024-03-01', 20, false), (3, NULL, NULL, true), (4, '1999-01-01', 300, NULL),
            (5, NULL, NULL, false) AS edits (id, date, amount, `delete`)
        """)
    changed_df, rejected_df = apply_edits(store, schemas.TRANSACTIONS, edits_df)
    assert collect_column(changed_df, "id") == [2, 3, 4]
    assert collect_rows(rejected_df) == [
        ("bank_transactions", "5", "required: date, amount")
    ]
    assert apply_edits(store, schemas.TRANSACTIONS, edits_df).changed.isEmpty()
    assert None not in collect_column(store.read(schemas.TRANSACTIONS), "imported_at")

    apply_edits(
        store, schemas.CATEGORY_RULES, spark.sql("SELECT 1 AS id, true AS `delete`")
    )
    for _ in range(2):
        assert collect_rows(
            refresh_spending(store), "month_last_day", "category_id", "amount"
        ) == [
            ("1999-01-31", UNCATEGORIZED, 300),
            ("2024-01-31", UNCATEGORIZED, 1),
            ("2024-03-31", UNCATEGORIZED, 20),
        ]

"""Tests for the nightly refresh: loaded rows, rejected records and recovery from failures."""

import threading

import pytest

from ledgerflow import Store, schemas
from ledgerflow.jobs import ingest, quotes
from ledgerflow.jobs.refresh import LOADED_TABLES, refresh
from ledgerflow.operators.audit import find_violations, build_integrity_rules
from ledgerflow.plans import wealth
from ledgerflow.sources import inbox as inbox_module
from tests import builders
from tests.builders import (
    TODAY,
    answer,
    drop,
    entry,
    export,
    ofx,
    ofx_statement,
    trade_line,
)
from tests.compare import (
    assert_same_table,
    collect_column,
    connect_duckdb,
    collect_rows,
    run_reference_sql,
)

INBOX = [
    dict(
        file_name="a.ofx",
        content=ofx(ofx_statement(entry(1), entry(2, "0", name="cb shop 12"))),
    ),
    dict(
        file_name="b.ofx",
        content=ofx(ofx_statement(entry(2, "9"), entry(3, "9"), balance="5")),
    ),
    dict(
        file_name="cut.ofx", folder="error", content=ofx(ofx_statement(entry(4)))[:-9]
    ),
    dict(file_name="a.csv", folder="error", content=export(trade_line(), trade_line())),
    dict(
        file_name="b.csv",
        content=export(
            trade_line(), trade_line("YY1", "Other"), trade_line("YY2", "FÜND")
        ),
    ),
]
FEED = [
    answer(
        "AAA", {"2024-01-01": 1.0, "2024-01-02": 2.0}, quote_type="ETF", exchange="PAR"
    )
]
INITIAL_TABLES = {
    schemas.TRANSACTIONS: [dict(id=1, account_id=111, user_tag_category_id=5)],
    schemas.CATEGORY_RULES: [
        dict(payee=payee, category_id=5) for payee in ("SHOP 1", "SHOP 12")
    ],
    schemas.SECURITIES: [dict(isin="XX1", type="Undefined")],
    schemas.LOOKUPS: [
        dict(id=5, kind="category", name="Food"),
        dict(id=11, kind="currency", name="Franc", abbreviation="CHF", symbol="Fr"),
    ],
}


def run(store, inbox=INBOX):
    files = builders.frame(store.spark, schemas.INBOX_FILES, *inbox)
    return refresh(
        store, files, builders.frame(store.spark, schemas.MARKET_FEED, *FEED), TODAY
    )


def contents(store):
    tables = (*LOADED_TABLES, *schemas.AUDIT_TABLES)
    return {
        table.name: collect_rows(store.read(table).drop("imported_at"))
        for table in tables
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = Store(
        spark, builders.write_tables(tmp_path_factory.mktemp("store"), INITIAL_TABLES)
    )
    run(store)
    return store


def test_first_write_wins_and_manual_tags_are_preserved(loaded):
    columns = (
        "id",
        "clean_payee",
        "amount",
        "is_expense",
        "user_tag_category_id",
        "file_id",
    )
    assert collect_rows(loaded.read(schemas.TRANSACTIONS), *columns) == [
        (1, None, 10, True, 5, None),
        (2, "SHOP 12", 0, True, None, 1),
        (3, "SHOP", 9, False, None, 2),
    ]
    assert collect_rows(loaded.read(schemas.BALANCES), "date", "value") == [
        ("2024-03-20", 100)
    ]


def test_trades_are_deduplicated_only_across_files_and_name_conflicts_are_rejected(
    loaded,
):
    assert collect_rows(loaded.read(schemas.OPERATIONS), "file_id", "line") == [
        (4, 6),
        (4, 7),
        (5, 7),
    ]
    assert collect_rows(loaded.read(schemas.REFUSED_SECURITIES)) == [
        ("YY2", "FÜND", 5, "name_taken")
    ]
    rejected = collect_rows(
        loaded.read(schemas.REJECTED_OPERATIONS), "file_id", "line", "reason"
    )
    assert rejected == [(5, 8, "unknown_security")]


def test_quote_refresh_uses_operations_loaded_in_same_run(loaded):
    assert collect_rows(loaded.read(schemas.PRICES), "isin", "date") == [
        ("XX1", "2024-01-02")
    ]
    assert collect_rows(
        loaded.read(schemas.SECURITIES), "isin", "ticker", "type", "market"
    ) == [
        ("XX1", "AAA", "ETF", "PAR"),
        ("YY1", "Undefined", "Undefined", None),
    ]


def test_new_rows_get_unique_ids_and_valid_foreign_keys(loaded):
    ids = collect_column(loaded.read(schemas.LOOKUPS), "id")
    assert len(ids) == len(set(ids)) == 7 and {0, 10001} < set(ids)
    assert collect_rows(find_violations(build_integrity_rules(), loaded.read)) == []


def test_later_runs_retry_failures_skip_archives_and_accept_replacements(loaded):
    store = loaded.working_copy()
    columns = ("file_name", "status", "reason", "attempt", "run")
    assert set(collect_rows(run(store), "rows_added", "rows_changed")) == {(0, 0)}
    assert collect_rows(store.read(schemas.INGEST_LEDGER), *columns) == [
        ("a.csv", "archived", None, 2, 1),
        ("a.ofx", "archived", None, 1, 1),
        ("b.csv", "failed", "unknown_security", 2, 2),
        ("b.ofx", "archived", None, 1, 1),
        ("cut.ofx", "failed", "unreadable", 3, 2),
    ]

    resent_file = dict(file_name="cut.ofx", content=ofx(ofx_statement(entry(4))))
    renamed_security_file = dict(
        file_name="c.csv", content=export(trade_line("YY2", "Free name", quantity=1))
    )
    run(store, [*INBOX, resent_file, renamed_security_file])
    assert collect_rows(
        store.read(schemas.INGEST_LEDGER).filter("run = 3"), *columns
    ) == [
        ("b.csv", "archived", None, 3, 3),
        ("c.csv", "archived", None, 1, 3),
        ("cut.ofx", "archived", None, 1, 3),
    ]
    assert collect_rows(
        store.read(schemas.RUN_LOG).filter("kind = 'csv'").drop("owner_id", "kind")
    ) == [
        (1, 2, 1, 1, 1, 1),
        (2, 1, 1, 0, 1, 0),
        (3, 2, 1, 2, 0, 1),
    ]
    assert store.read(schemas.OPERATIONS).filter("isin = 'YY2'").count() == 2
    assert store.read(schemas.REJECTED_OPERATIONS).isEmpty()
    assert store.read(schemas.REFUSED_SECURITIES).isEmpty()


class SimulatedFailure(Exception):
    pass


class FailingStore(Store):
    """A store that raises SimulatedFailure on the first write to each of the given tables."""

    def __init__(self, store, *tables):
        super().__init__(store.spark, store.path)
        self.pending = set(tables)
        self.lock = threading.Lock()

    def _save(self, table, *args):
        with self.lock:
            if table in self.pending:
                self.pending.remove(table)
                raise SimulatedFailure(table.name)
        return super()._save(table, *args)


def test_restart_after_failure_matches_uninterrupted_run(loaded, make_store):
    failing_tables = (
        schemas.ACCOUNTS,
        schemas.TRANSACTIONS,
        schemas.OPERATIONS,
        schemas.DELIVERIES,
    )
    store = FailingStore(make_store(INITIAL_TABLES), *failing_tables)
    for table in failing_tables:
        with pytest.raises(SimulatedFailure, match=table.name):
            run(store)
        assert not store.paths(schemas.DELIVERIES)
    run(store)
    assert contents(store) == contents(loaded)


def test_ingests_directory_into_empty_store(make_store, tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7/a.ofx").write_text(ofx(ofx_statement(entry(1))), encoding="utf-8")
    (tmp_path / "7/a.csv").write_text(export(trade_line()), encoding="utf-8")
    store = make_store()
    assert collect_rows(
        ingest.ingest_statements(store, str(tmp_path)), "owner_id", "id"
    ) == [(7, 1)]
    assert collect_rows(
        ingest.ingest_exports(store, str(tmp_path)), "owner_id", "isin"
    ) == [(7, "XX1")]
    assert collect_rows(store.read(schemas.ACCOUNTS), "id", "bank_id") == [
        (111, 10001),
        (22222222222, 0),
    ]


def test_duplicate_file_is_loaded_once_and_not_reread(
    make_store, frame, tmp_path, monkeypatch
):
    drop(tmp_path, "1/x.csv", export(trade_line()))
    drop(tmp_path, "1/to_process/x.csv", export(trade_line()))
    drop(tmp_path, "1/empty.ofx", "")
    store = make_store()
    refresh(store, str(tmp_path), frame(schemas.MARKET_FEED), TODAY)
    assert store.read(schemas.OPERATIONS).count() == 1

    monkeypatch.setattr(
        inbox_module, "_read_whole", lambda _, paths: pytest.fail(f"read {paths}")
    )
    refresh(store, str(tmp_path), frame(schemas.MARKET_FEED), TODAY)
    ledger = collect_rows(
        store.read(schemas.INGEST_LEDGER), "file_name", "status", "reason", "attempt"
    )
    assert ledger == [
        ("empty.ofx", "failed", "unreadable", 2),
        ("x.csv", "archived", None, 1),
    ]


def test_failed_tickers_are_reported_without_aborting_refresh(make_store, frame):
    tickers = ["AAA", "BAD", "MUTE"]
    store = make_store(
        {
            schemas.SECURITIES: [
                dict(isin=ticker, ticker=ticker) for ticker in tickers
            ],
            schemas.OPERATIONS: [
                dict(isin=ticker, date="2024-01-01", quantity=1) for ticker in tickers
            ],
        }
    )
    feed = frame(schemas.MARKET_FEED, *FEED, dict(ticker="BAD", error="timeout"))
    assert collect_column(quotes.refresh_quotes(store, feed, TODAY), "isin") == [
        "AAA",
        "AAA",
    ]
    assert collect_rows(store.read(schemas.FAILED_TICKERS)) == [
        ("BAD", "timeout"),
        ("MUTE", "no answer"),
    ]
    assert quotes.refresh_quotes(store, frame(schemas.MARKET_FEED), TODAY).isEmpty()


def test_net_worth_after_refresh_matches_reference_sql(spark, medium_dir, tmp_path):
    conn = connect_duckdb(medium_dir)
    reference_queries = {
        "lookups": "added_lookups",
        "accounts": "added_accounts",
        "balances": "added_balances",
        "bank_transactions": "ofx_statement_ingest",
        "securities": "load_securities",
        "security_operations": "broker_export_ingest",
    }
    for table, query_name in reference_queries.items():
        conn.register(f"new_{table}", run_reference_sql(query_name, medium_dir))
    new_rows_sql = {table: f"FROM new_{table}" for table in reference_queries} | {
        "lookups": "SELECT *, -row_number() OVER () AS id FROM new_lookups",
        "accounts": f"""
            SELECT a.*, min(t.id) AS account_type_id FROM new_accounts a
            JOIN '{tmp_path}/lookups.parquet' t ON kind = 'account_type' AND t.name = account_type
            GROUP BY ALL""",
    }

    def write_table(table):
        union_clause = (
            f"UNION ALL BY NAME {new_rows_sql[table]}" if table in new_rows_sql else ""
        )
        conn.sql(f"COPY (FROM {table} {union_clause}) TO '{tmp_path}/{table}.parquet'")

    for table in schemas.CORE_TABLES + (schemas.MARKET_FEED,):
        write_table(table.name)
    conn.register("new_prices", run_reference_sql("quote_refresh", tmp_path))
    new_rows_sql["security_prices"] = "FROM new_prices"
    write_table("security_prices")
    expected = run_reference_sql("net_worth_15_months", tmp_path)
    assert_same_table(wealth.inbox_to_net_worth(spark, medium_dir).toArrow(), expected)

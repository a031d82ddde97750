"""Test that streams produce the same tables regardless of arrival order, restarts and replays."""

import queue
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow import schemas
from ledgerflow.streaming import ingest, live
from ledgerflow.streaming.replay import replay_as_stream, replay_in_order
from ledgerflow.streaming.runner import start_polling, start_stream
from tests import builders
from tests.builders import (
    NOON,
    TODAY,
    answer,
    drop,
    entry,
    export,
    ofx,
    ofx_statement,
    trade_line,
)
from tests.compare import collect_column, collect_rows


class LandingZone:
    """A directory that tests write a table's rows to, exposed as a Parquet streaming source."""

    def __init__(self, spark, folder, table):
        self.table, self.folder = table, folder
        self.stream = spark.readStream.schema(table.ddl).parquet(str(folder))

    def deliver(self, *rows):
        path = self.folder / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(builders.build_arrow_table(self.table, rows), path)


@pytest.fixture
def landing(spark, tmp_path_factory):
    return lambda table: LandingZone(spark, tmp_path_factory.mktemp("landing"), table)


def delete_last_commit(store):
    """Simulate a crash between a batch's writes and its commit, so the batch is replayed."""
    last_commit = max(
        Path(store.path).glob("checkpoints/*/commits/[0-9]*"), key=lambda p: int(p.name)
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink()


def drain_and_assert_stateless(query, store):
    """Wait for the query, assert it is stateless, and force its last batch to replay on restart."""
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    delete_last_commit(store)


@pytest.mark.parametrize("ordered", [False, True])
@pytest.mark.parametrize("count", [0, 30])
def test_backfill_delivers_each_row_exactly_once_across_batches(
    make_store, ordered, count
):
    ids = [2**62 + 1000 * number + 1 for number in range(count)]
    store = make_store(
        {schemas.INBOX_FILES: [dict(file_id=file_id) for file_id in reversed(ids)]}
    )
    batches = []

    def start_query(stream):
        return start_stream(
            stream,
            store,
            "seen",
            lambda batch, _: batches.append(collect_column(batch, "file_id")),
        )

    if ordered:
        replay_in_order(store, schemas.INBOX_FILES, start_query)
    else:
        start_query(replay_as_stream(store, schemas.INBOX_FILES)).awaitTermination()
    received_ids = [file_id for batch in batches for file_id in batch]
    assert (received_ids if ordered else sorted(received_ids)) == ids
    assert len(batches) == (3 if count else 1)


def test_polling_runs_on_every_trigger_interval(spark):
    polls = queue.Queue()
    query = start_polling(spark, polls.put, "50 milliseconds")
    try:
        assert [polls.get(timeout=60) for _ in range(3)] == [0, 1, 2]
    finally:
        query.stop()


def test_redelivered_file_inserts_only_new_records(make_store, landing):
    store = make_store()
    inbox = landing(schemas.INBOX_FILES)
    inbox.deliver(
        dict(file_name="a.ofx", content=ofx(ofx_statement(entry(1, "-1")))),
        dict(file_name="bad.ofx", content=None),
    )
    ingest.start_statement_ingest(inbox.stream, store).awaitTermination()
    delete_last_commit(store)
    overlapping = ofx(ofx_statement(entry(1, "-9"), entry(2, "-2", posted="19990101")))
    inbox.deliver(dict(file_id=3, file_name="a.ofx", content=overlapping))
    ingest.start_statement_ingest(inbox.stream, store).awaitTermination()
    stored = collect_rows(store.read(schemas.TRANSACTIONS), "id", "amount", "file_id")
    assert stored == [(1, 1, 1), (2, 2, 3)]
    assert (
        store.read(schemas.BALANCES).count()
        == store.read(schemas.ACCOUNTS).count()
        == 1
    )
    assert collect_column(store.read(schemas.QUARANTINED_FILES), "file_name") == [
        "bad.ofx"
    ]


def test_rejected_operations_load_once_security_exists(make_store, landing):
    store = make_store({schemas.SECURITIES: [{}]})
    inbox = landing(schemas.INBOX_FILES)
    inbox.deliver(
        dict(file_name="a.csv", content=export(*[trade_line("YY1", "FUND")] * 2))
    )
    ingest.start_broker_ingest(inbox.stream, store).awaitTermination()
    assert store.read(schemas.OPERATIONS).isEmpty()

    delete_last_commit(store)
    inbox.deliver(
        dict(file_id=2, file_name="b.csv", content=export(trade_line("YY1", "Free")))
    )
    ingest.start_broker_ingest(inbox.stream, store).awaitTermination()
    assert collect_rows(store.read(schemas.OPERATIONS), "file_id", "line") == [
        (1, 6),
        (1, 7),
    ]
    assert store.read(schemas.REJECTED_OPERATIONS).isEmpty()


def test_routing_retries_failures_and_logs_replayed_batch_once(make_store, landing):
    store = make_store({schemas.SECURITIES: [{}]})
    inbox = landing(schemas.INBOX_FILES)
    inbox.deliver(dict(file_name="a.csv", content=export(trade_line("YY1", "FUND"))))
    drain_and_assert_stateless(ingest.start_inbox_routing(inbox.stream, store), store)
    inbox.deliver(
        dict(file_id=2, file_name="b.csv", content=export(trade_line("YY1", "Free")))
    )
    ingest.start_inbox_routing(inbox.stream, store).awaitTermination()
    columns = ("file_name", "status", "deliveries", "corrected", "attempts")
    assert collect_rows(store.read(schemas.INGEST_LEDGER), *columns) == [
        ("a.csv", "archived", 1, False, 2),
        ("b.csv", "archived", 1, False, 1),
    ]
    log = collect_rows(
        store.read(schemas.RUN_LOG), "run", "retried", "succeeded", "failed"
    )
    assert log == [(1, 0, 0, 1), (2, 1, 2, 0)]
    assert collect_column(store.read(schemas.OPERATIONS), "file_id") == [1]


def test_watched_folder_loads_old_overwritten_and_corrected_files(make_store, tmp_path):
    store = make_store()
    drop(tmp_path, "1/a.ofx", ofx(ofx_statement(entry(1))))
    drop(tmp_path, "1/cut.ofx", ofx(ofx_statement(entry(2)))[:-9])
    ingest.start_inbox_routing(str(tmp_path), store).awaitTermination()
    assert collect_column(store.read(schemas.INGEST_LEDGER), "reason") == [
        "unreadable",
        None,
    ]

    month_seconds = 30 * 24 * 3600
    drop(tmp_path, "1/cut.ofx", ofx(ofx_statement(entry(2))), arrival=-month_seconds)
    drop(tmp_path, "1/a.ofx", ofx(ofx_statement(entry(3))), arrival=1)
    drop(tmp_path, "1/_old.ofx", ofx(ofx_statement(entry(4))), arrival=-month_seconds)
    ingest.start_inbox_routing(str(tmp_path), store).awaitTermination()
    assert collect_column(store.read(schemas.TRANSACTIONS), "id") == [1, 2, 3, 4]
    columns = ("file_name", "status", "deliveries", "corrected")
    assert collect_rows(store.read(schemas.INGEST_LEDGER), *columns) == [
        ("_old.ofx", "archived", 1, False),
        ("a.ofx", "archived", 2, False),
        ("cut.ofx", "archived", 2, True),
    ]
    assert collect_rows(store.read(schemas.RUN_LOG), "run", "succeeded", "failed") == [
        (1, 1, 1),
        (2, 3, 0),
    ]


def test_older_response_inserts_missing_bars_without_overwriting(make_store, landing):
    store = make_store()
    feed = landing(schemas.MARKET_FEED)
    feed.deliver(answer("AAA", {"2024-01-02": 10.0, "2024-01-03": 11.0}, response_id=5))
    drain_and_assert_stateless(live.start_quote_bars(feed.stream, store), store)
    feed.deliver(
        answer("AAA", {"2024-01-01": 1.0, "2024-01-02": 2.0}, response_id=4),
        answer("AAA", {"2024-01-03": 12.0}, response_id=6),
    )
    drain_and_assert_stateless(live.start_quote_bars(feed.stream, store), store)
    bars = collect_rows(store.read(live.QUOTE_BARS), "close_price", "response_id")
    assert bars == [(1, 4), (10, 5), (12, 6)]


def test_late_transactions_are_counted_once(make_store, landing):
    rules = [dict(payee="shop", category_id=builders.FOOD)]
    store = make_store(
        {schemas.LOOKUPS: builders.LOOKUPS, schemas.CATEGORY_RULES: rules}
    )
    transactions = landing(schemas.TRANSACTIONS)
    transactions.deliver(
        dict(amount=1, clean_payee="SHOP"), dict(amount=20, date="2025-06-01")
    )
    live.start_monthly_spending(transactions.stream, store).awaitTermination()
    delete_last_commit(store)
    transactions.deliver(dict(id=3, amount=300, clean_payee="SHOP"))
    live.start_monthly_spending(transactions.stream, store).awaitTermination()
    assert collect_rows(
        store.read(live.SPENDING), "month_last_day", "category_id", "amount"
    ) == [
        ("2024-01-31", builders.FOOD, 301),
        ("2025-06-30", builders.UNCATEGORIZED, 20),
    ]


def test_balance_uses_latest_snapshot_by_event_time(make_store, landing):
    store = make_store()
    snapshots = landing(schemas.BALANCES)
    transactions = landing(schemas.TRANSACTIONS)

    def refresh_balances():
        query = live.start_current_balances(
            snapshots.stream, transactions.stream, store, TODAY
        )
        drain_and_assert_stateless(query, store)
        return collect_rows(
            store.read(live.BALANCES), "snapshot_date", "later_transactions", "balance"
        )

    transactions.deliver(
        dict(date="2024-02-01"), dict(date="2024-02-02"), dict(date="2030-01-01")
    )
    assert refresh_balances() == []
    snapshots.deliver(dict(date="2024-02-01", value=100))
    assert refresh_balances() == [("2024-02-01", 1, 90)]
    snapshots.deliver(dict(id=2, date="2024-01-01", value=5))
    assert refresh_balances() == [("2024-02-01", 1, 90)]


def test_plan_status_tracks_payments_across_restarts(make_store, landing):
    plan = dict(amount=10, start_date="2024-01-01", end_date="2024-03-01")
    store = make_store({schemas.PLANS: [dict(plan, payee="Rent"), plan]})
    transactions = landing(schemas.TRANSACTIONS)
    for transaction_id, expected in enumerate([(1, "2024-02-29"), (3, None)]):
        transactions.deliver(dict(id=transaction_id, clean_payee="RENT", amount=15))
        live.start_plan_status(transactions.stream, store, TODAY).awaitTermination()
        delete_last_commit(store)
        status = collect_rows(
            store.read(live.PLAN_STATUS), "plan_id", "settled", "next_due_month"
        )
        assert status == [(1, *expected), (2, 0, "2024-01-31")]


def test_holdings_reflect_trades_and_retracted_closes(make_store, landing):
    store = make_store({schemas.SECURITIES: [{}]})
    trades = landing(schemas.OPERATIONS)
    feed = landing(schemas.MARKET_FEED)

    def refresh_holdings():
        drain_and_assert_stateless(
            live.start_portfolio_value(trades.stream, feed.stream, store), store
        )
        return collect_rows(
            store.read(live.HOLDINGS), "account_id", "quote_date", "capital_value"
        )

    trades.deliver(dict(quantity=2), dict(quantity=1, account_id=2))
    feed.deliver(answer("AAA", {"2024-01-02": 10.0, "2024-01-03": 11.0}))
    assert refresh_holdings() == [(1, "2024-01-03", 22), (2, "2024-01-03", 11)]

    trades.deliver(dict(id=3, quantity=1, account_id=2, operation_type="sale"))
    feed.deliver(
        answer("AAA", {"2024-01-03": None}, response_id=2),
        answer(
            "AAA",
            {"2024-01-02": 99.0},
            response_id=3,
            fetched_at=NOON - timedelta(days=1),
        ),
    )
    assert refresh_holdings() == [(1, "2024-01-02", 20)]

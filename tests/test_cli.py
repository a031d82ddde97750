"""End-to-end CLI tests for a single household, from an empty directory to query results."""

import json

import pyarrow.parquet as pq
import pytest

from ledgerflow import cli, schemas
from tests.builders import LOOKUPS, drop, entry, export, ofx, ofx_statement, trade_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_load_watch_compact_and_query(tmp_path, capsys):
    store, inbox, output_dir = (
        str(tmp_path / name) for name in ("store", "inbox", "answer")
    )
    landing_dir = tmp_path / "inbox/to_process"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.ofx").write_text(
        ofx(ofx_statement(entry(1), entry(2))), encoding="utf-8"
    )
    assert cli.main(["refresh", store, "--inbox", inbox, "--owner", "7"]) == 0
    assert "|bank_transactions|0|2|0|2|" in capsys.readouterr().out.replace(" ", "")

    (landing_dir / "b.ofx").write_text(
        ofx(ofx_statement(entry(2), entry(3))), encoding="utf-8"
    )
    (landing_dir / "a.csv").write_text(export(trade_line()), encoding="cp1252")
    assert (
        cli.main(
            ["watch", store, "--inbox", inbox, "--owner", "7", "--encoding", "cp1252"]
        )
        == 0
    )
    assert cli.main(["compact", store]) == 0
    assert "bank_transactions/0000000001-append" in capsys.readouterr().out

    sql = "SELECT count(*) AS n, (SELECT max(isin) FROM securities) AS isin FROM transactions"
    assert cli.main(["sql", store, sql, "--output", output_dir]) == 0
    assert pq.read_table(output_dir).to_pylist() == [{"n": 3, "isin": "XX1"}]


def test_reconcile_export_and_import(tmp_path, capsys, make_store):
    store = make_store(
        {schemas.LOOKUPS: LOOKUPS, schemas.TRANSACTIONS: [dict(amount=12.5)]}
    ).path
    inbox, export_dir, store_copy = (
        str(tmp_path / name) for name in ("inbox", "flat", "copy")
    )
    drop(tmp_path, "inbox/1/archives/a.ofx", ofx(ofx_statement(entry(2))))
    assert cli.main(["reconcile", store, "--inbox", inbox]) == 0
    assert "incomplete" in capsys.readouterr().out
    assert (
        cli.main(["export", store, export_dir])
        == cli.main(["import", store_copy, export_dir])
        == 0
    )
    assert cli.main(["spending", store_copy]) == 0
    assert "12.50" in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["publish", str(tmp_path / "mistyped")]) == 1
    assert cli.main(["sql", str(tmp_path), "DROP TABLE accounts"]) == 1
    stderr = capsys.readouterr().err
    assert "no such folder" in stderr and "not a valid read-only query" in stderr


def test_edit_upserts_rows_from_csv_and_json(tmp_path, capsys):
    store, json_path, csv_path = (
        tmp_path / name for name in ("store", "loans.json", "change.csv")
    )
    payments = [{"date": "2024-01-02", "amount": 1}]
    terms = dict(
        description="Car", currency_id=1, is_flat_rate=True, total_month_duration=12
    )
    terms |= dict.fromkeys(
        ["subscription_date", "first_installment_date"], "2024-01-01"
    )
    json_path.write_text(
        json.dumps(dict(terms, id=1, owner_id=1, amount=5, early_payments=payments))
    )
    csv_path.write_text("id,amount\n1,1200.50\n")
    for edits_path in (json_path, csv_path):
        assert cli.main(["edit", str(store), "loans", str(edits_path)]) == 0
    last_row = capsys.readouterr().out.splitlines()[-3]
    assert "1200.50" in last_row and "[{2024-01-02, 1.00}]" in last_row

    csv_path.write_text("id,amount\n1,\n")
    assert cli.main(["edit", str(store), "loans", str(csv_path)]) == 1
    assert "required: amount" in capsys.readouterr().err

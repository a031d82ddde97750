"""Tests for reading inbox folders, statements, broker exports and the quote feed.

The files are synthetic, and the malformed ones are corrupted on purpose.
"""

import hashlib

import pytest

from ledgerflow.operators import trades, validation
from ledgerflow.schemas import INBOX_FILES, MARKET_FEED
from ledgerflow.sources import broker, feed, inbox, ofx
from tests import builders
from tests.builders import answer, drop, entry, export, ofx_statement, trade_line
from tests.compare import collect_column, collect_rows


@pytest.fixture
def files(frame):
    def make_files(extension, *contents):
        rows = (
            dict(file_name=f"{n}.{extension}", content=text)
            for n, text in enumerate(contents)
        )
        return inbox.pending_files(frame(INBOX_FILES, *rows))

    return make_files


def test_folder_scan_produces_inbox_rows_with_stable_ids(spark, tmp_path):
    drop(tmp_path, "1/error/relevé 1.ofx", b"old", arrival=1)
    drop(tmp_path, "1/to_process/relevé 1.ofx", "né".encode(), arrival=2)
    drop(tmp_path, "2/error/relevé 1.CSV", b"\xff\xfe", arrival=2)
    for ignored_path in (
        "1/archives/a.ofx",
        "1/to_process/old/a.ofx",
        "1/to_process/a.txt",
        "a.txt",
    ):
        drop(tmp_path, ignored_path, b"x")
    scanned = inbox.pending_files(inbox.read_inbox(spark, str(tmp_path)))
    assert collect_rows(scanned.drop("file_id", "content")) == [
        (1, "relevé 1.ofx", "ofx", False, 3, hashlib.sha256("né".encode()).hexdigest()),
        (2, "relevé 1.CSV", "csv", True, None, None),
    ]

    ids = collect_column(scanned, "file_id")
    drop(tmp_path, "1/later.ofx", b"x", arrival=3)
    rescan_ids = collect_column(
        inbox.pending_files(inbox.read_inbox(spark, str(tmp_path))), "file_id"
    )
    assert rescan_ids[:2] == ids and len(set(rescan_ids)) == 3


@pytest.mark.parametrize("encoding", ["cp1252", "UTF-16"])
def test_separator_and_encoding_are_configurable(spark, tmp_path, encoding):
    drop(
        tmp_path,
        "a.csv",
        export(trade_line(name="Été")).replace(";", "|").encode(encoding),
    )
    inbox_df = inbox.InboxFolder(str(tmp_path), owner_id=7, encoding=encoding).read(
        spark
    )
    lines = broker.explode_lines(
        broker.parse_exports(inbox.pending_files(inbox_df), separator="|")
    )
    assert collect_rows(lines, "owner_id", "label", "name", "fees_text") == [
        (7, "ACHAT", "Été", "5,00 €")
    ]


def test_reads_empty_files_and_special_file_names(spark, tmp_path):
    contents = {
        "_a.ofx": "a",
        ".b.ofx": "b",
        "c [1]*{x} 5%.CSV": "c",
        "é 0.ofx": "",
        "_.ofx": "",
    }
    for name, content in contents.items():
        drop(tmp_path, f"1/to_process/{name}", content)
    folder = inbox.InboxFolder(str(tmp_path))
    inbox_df = folder.open(
        inbox.assign_file_ids(folder.listing(spark)), files_per_scan=2
    )
    assert collect_rows(inbox_df, "file_name", "content") == sorted(contents.items())
    assert len(set(collect_column(inbox_df, "file_id"))) == len(contents)


@pytest.mark.parametrize(
    "stray", ["to_process/a.ofx", "ROOT.OFX", "h7/to_process/x.ofx"]
)
def test_rejects_inbox_with_file_outside_household_folders(spark, tmp_path, stray):
    drop(tmp_path, stray, "x")
    with pytest.raises(ValueError, match=f"{stray}.*whose"):
        inbox.read_inbox(spark, str(tmp_path))


def test_rejects_unsupported_encoding(spark, tmp_path):
    with pytest.raises(ValueError, match="shift_jis"):
        inbox.InboxFolder(str(tmp_path), encoding="shift_jis").read(spark)


def test_parses_statements_and_transactions(files):
    first = ofx_statement(
        entry(1, "-50,005", name="\u00a0A &amp;lt; B &gt; "),
        entry("x", "1e3", "20230229", name="", closed=True),
    )
    second = ofx_statement(
        entry(3, "+7"), "<STMTTRN><FITID>4", account=222, balance="-1,5"
    )
    parsed = ofx.parse_statements(
        files("ofx", builders.ofx(first, second, "<STMTRS>" + entry(5)))
    )
    assert collect_rows(ofx.explode_statements(parsed)) == [
        (1, 1, 1, 10001, 111, "CHECKING", "EUR", 100, "2024-03-20"),
        (1, 2, 1, 10001, 222, "CHECKING", "EUR", -1.5, "2024-03-20"),
    ]
    assert collect_rows(
        ofx.explode_transactions(parsed).drop("file_id", "owner_id", "memo")
    ) == [
        (1, 111, 1, "2024-03-05", -50.01, "A &lt; B >"),
        (2, 111, None, None, None, None),
        (3, 222, 3, "2024-03-05", 7, "SHOP"),
    ]


def test_parses_long_statement_without_truncation(files):
    entries = [entry(number, f"-{number}.25") for number in range(1, 8001)]
    parsed = ofx.parse_statements(files("ofx", builders.ofx(ofx_statement(*entries))))
    rows = collect_rows(
        ofx.explode_transactions(parsed), "position", "transaction_id", "amount"
    )
    assert rows == [(number, number, -number - 0.25) for number in range(1, 8001)]


def test_export_fields_are_mapped_by_header_and_unquoted(files):
    text = export(
        'XX1;;"A;""B""";other',
        "",
        'XX2;;"never closed;x',
        '"";;in"side',
        "XX3",
        header='"ISIN";;Valeur;Valeur',
        account="1234567890123",
        newline="\r\n",
    )
    lines = broker.explode_lines(broker.parse_exports(files("csv", text)))
    assert collect_rows(lines, "line", "account_id", "isin", "name", "label") == [
        (6, 12345678901, "XX1", 'A;"B"', None),
        (8, 12345678901, "XX2", "never closed;x", None),
        (9, 12345678901, None, 'in"side', None),
        (10, 12345678901, "XX3", None, None),
    ]


def test_trades_are_classified_and_priced(files):
    text = export(
        trade_line(),
        "02/02/2024;Vente comptant;Fund;XX1;4;478,00 €;2,00 €",
        "2024-02-03;VERSEMENT;;;;200,00 €;0,00 €",
        "2024-02-04;Taxe;Fund;XX1;8;0.002;",
        "2024-02-05;Rachat après vente;Fund;XX1;0;1000000;0,125",
    )
    priced = trades.explode_trades(
        trades.price_trades(broker.parse_exports(files("csv", text)))
    )
    assert collect_rows(
        priced.drop("file_id", "line", "owner_id", "account_id", "name", "isin")
    ) == [
        ("2024-01-02", "purchase", 10, 1005, 5, 1000, 100.5, 100),
        ("2024-02-02", "sale", 4, 478, 2, 480, 119.5, 120),
        ("2024-02-04", "tax", 8, 0.002, 0, 0.002, 0.0002, 0.0002),
        ("2024-02-05", "purchase", 0, None, 0.12, None, None, None),
    ]


def test_each_file_is_validated_independently(files):
    valid_ofx = builders.ofx(
        ofx_statement(entry(1, name="🎂" * 256, memo=None), entry(1)), ofx_statement()
    )
    invalid_ofx = builders.ofx(
        ofx_statement(entry("x", "?"), entry("y", memo="m" * 257), currency="EUROS")
    )
    statements = validation.validate_statements(
        files("ofx", valid_ofx, invalid_ofx, valid_ofx[:-3], None)
    )
    assert collect_rows(
        validation.explode_violations(statements), "file_id", "rule", "violations"
    ) == [
        (2, "bad_amount", 1),
        (2, "bad_id", 2),
        (2, "bad_statement", 1),
        (2, "too_long", 1),
        (3, "unreadable", 1),
        (4, "unreadable", 1),
    ]

    invalid_csv = export(trade_line(name="", quantity=0), account="12")
    exports = validation.validate_exports(
        files("csv", export(), invalid_csv, export(header="Date"))
    )
    assert collect_rows(validation.explode_violations(exports), "file_id", "rule") == [
        (2, "bad_quantity"),
        (2, "bad_security"),
        (2, "no_account"),
        (3, "unreadable"),
    ]


def test_daily_bar_takes_all_fields_from_latest_valid_response(frame):
    responses = frame(
        MARKET_FEED,
        answer("A_B", {"2024-01-02": 2.5, "2024-01-03": 11.0, "2024-01-04": 1e7}),
        answer("A_B", {"2024-01-03": float("nan")}),
        answer("A_B", {"2024-01-02": 99.0}, error="timeout"),
        {**answer("OTHER", {"2024-01-02": 99.0}), "ticker": "A_B"},
    )
    assert collect_rows(
        feed.get_daily_bars(responses), "date", "close_price", "volume", "response_id"
    ) == [
        ("2024-01-02", 2.5, 3, 1),
        ("2024-01-03", None, None, 2),
        ("2024-01-04", None, 10_000_000, 1),
    ]


def test_unpivots_wide_download_into_feed_responses(spark, tmp_path):
    columns = [
        f"{name}_{ticker}"
        for ticker in ("A_B.PA", "C")
        for name in feed.SERIES_NAMES.values()
    ]
    header = ",".join(["Date", *columns, "Note"])
    lines = [header, "2024-01-03,1,2,3,4,5,,,,,,x", "2024-01-02" + ",7" * 11]
    (tmp_path / "quotes.csv").write_text("\n".join(lines))
    responses = feed.unpivot_download(
        spark.read.csv(str(tmp_path), header=True), builders.NOON
    )
    assert collect_rows(feed.get_daily_bars(responses).drop("response_id")) == [
        ("A_B.PA", "2024-01-02", *[7] * 5),
        ("A_B.PA", "2024-01-03", 1, 2, 3, 4, 5),
        ("C", "2024-01-02", *[7] * 5),
        ("C", "2024-01-03", *[None] * 5),
    ]

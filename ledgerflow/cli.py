"""Command-line interface with one subcommand per job, each operating on a store directory."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerflow import schemas
from ledgerflow.jobs import (
    catalog,
    edits,
    maintenance,
    migrate,
    quotes,
    refresh,
    reports,
    spending,
)
from ledgerflow.operators.audit import build_integrity_rules, build_report_rules
from ledgerflow.session import build_session
from ledgerflow.sources.broker import DEFAULT_SEPARATOR
from ledgerflow.sources.inbox import Inbox, InboxFolder
from ledgerflow.sources.store import Store
from ledgerflow.streaming import live
from ledgerflow.streaming.ingest import start_inbox_routing

Options = argparse.Namespace
Command = Callable[[Store, Options], DataFrame | None]

_LEDGER_TABLES = {table.name: table for table in schemas.CORE_TABLES}


def _read_market_feed(store: Store, options: Options) -> DataFrame:
    if options.feed is None:
        return store.read(schemas.MARKET_FEED)
    return store.spark.read.schema(schemas.MARKET_FEED.ddl).parquet(options.feed)


def _build_inbox(store: Store, options: Options) -> Inbox:
    if options.inbox is None:
        return store.read(schemas.INBOX_FILES)
    return InboxFolder(options.inbox, options.owner, options.encoding)


def _refresh(store: Store, options: Options) -> DataFrame:
    """load new statements, broker exports and quotes"""
    inbox = _build_inbox(store, options)
    feed = _read_market_feed(store, options)
    return refresh.refresh(store, inbox, feed, options.as_of, options.separator)


def _watch(store: Store, options: Options) -> None:
    """load statements and broker exports as they arrive in a folder"""
    inbox = _build_inbox(store, options)
    start_inbox_routing(
        inbox, store, options.interval, options.separator
    ).awaitTermination()


def _reconcile(store: Store, options: Options) -> DataFrame:
    """check that the rows of all files in the archive folders are stored"""
    return maintenance.reconcile_archives(
        store, _build_inbox(store, options), options.separator
    )


def _spending(store: Store, options: Options) -> DataFrame:
    """bring the maintained spending report up to date with imports and edits"""
    return spending.refresh_spending(store)


def _export(store: Store, options: Options) -> None:
    """write the books as flat tables for dashboards"""
    migrate.export_tables(store, options.folder)


def _import(store: Store, options: Options) -> None:
    """fill a new store from exported flat tables"""
    migrate.import_tables(
        store, migrate.exported_source(Store.open(store.spark, options.folder))
    )


def _publish(store: Store, options: Options) -> DataFrame:
    """write the six reports as tables for dashboards"""
    return reports.publish(store, options.as_of)


def _sql(store: Store, options: Options) -> DataFrame:
    """answer a read-only query over the tables and reports"""
    return catalog.run_query(store, options.query, options.as_of)


def _audit(store: Store, options: Options) -> DataFrame:
    """check the stored tables and record the offending rows"""
    rules = {
        rule.name: rule
        for rule in (*build_report_rules(options.as_of), *build_integrity_rules())
    }
    return maintenance.audit(store, [*rules.values()]).orderBy("rule")


def _edit(store: Store, options: Options) -> DataFrame:
    """add, change or delete rows by hand, from a CSV or JSON-lines file"""
    if options.file.endswith(".csv"):
        edits_df = store.spark.read.csv(options.file, header=True)
    else:
        input_columns = store.spark.read.json(options.file).columns
        column_types = _LEDGER_TABLES[options.table].columns
        ddl = ", ".join(
            f"`{name}` {column_types.get(name, 'string')}" for name in input_columns
        )
        edits_df = store.spark.read.json(options.file, ddl, mode="FAILFAST")
    changed, rejected = edits.apply_edits(
        store, _LEDGER_TABLES[options.table], edits_df
    )
    if rejection := rejected.first():
        raise ValueError(
            f"row {rejection.row_id} refused ({rejection.reason}); see refused_edits"
        )
    return changed


def _relabel(store: Store, options: Options) -> DataFrame:
    """relabel stored transactions after the payee rules have changed"""
    return maintenance.reapply_payee_rules(store).select(
        "id", "old_clean_payee", "clean_payee"
    )


def _restate(store: Store, options: Options) -> DataFrame:
    """merge the provider's restated history into the stored quotes"""
    return quotes.restate_prices(store, _read_market_feed(store, options))


def _compact(store: Store, options: Options) -> None:
    """rewrite each table in one piece and list the folders no longer needed"""
    for table in (
        *schemas.CORE_TABLES,
        *schemas.AUDIT_TABLES,
        *live.TABLES,
        spending.MAINTAINED_SPENDING,
    ):
        if len(store.paths(table)) > 1:
            store.compact(table)
        for path in store.superseded(table):
            print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerflow", description="Household finances on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, creates_store: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, creates_store=creates_store)
        subparser.add_argument("store", help="the store's folder")
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, default=date.today(), help="today"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="or else print this many rows"
        )
        return subparser

    refresh_parser = add_command("refresh", _refresh, creates_store=True)
    watch_parser = add_command("watch", _watch, creates_store=True)
    for subparser in (
        refresh_parser,
        watch_parser,
        add_command("reconcile", _reconcile),
    ):
        subparser.add_argument(
            "--inbox",
            required=subparser is watch_parser,
            help="the folder of dropped files",
        )
        subparser.add_argument(
            "--owner", type=int, help="the household, if the inbox holds only one"
        )
        subparser.add_argument(
            "--separator", default=DEFAULT_SEPARATOR, help="of broker exports"
        )
        subparser.add_argument("--encoding", default="UTF-8", help="of broker exports")
    watch_parser.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    for subparser in (refresh_parser, add_command("restate", _restate)):
        subparser.add_argument("--feed", help="Parquet answers of the quote provider")
    add_command("sql", _sql).add_argument("query")
    edit_parser = add_command("edit", _edit, creates_store=True)
    edit_parser.add_argument("table", choices=_LEDGER_TABLES)
    edit_parser.add_argument("file")
    add_command("export", _export).add_argument("folder")
    add_command("import", _import, creates_store=True).add_argument("folder")
    add_command("spending", _spending)
    add_command("publish", _publish)
    add_command("audit", _audit)
    add_command("relabel", _relabel)
    add_command("compact", _compact)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    open_store = Store if options.creates_store else Store.open
    try:
        result = options.command(open_store(build_session(), options.store), options)
    except (FileNotFoundError, ValueError) as error:
        print(f"ledgerflow: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0

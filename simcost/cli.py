"""The command line: run the billing, run one query, or list the queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from simcost.config import DEFAULT_CALENDAR, DEFAULT_RULES, Calendar, Rules
from simcost.plans.billing import run_billing
from simcost.plans.refresh import ingest_registry
from simcost.queries import PACKAGES, get_all_queries, get_package_queries
from simcost.schemas import REGISTRY_SCHEMAS
from simcost.session import get_session
from simcost.sources.database import Database
from simcost.sources.reports import SupplierMonth
from simcost.sources.responses import read_response_files
from simcost.sources.tables import Tables
from simcost.suppliers import SUPPLIER_NAMES, get_suppliers_by_name


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def pair(text: str) -> SupplierMonth:
    supplier, _, month_text = text.partition(":")
    get_suppliers_by_name([supplier])
    return supplier, month(month_text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="simcost", description=__doc__)
    commands = parser.add_subparsers(required=True)

    bill = commands.add_parser("bill", help="write every outstanding report")
    bill.set_defaults(run=_run_billing)
    inputs = bill.add_argument_group("inputs")
    inputs.add_argument(
        "--data", help="folder of the input tables that have no other source"
    )
    inputs.add_argument("--invoices", help="folder of delivered CSV invoices")
    inputs.add_argument("--responses", help="folder of saved JSON responses")
    inputs.add_argument(
        "--database",
        type=Path,
        help="JSON file with the registry's JDBC url and properties",
    )
    scope = bill.add_argument_group("what to report")
    scope.add_argument(
        "--suppliers", nargs="+", choices=SUPPLIER_NAMES, default=SUPPLIER_NAMES
    )
    scope.add_argument(
        "--start", type=date.fromisoformat, default=DEFAULT_CALENDAR.start
    )
    scope.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    scope.add_argument(
        "--redo", nargs="+", type=pair, default=[], metavar="SUPPLIER:YYYY-MM"
    )
    scope.add_argument(
        "--reissue",
        action="store_true",
        help="redo every month whose delivered invoice is new",
    )
    scope.add_argument(
        "--refresh-snapshots", nargs="+", type=month, default=[], metavar="YYYY-MM"
    )
    scope.add_argument(
        "--keep-sim-lists", action="store_true", help="reuse the saved SIM lists"
    )
    rules = bill.add_argument_group("attribution rules")
    rules.add_argument(
        "--excluded-owners", nargs="*", default=DEFAULT_RULES.excluded_owners
    )
    rules.add_argument(
        "--low-priority-owners", nargs="*", default=DEFAULT_RULES.low_priority_owners
    )
    for option in ("--keep-last-resort", "--clean-first", "--keep-null-keys"):
        rules.add_argument(option, action="store_true")
    outputs = bill.add_argument_group("outputs")
    outputs.add_argument(
        "--out", required=True, help="folder that is kept from run to run"
    )
    outputs.add_argument(
        "--publish", help="folder to hand reports and snapshots over in, by name"
    )

    query = commands.add_parser("query", help="run a ready-made query")
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=sorted(get_all_queries()), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--start", type=date.fromisoformat, help="first day to report on"
    )
    query.add_argument("--as-of", type=date.fromisoformat, help="default is today")
    query.add_argument(
        "--out", help="new folder for the result as Parquet; default is to show it"
    )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _load_input_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Load tables from `--data` (empty if omitted), overriding them with any other sources."""
    tables = Tables(spark, args.data) if args.data else Tables.without_invoices(spark)
    if args.responses:
        tables = tables.replace(
            api_responses=read_response_files(spark, args.responses)
        )
    if args.database:
        database = Database(**json.loads(args.database.read_text()))

        def ingest_table(name: str) -> DataFrame:
            return ingest_registry(spark, database, args.out, {name: None})[name]

        # Load lazily: the database is read only if a snapshot has to be built.
        tables = tables.replace(
            **{name: partial(ingest_table, name) for name in REGISTRY_SCHEMAS}
        )
    return tables


def _run_billing(args: argparse.Namespace) -> None:
    spark = get_session()
    reports = run_billing(
        _load_input_tables(spark, args),
        args.out,
        args.suppliers,
        args.start,
        args.as_of,
        rules=Rules(
            excluded_owners=tuple(args.excluded_owners),
            low_priority_owners=tuple(args.low_priority_owners),
            keep_last_resort=args.keep_last_resort,
            clean_first=args.clean_first,
            keep_null_keys=args.keep_null_keys,
        ),
        inbox=args.invoices,
        refresh_sims=not args.keep_sim_lists,
        refresh_snapshots=args.refresh_snapshots,
        redo=args.redo,
        reissue=args.reissue,
        publish=args.publish,
    )
    print(f"{len(reports.done())} reports are finished in {args.out}")


def _run_query(args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    if "calendar" in inspect.signature(query).parameters:
        calendar = Calendar(
            args.start or DEFAULT_CALENDAR.start, args.as_of or date.today()
        )
        query = partial(query, calendar=calendar)
    elif args.start or args.as_of:
        raise SystemExit(f"{args.name} takes no --start or --as-of.")
    result = query(get_session(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name:28} {query.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("simcost").setLevel(logging.INFO)
    args.run(args)

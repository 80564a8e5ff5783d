"""Command-line interface. Each job prints a final JSON status line and exits with 0 only on success."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain
from staylens.plans import backfill, delivery, incremental, loading, properties, refresh
from staylens.plans.runs import (
    COMMAND_GRAINS,
    DEFAULT_COMMAND,
    DEFAULT_MONTHS_BACK,
    RunResult,
    ReportRun,
)
from staylens.queries.catalog import discover_queries
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import build_session
from staylens.sources.event_store import EventStore
from staylens.sources.exports import read_export_folders
from staylens.sources.registry import load_registry
from staylens.sources.releases import FILE_FORMATS
from staylens.sources.report_folder import ReportFolder
from staylens.sources.warehouse import Warehouse
from staylens.streaming.bookings import CheckoutOutcomes, FurthestStages
from staylens.streaming.conversion import DailyConversion
from staylens.streaming.deliveries import read_event_stream
from staylens.streaming.events import CleanEvents, UserTable
from staylens.streaming.sessions import DailySessions

log = logging.getLogger(__name__)

LIVE_TABLES = {
    table_cls.name: table_cls
    for table_cls in (
        DailyConversion,
        DailySessions,
        FurthestStages,
        CheckoutOutcomes,
        UserTable,
        CleanEvents,
    )
}


@dataclass
class CommandContext:
    """Inputs for a single command invocation, resolved from its CLI options."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.required("warehouse"))

    @property
    def store(self) -> EventStore:
        return EventStore(self.spark, self.required("event_store"))

    @cached_property
    def registry(self) -> DataFrame:
        settings = (
            self.options.registry_json,
            self.options.registry_file,
            self.options.dataset,
        )
        if any(settings):
            return load_registry(self.spark, *settings, self.options.table_prefix)
        return self.warehouse.registry()

    @cached_property
    def dates(self) -> DateRange:
        end = (
            self.options.as_of
            or datetime.now(timezone(self.options.rules.utc_offset)).date()
        )
        if self.options.start:
            return DateRange(self.options.start, end)
        return DateRange.trailing(end, self.options.months)

    @property
    def open_range(self) -> DateRange:
        """Date range for a live table. The start is fixed because the table cannot evict days it has processed."""
        return DateRange(self.required("start"), self.options.as_of or date.max)

    def events(self, dates: DateRange) -> DataFrame:
        if self.options.exports:
            return read_export_folders(
                self.spark, self.options.exports, self.registry, dates
            )
        return (
            self.store.read() if self.options.event_store else self.warehouse.events()
        )

    def run_over(self, events: DataFrame) -> ReportRun:
        report_options = (
            self.options.grain,
            self.options.rules,
            self.options.format,
            self.options.headings,
        )
        return ReportRun(
            events, self.registry, self.required("output"), self.dates, *report_options
        )

    @property
    def run(self) -> ReportRun:
        return self.run_over(self.events(self.dates))

    def required(self, option: str) -> Any:
        value = getattr(self.options, option)
        if not value:
            raise ValueError(
                f"{self.options.command} needs --{option.replace('_', '-')}"
            )
        return value

    def one_name_of(self, choices: Sequence[str]) -> str:
        if len(self.options.names) != 1 or self.options.names[0] not in choices:
            raise ValueError(
                f"{self.options.command} needs one of these names: {', '.join(choices)}"
            )
        return self.options.names[0]


def _build_status(result: RunResult) -> dict:
    return {"reports": result.locations(), "problems": list(result.problems)}


def _run_standard(call: CommandContext) -> dict:
    """publish the eight standard reports"""
    return _build_status(
        refresh.refresh_reports(
            replace(call.run, grain=COMMAND_GRAINS[call.options.command])
        )
    )


def _run_comparison(call: CommandContext) -> dict:
    """publish the reports that compare and rank the properties"""
    return _build_status(refresh.refresh_comparison(call.run))


def _run_summary(call: CommandContext) -> dict:
    """publish each property's latest CVR, tier and direction"""
    return _build_status(refresh.refresh_trends(call.run))


def _run_dashboard(call: CommandContext) -> dict:
    """publish the scorecard, the trends and advice for each property"""
    return _build_status(refresh.refresh_dashboard(call.run))


def _run_audit(call: CommandContext) -> dict:
    """publish the checks on registry, exports and tags"""
    return _build_status(refresh.refresh_audits(call.run))


def _run_single(call: CommandContext) -> dict:
    """publish the detailed reports of one --dataset"""
    call.required("dataset")
    return _build_status(refresh.refresh_site_reports(call.run))


def _run_specific(call: CommandContext) -> dict:
    """correct the standard reports for the named properties only"""
    if not call.options.names:
        raise ValueError("specific needs at least one property name")
    return _build_status(
        properties.refresh_named_properties(call.run, call.options.names)
    )


def _run_per_property(call: CommandContext) -> dict:
    """publish a CVR and a funnel report for each property"""
    result = properties.write_per_property(call.run)
    return {
        "success": not result.failures,
        "folder": result.folder,
        "problems": result.problems,
    }


def _run_backfill(call: CommandContext) -> dict:
    """replay all report triggers of the warehouse"""
    events = call.events(DateRange(date.min, date.max))
    requests = call.warehouse.run_requests()
    releases = backfill.backfill(
        events, call.registry, requests, call.required("output"), call.options.rules
    )
    return {"folder": releases.folder.path}


def _run_seed(call: CommandContext) -> dict:
    """start a new --event-store from the warehouse's events"""
    call.store.seed(call.warehouse.events())
    return {"folder": call.options.event_store}


def _run_ingest(call: CommandContext) -> dict:
    """load the warehouse's raw lines into the --event-store"""
    loading.ingest_lines(call.store, call.warehouse.export_lines(), call.registry)
    return {"folder": call.options.event_store}


def _run_merge(call: CommandContext) -> dict:
    """merge the warehouse's re-exported shards into the --event-store"""
    loading.merge_restated_shards(call.store, call.warehouse.restated_events())
    return {"folder": call.options.event_store}


def _run_load_and_refresh(call: CommandContext) -> dict:
    """seed, ingest and merge into the --event-store, then publish the standard reports from it"""
    tables = call.warehouse
    run = call.run_over(tables.events())
    return _build_status(
        delivery.load_and_refresh(
            run, call.store, tables.export_lines(), tables.restated_events()
        )
    )


def _run_incremental(call: CommandContext) -> dict:
    """fold what is new in the --inbox into the eight standard reports"""
    run = call.run_over(read_event_stream(call.spark, call.required("inbox")))
    return _build_status(
        incremental.refresh_incrementally(run, refresh.standard_reports)
    )


def _run_live(call: CommandContext) -> dict:
    """fold what is new in the --inbox into the named live table"""
    name = call.one_name_of(list(LIVE_TABLES))
    table = LIVE_TABLES[name](
        call.spark, f"{call.required('output')}/live/{name}", call.options.rules
    )
    if isinstance(table, CleanEvents):
        table.catch_up(read_event_stream(call.spark, call.required("inbox")))
    else:
        table.follow(call.required("inbox"), call.registry, call.open_range)
    return {"folder": table.releases.folder.path}


def _run_query(call: CommandContext) -> dict:
    """publish the result of the named ready-made query"""
    queries = discover_queries()
    name = call.one_name_of(list(queries))
    query, grain = queries[name], call.options.grain
    if grain != Grain.MONTH and not query.takes("grain"):
        raise ValueError(f"query {name} does not take --grain")
    result = query.run_for(call.spark, call.required("warehouse"), call.dates, grain)
    releases = ReportFolder(
        call.spark, f"{call.required('output')}/queries/{name}/{grain}"
    )
    return {
        "folder": releases.location(
            name, releases.publish({name: result}, call.options.format)
        )
    }


COMMANDS: dict[str, Callable[[CommandContext], dict]] = {
    **dict.fromkeys(COMMAND_GRAINS, _run_standard),
    "comparison": _run_comparison,
    "summary": _run_summary,
    "dashboard": _run_dashboard,
    "audit": _run_audit,
    "single": _run_single,
    "specific": _run_specific,
    "per-property": _run_per_property,
    "backfill": _run_backfill,
    "seed": _run_seed,
    "ingest": _run_ingest,
    "merge": _run_merge,
    "load": _run_load_and_refresh,
    "incremental": _run_incremental,
    "live": _run_live,
    "query": _run_query,
}
COMMANDS_WITH_NAMES = ("specific", "live", "query")

# Built-in queries accept only a warehouse, a date range and, in some cases, a grain.
UNSUPPORTED_QUERY_OPTIONS = (
    "event_store",
    "exports",
    "registry_json",
    "registry_file",
    "dataset",
    "rules",
    "headings",
)


def _parse_rules(text: str) -> Rules:
    try:
        return Rules.from_json(text)
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_headings(text: str) -> dict[str, str]:
    headings = json.loads(text)
    if not isinstance(headings, dict) or not all(
        isinstance(heading, str) for heading in headings.values()
    ):
        raise argparse.ArgumentTypeError(
            "headings must be a JSON object from column names to texts"
        )
    return headings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staylens",
        description="Conversion analytics for a portfolio of lodging websites.",
        epilog="commands:\n"
        + "\n".join(
            f"  {name:<14}{handler.__doc__}" for name, handler in COMMANDS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add(
        "command",
        nargs="?",
        default=DEFAULT_COMMAND,
        choices=COMMANDS,
        metavar="command",
        help="default: %(default)s",
    )
    add(
        "names",
        nargs="*",
        help="the properties, live table or query that the command works on",
    )
    add(
        "--list-queries",
        action="store_true",
        help="describe the ready-made queries and exit",
    )

    add = parser.add_argument_group("folders").add_argument
    add("--warehouse", help="the input tables")
    add("--output", help="where results are published")
    add(
        "--event-store",
        help="loaded events; reports read them instead of the warehouse's",
    )
    add(
        "--exports",
        help="raw JSON-lines export folders; reports read them instead of loaded events",
    )
    add("--inbox", help="where export files arrive")

    add = parser.add_argument_group(
        "registry", "the first that is given replaces the warehouse's"
    ).add_argument
    add("--registry-json", help="a JSON list of properties")
    add("--registry-file", help="a file with such a list")
    add("--dataset", help="a single dataset")
    add("--table-prefix", help="how that dataset's shard names start")

    add = parser.add_argument_group("range and form").add_argument
    add(
        "--as-of",
        "--end",
        type=date.fromisoformat,
        help="the last day (default: today at the sites)",
    )
    add(
        "--months",
        type=int,
        default=DEFAULT_MONTHS_BACK,
        help="months to look back (default: %(default)s)",
    )
    add("--start", type=date.fromisoformat, help="the first day, instead of --months")
    add(
        "--grain",
        type=Grain,
        choices=list(Grain),
        default=Grain.MONTH,
        help="unless the command names one",
    )
    add("--format", choices=FILE_FORMATS, default="csv", help="default: %(default)s")
    add(
        "--rules",
        type=_parse_rules,
        default=DEFAULT_RULES,
        help="a JSON object of business rules to change",
    )
    add(
        "--headings",
        type=_parse_headings,
        default={},
        help="a JSON object of other names for the reports' columns",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_intermixed_args(argv)
    if options.names and options.command not in COMMANDS_WITH_NAMES:
        parser.error(
            f"{options.command} takes no names; only {', '.join(COMMANDS_WITH_NAMES)} do"
        )
    for option in UNSUPPORTED_QUERY_OPTIONS:
        if options.command == "query" and getattr(
            options, option
        ) != parser.get_default(option):
            parser.error(f"query does not take --{option.replace('_', '-')}")
    if options.list_queries:
        for name, query in discover_queries().items():
            print(f"{name:<30}{query.summary}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    status = {"command": options.command, "success": True}
    try:
        spark = SparkSession.getActiveSession() or build_session()
        status |= COMMANDS[options.command](CommandContext(spark, options))
    except Exception as error:
        log.exception("%s failed", options.command)
        status |= {"success": False, "error": str(error)}
    print(json.dumps(status, ensure_ascii=False))
    return 0 if status["success"] else 1

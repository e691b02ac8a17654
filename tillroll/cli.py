"""The command line. The master and all resources are left to ``spark-submit``."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tillroll.operators.enrichment import select_report_columns
from tillroll.operators.explore import count_rows, limit_partitions, run_statements
from tillroll.plans import (
    daily,
    enrich,
    intake,
    lists,
    merges,
    profile,
    raw_dumps,
    refine,
)
from tillroll.plans.compaction import compact_landing
from tillroll.plans.exports import load_export
from tillroll.plans.restatement import restate_days
from tillroll.plans.retention import UnconfirmedArchiveError, archive_old_days
from tillroll.plans.run import Run
from tillroll.plans.star import load_star_schema
from tillroll.plans.warehouse import export_tables, load_zone_tables
from tillroll.queries.catalog import all_queries
from tillroll.settings import Settings
from tillroll.sources.archive import MonthlyArchive
from tillroll.sources.database import DatabaseTable
from tillroll.sources.deliveries import UnaccountedError
from tillroll.sources.feeds import DamagedListError
from tillroll.sources.layout import LIST_NAMES, VENDOR_LIST, Inputs, OutputDatasets
from tillroll.sources.zones import date_range
from tillroll.streaming.base import AVAILABLE_NOW, await_queries
from tillroll.streaming.holds import (
    CorrectionMatcher,
    StreamingHoldLedger,
    OverdueAlerter,
)
from tillroll.streaming.resends import ResendDeduplicator
from tillroll.streaming.routing import DumpRouter, UsdReporter
from tillroll.streaming.totals import VendorTotals
from tillroll.streaming.vendors import VendorListUpserter

STREAMS = (
    "route",
    "report",
    "ledger",
    "corrections",
    "overdue",
    "resends",
    "totals",
    "vendors",
)

# What ends a command with a plain message instead of a traceback.
_EXPECTED_ERRORS = (
    FileNotFoundError,
    refine.MissingLedgerError,
    UnconfirmedArchiveError,
    UnaccountedError,
    DamagedListError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    args.settings = Settings.from_toml(args.settings) if args.settings else Settings()
    if "first" in args:
        args.last = args.last or args.first
        args.days = date_range(args.first, args.last)
        if not args.days:
            raise SystemExit("--last is before --first")
    spark = SparkSession.builder.appName(f"tillroll {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except _EXPECTED_ERRORS as problem:
        raise SystemExit(f"tillroll {args.command}: {problem}") from problem


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole chain: refine, price and enrich."""
    daily.run_daily_chain(
        spark,
        args.input,
        args.output,
        args.first,
        args.last,
        args.settings,
        args.resume,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the folders whose dumps or lists have changed, and say which and why."""
    if args.dry_run:
        run = Run(spark, args.input, args.output, args.settings)
        for (zone, day), reason in daily.due_folders(
            run, args.first, args.last
        ).reasons.items():
            print(f"{day} {zone}: {reason}")
    else:
        report = daily.refresh(
            spark, args.input, args.output, args.first, args.last, args.settings
        )
        report.filter("rewritten").drop("rewritten").show(
            4 * len(args.days), truncate=False
        )


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split dumps into valid, held and rejected records, and account for all their lines."""
    for account in intake.screen_dumps(
        spark, args.input, args.output, args.days, args.settings
    ):
        print(
            account.day,
            *(f"{name}={count}" for name, count in account.figures().items()),
        )


def _accept_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the delivered lists, and store those that pass as the lists in use."""
    for outcome in lists.accept_lists(spark, args.input, args.output, args.settings):
        print(f"{outcome.name} {outcome.status}: {outcome.reason or outcome.tally}")


def _load_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a CSV export, whose records may span lines, as a table with their line numbers."""
    print(load_export(spark, args.path, args.table, args.max_record_lines).tally)


def _star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a range of the valid zone, with the lists and their updates, into the reporting star."""
    print(
        "loaded:",
        *load_star_schema(spark, args.input, args.output, args.days, args.settings),
    )


def _refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split dumps into valid and held sales, and update the hold ledger."""
    if len(args.days) == 1 and not args.resume:
        refine.refine_day(spark, args.input, args.output, args.first, args.settings)
    else:
        job = refine.resume_days if args.resume else refine.refine_days
        job(spark, args.input, args.output, args.first, args.last, args.settings)


def _price(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price the valid zone from the product list."""
    enrich.price_days(spark, args.input, args.output, args.days, args.settings)


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add vendor names and US dollar amounts to the priced zone."""
    enrich.enrich_days(spark, args.input, args.output, args.days, args.settings)


def _rerun(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the chain again from a date whose dump came late, through every date run since."""
    days = refine.rerun_from(spark, args.input, args.output, args.date, args.settings)
    daily.run_daily_chain(
        spark, args.input, args.output, days[0], days[-1], args.settings, True
    )


def _rebuild_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a range of dumps and store only the ledger of its last date."""
    landing = Inputs(spark, args.input, args.settings).landing
    outputs = OutputDatasets(spark, args.output, args.settings)
    dumps = landing.read(landing.days(args.first, args.last))
    opening = refine.previous_ledger(outputs, args.first)
    refine.rebuild_ledger(dumps, opening, outputs.hold, args.last, args.settings)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the USD zone's report columns into the report table, or append them to a database."""
    report = select_report_columns(
        OutputDatasets(spark, args.output, args.settings).usd.read_finished(args.days)
    )
    if args.database is None:
        daily.load_report(report, args.output, args.days)
    else:
        connection = tomllib.loads(args.database.read_text(encoding="utf-8"))
        DatabaseTable(spark, **connection).append(report.drop("arrival_date"))


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the report table up to date with the lists' updates, and store what changed."""
    changes = restate_days(spark, args.input, args.output, args.days, args.settings)
    changes.groupBy("copies_change").count().show()


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the dumps that are past their retention into an archive by month of sale."""
    landing = Inputs(spark, args.input, args.settings).landing
    archive = MonthlyArchive(spark, args.archive.rstrip("/"), landing.format.schema)
    archive_old_days(landing, archive, args.date, args.retention_days)


def _update_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the product updates into the price list."""
    inputs = Inputs(spark, args.input, args.settings)
    merged = merges.update_price_list(inputs, f"{args.output}/Price_List", args.load_id)
    merged.groupBy("change_type").count().show()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query landing, valid, hold, rejected, priced, usd, products, vendors and rates in SQL."""
    statements = [*args.named, ("result", args.statement)]
    text = " ".join(statement for _, statement in statements)
    zones = load_zone_tables(
        spark, args.input, args.output, args.first, args.last, args.settings, text
    )
    run_statements(spark, zones, statements).show(truncate=40)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check raw dump lines strictly, and store sound and faulty ones apart."""
    lines = Inputs(spark, args.input, args.settings).raw_landing.read(args.days)
    _, faulty = raw_dumps.quarantine_lines(lines, args.output, args.days, args.settings)
    faulty.groupBy("fault").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the landing zone to another root with only a few files per day."""
    compact_landing(spark, args.input, args.output, args.max_files, args.settings)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the counts, the inferred schema and a preview of a folder of CSV files."""
    options = {"multiLine": False} if args.split else {}
    found = profile.profile_csv(spark, args.folder, args.group_by, **options)
    found.counts.orderBy(found.counts["row_count"].desc()).show()
    found.preview.printSchema()
    found.preview.show()


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the feeds into Parquet tables for the queries."""
    tables = export_tables(
        spark,
        args.input,
        args.output,
        args.tables,
        args.first,
        args.last,
        args.settings,
    )
    count_rows(tables.sales).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or store them all."""
    query = all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    dates = dict(
        zip((n for n, p in parameters.items() if p.annotation is date), args.dates)
    )
    if len(dates) < len(args.dates):
        raise SystemExit(f"{args.name} takes {len(dates)} dates")
    result = query(spark, args.tables, **dates)
    if args.to:
        (limit_partitions(result, args.files) if args.files else result).write.parquet(
            args.to
        )
    else:
        result.show(truncate=40)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the landing zone, or the vendor updates, with a streaming job."""
    run = Run(spark, args.input, args.output, args.settings)
    inputs = run.inputs
    reasons = args.settings.hold_reasons
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    folder = f"{args.output}/Streams/{args.name}"
    source, joined = inputs.landing, ()
    match args.name:
        case "route":
            job = DumpRouter(spark, folder, args.settings)
            source = inputs.raw_landing
        case "report":
            job = UsdReporter(spark, folder)
            joined = run.lists(*LIST_NAMES)
        case "ledger":
            first = min(inputs.landing.days(), default=date.max)
            opening = refine.previous_ledger(run.outputs, first)
            job = StreamingHoldLedger(spark, folder, opening, reasons)
        case "corrections":
            job = CorrectionMatcher(spark, folder, reasons=reasons)
        case "overdue":
            job = OverdueAlerter(spark, folder, reasons=reasons)
        case "resends":
            job = ResendDeduplicator(spark, folder)
        case "vendors":
            job = VendorListUpserter(spark, folder, *run.lists(VENDOR_LIST))
            source = inputs.vendor_updates
        case _:
            job = VendorTotals(spark, folder)
    await_queries(*job.start(source.stream(), *joined, trigger=trigger))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Daily retail sales on Spark."
    )
    parser.add_argument("--settings", type=Path, help="a TOML file of settings")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *roots: str, dated: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_").replace("_", "-"), help=run.__doc__
        )
        sub.set_defaults(run=run)
        for root in roots:
            sub.add_argument(f"--{root}", required=True, help=f"the {root} folder")
        if dated:
            sub.add_argument(
                "--first", required=True, type=date.fromisoformat, help="a run date"
            )
            sub.add_argument(
                "--last", type=date.fromisoformat, help="the end of a range of them"
            )
        return sub

    for run in (_daily, _refine):
        command(run, "input", "output", dated=True).add_argument(
            "--resume",
            action="store_true",
            help="skip the folders that are finished and current",
        )
    for run in (
        _price,
        _enrich,
        _rebuild_ledger,
        _quarantine,
        _restate,
        _screen,
        _star,
    ):
        command(run, "input", "output", dated=True)
    command(_refresh, "input", "output", dated=True).add_argument(
        "--dry-run", action="store_true", help="only list the folders that are due"
    )
    command(_accept_lists, "input", "output")
    command(_rerun, "input", "output").add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the late dump's run date",
    )
    command(_publish, "output", dated=True).add_argument(
        "--database", type=Path, help="a TOML file with url, name and [properties]"
    )
    command(_compact, "input", "output").add_argument(
        "--max-files", type=int, default=4
    )
    command(_tables, "input", "output", "tables", dated=True)

    archive = command(_archive, "input", "archive")
    archive.add_argument(
        "--date", required=True, type=date.fromisoformat, help="the run date"
    )
    archive.add_argument("--retention-days", type=int, default=14)

    command(_update_prices, "input", "output").add_argument(
        "--load-id", required=True, help="a name for this delivery of updates"
    )

    sql = command(_sql, "input", "output", dated=True)
    sql.add_argument("statement")
    sql.add_argument(
        "--named",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="a result that later statements can use",
    )

    profiler = command(_profile)
    profiler.add_argument("folder")
    profiler.add_argument(
        "--group-by", required=True, help="the column to count rows by"
    )
    profiler.add_argument(
        "--split",
        action="store_true",
        help="trust that every line is a record, and save a pass",
    )

    loader = command(_load_export, "table")
    loader.add_argument(
        "path", help="the file, or a folder of files with the same columns"
    )
    loader.add_argument("--max-record-lines", type=int, default=100_000)

    query = command(_query, "tables")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "dates", nargs="*", type=date.fromisoformat, help="its dates, in order"
    )
    query.add_argument("--to", help="a new folder for the result, as Parquet")
    query.add_argument(
        "--files", type=int, help="store a small result in at most so many files"
    )

    stream = command(_stream, "input", "output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser

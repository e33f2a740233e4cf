"""Command-line interface. Exits with status 1 if a batch fails, so that schedulers can detect the failure."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from salesmart.generators.dimensions import invent_customers, invent_products
from salesmart.operators.checks import BatchRejected
from salesmart.plans import maintenance
from salesmart.plans.backfill import backfill
from salesmart.plans.daily import passes, run_day
from salesmart.plans.file_audit import audit_files
from salesmart.plans.load import load_folders, load_staged, load_validated, staged_runs
from salesmart.plans.resume import resume_loads
from salesmart.plans.runs import MANUAL, BatchesFailed, Run
from salesmart.plans.transform import quarantine, stage_batches
from salesmart.plans.trial_feed import write_trial_feed
from salesmart.queries import all_queries
from salesmart.schemas import FAILED
from salesmart.sources.csv_files import FeedLayoutError
from salesmart.sources.database import Database
from salesmart.sources.feed import CsvFeed, write_feed
from salesmart.sources.shop import Shop
from salesmart.sources.staging import StagingArea
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.orders import LiveTables, maintain_summary
from salesmart.streaming.runner import StreamConfig

log = logging.getLogger(__name__)

_OPTIONS = {
    "feed": {
        "required": True,
        "help": "CSV file or folder; batches are named dt=YYYY-MM-DD",
    },
    "line-breaks": {
        "action": "store_true",
        "help": "quoted fields may span lines, as they may in an export",
    },
    "shop": {
        "required": True,
        "help": "JDBC URL, or a folder with Parquet tables customers/ and products/",
    },
    "staging": {"required": True, "help": "folder for transformed batches"},
    "warehouse": {"required": True, "help": "JDBC URL, or a folder for Parquet tables"},
    "fact-period": {
        "choices": ["month", "day"],
        "default": "month",
        "help": "partitions of a new Parquet fact table",
    },
    "fact": {"required": True, "help": "Parquet folder with one batch's fact lines"},
    "summary": {"required": True, "help": "Parquet folder with that batch's summary"},
    "first": {"type": date.fromisoformat, "help": "earliest batch to take"},
    "last": {"type": date.fromisoformat, "help": "latest batch to take"},
    "date": {"type": date.fromisoformat, "required": True, "help": "YYYY-MM-DD"},
    "run-id": {"help": "by default a new UUID"},
    "dag-id": {"default": MANUAL, "help": "name of the schedule, for the run log"},
    "rejected": {"required": True, "help": "folder for what is set aside"},
    "tables": {
        "required": True,
        "help": "folder for the live tables and the stream's progress",
    },
    "interval": {
        "help": "such as '5 minutes'; without it the stream stops once it has caught up"
    },
    "customers": {"type": int, "default": 100, "help": "how many to invent"},
    "products": {"type": int, "default": 50, "help": "how many to invent"},
    "lines": {"type": int, "default": 5000, "help": "how many to invent"},
    "seed": {"type": int, "default": 42, "help": "the same seed gives the same rows"},
    "dirty": {"action": "store_true", "help": "add defects and repeated rows"},
    "name": {"required": True, "help": "a function of salesmart.queries"},
    "snapshot": {
        "required": True,
        "help": "folder with a <table>.parquet for each table",
    },
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
}


class CommandContext:
    """Builds a command's sources and sinks from its options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self._options = options

    @property
    def feed(self) -> CsvFeed:
        return CsvFeed(
            self.spark, self._options.feed, line_breaks=self._options.line_breaks
        )

    @property
    def staging(self) -> StagingArea:
        return StagingArea(self.spark, self._options.staging)

    @property
    def shop(self) -> Shop:
        location = self._options.shop
        if location.startswith("jdbc:"):
            return Shop.in_database(self._database("SHOP", location))
        return Shop.in_folder(self.spark, location)

    @property
    def warehouse(self) -> Warehouse:
        location = self._options.warehouse
        if location.startswith("jdbc:"):
            return Warehouse.in_database(self._database("WAREHOUSE", location))
        return Warehouse.in_folder(self.spark, location, self._options.fact_period)

    def _database(self, role: str, url: str) -> Database:
        """Build a `Database`, reading credentials from the environment to keep them out of process listings."""
        credentials = {
            name: os.environ.get(f"SALESMART_{role}_{name.upper()}")
            for name in ("user", "password")
        }
        return Database(
            self.spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )


# A command returns the number of failed batches, or None if it has no batches to report.
Command = Callable[[CommandContext, argparse.Namespace], int | None]

_parser = argparse.ArgumentParser(
    prog="salesmart", description="A shop's sales warehouse on Apache Spark."
)
_subparsers = _parser.add_subparsers(required=True, metavar="command")


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        subparser = _subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=function)
        for option in (*options, "fact-period") if "warehouse" in options else options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return function

    return register


def _count_failures(runs: Sequence[Run]) -> int:
    failed_runs = [run for run in runs if run.error]
    for run in failed_runs:
        log.error("Batch %s failed: %s", run.dt, run.error)
    return len(failed_runs)


@_register_command(
    "daily", "feed", "line-breaks", "shop", "staging", "warehouse", "run-id", "dag-id"
)
def _daily(at: CommandContext, given: argparse.Namespace) -> None:
    """Load one day's order files into the warehouse."""
    resources = at.shop.dimensions, at.staging, at.warehouse
    run_day(
        given.feed,
        *resources,
        given.run_id,
        given.dag_id,
        line_breaks=given.line_breaks,
    )


@_register_command(
    "backfill",
    "feed",
    "line-breaks",
    "shop",
    "staging",
    "warehouse",
    "first",
    "last",
    "dag-id",
)
def _backfill(at: CommandContext, given: argparse.Namespace) -> int:
    """Run the daily job for all batches in a feed directory."""
    runs = backfill(
        at.feed,
        at.shop.dimensions,
        at.staging,
        at.warehouse,
        given.first,
        given.last,
        given.dag_id,
    )
    return _count_failures(runs)


@_register_command("stage", "feed", "line-breaks", "shop", "staging", "first", "last")
def _stage(at: CommandContext, given: argparse.Namespace) -> None:
    """Transform batches and write them to the staging area without loading them."""
    dimensions = at.shop.dimensions()
    dimensions.require_unique_keys()
    for dates in passes(at.feed.batch_dates(given.first, given.last)):
        stage_batches(
            at.feed, dimensions, at.staging, [Run.scheduled(dt) for dt in dates]
        )


@_register_command("audit-files", "feed", "rejected")
def _audit_files(at: CommandContext, given: argparse.Namespace) -> None:
    """Show files with a changed header or malformed records, and quarantine those records."""
    findings = audit_files(at.spark, given.feed, given.rejected)
    findings.filter("missing_columns IS NOT NULL OR damaged_records > 0").orderBy(
        "source_path"
    ).show(truncate=False)


@_register_command("quarantine", "feed", "line-breaks", "rejected")
def _quarantine(at: CommandContext, given: argparse.Namespace) -> None:
    """Quarantine the feed rows dropped during cleaning, and show counts by rejection reason."""
    rejected_df = quarantine(at.feed, given.rejected)
    rejected_df.groupBy("failed_field", "problem").count().orderBy(desc("count")).show()


@_register_command("load", "staging", "warehouse", "dag-id")
def _load(at: CommandContext, given: argparse.Namespace) -> None:
    """Load all staged batches."""
    load_staged(at.staging, at.warehouse, staged_runs(at.staging, given.dag_id))


@_register_command("reload", "staging", "warehouse", "date", "run-id", "dag-id")
def _reload(at: CommandContext, given: argparse.Namespace) -> None:
    """Reload one staged batch under a new run id."""
    run = Run.starting_now(given.date, given.run_id, given.dag_id)
    load_staged(at.staging, at.warehouse, [run], restamp=True)


@_register_command(
    "load-folders", "fact", "summary", "warehouse", "date", "run-id", "dag-id"
)
def _load_folders(at: CommandContext, given: argparse.Namespace) -> None:
    """Load one batch staged by an external tool."""
    run = Run.starting_now(given.date, given.run_id, given.dag_id)
    load_folders(given.fact, given.summary, at.warehouse, run)


@_register_command("load-validated", "staging", "warehouse", "rejected", "dag-id")
def _load_validated(at: CommandContext, given: argparse.Namespace) -> int:
    """Load the staged batches that pass validation, and quarantine the rest."""
    return _count_failures(
        load_validated(
            at.staging.fact.read(), at.warehouse, given.rejected, given.dag_id
        )
    )


@_register_command("load-and-refresh", "staging", "warehouse")
def _load_and_refresh(at: CommandContext, _: argparse.Namespace) -> int:
    """Load all staged batches, and recompute the summary for every affected date."""
    warehouse = at.warehouse
    result = maintenance.load_and_refresh(
        at.staging.fact.read(), warehouse.fact, warehouse.summary
    )
    log.info("Recomputed the summary of %d date(s)", len(result.recomputed_dates))
    return len(result.refused_batches)


@_register_command("resume", "staging", "warehouse", "dag-id")
def _resume(at: CommandContext, given: argparse.Namespace) -> int:
    """Load the staged runs that are not logged as successful."""
    report = resume_loads(at.staging.fact.read(), at.warehouse, given.dag_id)
    report.filter("resumed").orderBy("dt").show(truncate=False)
    return report.filter(col("status") == FAILED).count()


@_register_command("repair", "shop", "warehouse")
def _repair(at: CommandContext, _: argparse.Namespace) -> None:
    """Enrich fact rows with late-arriving customers or products, and recompute the summary for their dates."""
    warehouse = at.warehouse
    repaired_df = maintenance.repair_unmatched(
        warehouse.fact, at.shop.dimensions(), warehouse.summary
    )
    log.info("Repaired %d line(s)", repaired_df.count())


@_register_command("rebuild-summary", "warehouse")
def _rebuild_summary(at: CommandContext, _: argparse.Namespace) -> None:
    """Recompute the whole summary table from the fact table."""
    warehouse = at.warehouse
    maintenance.rebuild_summary(warehouse.fact, warehouse.summary)


@_register_command("compact", "warehouse")
def _compact(at: CommandContext, _: argparse.Namespace) -> None:
    """Compact the Parquet tables, merging in corrections from earlier loads to speed up reads."""
    at.warehouse.compact()


@_register_command("export", "warehouse", "feed")
def _export(at: CommandContext, given: argparse.Namespace) -> None:
    """Export the fact table as a replayable feed."""
    write_feed(at.warehouse.fact.read(), given.feed)


@_register_command("follow", "feed", "line-breaks", "shop", "tables", "interval")
def _follow(at: CommandContext, given: argparse.Namespace) -> None:
    """Stream incoming order files into the live fact and summary tables."""
    raw_stream = at.feed.stream()
    stream_config = StreamConfig(f"{given.tables}/_progress", given.interval)
    maintain_summary(
        raw_stream,
        at.shop.dimensions(),
        LiveTables(at.spark, given.tables),
        stream_config,
    ).awaitTermination()


@_register_command("invent-shop", "shop", "date", "customers", "products", "seed")
def _generate_shop(at: CommandContext, given: argparse.Namespace) -> None:
    """Populate a new shop with synthetic customers and products."""
    shop = at.shop
    shop.customers.append(
        invent_customers(at.spark, given.customers, given.seed, given.date)
    )
    shop.products.append(invent_products(at.spark, given.products, given.seed))


@_register_command("invent-feed", "shop", "feed", "date", "lines", "seed", "dirty")
def _generate_feed(at: CommandContext, given: argparse.Namespace) -> None:
    """Write one day of synthetic orders for a shop's customers and products."""
    customers = at.shop.customer_attributes()
    products = at.shop.product_attributes()
    write_trial_feed(
        customers,
        products,
        given.feed,
        given.date,
        given.lines,
        given.seed,
        given.dirty,
    )


@_register_command("query", "name", "snapshot", "output")
def _query(at: CommandContext, given: argparse.Namespace) -> None:
    """Run a predefined report or dry-run a job against a snapshot."""
    queries = all_queries()
    if given.name not in queries:
        raise SystemExit(f"Choose one of: {', '.join(sorted(queries))}")
    result = queries[given.name](at.spark, given.snapshot)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("salesmart").getOrCreate()
    try:
        return 1 if options.command(CommandContext(spark, options), options) else 0
    except (BatchesFailed, BatchRejected, FeedLayoutError) as error:
        log.error("%s", error)
        return 1

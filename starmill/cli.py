"""Load, inspect and report on a sales warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics.sales import StoredSales
from starmill.audits.drift import detect_fact_drift
from starmill.catalogue import ANALYSES, MODELS, SOURCE_CHECKS, WAREHOUSE_AUDITS
from starmill.model.entities import CUSTOMERS, ENTITIES
from starmill.model.layers import BREACHES, LAYERS, RUNS, WAREHOUSE_TABLES
from starmill.model.run import OutOfOrder, Run
from starmill.plans import jobs, marts, report
from starmill.plans.export import flat_sales
from starmill.plans.gates import Breached, BrokenKeys
from starmill.runtime.session import build_session
from starmill.runtime.staging import stage, staging_scope
from starmill.sources.raw import FILE_FORMATS, SchemaMismatch, Sources
from starmill.sources.warehouse import ConcurrentLoad, NotLoaded, Warehouse
from starmill.streaming.inbox import Inbox
from starmill.streaming.landing import BronzeIngestion
from starmill.streaming.orders import CurrentOrders, OrderScreening
from starmill.streaming.products import ProductHistory
from starmill.streaming.summaries import CustomerActivity, DailyRevenue

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_STREAMS = {
    job.name: job
    for job in (
        OrderScreening,
        CurrentOrders,
        ProductHistory,
        DailyRevenue,
        CustomerActivity,
    )
}
_TABLES = {
    table.path: table
    for table in (
        *WAREHOUSE_TABLES,
        BREACHES,
        RUNS,
        marts.MONTHLY_REVENUE,
        *report.REPORT_TABLES,
        *(table for job in _STREAMS.values() for table in job.tables),
    )
}
_OPTIONS = {
    "warehouse": {"required": True, "help": "the warehouse folder"},
    "sources": {
        "required": True,
        "help": "the folder with src_orders.parquet and the other sources",
    },
    "format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "the format of the sources",
    },
    "date": {
        "type": date.fromisoformat,
        "help": "the run date, as 2025-07-31; today by default",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "extract the changes from this day on",
    },
    "strict": {
        "action": "store_true",
        "help": "publish nothing if any layer has a null in a required column or over-wide text",
    },
    "output": {
        "help": "write the whole result to this new Parquet folder, and do not print it"
    },
    "inbox": {"required": True, "help": "the folder in which source files arrive"},
    "every": {
        "help": "keep running at this interval, as '1 minute'; else stop when the inbox is drained"
    },
}


def _sources(spark: SparkSession, args: Namespace) -> Sources:
    return Sources.from_folder(spark, args.sources, args.format)


def _get_run_date(args: Namespace) -> date:
    return args.date or date.today()


def _load_stored_sales(spark: SparkSession, args: Namespace) -> StoredSales:
    return StoredSales(Warehouse(spark, args.warehouse).latest(), _get_run_date(args))


def initial_load(spark: SparkSession, args: Namespace) -> None:
    """Create or reset every table, and load all source rows."""
    warehouse = Warehouse(spark, args.warehouse)
    jobs.run_initial_load(
        _sources(spark, args),
        warehouse,
        _get_run_date(args),
        started=datetime.now(),
        strict=args.strict,
    )


def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Apply yesterday's changes, or all since a day."""
    sources = _sources(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    jobs.run_daily_load(
        sources,
        warehouse,
        _get_run_date(args),
        since=args.since,
        started=datetime.now(),
        strict=args.strict,
    )


def load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Land an extract in bronze: all rows, or the changes since a day."""
    load = jobs.load_bronze_strictly if args.strict else jobs.load_bronze
    load(
        _sources(spark, args),
        Warehouse(spark, args.warehouse),
        Run(_get_run_date(args), args.since),
    )


def load_silver(spark: SparkSession, args: Namespace) -> None:
    """Load silver and the rejection logs from stored bronze."""
    jobs.load_silver(
        Warehouse(spark, args.warehouse),
        Run(_get_run_date(args), args.since, datetime.now()),
    )


def load_gold(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema from stored silver."""
    jobs.load_gold(Warehouse(spark, args.warehouse), Run(_get_run_date(args)))


def load_from_bronze(spark: SparkSession, args: Namespace) -> None:
    """Load all other layers from stored bronze, such as what streams have landed."""
    run = Run(_get_run_date(args), args.since, datetime.now())
    jobs.load_from_bronze(Warehouse(spark, args.warehouse), run)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Empty the tables of one layer."""
    jobs.reset_layer(Warehouse(spark, args.warehouse), args.layer)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the latest loads no longer need."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep_loads):
        print(folder)


def write_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the monthly summary, write the KPI report and print its headline."""
    warehouse = Warehouse(spark, args.warehouse)
    marts.refresh_monthly_revenue(warehouse)
    return report.run_report(warehouse, _get_run_date(args)).read(report.HEADLINE)


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one analysis on the stored star schema."""
    return ANALYSES[args.name](_load_stored_sales(spark, args))


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn a model from the stored star schema and apply it."""
    return MODELS[args.name](_load_stored_sales(spark, args))


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count or check what the warehouse holds and what it has set aside."""
    return WAREHOUSE_AUDITS[args.name](Warehouse(spark, args.warehouse).latest())


def drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the fact lines that are missing, surplus or out of date against the sources."""
    return detect_fact_drift(_sources(spark, args), Warehouse(spark, args.warehouse))


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten the star schema into one sales table, as it was valid on a day."""
    return flat_sales(Warehouse(spark, args.warehouse).latest(), _get_run_date(args))


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a stored table, as it is now or as an earlier load left it."""
    warehouse = Warehouse(spark, args.warehouse)
    state = warehouse.latest() if args.load is None else warehouse.at(args.load)
    return state.read(_TABLES[args.table]).filter(args.where)


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure the quality of the sources without loading them."""
    return SOURCE_CHECKS[args.name](_sources(spark, args))


def land(spark: SparkSession, args: Namespace) -> None:
    """Append the rows of one source to a bronze table as they arrive."""
    job = BronzeIngestion(Warehouse(spark, args.warehouse), _ENTITIES[args.entity])
    job.start(Inbox(spark, args.inbox), args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep live tables current from the rows that arrive."""
    job, static = _STREAMS[args.name], []
    if job is CustomerActivity:
        if not args.sources:
            raise SystemExit(f"{job.name} needs --sources, to read the customers from")
        static.append(stage(_sources(spark, args).survivors(CUSTOMERS, "company_name")))
    running = job(
        Warehouse(spark, args.warehouse), lambda: _get_run_date(args), *static
    )
    running.start(Inbox(spark, args.inbox), args.every).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[SparkSession, Namespace], DataFrame | None], *options: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        sub.set_defaults(action=action, output=None)
        for name in options:
            sub.add_argument(f"--{name}", **_OPTIONS[name])
        return sub

    loading = ("sources", "format", "warehouse", "date")
    command(initial_load, *loading, "strict")
    command(daily_load, *loading, "since", "strict")
    command(load_bronze, *loading, "since").add_argument(
        "--strict",
        action="store_true",
        help="refuse a whole source if one row breaks a constraint",
    )
    command(load_silver, "warehouse", "date", "since")
    command(load_gold, "warehouse", "date")
    command(load_from_bronze, "warehouse", "date", "since")
    command(reset, "warehouse").add_argument("layer", choices=LAYERS)
    command(unused_folders, "warehouse").add_argument(
        "--keep-loads",
        type=int,
        default=7,
        help="how many of the latest loads must stay readable",
    )
    command(write_report, "warehouse", "date")
    command(analyse, "warehouse", "date", "output").add_argument(
        "name", choices=ANALYSES
    )
    command(predict, "warehouse", "date", "output").add_argument("name", choices=MODELS)
    command(audit, "warehouse", "output").add_argument("name", choices=WAREHOUSE_AUDITS)
    command(drift, "sources", "format", "warehouse", "output")
    command(export, "warehouse", "date", "output")
    showing = command(show, "warehouse", "output")
    showing.add_argument("table", choices=_TABLES, metavar="layer/table")
    showing.add_argument("--where", default="true", help="an SQL condition on the rows")
    showing.add_argument("--load", type=int, help="the number of an earlier load")
    command(check, "sources", "format", "output").add_argument(
        "name", choices=SOURCE_CHECKS
    )
    command(land, "inbox", "warehouse", "every").add_argument(
        "entity", choices=_ENTITIES
    )
    streaming = command(stream, "inbox", "warehouse", "every", "date", "format")
    streaming.add_argument("name", choices=_STREAMS)
    streaming.add_argument("--sources", help="the folder with the static customers")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        _execute(build_session(args.master), args)
    except (
        Breached,
        BrokenKeys,
        ConcurrentLoad,
        NotLoaded,
        OutOfOrder,
        SchemaMismatch,
    ) as refusal:
        raise SystemExit(f"starmill: {refusal}") from refusal


def _execute(spark: SparkSession, args: Namespace) -> None:
    with staging_scope(spark):
        result = args.action(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(50, truncate=False)

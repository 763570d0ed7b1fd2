"""The command line: ``python -m starloom --warehouse FOLDER COMMAND ...``."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Sequence
from functools import partial

from starloom.analytics import integrity, kpis, providers
from starloom.analytics.changes import batch_summary
from starloom.model import schema
from starloom.model.facts import FACTS
from starloom.operators.joins import union_all
from starloom.plans import dimensions, exports, loads, publishing, restatements
from starloom.plans.extract import read_batch_files, extract_feed
from starloom.session import build_session
from starloom.sources.database import Database
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs
from starloom.streaming.runtime import read_deliveries, read_inbox

_TABLES_BY_NAME = {table.name: table for table in schema.STAR_TABLES}
_DIMENSIONS_BY_NAME = {
    dimension.name: dimension for dimension in schema.VERSIONED_DIMENSIONS
}
_FACTS_BY_NAME = {fact.name: fact for fact in FACTS}
_REPORTS = {
    "sizes": partial(integrity.table_sizes, tables=schema.STAR_TABLES),
    "orphans": partial(integrity.foreign_key_health, tables=schema.FACT_TABLES),
    "reconciliation": integrity.reconcile,
    "cost-trend": kpis.yearly_provider_trend,
    "cost-percentiles": kpis.cost_percentiles,
    "cost-growth": partial(kpis.top_cost_growth, count=10),
    "cost-vs-wage": kpis.cost_beside_wage,
    "medicaid": kpis.medicaid_rollup,
    "wage-trend": kpis.wage_trend,
    "latest-reports": providers.latest_reports,
}
_read_report_inbox = partial(read_inbox, table=schema.COST_REPORTS)
_STREAMING_JOBS = {
    "files": (jobs.ingest_files, read_deliveries),
    "cost-totals": (jobs.total_costs, _read_report_inbox),
    "hospital-names": (jobs.track_hospital_names, _read_report_inbox),
    "fixes": (
        jobs.track_occupation_fixes,
        partial(read_inbox, table=schema.OCCUPATION_FIXES),
    ),
    "cost-facts": (
        jobs.append_cost_facts,
        partial(read_inbox, table=schema.COST_STAGING),
    ),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    options.run(Warehouse(build_session(), options.warehouse), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        return added

    load = command(_load)
    load.add_argument("--year", type=int, required=True, help="the batch year")
    load.add_argument(
        "--cost", required=True, help="a file, glob or folder of cost reports"
    )
    load.add_argument(
        "--wage", required=True, help="a file, glob or folder of wage tables"
    )
    load.add_argument("--date", type=datetime.date.fromisoformat, help="default: today")
    load.add_argument(
        "--rules", choices=[r.value for r in loads.FactRules], default="keyed"
    )
    load.add_argument(
        "--head", type=int, help="try this many rows per feed, and store nothing"
    )
    load.add_argument(
        "--audit", action="store_true", help="store the outcome of every key"
    )
    load.add_argument(
        "--force", action="store_true", help="let a damaged delivery replace facts"
    )
    restate = command(_restate)
    restate.add_argument(
        "--year", type=int, required=True, help="the batch year to replace"
    )
    restate.add_argument("--feed", required=True, choices=schema.FEED_COLUMNS)
    restate.add_argument(
        "--files", required=True, help="a file, glob or folder: the correction"
    )
    restate.add_argument(
        "--loaded", required=True, help="the path of each loaded {year}'s files"
    )
    restate.add_argument(
        "--review", action="store_true", help="only store the differences"
    )
    restate.add_argument(
        "--force", action="store_true", help="go on despite rejected files"
    )
    command(_fix).add_argument("fixes", help="a Parquet file or folder of corrections")
    command(_repair).add_argument("dimension", choices=_DIMENSIONS_BY_NAME)
    report = command(_report)
    report.add_argument("name", choices=_REPORTS)
    report.add_argument(
        "--to", help="a new folder for the whole result; else its top is printed"
    )
    export = command(_export)
    export.add_argument("fact", choices=_FACTS_BY_NAME)
    export.add_argument("--to", required=True, help="the folder to keep extracts in")
    publish = command(_publish)
    publish.add_argument("tables", nargs="+", choices=[*_TABLES_BY_NAME, "all"])
    publish.add_argument(
        "--widths", action="store_true", help="give new tables bounded text"
    )
    command(_send).add_argument(
        "--year", type=int, required=True, help="the batch year"
    )
    command(_reset).add_argument("tables", nargs="+", choices=[*_TABLES_BY_NAME, "all"])
    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "inbox", help="where Parquet rows arrive, or files as FEED/YEAR/NAME"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load one year's delivered files."""
    spark = warehouse.spark
    year = options.year
    date = options.date or datetime.date.today()
    files = read_batch_files(spark, year, cost=options.cost, wage=options.wage)
    rules = loads.FactRules(options.rules)
    if options.head is None:
        location = warehouse.location
        changes = loads.load_files(
            spark, files, year, date, location, rules, options.force
        )
    else:
        warehouse, changes = loads.try_files(
            warehouse, files, year, date, options.head, rules
        )
    if options.audit:
        dimensions.record_audit(warehouse, changes.values())
    union_all(map(batch_summary, changes.values())).show()


def _restate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace an earlier year of one feed by a corrected delivery."""
    spark, feed = warehouse.spark, options.feed

    def raw_rows(paths: dict[int, str], whole: bool = False) -> restatements.Feeds:
        files = union_all(
            read_batch_files(spark, year, **{feed: path})
            for year, path in paths.items()
        )
        rows, rejected = extract_feed(files, feed)
        rejected.show(truncate=False)
        if whole and not rejected.isEmpty():
            raise SystemExit(
                "Rows of rejected files would be withdrawn; mend them or use --force"
            )
        return {feed: rows}

    years = {options.year, *loads.finished_batches(warehouse)}
    corrected = raw_rows(
        {options.year: options.files}, not (options.review or options.force)
    )
    delivered = raw_rows(
        {year: options.loaded.replace("{year}", str(year)) for year in years}
    )
    differences = restatements.store_differences(warehouse, corrected, delivered)
    differences.groupBy("change_type").count().show()
    if not options.review:
        restatements.restate(warehouse, corrected, delivered)


def _fix(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Apply hand corrections of occupation codes."""
    result = dimensions.correct_occupations(
        warehouse, warehouse.spark.read.parquet(options.fixes)
    )
    result.outcomes.groupBy("outcome").count().show()


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Mend a dimension's history and repoint the facts."""
    dimensions.repair_dimension(warehouse, _DIMENSIONS_BY_NAME[options.dimension])


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compute a KPI or a check over the stored star."""
    result = _REPORTS[options.name](warehouse)
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show(truncate=False)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write a fact table with its dimensions' columns, for a dashboard tool."""
    exports.export_flat(warehouse, _FACTS_BY_NAME[options.fact].table, options.to)


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Copy tables to the SQL database named by spark.starloom.jdbc.url."""
    database = _get_database(warehouse)
    tables = [
        _TABLES_BY_NAME[name]
        for name in (_TABLES_BY_NAME if "all" in options.tables else options.tables)
    ]
    publishing.create_tables(database, tables, options.widths)
    database.copy_from(warehouse, *tables)


def _send(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Send only what one batch changed to that database."""
    sent = publishing.publish_batch(warehouse, options.year, _get_database(warehouse))
    for name, writes in sent.items():
        print("{}: {} inserted, {} updated, {} deleted".format(name, *writes))


def _get_database(warehouse: Warehouse) -> Database:
    if database := Database.from_settings(warehouse.spark):
        return database
    raise SystemExit("Set spark.starloom.jdbc.url to the database to publish to")


def _reset(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Empty tables and keep their definitions."""
    if "all" in options.tables:
        warehouse.truncate_all()
    else:
        warehouse.truncate(*(_TABLES_BY_NAME[name] for name in options.tables))


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job over what has arrived since it last ran."""
    job, read = _STREAMING_JOBS[options.job]
    job(
        warehouse, read(warehouse.spark, options.inbox), options.every
    ).awaitTermination()

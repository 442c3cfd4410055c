"""Run lakehouse jobs from a shell or a scheduler.

Every command resumes from the state stored under --lake, so it is safe to rerun after a failure.
"""

from __future__ import annotations

import csv
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tillwater.model import CUSTOMERS, ENTITIES, RunContext
from tillwater.plans import runs, serving
from tillwater.plans.archive import RETENTION, archive_loaded_files
from tillwater.plans.bronze import get_rejected_files
from tillwater.plans.control import control_listing
from tillwater.plans.erasure import erase_customers
from tillwater.plans.extract import (
    ALL_SOURCES,
    Extract,
    SourceReader,
    extract_changes,
    extract_in_full,
    plan_extracts,
)
from tillwater.plans.gold import refresh_gold, stored_shop
from tillwater.plans.lake import Lake
from tillwater.plans.rebuild import rebuild_lakehouse
from tillwater.plans.sales import build_sales_fact
from tillwater.plans.silver import compact_silver, get_scd2_history, read_silver
from tillwater.reports.catalog import REPORT_NAMES, run_report
from tillwater.reports.sales import look_up_orders
from tillwater.reports.status import lake_status, trace_key
from tillwater.runtime import build_session, union_all
from tillwater.sources.database import Database
from tillwater.sources.dataset import Dataset

# Metrics that must all be zero for validation to pass.
_FAILURE_METRICS = (
    "missing_orders",
    "extra_orders",
    "differing_orders",
    "keys_without_current",
    "keys_with_several_current",
    "keys_with_gaps",
    "keys_with_overlaps",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwater").setLevel(logging.INFO)
    lake = Lake(build_session(), args.lake)
    return args.command(lake, RunContext.at(args.time), args) or 0


def _extract(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Extract the active sources to the landing zone."""
    extracts, reader = _open_source(lake, args)
    if args.full:
        _output_result(extract_in_full(lake, extracts, reader, run.time), args)
    else:
        _output_result(extract_changes(lake, extracts, reader, run), args)


def _setup(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Run the one-time initial load of Bronze, Silver and Gold."""
    runs.initial_load(lake, run)


def _load(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Load new landing files through to Gold. Specify the source if it uses custom landing paths."""
    extracts = (
        _open_source(lake, args)[0] if args.dataset or args.jdbc_url else ALL_SOURCES
    )
    runs.incremental_load(lake, run, extracts)


def _serve(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Merge new exports into the serving fact table, then advance the control watermarks."""
    serving.serve(lake)
    runs.acknowledge(lake)


def _run(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Extract, load and serve, retrying failed steps."""
    extracts, reader = _open_source(lake, args)
    runs.end_to_end(lake, reader, run, extracts, retry_delay=args.retry_delay)


def _status(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Show each source's watermark and size."""
    _output_result(lake_status(lake).orderBy("source_name"), args)


def _control(lake: Lake, run: RunContext, args: Namespace) -> None:
    """List the control table in source order, with the start watermark of each next extract."""
    sources_df = _source(lake, args).etl_control()
    _output_result(
        control_listing(sources_df, lake.watermark_files(), lake.control.read()), args
    )


def _refused(lake: Lake, run: RunContext, args: Namespace) -> None:
    """List the files rejected because of an invalid header."""
    _output_result(
        union_all(get_rejected_files(lake, entity) for entity in ENTITIES).orderBy(
            "delivery"
        ),
        args,
    )


def _lookup(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Show status, payments and tracking for the given orders from the serving fact table."""
    _output_result(look_up_orders(lake.serving.read(), args.order_ids), args)


def _trace(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Count the rows for one customer, product, order, payment or event in every table."""
    _output_result(trace_key(lake, args.key, args.value), args)


def _validate(lake: Lake, run: RunContext, args: Namespace) -> int:
    """Validate the serving fact table and the customer history; exit with 1 if either fails."""
    serving_audit_df = serving.validate_serving(
        lake, build_sales_fact(stored_shop(lake), run.time)
    )
    history_audit_df = get_scd2_history(CUSTOMERS).audit(read_silver(lake, CUSTOMERS))
    metrics = serving_audit_df.first().asDict() | history_audit_df.first().asDict()
    print(json.dumps(metrics))
    return int(any(metrics[name] for name in _FAILURE_METRICS))


def _rebuild(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Rebuild Silver and Gold, optionally excluding some load dates, and list the changed keys."""
    if args.gold_only:
        refresh_gold(lake, run, in_full=True)
    else:
        _output_result(rebuild_lakehouse(lake, run, args.withdraw), args)


def _archive(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Move loaded files past the retention period from the landing zone to the archive."""
    archive_loaded_files(lake, run, timedelta(days=args.retention_days))


def _erase(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Erase customers' personal data and list the old directories that must be deleted manually."""
    for path in erase_customers(lake, lake.spark.read.parquet(args.customers)):
        print(path)


def _compact(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Compact tables to avoid merging on read, and list the superseded directories."""
    tables = lake.tables()
    silver_entities = {entity.silver_table: entity for entity in ENTITIES}
    if unknown := set(args.tables) - set(tables):
        raise SystemExit(
            f"unknown tables {sorted(unknown)}; choose from {sorted(tables)}"
        )
    for name in args.tables:
        if name in silver_entities:
            compact_silver(lake, silver_entities[name])
        else:
            tables[name].compact()
        for path in tables[name].superseded_folders():
            print(path)


def _report(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Run a report on the lakehouse."""
    _output_result(run_report(lake, args.name, run.today), args)


def _sql(lake: Lake, run: RunContext, args: Namespace) -> None:
    """Run a Spark SQL query over the lakehouse tables."""
    lake.register_views()
    _output_result(lake.spark.sql(args.query), args)


def _source(lake: Lake, args: Namespace) -> Dataset | Database:
    if args.dataset:
        return Dataset(lake.spark, args.dataset)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(lake.spark, args.jdbc_url, options)


def _open_source(lake: Lake, args: Namespace) -> tuple[list[Extract], SourceReader]:
    """Return the extracts configured in the source's control table, and the source reader."""
    source = _source(lake, args)
    lookback = timedelta(hours=args.lookback_hours)
    extracts = plan_extracts(source.etl_control(), lake.watermark_files())
    return [replace(extract, lookback=lookback) for extract in extracts], source.source


def _output_result(df: DataFrame, args: Namespace) -> None:
    """Write the full result as Parquet if --output is set, or print it one partition at a time."""
    if args.output:
        df.write.parquet(args.output)
        return
    writer = csv.writer(sys.stdout, delimiter="|", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwater", description=__doc__)
    parser.add_argument("--lake", required=True, help="the lakehouse's root folder")
    parser.add_argument(
        "--time", type=_parse_utc_time, default="now", help="the run time, ISO 8601"
    )
    parser.add_argument(
        "--output", help="a new folder for the result, instead of printing it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Lake, RunContext, Namespace], int | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    extract = add_command("extract", _extract)
    load = add_command("load", _load)
    run = add_command("run", _run)
    for command_parser in (extract, load, run, add_command("control", _control)):
        source_group = command_parser.add_mutually_exclusive_group(
            required=command_parser is not load
        )
        source_group.add_argument("--jdbc-url", help="the shop's database")
        source_group.add_argument(
            "--dataset", help="a folder of Parquet feeds to use in its place"
        )
        command_parser.add_argument(
            "--jdbc-options", type=Path, help="a JSON file, e.g. with credentials"
        )
        command_parser.add_argument(
            "--lookback-hours", type=float, default=0, help="window overlap"
        )
    extract.add_argument("--full", action="store_true", help="copy all rows, for setup")
    run.add_argument(
        "--retry-delay", type=float, default=runs.RETRY_DELAY_SECONDS, help="seconds"
    )
    add_command("setup", _setup)
    add_command("serve", _serve)
    add_command("status", _status)
    trace = add_command("trace", _trace)
    trace.add_argument("key", choices=[entity.key for entity in ENTITIES])
    trace.add_argument("value")
    add_command("validate", _validate)
    add_command("refused", _refused)
    add_command("lookup", _lookup).add_argument("order_ids", nargs="+")
    scope_group = add_command("rebuild", _rebuild).add_mutually_exclusive_group()
    scope_group.add_argument(
        "--withdraw", nargs="+", type=date.fromisoformat, default=(), metavar="DAY"
    )
    scope_group.add_argument(
        "--gold-only", action="store_true", help="keep Bronze and Silver"
    )
    add_command("archive", _archive).add_argument(
        "--retention-days", type=float, default=RETENTION.days
    )
    add_command("erase", _erase).add_argument(
        "customers", help="Parquet data with a column customer_id"
    )
    add_command("compact", _compact).add_argument("tables", nargs="+")
    add_command("report", _report).add_argument("name", choices=REPORT_NAMES)
    add_command("sql", _sql).add_argument("query")
    return parser

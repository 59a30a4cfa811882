"""The command line: ``python -m tillstar --help``."""

from __future__ import annotations

import argparse
import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics.reports import STANDARD_REPORTS
from tillstar.operators.cleaning import FeedRules
from tillstar.plans import JOBS
from tillstar.schema import FEED_FIELDS, ID_FIELDS
from tillstar.session import build_session
from tillstar.sources import database
from tillstar.sources.csv_feed import read_delivery
from tillstar.sources.database_rules import audit_rules
from tillstar.sources.store import Release, Store
from tillstar.sources.tables import write_table
from tillstar.streaming.ingest import ingest_csv
from tillstar.warehouse import loads, merges, repairs
from tillstar.warehouse.publish import Refusal, control_totals


def _build_feed_rules(options: argparse.Namespace) -> FeedRules:
    return FeedRules(tuple(options.id_fields), options.keep_sign)


def _load_release(spark: SparkSession, options: argparse.Namespace) -> Release:
    store = Store(spark, options.warehouse)
    versions = store.versions()
    if not versions or options.release not in (None, *versions):
        raise SystemExit(
            f"no such release in {options.warehouse}; it has {versions or 'none'}"
        )
    return store.release(options.release)


def _resolve_database(options: argparse.Namespace) -> database.Database:
    target = database.Database.from_environment()
    if target is None:
        raise SystemExit(
            f"name a database through the PG* variables or {database.URL_VARIABLE}"
        )
    given = {
        name: value
        for name in ("connections", "batch_size")
        if (value := getattr(options, name, None))
    }
    return dataclasses.replace(target, **given)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        write_table(rows, options.output)
    else:
        rows.show(options.rows, truncate=False)


def _show_load_summary(store: Store) -> None:
    control_totals(store.release().star()).show()
    loads.quarantine_summary(loads.get_quarantine_store(store).release()).show()


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the warehouse by the sales in CSV files."""
    store = Store(spark, options.warehouse)
    if options.send:
        target = _resolve_database(options)
        release = loads.load_csv_to_database(
            store, options.csv, target, _build_feed_rules(options), options.constraints
        )
    else:
        release = loads.load_csv(store, options.csv, _build_feed_rules(options))
    if options.reports:
        loads.report_on(release)
    _show_load_summary(store)


def append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the sales in CSV files to the warehouse, unless the same delivery was added before."""
    store = Store(spark, options.warehouse)
    loads.append_csv(store, options.csv, _build_feed_rules(options))
    _show_load_summary(store)


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the headers and records of CSV files without loading them."""
    _write_or_show(read_delivery(spark, options.csv).audit().orderBy("file"), options)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the sales of CSV files to a table as the files arrive in a folder."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    ingest_csv(
        options.csv,
        Store(spark, options.warehouse),
        _build_feed_rules(options),
        **trigger,
    ).awaitTermination()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files that many appends or stream batches have left."""
    merges.compact(Store(spark, options.warehouse))


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one row of each set of equal products or retailers, and move the facts to it."""
    control_totals(
        repairs.merge_duplicate_dimensions(Store(spark, options.warehouse)).star()
    ).show()


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a standard report on the warehouse."""
    _write_or_show(
        STANDARD_REPORTS[options.name](_load_release(spark, options).star()), options
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the tables of a warehouse, or of its quarantine, with Spark SQL."""
    release = _load_release(spark, options)
    for name in release.tables:
        release.table(name).createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.query), options)


def send(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the warehouse to the database named by PGHOST, PGPORT, PGDATABASE, PGUSER and PGPASSWORD."""
    database.write_star(
        _load_release(spark, options).star(),
        _resolve_database(options),
        options.constraints,
    )


def probe(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the constraints that the database declares on the star, and try whether it enforces each."""
    _write_or_show(audit_rules(spark, _resolve_database(options)), options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    _write_or_show(JOBS[options.job](spark, options.data_dir), options)


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("csv", help="a CSV file, a glob, or a folder of CSV files")
    loading = argparse.ArgumentParser(add_help=False, parents=[source])
    loading.add_argument("warehouse", help="the warehouse's folder")
    loading.add_argument(
        "--id-fields",
        nargs="+",
        choices=FEED_FIELDS,
        default=ID_FIELDS,
        metavar="FIELD",
        help="must be all digits",
    )
    loading.add_argument(
        "--keep-sign",
        action="store_true",
        help="reject prices with a minus instead of dropping it",
    )
    published = argparse.ArgumentParser(add_help=False)
    published.add_argument("warehouse", help="the warehouse's folder")
    published.add_argument(
        "--release", type=int, help="read this release instead of the newest"
    )
    sending = argparse.ArgumentParser(add_help=False)
    sending.add_argument(
        "--constraints",
        action="store_true",
        help="give new tables foreign keys and text limits",
    )
    sending.add_argument(
        "--connections", type=int, help="how many connections may write to one table"
    )
    sending.add_argument(
        "--batch-size", type=int, help="how many rows to send at a time"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    result.add_argument(
        "--rows", type=int, default=50, help="how many rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="tillstar", description="Load retail sales and report on them."
    )
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit doesn't give one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action, *parents: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, parents=parents, help=action.__doc__, **details
        )
        added.set_defaults(action=action)
        return added

    loader = command(load, loading, sending)
    loader.add_argument(
        "--reports", action="store_true", help="also save the standard reports"
    )
    loader.add_argument(
        "--send",
        action="store_true",
        help="also copy the new warehouse to the database",
    )
    command(append, loading)
    command(audit, source, result)
    command(watch, loading).add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    command(compact).add_argument("warehouse", help="the warehouse's folder")
    command(merge).add_argument("warehouse", help="the warehouse's folder")
    command(report, published, result).add_argument("name", choices=STANDARD_REPORTS)
    command(sql, published, result).add_argument("query")
    command(send, published, sending)
    command(probe, result)
    listing = "\n".join(
        f"  {name}: {plan.__doc__.splitlines()[0]}"
        for name, plan in sorted(JOBS.items())
    )
    runner = command(
        run,
        result,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    runner.add_argument("job", choices=JOBS, metavar="job")
    runner.add_argument("data_dir", help="the folder with the job's input tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command; the arguments default to those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        options.action(build_session(options.master), options)
    except Refusal as refusal:
        raise SystemExit(f"nothing was published: {refusal}") from refusal

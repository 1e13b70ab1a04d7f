"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from serieslake.operators.requests import (
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_SERIES,
    URL_TEMPLATE,
)
from serieslake.operators.series import POLICY_RATE
from serieslake.plans import ingest, rebuild, repair, serve
from serieslake.queries.index import all_queries, describe_queries
from serieslake.session import build_session
from serieslake.sources import catalog, landed_files, provider
from serieslake.sources.filesystem import Folder
from serieslake.sources.inputs import CATALOG, RESPONSES, RUNS
from serieslake.sources.lake import Lake
from serieslake.streaming import layers


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. The exit status is non-zero if it fails or any run stops early."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(spark or build_session(options.master), options)


def _parser() -> argparse.ArgumentParser:
    lake_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument("lake", help="root folder of the lake")
    lake_args.add_argument(
        "--buckets", type=int, help="buckets of the tables that are created"
    )

    fetch_args = argparse.ArgumentParser(add_help=False)
    source_group = fetch_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="the provider's URL, with {code}, {start} and {end}"
    )
    source_group.add_argument("--replay", help="Parquet table of recorded answers")
    fetch_args.add_argument("--connections", type=int, default=provider.CONNECTIONS)
    fetch_args.add_argument(
        "--log", help="data folder that the runs and answers are appended to"
    )
    fetch_args.add_argument(
        "--runs", help="Parquet table of run settings, instead of a single run"
    )
    fetch_args.add_argument(
        "--series", default=DEFAULT_SERIES, help="comma-separated codes"
    )
    fetch_args.add_argument("--lookback-days", type=int, default=DEFAULT_LOOKBACK_DAYS)
    fetch_args.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    fetch_args.add_argument(
        "--source", default="provider", help="label of the run's snapshots"
    )

    locale_args = argparse.ArgumentParser(add_help=False)
    locale_args.add_argument(
        "--portuguese", action="store_true", help="use Portuguese column names"
    )

    publish_args = argparse.ArgumentParser(add_help=False, parents=[locale_args])
    publish_args.add_argument("--database", required=True)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new Parquet folder for the rows; default: print as CSV"
    )

    parser = argparse.ArgumentParser(prog="serieslake", description=__doc__)
    parser.add_argument("--master", help="Spark master; default: that of spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _run_ingest, lake_args, fetch_args).add_argument(
        "--all-or-nothing",
        action="store_true",
        help="land nothing if any request fails",
    )
    add_command("manifest", _show_manifest, lake_args, output_args).add_argument(
        "run_id", type=int, nargs="?"
    )
    add_command("resume", _run_resume, lake_args).add_argument(
        "log", help="the folder given to --log"
    )
    add_command("import-files", _import_files, lake_args).add_argument(
        "landing", help="the folder that holds bronze/serie=..."
    )
    add_command("rebuild", _run_rebuild, lake_args)
    add_command("refresh", _run_refresh, lake_args).add_argument(
        "--every", help="keep running, e.g. '1 hour'"
    )
    add_command("publish", _publish, lake_args, publish_args)
    add_command("cycle", _run_cycle, lake_args, fetch_args, publish_args)
    rollback_parser = add_command("rollback", _run_rollback, lake_args, output_args)
    rollback_parser.add_argument("source", help="label of the snapshots to take back")
    rollback_parser.add_argument("first_run", type=date.fromisoformat)
    rollback_parser.add_argument("last_run", type=date.fromisoformat)
    serve_parser = add_command("serve", _run_serve, lake_args, output_args)
    serve_parser.add_argument("catalog", help="Parquet table of the listed series")
    serve_parser.add_argument(
        "--panel", choices=serve.PANELS, help="default: the whole page"
    )
    serve_parser.add_argument(
        "--series", default=POLICY_RATE, help="code for trend and detail"
    )
    add_command("sql", _sql, lake_args, locale_args, output_args).add_argument(
        "statement"
    )
    query_parser = add_command("query", _run_query, output_args)
    query_parser.formatter_class, query_parser.epilog = (
        argparse.RawDescriptionHelpFormatter,
        describe_queries(),
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder that holds the input tables")
    return parser


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch series and land them in bronze."""
    job_kwargs = _prepare_fetch(spark, options)
    result = ingest.ingest(**job_kwargs, all_or_nothing=options.all_or_nothing)
    _print_csv(result.manifest)
    _fail_on_stopped_runs(result)


def _show_manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the outcome of each request for one run or all runs."""
    _write_output(
        ingest.read_run_log(_open_lake_with_bronze(spark, options), options.run_id),
        options,
    )


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the pending fetches of stopped runs to LAKE/owed_runs, for use with ingest --runs."""
    runs = RUNS.read(spark, options.log)
    responses = RESPONSES.read(spark, options.log)
    _print_csv(ingest.plan_resume(runs, responses, _open_lake(spark, options)))


def _import_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a folder of raw JSON files into bronze."""
    lake = _open_lake(spark, options)
    files = landed_files.read_folder(spark, options.landing)
    ingest.land_snapshots(ingest.extract_valid_snapshots(files, lake), lake.bronze)


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver and gold from all of bronze."""
    rebuild.rebuild(_open_lake_with_bronze(spark, options))


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update silver and gold from new or replaced bronze snapshots."""
    layers.follow_bronze(
        _open_lake_with_bronze(spark, options), options.every
    ).awaitTermination()


def _run_rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine a source's snapshots for a range of run dates, and repair silver and gold."""
    rollback_args = options.source, options.first_run, options.last_run
    _write_output(
        repair.roll_back(_open_lake_with_bronze(spark, options), *rollback_args),
        options,
    )


def _run_serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the dashboard's cards, history, trend and detail panels from the stored layers."""
    catalog_df = spark.read.schema(CATALOG.schema).parquet(options.catalog)
    dashboard = serve.Dashboard(_open_lake(spark, options), catalog_df, options.series)
    _write_output(getattr(dashboard, options.panel or "page")(), options)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the three layers as tables in a database."""
    catalog.register_layers(
        _open_lake(spark, options), options.database, options.portuguese
    )


def _run_cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, rebuild and publish."""
    job_kwargs = _prepare_fetch(spark, options)
    result = rebuild.daily_cycle(
        **job_kwargs, database=options.database, portuguese=options.portuguese
    )
    _print_csv(result.manifest)
    _fail_on_stopped_runs(result)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL against the bronze, silver and gold views."""
    catalog.register_lake_views(_open_lake(spark, options), options.portuguese)
    _write_output(spark.sql(options.statement), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_output(all_queries()[options.name](spark, options.data_dir), options)


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake, options.buckets)


def _open_lake_with_bronze(spark: SparkSession, options: argparse.Namespace) -> Lake:
    lake = _open_lake(spark, options)
    if not Folder(spark, lake.bronze.path).exists():
        raise SystemExit(f"There is no bronze at {lake.bronze.path}")
    return lake


def _fail_on_stopped_runs(result: ingest.IngestResult) -> None:
    if not result.stopped.isEmpty():
        raise SystemExit(
            f"Not all series landed; see the table {ingest.STOPPED_RUNS.name}"
        )


def _prepare_fetch(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Build the keyword arguments shared by the fetch jobs. With ``--log``, record the runs first."""
    runs = _load_runs(spark, options)
    if options.replay:
        source = provider.replay_source(
            spark.read.schema(RESPONSES.schema).parquet(options.replay)
        )
    else:
        source = provider.http_source(connections=options.connections)
    if options.log:
        runs.write.parquet(RUNS.path(options.log), mode="append")
        source = provider.with_response_log(source, RESPONSES.path(options.log))
    lake = _open_lake(spark, options)
    url_template = options.url or URL_TEMPLATE
    return {"runs": runs, "source": source, "lake": lake, "url_template": url_template}


def _load_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.runs:
        return spark.read.schema(RUNS.schema).parquet(
            options.runs, recursiveFileLookup=True
        )
    now = datetime.now(timezone.utc)
    started_at = (
        datetime.combine(options.run_date, time(), now.tzinfo)
        if options.run_date
        else now
    )
    run_id = int(now.timestamp() * 1_000_000)
    run_values = (
        run_id,
        started_at,
        options.source,
        options.series,
        options.lookback_days,
    )
    run_struct = struct(*map(lit, run_values)).cast(StructType.fromDDL(RUNS.schema))
    return (
        spark.range(1, numPartitions=1).select(run_struct.alias("run")).select("run.*")
    )


def _write_output(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _print_csv(df)


def _print_csv(df: DataFrame) -> None:
    """Write all rows to stdout as CSV, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())

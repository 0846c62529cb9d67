"""Command-line interface: `python -m outreach <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from outreach.models.reminder_reading import score_with_saved_model
from outreach.plans import target_lists
from outreach.plans.backfill import run_backfill
from outreach.plans.delivery_log import StoredLog
from outreach.plans.monthly import run_monthly_batch
from outreach.queries.catalog import all_queries
from outreach.queries.run import RunConfig
from outreach.session import build_session
from outreach.settings import Settings, SettingsError
from outreach.sinks.tables import write_table
from outreach.sources import tables
from outreach.sources.jdbc import Database
from outreach.sources.member_database import (
    CONNECTIONS,
    read_delivery_log,
    read_member_tables,
)
from outreach.sources.objects import read_objects
from outreach.sources.tables import CampaignInputs
from outreach.sources.workbooks import read_workbook_files
from outreach.streaming.arrivals import read_parquet_stream, read_workbook_stream
from outreach.streaming.delivery_log import DeliveryCounts, FollowUpQueue, LatestReads
from outreach.streaming.job import StreamJob
from outreach.streaming.targeting import (
    OptOutSuppression,
    TargetRouting,
    WorkbookIntake,
)

_DATABASES = {
    "members": Database.from_environment,
    "redshift": Database.redshift,
    "as400": Database.as400,
}
_STREAMS = (
    "delivery-counts",
    "latest-reads",
    "follow-up-queue",
    "suppression",
    "routing",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for an incomplete batch and 2 for invalid input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("outreach").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (SettingsError, tables.SchemaError) as error:
        parser.exit(2, f"outreach: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            2, f"outreach: {error.getMessageParameters()['path']} does not exist\n"
        )


def _run_campaign(args: argparse.Namespace) -> int:
    """Run the monthly batch: write the send lists as workbooks, with counts and a file check."""
    run = _build_run(args)
    if not args.data and not (args.from_database and args.workbooks):
        raise SettingsError(
            "--data is required unless --from-database and --workbooks are given"
        )
    settings = run.settings.only(*args.region) if args.region else run.settings
    run.settings.require_regions(*(region for region, _ in args.workbooks or ()))
    inputs = _load_campaign_inputs(build_session(), args, run)
    result = run_monthly_batch(
        inputs, settings, args.output, run.run_date, args.publish
    )
    return 0 if result.succeeded else 1


def _load_campaign_inputs(
    spark: SparkSession, args: argparse.Namespace, run: RunConfig
) -> CampaignInputs:
    """Load the input tables from --data, except where an option overrides a table's source."""
    overrides: dict[str, DataFrame] = {}
    if args.from_database:
        read_args = (
            spark,
            Database.from_environment(),
            run.settings,
            run.period,
            args.connections,
        )
        overrides |= read_member_tables(*read_args)._asdict()
        overrides["inbox"] = read_delivery_log(*read_args)
    elif args.readers:
        latest_reads = LatestReads(spark, args.readers, run.settings, run.period)
        overrides["inbox"] = latest_reads.condense(tables.INBOX.read(spark, args.data))
    elif args.stored_log:
        overrides["inbox"] = StoredLog(spark, args.stored_log).read()
    if args.workbooks:
        paths = defaultdict(list)
        for region, path in args.workbooks:
            paths[region].append(path)
        targets_df = target_lists.load_workbook_targets(
            read_workbook_files(spark, paths), args.output
        )
        overrides["population"] = target_lists.to_population_rows(targets_df)
    return CampaignInputs.read(spark, args.data, **overrides)


def _run_backfill(args: argparse.Namespace) -> None:
    """Rebuild the lists of every month from --first-month through that of the run date."""
    run = _build_run(args)
    inputs = CampaignInputs.read(build_session(), args.data)
    run_backfill(inputs, run.settings, args.output, args.first_month, run.run_date)


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query and write its result as the table <output>/<name>."""
    run = _build_run(args)
    result_df = all_queries()[args.name](build_session(), args.data, run)
    write_table(result_df, args.output, args.name).show(truncate=60)


def _list(args: argparse.Namespace) -> None:
    """List the named queries, or print the full description of one."""
    if args.name:
        print(inspect.getdoc(all_queries()[args.name]))
        return
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _fetch_remote_query(args: argparse.Namespace) -> None:
    """Run a SQL query on a remote database and write the result to <output>/<name>.parquet."""
    database = _DATABASES[args.database]()
    spark = build_session()
    if args.split_column:
        result_df = database.query_in_ranges(
            spark, args.sql, args.split_column, args.connections
        )
    else:
        result_df = database.query(spark, args.sql)
    write_table(result_df, args.output, f"{args.name}.parquet")


def _load_objects(args: argparse.Namespace) -> None:
    """Load the text files and delimited id lists under a bucket prefix."""
    objects_df = read_objects(build_session(), args.uri)
    write_table(
        target_lists.load_object_texts(objects_df, args.output), args.output, "texts"
    )
    write_table(
        target_lists.load_object_lists(objects_df, args.output),
        args.output,
        "listed_ids",
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    run = _build_run(args)
    spark = build_session()
    job = _build_stream_job(spark, args.job, args.data, run)
    job.start(
        read_parquet_stream(spark, job.source, args.landing), args.interval
    ).awaitTermination()


def _run_intake(args: argparse.Namespace) -> None:
    """Ingest each target workbook that lands in a region's folder exactly once."""
    landing_dirs = dict(args.workbooks)
    if len(landing_dirs) < len(args.workbooks):
        raise SettingsError("intake watches one folder per region")
    spark = build_session()
    stream_df = read_workbook_stream(spark, landing_dirs)
    WorkbookIntake(spark, args.output, landing_dirs).start(
        stream_df, args.interval
    ).awaitTermination()


def _score_reminders(args: argparse.Namespace) -> None:
    """Score reminders with the model saved in <output> by the reminder_read_model query."""
    run = _build_run(args)
    spark = build_session()
    inbox_df = tables.INBOX.read(spark, args.data)
    members_df = tables.MEMBERS.read(spark, args.data)
    since = args.since or run.period.data_start.date()
    scores_df = score_with_saved_model(
        inbox_df, members_df, run.settings, args.output, since, run.run_date
    )
    write_table(scores_df, args.output, "scores")


def _build_stream_job(
    spark: SparkSession, name: str, data_dir: str | None, run: RunConfig
) -> StreamJob:
    if name == "delivery-counts":
        return DeliveryCounts(spark, run.output, run.settings)
    if name == "latest-reads":
        return LatestReads(spark, run.output, run.settings, run.period)
    if not data_dir:
        raise SettingsError(f"the job {name} needs --data")
    if name == "suppression":
        return OptOutSuppression(
            run.output, tables.POPULATION.read(spark, data_dir), run.settings
        )
    if name == "routing":
        return TargetRouting(run.output, run.campaign(spark, data_dir))
    queue = FollowUpQueue(spark, run.output, run.settings)
    queue.fill(tables.INBOX.read(spark, data_dir))
    return queue


def _build_run(args: argparse.Namespace) -> RunConfig:
    return RunConfig(Settings.from_file(args.settings), args.run_date, args.output)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_region_and_path(text: str) -> tuple[str, str]:
    region, path = text.split("=", 1)
    return region, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="outreach", description="Monthly reminder campaigns."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    workbook_kwargs = {
        "type": _parse_region_and_path,
        "action": "append",
        "metavar": "REGION=PATH",
    }
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    connection_kwargs = {
        "type": int,
        "default": CONNECTIONS,
        "help": "parallel reads per table",
    }
    interval_kwargs = {
        "help": "keep running at this interval, such as '5 minutes', instead of once"
    }

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if handler is not _list:
            sub.add_argument("--output", required=True, help="folder to write to")
        return sub

    def add_run_command(
        name: str, handler: Callable, needs_data: bool = True
    ) -> argparse.ArgumentParser:
        sub = add_command(name, handler)
        sub.add_argument(
            "--settings", required=True, help="TOML file with the campaign's settings"
        )
        sub.add_argument(
            "--data", required=needs_data, help="folder of <table>.parquet inputs"
        )
        sub.add_argument(
            "--run-date", default=date.today(), help="default: today", **date_kwargs
        )
        return sub

    sub = add_run_command("campaign", _run_campaign, needs_data=False)
    sub.add_argument(
        "--region", action="append", help="only this region; may be repeated"
    )
    sub.add_argument(
        "--workbooks",
        help="targets from .xlsx files; may be repeated",
        **workbook_kwargs,
    )
    sub.add_argument(
        "--publish", metavar="URI", help="also add the lists to the table there"
    )
    source = sub.add_mutually_exclusive_group()
    source.add_argument(
        "--from-database", action="store_true", help="members and log from DB_URL"
    )
    source.add_argument(
        "--stored-log", metavar="DIR", help="the log that inbox_change_merge keeps"
    )
    source.add_argument(
        "--readers", metavar="DIR", help="the output of the stream latest-reads"
    )
    sub.add_argument("--connections", **connection_kwargs)

    sub = add_run_command("backfill", _run_backfill)
    sub.add_argument(
        "--first-month", type=_parse_month, required=True, metavar="YYYY-MM"
    )

    add_run_command("query", _run_query).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    add_command("list", _list).add_argument(
        "name", nargs="?", choices=all_queries(), metavar="name"
    )

    sub = add_command("fetch", _fetch_remote_query)
    sub.add_argument("database", choices=_DATABASES)
    sub.add_argument("--sql", required=True)
    sub.add_argument("--name", required=True, help="name of the table to write")
    sub.add_argument(
        "--split-column", help="an integer column by which to read in parallel"
    )
    sub.add_argument("--connections", **connection_kwargs)

    add_command("load-objects", _load_objects).add_argument(
        "uri", help="such as s3a://bucket/lists"
    )

    sub = add_run_command("stream", _run_stream, needs_data=False)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument(
        "--landing", required=True, help="folder in which new Parquet files appear"
    )
    sub.add_argument("--interval", **interval_kwargs)

    sub = add_command("intake", _run_intake)
    sub.add_argument(
        "--workbooks", required=True, help="a region's folder", **workbook_kwargs
    )
    sub.add_argument("--interval", **interval_kwargs)

    add_run_command("score", _score_reminders).add_argument(
        "--since", help="default: start of last month", **date_kwargs
    )
    return parser

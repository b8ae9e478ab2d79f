"""The command line. Without a command it runs a full sync."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.model.entities import ALL_TABLES, LINKS, SYNCED_TABLES
from estatemirror.model.runs import (
    DEFAULT_LOOKBACK_HOURS,
    EXTRACT,
    FULL,
    INCREMENTAL,
    Run,
    landed_run,
)
from estatemirror.plans.catalog import jobs
from estatemirror.plans.ingest.exports import account_json_export
from estatemirror.plans.ingest.landing import land_account_export, fetch_and_land_runs
from estatemirror.session import build_session
from estatemirror.sources.api import configured_api
from estatemirror.sources.dataset import SCHEMAS, Dataset
from estatemirror.sources.requests import DEFAULT_SLICES, Selection
from estatemirror.storage.database import Database
from estatemirror.storage.replica import MOST_CHANGE_SETS, Replica
from estatemirror.storage.scratch import new_scratch_path, short_lived
from estatemirror.streaming.replica_feed import ReplicaUpsertStream
from estatemirror.sync.batches import Batch, sync_runs, sync_schedule, unfinished_runs
from estatemirror.sync.delivery import deliver
from estatemirror.sync.lenient import sync_with_quarantine

logger = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit code, which is 1 if a batch failed."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("estatemirror").setLevel(logging.INFO)
    try:
        spark = spark or build_session()
        with short_lived(spark):
            return options.handler(Dataset(spark, options.data), options) or 0
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="estatemirror", description=__doc__)
    parser.add_argument(
        "--data",
        default="data",
        help="folder of the landed pages and the tables (default: data)",
    )
    parser.add_argument("--api-url", help="query endpoint of the CRM")
    parser.add_argument(
        "--slices",
        type=int,
        default=DEFAULT_SLICES,
        help="cursors to open for each object",
    )
    parser.add_argument(
        "--extra-field",
        action="append",
        default=[],
        help="a source field to fetch but not load",
    )
    parser.add_argument(
        "--deleted",
        action="store_true",
        help="fetch deleted records too, so that they can be found",
    )
    parser.add_argument(
        "--run-id", type=int, help="load this landed run instead of fetching a new one"
    )
    parser.add_argument(
        "--now",
        type=_parse_utc_timestamp,
        help="the clock, in ISO 8601 (default: when the run started)",
    )
    parser.add_argument(
        "--defer-keys",
        action="store_true",
        help="let an account arrive before its new parent",
    )
    parser.add_argument(
        "--database", help="JDBC address of a database to deliver the synced rows to"
    )
    parser.add_argument(
        "--constraints",
        action="store_true",
        help="give the database foreign keys and comments",
    )
    parser.set_defaults(handler=_sync, command=FULL, hours=None)
    subparsers = parser.add_subparsers(title="commands")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(handler=handler, command=name)
        return subparser

    add_command(FULL, _sync, "sync all accounts, buildings and units")
    incremental_parser = add_command(
        INCREMENTAL, _sync, "sync those that changed in the last hours"
    )
    incremental_parser.add_argument(
        "hours",
        type=int,
        nargs="?",
        help=f"look-back (default: {DEFAULT_LOOKBACK_HOURS})",
    )
    add_command(
        EXTRACT, _sync_links, "sync the ownership links, setting bad ones aside"
    )
    add_command(
        "resume", _resume, "sync, in order, the landed runs that are not finished yet"
    )
    stream_parser = add_command(
        "stream", _stream, "sync the pages that land in a folder"
    )
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--json",
        action="store_true",
        help="it holds <run>/<object>/page-<n>.json, not Parquet",
    )
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    add_command(
        "export", _export, "fetch five fields of every account and export them as JSON"
    )
    add_command(
        "deliver",
        _publish,
        "bring the database up to the tables, such as after a reset or a repair",
    )
    add_command(
        "compact", _compact, "rewrite the tables with their pending changes merged in"
    )
    add_command("jobs", None, "list the checks, reports and other jobs")
    job_parser = add_command("run", _run_job, "run one of those jobs")
    job_parser.add_argument("job", choices=jobs(), metavar="JOB")
    job_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day that a report describes (default: today)",
    )
    job_parser.add_argument(
        "--output-dir",
        help="where the job keeps its tables; the data folder applies it for good",
    )
    job_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def _sync(data: Dataset, options: argparse.Namespace) -> int:
    run, pages = _resolve_run(data, options)
    replica = data.working_copy(data.folder, SYNCED_TABLES)
    earlier_runs = data["sync_runs"].where(F.col("run_id") < run.run_id)
    batches = []
    if options.run_id is None:
        batches += sync_schedule(
            replica, data["api_pages"], earlier_runs, defer_keys=options.defer_keys
        )
    else:
        for skipped_run in unfinished_runs(replica, earlier_runs):
            logger.warning(
                "Run %d has landed but is not finished. The command resume loads it.",
                skipped_run.run_id,
            )
    return _finalize_sync(
        replica,
        batches + sync_runs(replica, pages, [run], defer_keys=options.defer_keys),
        options,
    )


def _resume(data: Dataset, options: argparse.Namespace) -> int:
    replica = data.working_copy(data.folder, SYNCED_TABLES)
    batches = sync_schedule(
        replica, data["api_pages"], data["sync_runs"], defer_keys=options.defer_keys
    )
    return _finalize_sync(replica, batches, options)


def _sync_links(data: Dataset, options: argparse.Namespace) -> int:
    _, pages = _resolve_run(data, options)
    replica = data.working_copy(data.folder)
    sync_with_quarantine(replica, pages, [LINKS], drop_copies=True)
    return _finalize_sync(replica, [], options)


def _stream(data: Dataset, options: argparse.Namespace) -> int:
    trigger = {"processingTime": options.every} if options.every else {}
    stream = ReplicaUpsertStream(data.working_copy(data.folder, SYNCED_TABLES))
    stream.start(options.inbox, json_files=options.json, **trigger).awaitTermination()
    lost_count, first_lost = (
        stream.lost_pages()
        .agg(F.count("*"), F.min(F.struct("run_id", "object_name", "page_no")))
        .first()
    )
    if lost_count:
        logger.warning(
            "Page files that are empty or absent: %d, first run %d, %s, page %d",
            lost_count,
            *first_lost,
        )
    return int(lost_count > 0)


def _export(data: Dataset, options: argparse.Namespace) -> None:
    spark = data.spark
    landing = Dataset(spark, new_scratch_path(spark, "landing"))
    run_df = _run_to_df(spark, Run(0, FULL, options.now or _parse_utc_timestamp()))
    land_account_export(
        run_df, configured_api(spark, options.api_url), landing, options.slices
    )
    account_json_export(spark, landing.folder, output_dir=data.folder)


def _publish(data: Dataset, options: argparse.Namespace) -> None:
    database = Database.configured(data.spark, options.database)
    if not database:
        raise UsageError("Name the database with --database.")
    replica = data.working_copy(
        data.folder, [spec for spec in ALL_TABLES if spec.name in data]
    )
    deliver(replica, database, constraints=options.constraints)


def _compact(data: Dataset, options: argparse.Namespace) -> None:
    Replica(data.spark, data.folder).compact()


def _run_job(data: Dataset, options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_kwargs = {
        "as_of": options.as_of or (options.now or _parse_utc_timestamp()).date(),
        "output_dir": options.output_dir,
        "run_id": options.run_id,
        "now": options.now,
        "url": options.database,
    }
    job_params = inspect.signature(job).parameters
    result = job(
        data.spark,
        data.folder,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _resolve_run(data: Dataset, options: argparse.Namespace) -> tuple[Run, DataFrame]:
    """Return the landed run given by ``--run-id``, or fetch a new one, along with its pages."""
    if options.run_id is not None:
        run = landed_run(
            data["sync_runs"], options.command, options.run_id
        ).looking_back(options.hours, options.now)
        return run, data["api_pages"].where(F.col("run_id") == run.run_id)
    api = configured_api(data.spark, options.api_url)
    last_run_id = (
        data["sync_runs"].agg(F.max("run_id")).first()[0]
        if "sync_runs" in data
        else None
    )
    run = Run(
        (last_run_id or 0) + 1,
        options.command,
        options.now or _parse_utc_timestamp(),
        options.hours,
    )
    selection = Selection(extra_fields=options.extra_field, deleted=options.deleted)
    return run, fetch_and_land_runs(
        _run_to_df(data.spark, run), api, data, options.slices, selection
    )


def _finalize_sync(
    replica: Replica, batches: Sequence[Batch], options: argparse.Namespace
) -> int:
    replica.compact(more_than=0 if options.command == FULL else MOST_CHANGE_SETS)
    if database := Database.configured(replica.spark, options.database):
        deliver(replica, database, constraints=options.constraints)
    return int(any(batch.status == "failed" for batch in batches))


def _run_to_df(spark: SparkSession, run: Run) -> DataFrame:
    return spark.createDataFrame([astuple(run)], SCHEMAS["sync_runs"])


def _parse_utc_timestamp(text: str | None = None) -> datetime:
    timestamp = datetime.fromisoformat(text) if text else datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )

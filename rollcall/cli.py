"""Run the three long-running services, separately or together, or an individual job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.catalog import jobs
from rollcall.connections import Connections
from rollcall.schema import FEED_LINE
from rollcall.session import build_session
from rollcall.sources.feed import stream_feed
from rollcall.sources.topic import FolderTopic
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.console import CONSOLE_ROWS, ConsoleSink
from rollcall.stores.folders import Folder
from rollcall.stores.sql_table import SqlTable
from rollcall.streaming.application import TRIGGER_INTERVAL, start_application
from rollcall.streaming.dashboard import REFRESH_INTERVAL, Dashboard
from rollcall.streaming.end_to_end import Deployment
from rollcall.streaming.producer import PUBLISH_INTERVAL, start_producer
from rollcall.streaming.recovery import ResumedCountLog
from rollcall.streaming.runner import supervise

Arguments = argparse.Namespace

_STARTING_OFFSET = "starting_offset"
_STARTING_TOTALS = "starting_totals"

_LOCATION_HELP = {
    "feed": "folder in which the feed's text files land",
    "topic": "a folder, or kafka:TOPIC",
    "archive": "a folder, or mongodb:COLLECTION",
    "count-log": "a folder, or sql:TABLE",
    "quarantine": "folder for the rejected lines",
    "checkpoint": "folder for progress and state; keep it together with the outputs",
    "reports": "folder for the two reports",
    "folder": "folder for all stores and checkpoints",
    "data": "folder that holds the stored tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in ``argv``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    arguments.command(arguments)


def produce(arguments: Arguments) -> None:
    """Publish the feed's well-formed lines to the topic."""
    connections = _load_connections(arguments)
    lines_df = _read_feed_stream(connections.spark, arguments)
    topic = connections.topic(arguments.topic)
    quarantine = BatchTable(connections.spark, arguments.quarantine, FEED_LINE)
    supervise(
        [
            start_producer(
                lines_df,
                topic,
                quarantine,
                arguments.checkpoint,
                _get_trigger_interval(arguments),
            )
        ]
    )


def count(arguments: Arguments) -> None:
    """Archive the topic's records and log their running counts."""
    connections = _load_connections(arguments)
    spark = connections.spark
    topic = connections.topic(arguments.topic)
    checkpoint = Folder(spark, arguments.checkpoint)
    from_latest = arguments.from_latest or checkpoint.has(_STARTING_OFFSET)
    if from_latest and isinstance(topic, FolderTopic):
        offset_path = f"{arguments.checkpoint}/{_STARTING_OFFSET}"
        if checkpoint.names() and not checkpoint.has(_STARTING_OFFSET):
            raise SystemExit(
                "--from-latest would skip the backlog of an existing checkpoint"
            )
        records_df = topic.subscribe_latest(offset_path, arguments.max_records)
    else:
        records_df = topic.subscribe(arguments.max_records)
    archive = connections.archive(arguments.archive)
    count_log = connections.count_log(arguments.count_log)
    if arguments.continue_log or checkpoint.has(_STARTING_TOTALS):
        count_log = ResumedCountLog(
            spark, count_log, f"{arguments.checkpoint}/{_STARTING_TOTALS}"
        )
    sinks = (
        [count_log]
        if arguments.quiet
        else [count_log, ConsoleSink(arguments.show_rows)]
    )
    supervise(
        start_application(
            records_df,
            archive,
            sinks,
            arguments.checkpoint,
            _get_trigger_interval(arguments),
        )
    )


def dashboard(arguments: Arguments) -> None:
    """Refresh the table and chart reports from a count log."""
    connections = _load_connections(arguments)
    count_log = connections.count_log(arguments.count_log)
    reports = Dashboard(connections.spark, arguments.reports)
    if not isinstance(count_log, SqlTable):
        supervise([reports.start(count_log.stream(), _get_trigger_interval(arguments))])
    elif arguments.once:
        reports.refresh_from(count_log)
    else:
        supervise([reports.poll(count_log, arguments.every)])


def deploy(arguments: Arguments) -> None:
    """Run all three services in one application, with a file-based topic and stores."""
    spark = _get_or_create_session()
    deployment = Deployment(spark, arguments.folder)
    lines_df = _read_feed_stream(spark, arguments)
    if arguments.once:
        deployment.ingest(lines_df)
        deployment.refresh().orderBy("rank_no").show(truncate=False)
    else:
        supervise(deployment.start(lines_df))


def run(arguments: Arguments) -> None:
    """Run one job over the stored tables."""
    job = jobs().get(arguments.job)
    if job is None:
        raise SystemExit(f"there is no job {arguments.job}; 'rollcall jobs' lists them")
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    if arguments.out:
        if "out_dir" not in job_params:
            raise SystemExit(
                f"{arguments.job} keeps no tables; use --save for its result"
            )
        job_kwargs["out_dir"] = arguments.out
    if arguments.connections and "database" in job_params:
        job_kwargs["database"] = _load_connections(arguments).database()
    result_df = job(_get_or_create_session(), arguments.data, **job_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=False)


def list_jobs(_arguments: Arguments) -> None:
    """List the jobs that 'run' accepts."""
    for name, job in jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_connections(arguments: Arguments) -> Connections:
    return Connections.from_file(_get_or_create_session(), arguments.connections)


def _read_feed_stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return stream_feed(spark, arguments.feed, arguments.max_files)


def _get_trigger_interval(arguments: Arguments) -> str | None:
    return None if arguments.once else arguments.every


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    produce_parser = add_command(
        "produce", produce, "feed", "topic", "quarantine", "checkpoint"
    )
    count_parser = add_command(
        "count", count, "topic", "archive", "count-log", "checkpoint"
    )
    dashboard_parser = add_command("dashboard", dashboard, "count-log", "reports")
    deploy_parser = add_command("deploy", deploy, "feed", "folder")
    run_parser = add_command("run", run, "data")
    add_command("jobs", list_jobs)

    intervals = {
        produce_parser: PUBLISH_INTERVAL,
        count_parser: TRIGGER_INTERVAL,
        dashboard_parser: REFRESH_INTERVAL,
    }
    for cmd_parser, interval in intervals.items():
        cmd_parser.add_argument(
            "--every", default=interval, help=f"trigger interval ({interval})"
        )
    for cmd_parser in (*intervals, run_parser):
        cmd_parser.add_argument(
            "--connections", help="TOML file with servers and credentials"
        )
    for cmd_parser in (*intervals, deploy_parser):
        cmd_parser.add_argument(
            "--once", action="store_true", help="work off what is there and stop"
        )
    for cmd_parser in (produce_parser, deploy_parser):
        cmd_parser.add_argument(
            "--max-files", type=int, help="most feed files per trigger"
        )
    count_parser.add_argument(
        "--max-records", type=int, help="most topic records per trigger"
    )
    count_parser.add_argument(
        "--quiet", action="store_true", help="do not print the updated counts"
    )
    count_parser.add_argument(
        "--show-rows",
        type=int,
        default=CONSOLE_ROWS,
        help="most counts printed per batch",
    )
    count_parser.add_argument(
        "--from-latest",
        action="store_true",
        help="skip what a folder topic holds at first start",
    )
    count_parser.add_argument(
        "--continue-log",
        action="store_true",
        help="add to the totals of a log without checkpoint",
    )
    run_parser.add_argument("job", help="name of the job")
    run_parser.add_argument(
        "--out", help="folder for the tables that the job itself keeps"
    )
    run_parser.add_argument(
        "--save", help="new folder for the result, instead of a printed preview"
    )
    return parser

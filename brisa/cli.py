"""The command line. Each command is one Spark application, for any scheduler to start."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from brisa.catalog import discover_entry_points
from brisa.functions.times import LOCAL_ZONE, today
from brisa.operators.polls import ENDPOINTS
from brisa.plans.ingest.archive import archive, read_archive
from brisa.plans.ingest.fetch import EXAMPLE_BASE_URL, fetch
from brisa.plans.loads.export import export_tables
from brisa.plans.loads.polled import (
    backfill,
    load_measurement_polls,
    load_station_polls,
)
from brisa.plans.loads.refresh import preview, refresh
from brisa.plans.loads.repair import deduplicate_measurements, deduplicate_stations
from brisa.plans.loads.widen import load_and_widen
from brisa.plans.reports.database_run import DatabaseRun
from brisa.plans.reports.publish import REPORTS
from brisa.plans.reports.scheduled import Retries, report_stored_day, run_day
from brisa.runtime import build_session, get_settings_by_prefix
from brisa.schemas import PARAMETERS
from brisa.sources.database import Database
from brisa.sources.inputs import Inputs, Landing
from brisa.sources.releases import Releases
from brisa.sources.service import LiveService, RecordedService, Service
from brisa.sources.warehouse import MEASUREMENT_SCHEMAS, Warehouse
from brisa.streaming.alerts import Pm25Alerts
from brisa.streaming.feed import ReportFeed
from brisa.streaming.health import IngestHealth, UptimeSessions
from brisa.streaming.loads import MeasurementLoad, StationLoad
from brisa.streaming.observations import SensorObservations
from brisa.streaming.snapshots import DailySnapshot, HourlySnapshot

STREAM_JOBS = {
    job.name: job
    for job in (
        StationLoad,
        MeasurementLoad,
        DailySnapshot,
        HourlySnapshot,
        ReportFeed,
        IngestHealth,
        UptimeSessions,
        SensorObservations,
        Pm25Alerts,
    )
}


class Commands:
    """What each command does. A method's docstring is its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.args.input)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.warehouse, self.args.grain, self.args.shards
        )

    @property
    def service(self) -> Service:
        if self.args.recorded:
            return RecordedService(self.inputs.recorded_answers())
        return LiveService(
            self.args.connections, headers=get_settings_by_prefix(self.spark, "header")
        )

    @property
    def database(self) -> Database:
        if "url" not in get_settings_by_prefix(self.spark, "jdbc"):
            raise SystemExit("set spark.brisa.jdbc.url to the database to write to")
        return Database.from_settings(self.spark)

    def landing(self) -> Landing:
        """The polls to work on: fetched now, replayed from the archive, or those of the input folder."""
        args, registry = self.args, self.inputs.registry()
        if args.replay_day:
            return Landing(
                registry,
                *(
                    read_archive(self.warehouse, name, args.replay_day)
                    for name in ENDPOINTS
                ),
            )
        if not (args.recorded or args.base_url):
            return self.inputs.landing()
        return fetch(
            self.warehouse,
            registry,
            self.service,
            args.base_url or EXAMPLE_BASE_URL,
            args.run_at,
        )

    def daily_run(self) -> None:
        """ensure the tables, load stations and measurements, and publish the day's report"""
        day = self.args.day or today(self.args.zone)
        run_day(
            self.warehouse,
            self.landing,
            self.inputs.country_names(),
            day,
            self.args.zone,
        )
        print(self.warehouse.documents(REPORTS).folder(day))

    def database_run(self) -> None:
        """poll the service, load the database named by spark.brisa.jdbc.url, and publish the day's report from it"""
        args = self.args
        day = self.args.day or today(self.args.zone)
        retries = Retries(delay_seconds=0) if args.recorded else Retries()
        registry = self.inputs.registry()
        job = DatabaseRun(
            day,
            registry,
            self.service,
            self.database,
            self.warehouse,
            args.base_url,
            retries,
        )
        job.run(self.inputs.country_names())
        print(self.warehouse.documents(REPORTS).folder(day))

    def report(self) -> None:
        """publish one day's HTML report from the warehouse"""
        day = self.args.day or today(self.args.zone)
        report_stored_day(
            self.warehouse, self.inputs.country_names(), day, self.args.zone
        )
        print(self.warehouse.documents(REPORTS).folder(day))

    def load_stations(self) -> None:
        """upsert the station table from station polls"""
        landing = self.landing()
        load_station_polls(self.warehouse, landing.location_polls, landing.registry)

    def load_measurements(self) -> None:
        """upsert the measurement table from polls"""
        landing = self.landing()
        load = load_and_widen if self.args.widen else load_measurement_polls
        load(self.warehouse, landing.latest_polls, landing.registry)

    def backfill(self) -> None:
        """insert the polled hours that the stored history lacks"""
        landing = self.landing()
        print(
            backfill(self.warehouse, landing.latest_polls, landing.registry).count(),
            "rows inserted",
        )

    def refresh(self) -> None:
        """replace the measurement table by each station's newest poll"""
        refresh(
            self.warehouse,
            self.landing(),
            self.args.reset,
            PARAMETERS if self.args.reset else None,
        )

    def archive(self) -> None:
        """add the raw polls to the JSON archive"""
        landing = self.landing()
        for endpoint in ENDPOINTS:
            archive(self.warehouse, endpoint, landing.polls(endpoint))

    def preview(self) -> None:
        """show the first stations and measurements that the polls yield, and change nothing"""
        for name, rows in preview(self.inputs.landing()).items():
            print(name)
            rows.show(truncate=False)

    def take_in(self) -> None:
        """start the warehouse's two main tables as copies of those in the input folder"""
        self.warehouse.take_in(
            self.inputs.stations(), self.inputs.measurements(self.args.grain)
        )

    def repair(self) -> None:
        """bring both main tables back to one row per key"""
        deduplicate_stations(self.warehouse)
        deduplicate_measurements(self.warehouse)

    def export(self) -> None:
        """upsert both main tables into the database named by spark.brisa.jdbc.url"""
        export_tables(self.warehouse, self.database, self.args.since)

    def folders(self) -> None:
        """list a table's current folders for other readers, or its superseded ones for clean-up"""
        releases = Releases(self.spark, f"{self.warehouse.root}/{self.args.table}")
        for path in (
            releases.superseded()
            if self.args.superseded
            else releases.paths(releases.current())
        ):
            print(path)

    def stream(self) -> None:
        """keep a table current from the polls that land in the input folder"""
        STREAM_JOBS[self.args.job](self.warehouse, self.inputs).start(
            every=self.args.every
        ).awaitTermination()

    def run(self) -> None:
        """run any job on the input folder, and show or store its result"""
        result = discover_entry_points()[self.args.job](self.spark, self.args.input)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show()


def _build_parser() -> argparse.ArgumentParser:
    reads, stores, asks, reports = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    reads.add_argument("--input", required=True, help="folder of the input tables")
    stores.add_argument(
        "--warehouse", required=True, help="folder of the stored tables and documents"
    )
    stores.add_argument(
        "--grain",
        choices=MEASUREMENT_SCHEMAS,
        default="hour",
        help="of the measurement table",
    )
    stores.add_argument(
        "--shards",
        type=int,
        help="keep new main tables in so many shards by station, for good",
    )
    asks.add_argument(
        "--recorded",
        action="store_true",
        help="answer requests from the input folder's recording",
    )
    asks.add_argument(
        "--connections",
        type=int,
        default=LiveService.connections,
        help="requests at a time",
    )
    polls = argparse.ArgumentParser(add_help=False, parents=[asks])
    source = polls.add_mutually_exclusive_group()
    source.add_argument(
        "--base-url",
        help="poll this service first, in place of the input folder's polls",
    )
    source.add_argument(
        "--replay-day",
        type=dt.date.fromisoformat,
        help="take this UTC day's archived polls",
    )
    polls.add_argument(
        "--run-at",
        type=dt.datetime.fromisoformat,
        help="the fetch to resume; default: a stopped one",
    )
    reports.add_argument(
        "--day", type=dt.date.fromisoformat, help="default: today in the zone"
    )
    reports.add_argument("--zone", default=LOCAL_ZONE, help="default: %(default)s")

    parser = argparse.ArgumentParser(
        prog="brisa", description="Air-quality jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable[[Commands], None], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__, parents=options
        )
        command.set_defaults(action=action)
        return command

    add(Commands.daily_run, reads, stores, polls, reports)
    to_database = add(Commands.database_run, reads, stores, asks, reports)
    to_database.add_argument("--base-url", required=True, help="the service to poll")
    add(Commands.report, reads, stores, reports)
    add(Commands.load_stations, reads, stores, polls)
    load = add(Commands.load_measurements, reads, stores, polls)
    load.add_argument(
        "--widen",
        action="store_true",
        help="add a column for each undeclared parameter",
    )
    add(Commands.backfill, reads, stores, polls)
    replace = add(Commands.refresh, reads, stores, polls)
    replace.add_argument(
        "--reset",
        action="store_true",
        help="start both tables over with the declared columns",
    )
    add(Commands.archive, reads, stores, polls)
    add(Commands.preview, reads)
    add(Commands.take_in, reads, stores)
    add(Commands.repair, stores)
    export = add(Commands.export, stores)
    export.add_argument(
        "--since",
        type=dt.date.fromisoformat,
        help="first UTC day of measurements; default: all",
    )
    folders = add(Commands.folders, stores)
    folders.add_argument("table", help="such as aq_measurements or reports")
    folders.add_argument("--superseded", action="store_true")
    stream = add(Commands.stream, reads, stores)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    run = add(Commands.run, reads)
    run.add_argument(
        "job",
        choices=sorted(discover_entry_points()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command in ``arguments``, by default those of the process."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("brisa").setLevel(logging.INFO)
    args.action(Commands(spark or build_session(), args))

"""Load, maintain and report on temperature readings."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from heatledger.jobs import intake, load, merge, repairs, rollups, upkeep
from heatledger.jobs.store import Store
from heatledger.operators import dashboard, views
from heatledger.operators.cleaning import DEFAULT_RULES, CleaningRules
from heatledger.operators.page import build_page
from heatledger.operators.summaries import materialize_views
from heatledger.plans.catalog import REPORTS
from heatledger.session import build_session
from heatledger.sources import tables
from heatledger.sources.database import DatabaseTable
from heatledger.sources.exports import watch_export_folder
from heatledger.sources.feed_csv import read_feed
from heatledger.sources.files import Folder
from heatledger.streaming.alerts import OverheatAlerts
from heatledger.streaming.daily_close import DailyClose
from heatledger.streaming.feed_monitor import DeviceSessions, HourlyCleaningReport
from heatledger.streaming.live_views import (
    DashboardViews,
    LatestReadings,
    SiteSlidingMeans,
)
from heatledger.streaming.loads import ExportLoad, FeedLoad

log = logging.getLogger("heatledger")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Maps each streaming job name to its class and the function that creates its input stream.
_STREAMING_JOBS = {
    job_class.name: (job_class, read_stream)
    for job_class, read_stream in (
        (FeedLoad, tables.watch_feed),
        (ExportLoad, watch_export_folder),
        (HourlyCleaningReport, tables.watch_feed),
        (DailyClose, tables.watch_feed),
        (OverheatAlerts, tables.watch_feed),
        (DeviceSessions, tables.watch_feed),
        (LatestReadings, tables.watch_feed),
        (DashboardViews, tables.watch_readings),
        (SiteSlidingMeans, tables.watch_readings),
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master), args)
    except (FileNotFoundError, ConnectionError, ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a CSV feed or a folder of exports into an empty store, and show the cleaning report."""
    store = Store(spark, args.store)
    (load.load_exports if args.exports else load.load_feed)(
        args.source, store, _build_cleaning_rules(args), args.ledger
    )
    return intake.get_report_table(store).read()


def _load_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a CSV feed into an empty database table, and show the cleaning report."""
    table = _get_database_table(spark, args.url, name=args.table)
    report_store = Store(spark, args.reports)
    load.load_database(
        lambda: read_feed(spark, args.source),
        table,
        report_store,
        _build_cleaning_rules(args),
    )
    return intake.get_report_table(report_store).read()


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append readings from a CSV feed that are not already in the store."""
    log.info(
        "%s",
        merge.append_new(
            read_feed(spark, args.source),
            Store(spark, args.store),
            _build_cleaning_rules(args),
        ),
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Insert new readings and update existing ones from a CSV feed."""
    log.info(
        "%s",
        merge.upsert(
            read_feed(spark, args.source),
            Store(spark, args.store),
            _build_cleaning_rules(args),
        ),
    )


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a date range with readings from a CSV feed."""
    merge.reload_period(
        read_feed(spark, args.source),
        _open_existing_store(spark, args),
        *args.period,
        _build_cleaning_rules(args),
    )


def _truncate(spark: SparkSession, args: Arguments) -> None:
    """Truncate the readings table so that it can be reloaded."""
    _open_existing_store(spark, args).truncate()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate by device and timestamp, and compact each daily partition into one folder."""
    upkeep.compact(_open_existing_store(spark, args), *args.period)


def _archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace old readings with daily summaries, and show the combined history."""
    store = _open_existing_store(spark, args)
    upkeep.archive_before(store, args.before)
    return upkeep.read_daily_history(store)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh and show the materialized view summaries."""
    return rollups.refresh_views(_open_existing_store(spark, args))


def _merge_devices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remap variant spellings of sensor names to the registered names, and show the changed rows."""
    store = _open_existing_store(spark, args)
    repairs.merge_mistyped_devices(store, spark.read.parquet(args.devices))
    return repairs.merged_rows_table(store).read()


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Remove exports from the store and restore the duplicates that they superseded."""
    file_ids_df = spark.createDataFrame(
        [(file_id,) for file_id in args.file], "file_id bigint"
    )
    repairs.withdraw_exports(
        _open_existing_store(spark, args),
        args.source,
        file_ids_df,
        _build_cleaning_rules(args),
    )


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the data folders and version files that the store's tables no longer need."""
    for path in upkeep.find_unused_paths(
        Store(spark, Folder(spark, args.store).require())
    ):
        print(path)


def _view(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one of the three views from a store or JDBC URL; filters apply to the device or daily view."""
    if args.store.startswith("jdbc:"):
        view_df = _get_database_table(spark, args.store).read_view(args.name)
    else:
        _open_existing_store(spark, args).serve_views()
        view_df = views.read_view(spark, args.name)
    return dashboard.filter_view(args.name, view_df, args.device, args.period)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the three views and the table temperature_readings, whose column date skips other days."""
    store = _open_existing_store(spark, args)
    store.serve_views()
    store.read_with_date().createOrReplaceTempView("temperature_readings")
    return spark.sql(args.query)


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the filtered dashboard for a store or JDBC URL: key metrics, insights and warnings."""
    if args.store.startswith("jdbc:"):
        all_views = load.database_views(_get_database_table(spark, args.store))
    elif args.summaries:
        all_views = rollups.read_materialized_views(_open_existing_store(spark, args))
    else:
        all_views = materialize_views(_open_existing_store(spark, args).read())
    page_df = build_page(all_views, args.device, args.period).orderBy(
        "section", "position", "item"
    )
    return (
        page_df
        if args.charts
        else page_df.filter("position IS NULL").select("section", "item", "label")
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named report over a data folder."""
    report = REPORTS[args.name]
    options = dict(option.split("=", 1) for option in args.option)
    if "target" in inspect.signature(report).parameters and "target" not in options:
        raise ValueError(
            f"{args.name} also writes a table; name its store with --option target=FOLDER"
        )
    return report(spark, args.folder, **options)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on files arriving in an input folder."""
    job_class, read_stream = _STREAMING_JOBS[args.job]
    job_kwargs = {"devices": spark.read.parquet(args.devices)} if args.devices else {}
    if bool(job_kwargs) != (job_class is SiteSlidingMeans):
        raise ValueError(
            f"--devices is needed for {SiteSlidingMeans.name}, and only for it"
        )
    job = job_class(Store(spark, args.store), **job_kwargs)
    job.start(read_stream(spark, args.inbox), args.every).awaitTermination()
    return job.read()


def _open_existing_store(spark: SparkSession, args: Arguments) -> Store:
    store = Store(spark, args.store)
    if not store.readings.exists:
        raise FileNotFoundError(f"No store at {args.store}; run a load first")
    return store


def _get_database_table(
    spark: SparkSession, url: str, **table_kwargs: str
) -> DatabaseTable:
    env_vars = {"user": "DB_USER", "password": "DB_PASSWORD"}
    credentials = {
        key: os.environ[env_var]
        for key, env_var in env_vars.items()
        if env_var in os.environ
    }
    return DatabaseTable(spark, url, properties=credentials, **table_kwargs)


def _build_cleaning_rules(args: Arguments) -> CleaningRules:
    return CleaningRules(
        args.low, args.high, tuple(args.date_format or DEFAULT_RULES.date_formats)
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    common_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common_parser.add_argument("--rows", type=int, default=40, help="rows to show")

    cleaning_parser = argparse.ArgumentParser(add_help=False)
    cleaning_parser.add_argument("source", help="CSV file or folder")
    cleaning_parser.add_argument(
        "--low", type=float, default=DEFAULT_RULES.low, help="lowest valid temperature"
    )
    cleaning_parser.add_argument(
        "--high",
        type=float,
        default=DEFAULT_RULES.high,
        help="highest valid temperature",
    )
    cleaning_parser.add_argument(
        "--date-format", action="append", help="accepted date format; may be repeated"
    )

    parser = argparse.ArgumentParser(prog="heatledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positionals: str, with_cleaning: bool = False
    ) -> argparse.ArgumentParser:
        parents = [common_parser, cleaning_parser] if with_cleaning else [common_parser]
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    period_kwargs = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
    }
    load_parser = add_command("load", _load, "store", with_cleaning=True)
    load_parser.add_argument(
        "--exports",
        action="store_true",
        help="the source holds numbered files with differing headers",
    )
    load_parser.add_argument(
        "--ledger", action="store_true", help="also save what became of each record"
    )

    database_parser = add_command(
        "load-database", _load_database, "url", with_cleaning=True
    )
    database_parser.add_argument(
        "reports", help="folder for the cleaning report and the rows set aside"
    )
    database_parser.add_argument("--table", default="temperature_readings")

    add_command("append", _append, "store", with_cleaning=True)
    add_command("upsert", _upsert, "store", with_cleaning=True)
    add_command("reload", _reload, "store", with_cleaning=True).add_argument(
        "--period", required=True, **period_kwargs
    )
    add_command("truncate", _truncate, "store")
    add_command("compact", _compact, "store").add_argument(
        "--period", default=(), **period_kwargs
    )
    add_command("archive", _archive, "store").add_argument(
        "--before", required=True, type=date.fromisoformat
    )
    add_command("refresh", _refresh, "store")
    add_command("merge-devices", _merge_devices, "store").add_argument(
        "devices", help="Parquet path of the sensor register"
    )
    add_command("withdraw", _withdraw, "store", with_cleaning=True).add_argument(
        "--file", required=True, type=int, action="append"
    )
    add_command("unused", _unused, "store")
    add_command("sql", _sql, "store", "query")

    dashboard_parser = add_command("dashboard", _dashboard, "store")
    dashboard_parser.add_argument(
        "--charts", action="store_true", help="also show the points of the three charts"
    )
    dashboard_parser.add_argument(
        "--summaries",
        action="store_true",
        help="read the summaries that the last refresh stored",
    )
    for filterable_parser in (
        dashboard_parser,
        add_command("view", _view, "store", "name"),
    ):
        filterable_parser.add_argument(
            "--device", action="append", help="device to select; may be repeated"
        )
        filterable_parser.add_argument("--period", **period_kwargs)

    report_parser = add_command("report", _report, "folder")
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as cutoff=2024-02-10",
    )

    stream_parser = add_command("stream", _stream, "inbox", "store")
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running with a batch per interval, such as '1 minute'"
    )
    stream_parser.add_argument("--devices", help="Parquet path of the sensor register")
    return parser

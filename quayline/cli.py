"""Command-line interface with one subcommand per job, for use by a scheduler. A failed job exits non-zero."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayline.operators import upkeep
from quayline.plans.forecasts import loads as forecast_loads
from quayline.plans.forecasts import queries as forecast_queries
from quayline.plans.forecasts.zones import Zones
from quayline.plans.names import loads as name_loads
from quayline.plans.names import queries as name_queries
from quayline.plans.nps import drift, replication, summary
from quayline.plans.nps import queries as nps_queries
from quayline.plans.nps.answers import answer_table
from quayline.plans.nps.catch_up import catch_up, log_table
from quayline.plans.sessions import queries as session_queries
from quayline.plans.sessions.activity import Sessions
from quayline.plans.sessions.incremental import MonthlyUserCounts
from quayline.plans.sessions.rollup import REPORTS, Rollup, update_rollup, rollup_table
from quayline.plans.warehouse import queries as warehouse_queries
from quayline.plans.warehouse import rules
from quayline.plans.warehouse.replication import upsert_staged
from quayline.session import session_builder
from quayline.sources.jdbc import Database, Source, SourceQuery
from quayline.sources.staging import StagingArea
from quayline.sources.tables import Table
from quayline.sources.warehouse import Warehouse
from quayline.streaming import forecasts as forecast_streams
from quayline.streaming import nps as nps_streams
from quayline.streaming import sessions as session_streams
from quayline.streaming.batches import Progress, read_dataset_stream

Command = Callable[[SparkSession, argparse.Namespace], object]

_CLI_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of raw data sets, one NAME.parquet each",
    },
    "--warehouse": {"required": True, "help": "folder that holds the published tables"},
    "--source": {"required": True, "help": "Parquet path or JDBC URL of the input"},
    "--query": {
        "default": "SELECT * FROM nps",
        "help": "what to read from a JDBC source",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "JSON file of JDBC options, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "parallel JDBC connections",
    },
    "--split-by": {
        "default": "id",
        "help": "integer column by which a JDBC source is sliced",
    },
    "--largest-share": {
        "type": float,
        "help": "fail instead of removing more than this share of the rows",
    },
    "--into": {"required": True, "help": "the table to write, as NAME or SCHEMA.NAME"},
    "--keys": {
        "required": True,
        "nargs": "+",
        "help": "the columns that identify a row",
    },
    "--order-by": {
        "required": True,
        "help": "the column whose greatest value wins per key",
    },
    "--sql-file": {
        "required": True,
        "type": Path,
        "help": "a query that names tables of the warehouse",
    },
    "--parameters": {
        "type": json.loads,
        "help": "JSON object with a value for each :name in the query",
    },
    "--rules": {
        "required": True,
        "type": Path,
        "help": "JSON list of rules, each with its kind",
    },
    "--time-zone": {"default": "UTC", "help": "IANA zone in which forecasts are dated"},
    "--zones-from": {
        "help": "Parquet path of (location_id, time_zone), which go before --time-zone"
    },
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first logical date",
    },
    "--last": {
        "type": date.fromisoformat,
        "help": "last logical date; the first if left out",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "take only session times from this one on",
    },
    "--load-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC",
    },
    "--inbox": {
        "required": True,
        "help": "folder with a subfolder of arriving files per data set",
    },
    "--interval": {
        "help": "keep running and look for files this often, as in '10 minutes'"
    },
    "--bytes-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of about this size",
    },
    "--output": {
        "help": "publish the result as a table here instead of showing its first rows"
    },
    "table": {"help": "path of a published table"},
}
_REPLICATION_OPTIONS = (
    "--warehouse",
    "--source",
    "--query",
    "--jdbc-options",
    "--connections",
    "--split-by",
)
_FORECAST_OPTIONS = ("--warehouse", "--source", "--time-zone", "--zones-from")
_STREAM_OPTIONS = ("--warehouse", "--inbox", "--interval", "--bytes-per-batch")


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            session_queries,
            nps_queries,
            forecast_queries,
            name_queries,
            warehouse_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of raw data sets."""
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        Table(spark, args.output).recreate(result)
    else:
        result.show(truncate=40)


def report_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the user_days rollup with the sessions in --data and publish its user reports under reports/."""
    sessions = Sessions.read(spark, args.data)
    recent_sessions = sessions.since(args.since) if args.since else sessions
    rollup = Rollup(
        update_rollup(
            recent_sessions, rollup_table(spark, f"{args.warehouse}/user_days")
        )
    )
    for name, build_report in REPORTS.items():
        Table(spark, f"{args.warehouse}/reports/{name}").recreate(build_report(rollup))


def refresh_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the feeds listed in --source as (feed_id, url) and refresh name_gender."""
    name_loads.download_and_refresh(
        spark.read.parquet(args.source).select("feed_id", "url").distinct(),
        Table(spark, f"{args.warehouse}/name_downloads"),
        name_loads.name_table(spark, f"{args.warehouse}/name_gender"),
        Table(spark, f"{args.warehouse}/name_rejects"),
    )


def refresh_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace each location's weather_forecast rows from the saved responses in --source."""
    responses = spark.read.parquet(args.source)
    forecast_loads.refresh(
        responses, *_get_forecast_tables(spark, args), _get_time_zones(spark, args)
    )


def merge_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the saved responses in --source into weather_forecast."""
    responses = spark.read.parquet(args.source)
    forecast_loads.merge(
        responses,
        *_get_forecast_tables(spark, args),
        args.load_time,
        _get_time_zones(spark, args),
    )


def fetch_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the forecast API for the locations in --source and merge the responses into weather_forecast."""
    locations = spark.read.parquet(args.source)
    tables = Table(spark, f"{args.warehouse}/forecast_answers"), *_get_forecast_tables(
        spark, args
    )
    forecast_loads.fetch_and_merge(
        locations, *tables, args.load_time, zones=_get_time_zones(spark, args)
    )


def append_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append all source answers to nps."""
    replication.append_all(
        _read_source(spark, args),
        _get_staging_area(spark, args),
        _get_answer_table(spark, args),
    )


def mirror_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fully refresh nps to match the source."""
    replication.mirror(
        _read_source(spark, args),
        _get_staging_area(spark, args),
        _get_answer_table(spark, args),
    )


def upsert_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the source answers for one or more logical dates into nps."""
    date_range = args.first, args.last or args.first
    replication.upsert_days(
        _build_source(spark, args),
        _get_staging_area(spark, args),
        _get_answer_table(spark, args),
        *date_range,
    )


def catch_up_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill nps by upserting the logical dates not marked complete in nps_load_log."""
    load_log = log_table(spark, f"{args.warehouse}/nps_load_log")
    catch_up(
        _build_source(spark, args),
        _get_answer_table(spark, args),
        load_log,
        args.first,
        args.last or args.first,
    )


def repair_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the days on which nps differs from the source, and list them in nps_repairs."""
    report = drift.repair_drifted_days(
        _read_source(spark, args), _get_answer_table(spark, args)
    )
    Table(spark, f"{args.warehouse}/nps_repairs").recreate(report)


def prune_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Propagate source deletes to nps."""
    drift.apply_deletes(
        _read_source(spark, args), _get_answer_table(spark, args), args.largest_share
    )


def summarize_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild nps_summary from a snapshot of nps."""
    _get_answer_table(spark, args).read().createOrReplaceTempView("nps")
    tables = [
        Table(spark, f"{args.warehouse}/{name}")
        for name in ("nps_snapshot", "nps_summary")
    ]
    summary.rebuild_summary("SELECT * FROM nps", {}, *tables)


def replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert any source into a table through staged files. A new table inherits the source schema."""
    source = _read_source(spark, args)
    target = Warehouse(spark, args.warehouse).table(args.into, source.schema)
    staging = StagingArea(spark, f"{args.warehouse}/_staging/{target.name}")
    upsert_staged(source, staging, target, args.keys, args.order_by)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query that references warehouse tables by name, and save the result as a table."""
    Warehouse(spark, args.warehouse).store_query(
        args.sql_file.read_text(), args.into, args.parameters
    )


def check_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate warehouse tables against data quality rules, and save each rule's result."""
    warehouse = Warehouse(spark, args.warehouse)
    rule_configs = json.loads(args.rules.read_text())
    table_names = {
        config[key]
        for config in rule_configs
        for key in ("table", "parent")
        if key in config
    }
    tables = {name: warehouse.table(name).read() for name in table_names}
    report = rules.check_tables(
        tables, [rules.rule_from_settings(**config) for config in rule_configs]
    )
    warehouse.table(args.into).recreate(report)


def stream_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update live_forecast and forecast_alerts from the forecast_responses stream."""
    responses = _read_input_stream(spark, args, "forecast_responses")
    target = forecast_streams.forecast_table_with_lineage(
        spark, f"{args.warehouse}/live_forecast"
    )
    rejects = forecast_streams.reject_table(
        spark, f"{args.warehouse}/live_forecast_rejects"
    )
    alerts = forecast_streams.alert_table(spark, f"{args.warehouse}/forecast_alerts")
    _await_streams(
        forecast_streams.merge_responses(
            responses, target, rejects, _get_stream_progress(args, "live_forecast")
        ),
        forecast_streams.alert_on_changes(
            responses, alerts, _get_stream_progress(args, "forecast_alerts")
        ),
    )


def stream_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update nps and nps_daily from the nps_changes stream."""
    changes = _read_input_stream(spark, args, "nps_changes")
    daily_scores = nps_streams.daily_score_table(spark, f"{args.warehouse}/nps_daily")
    _await_streams(
        nps_streams.upsert_changes(
            changes,
            _get_answer_table(spark, args),
            _get_stream_progress(args, "nps_changes"),
        ),
        nps_streams.track_daily_score(
            changes, daily_scores, _get_stream_progress(args, "nps_daily")
        ),
    )


def stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the nps_staged_files stream to nps, routing invalid files to nps_quarantine."""
    files = _read_input_stream(spark, args, "nps_staged_files")
    quarantine = nps_streams.file_quarantine_table(
        spark, f"{args.warehouse}/nps_quarantine"
    )
    context = _get_stream_progress(args, "nps_staged_files")
    _await_streams(
        nps_streams.append_staged_files(
            files, _get_answer_table(spark, args), quarantine, context
        )
    )


def stream_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep hourly_sessions and monthly_users/counts current from the two session data sets."""
    timestamps = _read_input_stream(spark, args, "session_timestamp")
    sessions = Sessions(
        timestamps, _read_input_stream(spark, args, "user_session_channel")
    )
    hourly_counts = session_streams.hourly_count_table(
        spark, f"{args.warehouse}/hourly_sessions"
    )
    monthly_counts = MonthlyUserCounts(
        spark, f"{args.warehouse}/monthly_users", by_channel=True
    )
    _await_streams(
        session_streams.count_hourly_sessions(
            timestamps, hourly_counts, _get_stream_progress(args, "hourly_sessions")
        ),
        session_streams.count_monthly_users(
            sessions, monthly_counts, _get_stream_progress(args, "monthly_users")
        ),
    )


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a published table."""
    Table(spark, args.table).read().show(truncate=40)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a published table into a few large files."""
    upkeep.compact(Table(spark, args.table))


def unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a published table no longer needs."""
    for path in upkeep.unused_folders(Table(spark, args.table)):
        print(path)


_COMMANDS: dict[Command, Sequence[str]] = {
    query: ("--data", "--output"),
    report_sessions: ("--warehouse", "--data", "--since"),
    refresh_names: ("--warehouse", "--source"),
    refresh_forecasts: _FORECAST_OPTIONS,
    merge_forecasts: (*_FORECAST_OPTIONS, "--load-time"),
    fetch_forecasts: (*_FORECAST_OPTIONS, "--load-time"),
    append_answers: _REPLICATION_OPTIONS,
    mirror_answers: _REPLICATION_OPTIONS,
    upsert_answers: (*_REPLICATION_OPTIONS, "--first", "--last"),
    catch_up_answers: (*_REPLICATION_OPTIONS, "--first", "--last"),
    repair_answers: _REPLICATION_OPTIONS,
    prune_answers: (*_REPLICATION_OPTIONS, "--largest-share"),
    summarize_answers: ("--warehouse",),
    replicate: (*_REPLICATION_OPTIONS, "--into", "--keys", "--order-by"),
    sql: ("--warehouse", "--sql-file", "--parameters", "--into"),
    check_tables: ("--warehouse", "--rules", "--into"),
    stream_forecasts: _STREAM_OPTIONS,
    stream_changes: _STREAM_OPTIONS,
    stream_files: _STREAM_OPTIONS,
    stream_sessions: _STREAM_OPTIONS,
    show: ("table",),
    compact: ("table",),
    unused_folders: ("table",),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quayline", description="Warehouse loads and product metrics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if command is query:
            subparser.add_argument(
                "name", choices=available_queries(), metavar="NAME", help="%(choices)s"
            )
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayline").setLevel(logging.INFO)
    args.command(session_builder().getOrCreate(), args)


def _read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source = _build_source(spark, args)
    return source.read() if isinstance(source, SourceQuery) else source


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return spark.read.parquet(args.source)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return SourceQuery(
        spark,
        Database(args.source, options, args.connections),
        args.query,
        args.split_by,
    )


def _get_answer_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    return answer_table(spark, f"{args.warehouse}/nps")


def _get_staging_area(spark: SparkSession, args: argparse.Namespace) -> StagingArea:
    return StagingArea(spark, f"{args.warehouse}/_staging/nps")


def _get_forecast_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Table, Table]:
    target = forecast_loads.forecast_table(spark, f"{args.warehouse}/weather_forecast")
    return target, Table(spark, f"{args.warehouse}/forecast_rejects")


def _get_time_zones(spark: SparkSession, args: argparse.Namespace) -> Zones:
    return Zones(
        args.time_zone, args.zones_from and spark.read.parquet(args.zones_from)
    )


def _read_input_stream(
    spark: SparkSession, args: argparse.Namespace, dataset: str
) -> DataFrame:
    return read_dataset_stream(
        spark, f"{args.inbox}/{dataset}", dataset, args.bytes_per_batch
    )


def _get_stream_progress(args: argparse.Namespace, job_name: str) -> Progress:
    return Progress(f"{args.warehouse}/streams/{job_name}", args.interval)


def _await_streams(*streams: StreamingQuery) -> None:
    """Block until all streaming queries terminate, and raise as soon as one fails."""
    try:
        while not all([stream.awaitTermination(1) for stream in streams]):
            pass
    finally:
        for stream in streams:
            stream.stop()

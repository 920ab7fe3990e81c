"""Load jobs that keep the forecast table up to date.

Each job records invalid responses in the ``rejects`` table, commits the target atomically, and
returns the updated target. Forecast dates use the time zones from ``zones``, which defaults to UTC.
"""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType, TimestampNTZType

from quayline.functions.dates import timestamp_literal, timestamp_sql
from quayline.operators.conform import column_with_default
from quayline.operators.latest import latest_or_rejected
from quayline.operators.loads import clone_table, merge_latest_versions, replace_groups
from quayline.operators.reuse import cached
from quayline.plans.forecasts.responses import (
    FORECAST_COLUMNS,
    FORECAST_KEY,
    LOAD_VERDICT_SQL,
    RESPONSE_ORDER,
    VERSION_ORDER,
    decode,
    explode_forecast_days,
    get_latest_valid_responses,
    get_rejected_responses,
    get_valid_responses,
)
from quayline.plans.forecasts.service import call_service
from quayline.plans.forecasts.zones import UTC, Zones
from quayline.sources.fetch import FetchPolicy
from quayline.sources.tables import Table

logger = logging.getLogger(__name__)

_REJECT_COLUMNS = ("response_id", "location_id", "fetched_at", "verdict")


def forecast_schema(load_time: datetime | None = None) -> StructType:
    """Return the forecast table schema. ``created_at`` defaults to ``load_time`` or the current UTC time."""
    schema = StructType.fromDDL(
        "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE"
    )
    default_sql = (
        timestamp_sql(load_time)
        if load_time
        else "convert_timezone('UTC', localtimestamp())"
    )
    return schema.add(
        column_with_default("created_at", TimestampNTZType(), default_sql)
    )


def forecast_table(
    spark: SparkSession, path: str, load_time: datetime | None = None
) -> Table:
    """Define the forecast table. Each run covers all locations, so partitioning would not help."""
    return Table(spark, path, forecast_schema(load_time))


def refresh(
    responses: DataFrame, target: Table, rejects: Table, zones: Zones = UTC
) -> DataFrame:
    """Overwrite each location's rows with its latest valid response, using fetch time as ``created_at``."""
    with _snapshot_latest_and_rejected(
        _prepare_responses(responses, zones), ["location_id"], RESPONSE_ORDER
    ) as snapshot:
        _write_rejects(snapshot, rejects)
        forecasts = explode_forecast_days(
            get_valid_responses(snapshot)
        ).withColumnRenamed("fetched_at", "created_at")
        replace_groups(
            target, forecasts, get_valid_responses(snapshot).select("location_id")
        )
    return target.read()


def merge(
    responses: DataFrame,
    target: Table,
    rejects: Table,
    load_time: datetime,
    zones: Zones = UTC,
) -> DataFrame:
    """Merge responses into the target, keeping the latest forecast per location and date.

    Every row's ``created_at`` is then set to ``load_time``, which also identifies the run. Retrying a
    committed run is a no-op. Different input with the same load time raises ``ValueError``, because
    it would always be superseded by the rows already carrying that timestamp.
    """
    with _snapshot_latest_and_rejected(
        explode_forecast_days(_prepare_responses(responses, zones)),
        FORECAST_KEY,
        VERSION_ORDER,
    ) as snapshot:
        digest = snapshot.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        metadata = {"input": list(digest)}
        if not _is_run_loaded(target, load_time):
            _write_rejects(snapshot, rejects)
            forecasts = get_valid_responses(snapshot).withColumnRenamed(
                "fetched_at", "created_at"
            )
            _merge_with_load_time(target, forecasts, load_time, metadata)
        elif not metadata.items() <= target.notes.items():
            raise ValueError(
                f"{target.path} was loaded from other responses at {load_time}"
            )
    return target.read()


def fetch_and_merge(
    locations: DataFrame,
    response_table: Table,
    target: Table,
    rejects: Table,
    load_time: datetime,
    policy: FetchPolicy = FetchPolicy(),
    zones: Zones = UTC,
) -> DataFrame:
    """Run the hourly load: fetch forecasts for every location and merge them as of ``load_time``.

    Responses are saved before they are loaded, so retrying the run makes no further API calls.
    """
    if not _is_run_loaded(response_table, load_time):
        response_table.recreate(
            call_service(locations, policy), notes=_build_run_metadata(load_time)
        )
    if not _is_run_loaded(target, load_time):
        with cached(decode(response_table.read()).drop("body")) as decoded:
            rejects.recreate(get_rejected_responses(decoded))
            forecasts = explode_forecast_days(
                _with_time_zone(get_valid_responses(decoded), decoded, zones)
            )
            forecasts = forecasts.withColumn("created_at", timestamp_literal(load_time))
            _merge_with_load_time(
                target, forecasts, load_time, {"input": response_table.path}
            )
    return target.read()


def stage_with_history(
    responses: DataFrame, target: Table, staging: Table
) -> DataFrame:
    """Clone the target into ``staging`` and append each location's latest forecast to the clone.

    New rows get ``created_at`` from the cloned column default. The target is left unchanged.
    """
    clone_table(target.create_if_missing(), staging)
    staging.append(
        explode_forecast_days(get_latest_valid_responses(decode(responses))).select(
            *FORECAST_COLUMNS
        )
    )
    return staging.read()


def _prepare_responses(responses: DataFrame, zones: Zones) -> DataFrame:
    """Return a row with entries per valid response, and a row without entries per full or partial reject."""
    verdicts_sql = (
        f"explode(array_distinct(array(verdict, {LOAD_VERDICT_SQL}))) AS verdict"
    )
    df = decode(responses).selectExpr(
        "response_id", "location_id", "fetched_at", "daily", verdicts_sql
    )
    return _with_time_zone(
        df.withColumn("daily", expr("IF(verdict = 'ok', daily, NULL)")),
        responses,
        zones,
    )


def _with_time_zone(df: DataFrame, raw_df: DataFrame, zones: Zones) -> DataFrame:
    return df if zones == UTC else zones.add_to(df, raw_df)


def _snapshot_latest_and_rejected(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Cache the latest valid row per key and all rejected rows, so that bodies are parsed only once."""
    return cached(latest_or_rejected(df, keys, order_by, expr("verdict = 'ok'")))


def _write_rejects(snapshot: DataFrame, rejects: Table) -> None:
    rejects.recreate(
        snapshot.filter("verdict <> 'ok'").select(*_REJECT_COLUMNS).hint("rebalance")
    )


def _merge_with_load_time(
    target: Table, forecasts: DataFrame, load_time: datetime, metadata: dict
) -> None:
    target = target.pinned()
    merged = merge_latest_versions(
        target.read(), forecasts, FORECAST_KEY, ["created_at"], ["pos"]
    )
    target.replace(
        merged.withColumn("created_at", timestamp_literal(load_time)),
        unique_by=FORECAST_KEY,
        notes=_build_run_metadata(load_time) | metadata,
    )


def _build_run_metadata(load_time: datetime) -> dict[str, str]:
    return {"load_time": load_time.isoformat()}


def _is_run_loaded(table: Table, load_time: datetime) -> bool:
    is_loaded = _build_run_metadata(load_time).items() <= table.notes.items()
    if is_loaded:
        logger.warning(
            "%s already holds the run of %s and is left as it is", table.path, load_time
        )
    return is_loaded

"""Streaming jobs that update the forecast history and change alerts from forecast responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from quayline.operators.conform import column_with_default
from quayline.operators.latest import latest_per_key
from quayline.operators.loads import deduplicate_table, upsert
from quayline.operators.ordered import lag_by_key
from quayline.operators.reuse import cached
from quayline.plans.forecasts.loads import forecast_schema
from quayline.plans.forecasts.responses import (
    FORECAST_KEY,
    VERSION_ORDER,
    decode,
    explode_forecast_days,
    get_rejected_responses,
    get_valid_responses,
    versions,
)
from quayline.sources.tables import Table
from quayline.streaming.batches import MicroBatch, Progress, for_each_batch

LINEAGE_COLUMNS = ("response_id", "pos")
# Responses cover only upcoming days, so a batch doesn't touch historical partitions.
_BY_WEEK = "trunc(date, 'week')"


def forecast_table_with_lineage(spark: SparkSession, path: str) -> Table:
    """Return a forecast table with lineage columns for each row's source response and position.

    Rows written by other loads have null lineage, so they lose ties on ``created_at``.
    """
    schema = forecast_schema()
    for name, data_type in zip(LINEAGE_COLUMNS, (LongType(), IntegerType())):
        schema.add(column_with_default(name, data_type, "NULL"))
    return Table(spark, path, schema, _BY_WEEK)


def reject_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        "response_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, verdict STRING",
    )


def merge_responses(
    responses: DataFrame, target: Table, rejects: Table, progress: Progress
) -> StreamingQuery:
    """Upsert responses into a ``forecast_table_with_lineage`` and append invalid ones to ``rejects``.

    Rows are versioned by fetch time and lineage, so arrival order and replays don't affect the
    result. The target is deduplicated by key even if there is no new input.
    """
    version_columns = ["created_at", *LINEAGE_COLUMNS]
    deduplicate_table(target, FORECAST_KEY, version_columns)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as decoded_df:
            batch.append_once(rejects, get_rejected_responses(decoded_df))
            forecasts_df = explode_forecast_days(
                get_valid_responses(decoded_df)
            ).withColumnRenamed("fetched_at", "created_at")
            upsert(target, forecasts_df, FORECAST_KEY, version_columns)

    return for_each_batch(decode(responses).drop("body"), process_batch, progress)


def alert_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        "response_id BIGINT, pos INT, location_id BIGINT, date DATE, previous_temp DOUBLE, temp DOUBLE",
    )


def alert_on_changes(
    responses: DataFrame, alerts: Table, progress: Progress, degrees: float = 3
) -> StreamingQuery:
    """Append an alert, exactly once, whenever a day's forecast temperature changes by at least ``degrees``.

    Each forecast is compared with the previously delivered one, ordered by batch and then by
    fetch time, response and position.
    """
    state_table = Table(
        alerts.spark,
        f"{progress.folder}/last-temperatures",
        "location_id BIGINT, date DATE, temp DOUBLE",
        _BY_WEEK,
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as incoming_df:
            partitions = state_table.partitions_of(incoming_df)
            # State rows have a null fetch time, so they sort before the incoming versions.
            history_df = state_table.read(partitions).unionByName(
                incoming_df, allowMissingColumns=True
            )
            lagged_df = lag_by_key(
                history_df, FORECAST_KEY, VERSION_ORDER, "temp", "previous_temp"
            )
            batch.append_once(
                alerts, lagged_df.filter(expr("abs(temp - previous_temp)") >= degrees)
            )
            state_table.replace(
                latest_per_key(history_df, FORECAST_KEY, VERSION_ORDER),
                partitions=partitions,
            )

    temperatures_df = versions(responses).select(*FORECAST_KEY, *VERSION_ORDER, "temp")
    return for_each_batch(temperatures_df, process_batch, progress)

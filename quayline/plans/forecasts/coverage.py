"""Coverage and data quality reports for forecast data."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, lit, to_date

from quayline.functions.dates import hour_bucket, month_label, epoch_to_utc_date
from quayline.operators.latest import latest_per_key
from quayline.plans.forecasts.responses import (
    FORECAST_KEY,
    decode,
    explode_forecast_days,
    get_valid_responses,
)
from quayline.plans.forecasts.zones import Zones


def find_fetch_gaps(
    responses: DataFrame, gap_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find gaps over ``gap_threshold`` between a location's valid responses, with failed call counts.

    Calls are pre-aggregated into hourly buckets. A gap always runs from the last success in one
    bucket to the first in a later one, so only each location's buckets need to be sorted.
    """
    if gap_threshold < timedelta(hours=1):
        raise ValueError("gaps shorter than an hour can't be found")
    fetch_stats = (
        decode(responses)
        .groupBy("location_id", "fetched_at")
        .agg(
            expr("max(IF(verdict = 'ok', fetched_at, NULL)) AS success"),
            expr("count_if(verdict <> 'ok') AS failures"),
        )
        .withColumn("slice", hour_bucket("fetched_at"))
    )
    bucket_window = Window.partitionBy("location_id", "slice")
    hourly_stats = (
        fetch_stats.withColumns(
            {
                "opening": F.min("success").over(bucket_window),
                "closing": F.max("success").over(bucket_window),
            }
        )
        .groupBy("location_id", "slice", "opening", "closing")
        .agg(
            F.sum("failures").alias("failures"),
            expr("sum(IF(fetched_at >= opening, failures, 0)) AS from_opening"),
            expr("sum(IF(fetched_at > closing, failures, 0)) AS after_closing"),
        )
    )
    location_window = Window.partitionBy("location_id").orderBy("slice")
    failures_at_start = lag(expr("so_far - after_closing")).over(location_window)
    return (
        hourly_stats.withColumn("so_far", F.sum("failures").over(location_window))
        .filter("opening IS NOT NULL")
        .select(
            "location_id",
            lag("closing").over(location_window).alias("gap_start"),
            col("opening").alias("gap_end"),
            (expr("so_far - from_opening") - failures_at_start).alias("failed_fetches"),
        )
        .filter(expr("gap_end - gap_start") > lit(gap_threshold))
    )


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Return daily counts of calls, failures and locations with no valid response.

    A silent failure is an invalid body returned with HTTP 200, which status code monitoring would miss.
    """
    location_stats = (
        decode(responses)
        .groupBy(to_date("fetched_at").alias("fetch_day"), "location_id")
        .agg(
            count("*").alias("made"),
            expr("count_if(verdict <> 'ok') AS failed"),
            expr("count_if(verdict <> 'ok' AND http_status = 200) AS silent"),
        )
    )
    return location_stats.groupBy("fetch_day").agg(
        F.sum("made").alias("calls"),
        F.sum("failed").alias("failures"),
        F.sum("silent").alias("silent_failures"),
        count("*").alias("locations"),
        expr("count_if(failed = made) AS unserved_locations"),
    )


def find_implausible_responses(responses: DataFrame) -> DataFrame:
    """Find valid responses with duplicate days, out-of-order timestamps or a min above the max."""
    counts = get_valid_responses(decode(responses)).selectExpr(
        "response_id",
        "location_id",
        "entries",
        "entries - size(array_distinct(transform(daily, e -> floor(e.dt / 86400)))) AS repeated_days",
        "size(filter(daily, (e, pos) -> e.dt < get(daily, pos - 1).dt)) AS backward_steps",
        "size(filter(daily, e -> e.temp.min > e.temp.max)) AS inverted_ranges",
    )
    return counts.filter("repeated_days + backward_steps + inverted_ranges > 0")


def find_missing_dates(history: DataFrame) -> DataFrame:
    """Find the date ranges missing from each location's history."""
    # After deduplication, a location has at most one row per calendar day.
    dates = history.select(*FORECAST_KEY).distinct()
    return (
        dates.withColumn(
            "before",
            lag("date").over(Window.partitionBy("location_id").orderBy("date")),
        )
        .selectExpr(
            "location_id",
            "date_add(before, 1) AS first_missing",
            "date_sub(date, 1) AS last_missing",
            "datediff(date, before) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def summarize_by_month(history: DataFrame) -> DataFrame:
    """Aggregate day counts and temperatures by location and month, using the latest row per date."""
    return (
        latest_per_key(
            history, FORECAST_KEY, ["created_at", "temp", "min_temp", "max_temp"]
        )
        .groupBy("location_id", month_label("date").alias("date_ym"))
        .agg(
            count("*").alias("day_count"),
            F.round(avg("temp"), 6).alias("mean_temp"),
            F.min("min_temp").alias("lowest_temp"),
            F.max("max_temp").alias("highest_temp"),
        )
    )


def compute_local_dates(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each forecast's UTC and local date, using UTC if its location has no valid time zone."""
    # Join before exploding so that only one row per response is shuffled, without its body.
    decoded = get_valid_responses(decode(responses)).select(
        "response_id", "location_id", "daily"
    )
    return explode_forecast_days(
        Zones("UTC", locations).add_to(decoded, responses), keep_undatable=True
    ).select(
        "response_id",
        "pos",
        "location_id",
        "zone_used",
        epoch_to_utc_date("dt").alias("utc_date"),
        col("date").alias("local_date"),
    )

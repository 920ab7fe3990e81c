"""Reports on how the forecast for a location and date changes between responses.

The data may be heavily skewed toward one location. Reports that need ordered versions split such
hot keys into range slices, while the others use aggregations. Versions that are read twice are
materialized first to avoid reparsing response bodies.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from quayline.functions.dates import timestamp_literal
from quayline.operators.hot_keys import find_hot_keys, route_hot_keys
from quayline.operators.joins import lookup_join
from quayline.operators.latest import latest_per_key
from quayline.operators.ordered import with_range_slices, with_row_number
from quayline.operators.reuse import materialize
from quayline.plans.forecasts.responses import (
    FORECAST_COLUMNS,
    FORECAST_KEY,
    TEMPERATURES,
    VERSION_ORDER,
    versions,
)


def get_forecasts_as_of(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest forecasts known at ``as_of``. Later responses are filtered out before parsing."""
    known_versions = versions(
        responses.filter(col("fetched_at") <= timestamp_literal(as_of))
    )
    candidates = known_versions.select(*FORECAST_COLUMNS, *VERSION_ORDER)
    return latest_per_key(candidates, FORECAST_KEY, VERSION_ORDER).drop("pos")


def rank_versions(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Rank each key's stored and fetched versions by merge precedence."""
    incoming = versions(responses).selectExpr(
        *FORECAST_COLUMNS, "fetched_at AS created_at", "response_id", "pos"
    )
    all_versions = materialize(incoming, "versions").unionByName(
        history, allowMissingColumns=True
    )
    latest_first = [
        desc_nulls_last(name)
        for name in ("created_at", "response_id", "pos", *TEMPERATURES)
    ]
    seq = (
        row_number()
        .over(Window.partitionBy(*FORECAST_KEY).orderBy(*latest_first))
        .cast("bigint")
    )
    ranked = route_hot_keys(
        all_versions,
        "location_id",
        find_hot_keys(all_versions, "location_id"),
        whole=lambda df: df.withColumn("seq", seq),
        sliced=lambda df: with_row_number(df, FORECAST_KEY, latest_first, "seq"),
    )
    return ranked.select(
        *FORECAST_KEY, "seq", *TEMPERATURES, "created_at", "response_id"
    )


def summarize_revisions(responses: DataFrame) -> DataFrame:
    """Summarize each key's version count, number of day temperature revisions and largest change."""
    temperatures = materialize(_get_temperature_versions(responses), "versions")
    sliced = route_hot_keys(
        temperatures,
        "location_id",
        find_hot_keys(temperatures, "location_id"),
        whole=lambda df: df.withColumn("slice", lit(0)),
        sliced=lambda df: with_range_slices(df, FORECAST_KEY, VERSION_ORDER),
    )
    slice_window = Window.partitionBy(*FORECAST_KEY, "slice").orderBy(*VERSION_ORDER)
    slice_stats = (
        sliced.withColumns(
            {
                "before": lag("temp").over(slice_window),
                "after": lead("temp").over(slice_window),
            }
        )
        .groupBy(*FORECAST_KEY, "slice")
        .agg(
            count("*").alias("versions"),
            expr("count_if(temp <> before) AS revisions"),
            expr("max(abs(temp - before)) AS largest_step"),
            expr("max(temp) FILTER (WHERE before IS NULL) AS opening"),
            expr("max(temp) FILTER (WHERE after IS NULL) AS closing"),
        )
    )
    key_window = Window.partitionBy(*FORECAST_KEY).orderBy("slice")
    return (
        slice_stats.withColumn("before", lag("closing").over(key_window))
        .groupBy(*FORECAST_KEY)
        .agg(
            F.sum("versions").alias("versions"),
            expr("sum(revisions) + count_if(opening <> before) AS revisions"),
            min_by("opening", "slice").alias("first_temp"),
            max_by("closing", "slice").alias("last_temp"),
            expr("max(greatest(largest_step, abs(opening - before))) AS largest_step"),
        )
    )


def compute_drift_by_lead_time(responses: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of earlier versions against the final version, by lead time."""
    return (
        _pair_with_final_temperature(responses)
        .withColumn("drift", expr("temp - final_temp"))
        .groupBy("lead_days")
        .agg(
            count("*").alias("pairs"),
            avg("drift").alias("mean_drift"),
            expr("avg(abs(drift)) AS mean_abs_drift"),
            expr("sqrt(avg(drift * drift)) AS rms_drift"),
        )
    )


def fit_linear_correction(responses: DataFrame) -> DataFrame:
    """Fit a least-squares regression of final temperature on earlier temperature for each lead time.

    The intercept and slope are null if the earlier temperatures are all identical.
    """
    coefficients = [
        expr(
            f"IF(min(temp) < max(temp), round(regr_{term}(final_temp, temp), 6), NULL) AS {term}"
        )
        for term in ("intercept", "slope")
    ]
    return (
        _pair_with_final_temperature(responses)
        .groupBy("lead_days")
        .agg(count("*").alias("pairs"), *coefficients)
    )


def _get_temperature_versions(responses: DataFrame) -> DataFrame:
    return versions(responses).select(*FORECAST_KEY, *VERSION_ORDER, "temp")


def _pair_with_final_temperature(responses: DataFrame) -> DataFrame:
    """Return (lead_days, temp, final_temp) for every version except each key's final version."""
    temperatures = materialize(_get_temperature_versions(responses), "versions")
    final_versions = latest_per_key(
        temperatures, FORECAST_KEY, VERSION_ORDER
    ).selectExpr(
        *FORECAST_KEY, "struct(response_id, pos) AS final_version", "temp AS final_temp"
    )
    return (
        lookup_join(temperatures, final_versions, FORECAST_KEY)
        .filter("struct(response_id, pos) <> final_version")
        .selectExpr(
            "datediff(date, to_date(fetched_at)) AS lead_days", "temp", "final_temp"
        )
    )

"""Entry points that run the forecast jobs and reports on the raw datasets in ``sf_dir``.

Jobs write to their own tables in the work folder and never modify the raw datasets.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.reuse import materialize
from quayline.operators.user_code import expand_documents
from quayline.plans.forecasts import (
    archive,
    coverage,
    custom_rule,
    handover,
    loads,
    revisions,
    service,
)
from quayline.plans.forecasts.responses import decode
from quayline.plans.forecasts.zones import Zones
from quayline.sources.datasets import dataset_path, read_dataset, read_documents
from quayline.sources.folders import new_work_folder
from quayline.sources.tables import Table, create_work_table

LOAD_TIME = datetime(2021, 12, 15, 0, 1)
AS_OF = datetime(2021, 12, 8)
HOME_ZONE = "Asia/Seoul"


def create_forecast_target(spark: SparkSession, sf_dir: str) -> Table:
    """Create a target table seeded with the forecast history."""
    table = loads.forecast_table(spark, new_work_folder(spark, "forecasts"), LOAD_TIME)
    return table.adopt(dataset_path(sf_dir, "weather_forecast"))


def forecast_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite each location's rows with the future days from its latest valid response."""
    rejects = create_work_table(spark, "rejects")
    return loads.refresh(
        _read_responses(spark, sf_dir), create_forecast_target(spark, sf_dir), rejects
    )


def forecast_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all responses into the history, keeping the latest forecast per location and date."""
    rejects = create_work_table(spark, "rejects")
    return loads.merge(
        _read_responses(spark, sf_dir),
        create_forecast_target(spark, sf_dir),
        rejects,
        LOAD_TIME,
    )


def forecast_zoned_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge responses by local date in each location's time zone, falling back to ``HOME_ZONE``."""
    zones = Zones(HOME_ZONE, read_dataset(spark, sf_dir, "forecast_locations"))
    rejects = create_work_table(spark, "rejects")
    return loads.merge(
        _read_responses(spark, sf_dir),
        create_forecast_target(spark, sf_dir),
        rejects,
        LOAD_TIME,
        zones,
    )


def forecast_clone_with_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage a copy of the history and append the latest forecasts with the default ``created_at``."""
    staging = create_work_table(spark, "staged-forecasts")
    return loads.stage_with_history(
        _read_responses(spark, sf_dir), create_forecast_target(spark, sf_dir), staging
    )


def forecast_request_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each location's request URL with the API key redacted for logging."""
    return service.build_request_log(read_dataset(spark, sf_dir, "forecast_locations"))


def forecast_response_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation result for each saved response."""
    return decode(_read_responses(spark, sf_dir)).select(
        "response_id", "verdict", "entries", "bad_entries"
    )


def forecast_json_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the responses as JSON, then ingest them into a flat table and a quarantine table."""
    folder = new_work_folder(spark, "response-archive")
    archive.write_archive(
        _read_responses(spark, sf_dir), folder, run_id=f"{LOAD_TIME:%Y%m%d-%H%M}"
    )
    return archive.ingest_archive(
        folder,
        create_work_table(spark, "entries"),
        create_work_table(spark, "quarantine"),
    )


def forecast_lines_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each valid entry as a comma-separated line and return the lines."""
    lines = materialize(
        archive.format_text_lines(_read_responses(spark, sf_dir)), "lines"
    )
    archive.write_lines(lines, new_work_folder(spark, "line-files"))
    return lines


def forecast_line_batches_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge batches of text lines into the history, rejecting a whole batch if any line is invalid."""
    batches = read_documents(spark, sf_dir, "forecast_line_batches")
    return handover.merge_batches(
        batches,
        create_forecast_target(spark, sf_dir),
        create_work_table(spark, "rejects"),
    )


def forecast_custom_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the responses with a Python UDF, emitting one row at position -1 per failed response."""
    documents = _read_responses(spark, sf_dir).select("response_id", "body")
    flattened = expand_documents(
        documents, custom_rule.response_to_rows, "body", custom_rule.ROW_SCHEMA
    )
    return flattened.fillna({"pos": -1})


def forecast_version_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all stored and fetched versions per location and date, latest first."""
    return revisions.rank_versions(
        _read_responses(spark, sf_dir), _history(spark, sf_dir)
    )


def forecast_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a point-in-time view of the forecasts at ``AS_OF``."""
    return revisions.get_forecasts_as_of(_read_responses(spark, sf_dir), AS_OF)


def forecast_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the number and size of revisions per location and date."""
    return revisions.summarize_revisions(_read_responses(spark, sf_dir))


def forecast_drift_by_lead(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the error of early forecasts against the final forecast, by lead time in days."""
    return revisions.compute_drift_by_lead_time(_read_responses(spark, sf_dir))


def forecast_correction_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear correction for early forecasts, by lead time in days."""
    return revisions.fit_linear_correction(_read_responses(spark, sf_dir))


def forecast_local_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the local and UTC date of each forecast."""
    locations = read_dataset(spark, sf_dir, "forecast_locations")
    return coverage.compute_local_dates(_read_responses(spark, sf_dir), locations)


def forecast_fetch_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outages longer than 24 hours for each location."""
    return coverage.find_fetch_gaps(_read_responses(spark, sf_dir))


def forecast_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily reliability metrics for the forecast service."""
    return coverage.summarize_fetch_health(_read_responses(spark, sf_dir))


def forecast_implausible_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find responses that pass validation but fail plausibility checks."""
    return coverage.find_implausible_responses(_read_responses(spark, sf_dir))


def forecast_missing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the date ranges missing from each location's history."""
    return coverage.find_missing_dates(_history(spark, sf_dir))


def forecast_monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean, minimum and maximum temperatures per location and month."""
    return coverage.summarize_by_month(_history(spark, sf_dir))


def _read_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir, "forecast_responses")


def _history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "weather_forecast")

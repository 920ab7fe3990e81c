"""Build and send requests to the forecast service, one per location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from quayline.functions.templates import fill_template, get_template_error
from quayline.plans.forecasts.responses import decode
from quayline.sources.fetch import FetchPolicy, fetch_text
from quayline.sources.tables import Table

_URL_PLACEHOLDERS = ("lat", "lon", "skip_blocks", "api_key")


def build_request_log(locations: DataFrame) -> DataFrame:
    """Return each location's URL with the API key redacted as HIDDEN, or the reason it can't be built."""
    return _build_requests(locations, api_key=lit("HIDDEN"))


def call_service(
    locations: DataFrame, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch (location_id, body, error) for each location. URLs and API keys are excluded from the output."""
    responses = fetch_text(_build_requests(locations, api_key=col("api_key")), policy)
    return responses.select(
        "location_id", "body", coalesce("problem", "error").alias("error")
    )


def fetch_and_save_responses(
    locations: DataFrame, response_table: Table, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Call the service, save the responses, and report whether each contains a ``daily`` array."""
    response_table.recreate(call_service(locations, policy))
    return decode(response_table.read()).selectExpr(
        "location_id",
        """CASE WHEN body IS NULL THEN 'no_answer'
                WHEN verdict IN ('no_body', 'bad_json') THEN 'bad_json'
                WHEN verdict = 'no_daily' THEN 'no_daily'
                ELSE 'ok' END AS status""",
        "entries AS day_count",
        "body",
    )


def _build_requests(locations: DataFrame, api_key: Column) -> DataFrame:
    template = col("base_url")
    url_params = {name: col(name) for name in _URL_PLACEHOLDERS}
    url = when(
        isnull("problem"), fill_template(template, url_params | {"api_key": api_key})
    )
    validated = locations.withColumn(
        "problem", get_template_error(template, url_params)
    )
    return validated.select("location_id", url.alias("url"), "problem")

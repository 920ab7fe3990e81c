"""Parse and validate JSON responses from the forecast service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayline.functions.dates import epoch_to_utc_date
from quayline.operators.latest import latest_per_key
from quayline.operators.reuse import evaluate_once
from quayline.plans.forecasts.zones import to_local_date

ENTRY_SCHEMA = "STRUCT<dt: BIGINT, temp: STRUCT<day: DOUBLE, min: DOUBLE, max: DOUBLE>>"
FORECAST_KEY = ("location_id", "date")
TEMPERATURES = ("temp", "min_temp", "max_temp")
FORECAST_COLUMNS = (*FORECAST_KEY, *TEMPERATURES)
RESPONSE_ORDER = ("fetched_at", "response_id")
VERSION_ORDER = (*RESPONSE_ORDER, "pos")

# Spark's JSON reader accepts single quotes and NaN by default.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# A value of the wrong type is parsed as null.
_IS_INVALID_ENTRY_SQL = "e -> e.dt IS NULL OR e.temp.day IS NULL OR e.temp.min IS NULL OR e.temp.max IS NULL"
# The supported date range (years 1 to 9999) in epoch seconds.
_VALID_EPOCH_RANGE_SQL = "BETWEEN -62135596800 AND 253402300799"

# The verdict reported by loads, which also flags valid responses with an entry dropped as out of range.
LOAD_VERDICT_SQL = f"IF(verdict = 'ok' AND exists(daily, e -> e.dt NOT {_VALID_EPOCH_RANGE_SQL}), 'undatable_entry', verdict)"


def decode(responses: DataFrame) -> DataFrame:
    """Add the typed ``daily`` array, a ``verdict``, and total and invalid entry counts.

    The verdict is the first match among 'no_body', 'bad_json', 'no_daily', 'empty_daily' and
    'bad_entry', otherwise 'ok'. Valid bodies are parsed once. Only invalid bodies are reparsed,
    first for syntax and then entry by entry, to determine the failure reason.
    """
    full_parse_sql = _parse_with_sentinel(f"daily: ARRAY<{ENTRY_SCHEMA}>")
    syntax_check_sql = _parse_with_sentinel()
    # Mask escaped quotes so that a string containing JSON isn't mistaken for an entry.
    masked_body_sql = r"""regexp_replace(body, r'\\["\\]', '_')"""
    # Truncate dt values that overflow 64 bits so they parse as integers but stay outside the date range.
    truncated_body_sql = (
        rf"""regexp_replace({masked_body_sql}, r'("dt"\s*:\s*-?\d{{18}})\d+', '$1')"""
    )
    per_entry_parse_sql = f"""transform(
        from_json({truncated_body_sql}, 'daily ARRAY<STRING>', {_STRICT_JSON_OPTIONS}).daily,
        entry -> from_json(entry, '{ENTRY_SCHEMA}', {_STRICT_JSON_OPTIONS}))"""
    document_sql = f"""CASE
        WHEN {_is_single_json_object("_whole")} AND NOT exists(get(_whole, 0).daily, {_IS_INVALID_ENTRY_SQL})
            THEN named_struct('is_sound', true, 'daily', get(_whole, 0).daily)
        WHEN exists(array({syntax_check_sql}), parsed -> {_is_single_json_object("parsed")})
            THEN named_struct('is_sound', false, 'daily', {per_entry_parse_sql}) END"""
    return (
        responses.withColumn("_whole", evaluate_once(expr(full_parse_sql)))
        .withColumn("_document", evaluate_once(expr(document_sql)))
        .selectExpr(
            *responses.columns,
            "_document.daily AS daily",
            "array_size(daily) AS entries",
            f"IF(_document.is_sound, 0, array_size(filter(daily, {_IS_INVALID_ENTRY_SQL}))) AS bad_entries",
            """CASE WHEN body IS NULL OR body = '' THEN 'no_body'
                    WHEN _document IS NULL THEN 'bad_json'
                    WHEN daily IS NULL THEN 'no_daily'
                    WHEN entries = 0 THEN 'empty_daily'
                    WHEN bad_entries > 0 THEN 'bad_entry'
                    ELSE 'ok' END AS verdict""",
        )
    )


def _parse_with_sentinel(*fields: str) -> str:
    """Build SQL that parses ``fields`` from the body, wrapped in an array with a trailing sentinel.

    Spark ignores content after the first JSON value. The sentinel is a hash that the body can't
    forge, so finding it as the second element proves there was no trailing content.
    """
    wrapped_body_sql = """concat('[', body, ',{"end_mark":', xxhash64(body), '}]')"""
    schema = ", ".join([*fields, "end_mark: BIGINT"])
    return f"from_json({wrapped_body_sql}, 'ARRAY<STRUCT<{schema}>>', {_STRICT_JSON_OPTIONS})"


def _is_single_json_object(array_sql: str) -> str:
    return f"get({array_sql}, 0) IS NOT NULL AND get({array_sql}, 1).end_mark = xxhash64(body)"


def get_valid_responses(decoded: DataFrame) -> DataFrame:
    return decoded.filter("verdict = 'ok'")


def get_rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return fully or partially rejected responses with the reason, rebalanced to avoid small files."""
    validated = decoded.withColumn("verdict", expr(LOAD_VERDICT_SQL))
    return validated.filter("verdict <> 'ok'").drop("daily").hint("rebalance")


def get_latest_valid_responses(decoded: DataFrame) -> DataFrame:
    """Return the most recently fetched valid response for each location."""
    candidates = get_valid_responses(decoded).select(
        "location_id", *RESPONSE_ORDER, "daily"
    )
    return latest_per_key(candidates, ["location_id"], RESPONSE_ORDER)


def explode_forecast_days(
    responses: DataFrame, skip_first: bool = True, keep_undatable: bool = False
) -> DataFrame:
    """Explode decoded responses into one typed row per entry, with its position in ``pos``.

    The first entry covers the day of the API call rather than a future day, so it is skipped by default.
    A response with a null ``daily`` produces one row with a null position. ``date`` uses the time zone
    in ``zone_used`` if that column exists, otherwise UTC. Entries outside the years 1 to 9999 have
    no date and are dropped by default.
    """
    entries = responses.selectExpr("*", "posexplode_outer(daily) AS (pos, entry)")
    if skip_first:
        entries = entries.filter("pos IS DISTINCT FROM 0")
    if not keep_undatable:
        entries = entries.filter(f"pos IS NULL OR entry.dt {_VALID_EPOCH_RANGE_SQL}")
    passthrough_columns = [
        name for name in responses.columns if name not in ("daily", "body")
    ]
    return entries.selectExpr(
        *passthrough_columns,
        "pos",
        f"IF(entry.dt {_VALID_EPOCH_RANGE_SQL}, entry.dt, NULL) AS dt",
        "entry.temp.day AS temp",
        "entry.temp.min AS min_temp",
        "entry.temp.max AS max_temp",
    ).withColumn(
        "date",
        (
            to_local_date("dt")
            if "zone_used" in passthrough_columns
            else epoch_to_utc_date("dt")
        ),
    )


def versions(responses: DataFrame) -> DataFrame:
    """Extract every forecast version for each location and future date from raw responses."""
    return explode_forecast_days(get_valid_responses(decode(responses)))

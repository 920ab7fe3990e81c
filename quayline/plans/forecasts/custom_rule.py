"""A custom Python response parser, as an example for transforms that can't be expressed in SQL."""

import json
from collections.abc import Iterator
from datetime import date, timedelta

ROW_SCHEMA = "pos INT, date_text STRING, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE"


def response_to_rows(body: str) -> Iterator[tuple]:
    """Yield one row per forecast day, raising if any part of the response is invalid."""
    daily = json.loads(body, parse_constant=_raise_invalid_value)["daily"]
    if not isinstance(daily, list) or not daily:
        _raise_invalid_value(daily)
    for pos, entry in enumerate(daily):
        forecast_date = date(1970, 1, 1) + timedelta(
            days=_validate_number(entry["dt"], int) // 86400
        )
        temperatures = [
            float(_validate_number(entry["temp"][key], int, float))
            for key in ("day", "min", "max")
        ]
        yield pos, forecast_date.isoformat().replace("-", "/"), *temperatures


def _validate_number(value, *allowed_types: type):
    return value if type(value) in allowed_types else _raise_invalid_value(value)


def _raise_invalid_value(value):
    raise ValueError(f"unexpected value {value!r}")

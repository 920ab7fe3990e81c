import random
import struct
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quayline.functions import dates
from quayline.functions.numbers import format_plain_decimal
from quayline.functions.templates import fill_template, get_template_error
from tests.support import at, make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(values, data_type, expression):
        return [
            row[0]
            for row in make_df(spark, zip(values), f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_format_plain_decimal_returns_shortest_round_trip_string(evaluate):
    rng = random.Random(5)
    values = [
        0.0,
        -0.0,
        4.0,
        100.0,
        -0.5,
        1e7,
        1e-4,
        0.1 + 0.2,
        2e23,
        1e23,
        5e-324,
        1.7976931348623157e308,
    ]
    values += [rng.uniform(-50, 50) for _ in range(500)]
    values += [rng.randrange(-5000, 5000) / 100 for _ in range(500)]
    values += [x for x in struct.unpack("500d", rng.randbytes(4000)) if np.isfinite(x)]
    for value, text in zip(
        values, evaluate(values, "DOUBLE", format_plain_decimal("x"))
    ):
        assert text == np.format_float_positional(value, trim="-")


def test_date_filters_match_exact_day_boundaries(evaluate):
    day = date(2021, 12, 27)
    timestamps = [
        at("2021-12-26 23:59:59.999999"),
        at("2021-12-27"),
        at("2021-12-27 23:59:59.999999"),
    ]
    timestamps += [at("2021-12-28"), None]
    for condition, expected in [
        (dates.on_days("x", day, day), [False, True, True, False, False]),
        (dates.is_on_any_day("x", [day, None]), [False, True, True, False, True]),
        (
            dates.is_on_any_day("x", [day.replace(day=26), day.replace(day=28)]),
            [True, False, False, True, False],
        ),
        (
            dates.is_on_any_day("x", [day.replace(day=28), day, date.max]),
            [False, True, True, True, False],
        ),
        (dates.is_on_any_day("x", []), [False] * 5),
    ]:
        assert (
            list(map(bool, evaluate(timestamps, "TIMESTAMP_NTZ", condition)))
            == expected
        )


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(evaluate):
    gap_timestamps = [at("2021-03-14 02:30:00.5")]
    assert evaluate(gap_timestamps, "TIMESTAMP_NTZ", dates.hour_start("x")) == [
        at("2021-03-14 02:00")
    ]
    seconds = dates.seconds_between("x", "TIMESTAMP_NTZ '2021-03-14 01:00:00'")
    assert evaluate(gap_timestamps, "TIMESTAMP_NTZ", seconds) == [5400.5]


def test_epoch_seconds_convert_to_date_in_given_time_zone(evaluate):
    seconds = [-1, 1638460800]
    assert evaluate(seconds, "BIGINT", dates.epoch_to_utc_date("x")) == [
        date(1969, 12, 31),
        date(2021, 12, 2),
    ]
    seoul_date = dates.epoch_to_local_date("x", lit("Asia/Seoul"))
    assert evaluate(seconds, "BIGINT", seoul_date) == [
        date(1970, 1, 1),
        date(2021, 12, 3),
    ]


def test_timestamp_sql_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="zone"):
        dates.timestamp_sql(datetime(2021, 1, 1, tzinfo=UTC))


def test_template_values_are_substituted_verbatim(evaluate):
    values = {"a": lit("{b}"), "b": lit("$1\\"), "unset": lit(None).cast("string")}
    assert evaluate(["{b}{a}/{a}", ""], "STRING", fill_template(col("x"), values)) == [
        "$1\\{b}/{b}",
        "",
    ]
    templates = ["{a}", "{unset}", "{A}", "{{a}}{unset}"]
    errors = evaluate(templates, "STRING", get_template_error(col("x"), values))
    assert errors == [None, "missing_value", "unknown_slot", "unknown_slot"]

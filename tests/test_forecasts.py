"""Tests for forecast decoding and loads. Response bodies (valid and malformed) and API keys are synthetic."""

import zoneinfo
from datetime import date, datetime

import pytest

from quayline.plans.forecasts import archive, coverage, loads, service
from quayline.plans.forecasts.custom_rule import response_to_rows
from quayline.plans.forecasts.responses import decode
from quayline.plans.forecasts.zones import Zones
from tests.support import (
    at,
    to_multiset,
    crash_before_publishing,
    make_df,
    make_response_body,
)

LOAD_TIME = at("2021-12-15 00:01")
FETCHED_AT = at("2021-12-01")
DAY_1, DAY_2, DAY_3 = (date(1970, 1, day) for day in (2, 3, 4))

ENTRY = '{"dt":1,"temp":{"day":1,"min":-2.5,"max":3e0}}'
VALID_BODY = f'{{"daily":[{ENTRY}]}}'
OUT_OF_RANGE_DATE_BODIES = [
    VALID_BODY.replace('"dt":1', f'"dt":{value}')
    for value in (1638316800000, -(10**15), 10**30)
]
BODIES_BY_VERDICT = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\r\n",
        VALID_BODY.replace("{", '{"x":1,"x":[{}],"end_mark":"?",', 1),
    ],
    "no_body": [None, ""],
    "bad_json": [
        " ",
        "null",
        "5",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        *[
            VALID_BODY + suffix
            for suffix in ("x", "}", "]", ",", "{}", ",{}", ',{"end_mark":1}]')
        ],
        "\ufeff" + VALID_BODY,
        VALID_BODY.replace('"', "'"),
        *[
            VALID_BODY.replace("3e0", number)
            for number in ("NaN", "03", "3.", "+3", "3,")
        ],
        VALID_BODY.replace("{", '{"x":"a\tb",', 1),
        VALID_BODY.replace('"dt"', '"x":"\\q","dt"'),
    ],
    "no_daily": [
        "{}",
        '{"daily":null}',
        '{"daily":"[]"}',
        f'{{"daily":{ENTRY}}}',
        VALID_BODY.upper(),
    ],
    "empty_daily": ['{"daily":[]}', '{"end_mark":"?","daily":[]}'],
    "bad_entry": [
        *[
            VALID_BODY.replace("3e0", value)
            for value in ('"3"', '"NaN"', '""', "null", "true", "[3]", "{}")
        ],
        *[
            VALID_BODY.replace('"dt":1', f'"dt":{value}')
            for value in ("1.0", "1e0", '"1"', f"{10**30}.0")
        ],
        VALID_BODY.replace("max", "Max"),
        *[
            VALID_BODY.replace("[", f"[{entry},")
            for entry in ("null", "5", "[]", "{}", f"[{ENTRY}]", '""')
        ],
        VALID_BODY.replace("[", '["' + ENTRY.replace('"', '\\"') + '",'),
    ],
}


@pytest.fixture
def target(spark, tmp_path):
    return loads.forecast_table(spark, f"{tmp_path}/target", LOAD_TIME)


@pytest.fixture
def responses(dataset):
    return dataset(
        "forecast_responses",
        [
            (1, 1, FETCHED_AT, 200, make_response_body(0, 10, 20)),
            (2, 2, FETCHED_AT, 200, "{}"),
        ],
    )


def collect_temperatures(forecasts):
    return to_multiset(forecasts.select("location_id", "date", "temp"))


@pytest.mark.parametrize("verdict", BODIES_BY_VERDICT)
def test_decode_assigns_expected_verdict(spark, verdict):
    decoded = decode(
        make_df(spark, zip(BODIES_BY_VERDICT[verdict]), "body STRING")
    ).collect()
    assert [(row.body, row.verdict) for row in decoded if row.verdict != verdict] == []
    assert {row.bad_entries for row in decoded} == {
        {"ok": 0, "empty_daily": 0, "bad_entry": 1}.get(verdict)
    }


def test_python_parser_accepts_only_valid_bodies():
    for verdict, bodies in BODIES_BY_VERDICT.items():
        for body in bodies:
            if verdict == "ok":
                assert list(response_to_rows(body)) == [
                    (0, "1970/01/01", 1.0, -2.5, 3.0)
                ]
            else:
                with pytest.raises((ValueError, TypeError, KeyError, OverflowError)):
                    list(response_to_rows(body))


def test_refresh_creates_target_and_rejects_invalid_responses(
    responses, target, new_table
):
    rejects = new_table("rejects")
    for _ in range(2):
        refreshed = loads.refresh(responses, target, rejects)
        assert collect_temperatures(refreshed) == to_multiset(
            [(1, DAY_1, 10), (1, DAY_2, 20)]
        )
        assert to_multiset(
            rejects.read().select("response_id", "verdict")
        ) == to_multiset([(2, "no_daily")])


def test_refresh_with_single_day_response_clears_location(
    dataset, responses, target, new_table
):
    loads.refresh(responses, target, new_table("rejects"))
    single_day_df = dataset(
        "forecast_responses", [(3, 1, FETCHED_AT, 200, make_response_body(0))]
    )
    assert loads.refresh(single_day_df, target, new_table("rejects")).isEmpty()


def test_merge_is_atomic_and_idempotent(dataset, responses, target, new_table):
    target.replace(dataset("weather_forecast", [(1, DAY_2, -1.0), (1, DAY_3, -2.0)]))
    with crash_before_publishing("target"):
        loads.merge(responses, target, new_table("rejects"), LOAD_TIME)
    assert collect_temperatures(target.read()) == to_multiset(
        [(1, DAY_2, -1), (1, DAY_3, -2)]
    )
    for _ in range(2):
        merged = loads.merge(responses, target, new_table("rejects"), LOAD_TIME)
        assert collect_temperatures(merged) == to_multiset(
            [(1, DAY_1, 10), (1, DAY_2, 20), (1, DAY_3, -2)]
        )
        assert to_multiset(merged.select("created_at")) == to_multiset(
            [(LOAD_TIME,)] * 3
        )


def test_merge_rejects_reused_load_time_with_different_responses(
    responses, target, new_table
):
    loads.merge(
        responses.filter("response_id = 2"), target, new_table("rejects"), LOAD_TIME
    )
    with pytest.raises(ValueError, match="other responses"):
        loads.merge(responses, target, new_table("rejects"), LOAD_TIME)


def test_decode_accepts_out_of_range_integer_timestamps(spark):
    assert to_multiset(
        decode(make_df(spark, zip(OUT_OF_RANGE_DATE_BODIES), "body STRING")).select(
            "verdict"
        )
    ) == to_multiset([("ok",)] * 3)


def test_merge_reports_out_of_range_date_and_loads_valid_entries(
    dataset, target, new_table
):
    body = make_response_body(0, 10, 20).replace("172800", str(10**30))
    responses = dataset("forecast_responses", [(1, 1, FETCHED_AT, 200, body)])
    rejects = new_table("rejects")
    merged = loads.merge(responses, target, rejects, LOAD_TIME, Zones("Europe/London"))
    assert collect_temperatures(merged) == to_multiset([(1, DAY_1, 10)])
    assert to_multiset(rejects.read().select("response_id", "verdict")) == to_multiset(
        [(1, "undatable_entry")]
    )


def test_local_dates_match_zoneinfo_for_all_iana_zones(spark, dataset):
    zones = sorted(zoneinfo.available_timezones() - {"localtime", "Factory"})
    epoch_seconds = 1638381600
    body = make_response_body(0, 1).replace("86400", str(epoch_seconds))
    responses = dataset(
        "forecast_responses", [(n, n, FETCHED_AT, 200, body) for n in range(len(zones))]
    )
    locations = make_df(spark, enumerate(zones), "location_id BIGINT, time_zone STRING")
    assert to_multiset(
        coverage.compute_local_dates(responses, locations).select(
            "zone_used", "local_date"
        )
    ) == to_multiset(
        (zone, datetime.fromtimestamp(epoch_seconds, zoneinfo.ZoneInfo(zone)).date())
        for zone in zones
    )


def test_refresh_uses_given_time_zone_for_forecast_dates(responses, target, new_table):
    refreshed = loads.refresh(
        responses, target, new_table("rejects"), Zones("America/Lima")
    )
    assert collect_temperatures(refreshed) == to_multiset(
        [(1, date(1970, 1, 1), 10), (1, DAY_1, 20)]
    )
    with pytest.raises(ValueError, match="IANA"):
        loads.refresh(responses, target, new_table("rejects"), Zones("america/lima"))


def test_hourly_run_retries_from_saved_responses_without_leaking_api_key(
    dataset, target, new_table, tmp_path
):
    response_file = tmp_path / "made-up-key-1.json"
    response_file.write_text(make_response_body(0, 10))
    template = tmp_path.as_uri() + "/{api_key}-{lat}.json"
    locations = dataset(
        "forecast_locations",
        [
            (location_id, template, lat, None, None, "made-up-key")
            for location_id, lat in enumerate([None, "1", "2"])
        ],
    )
    tables = saved_responses, _, rejects = (
        new_table("answers"),
        target,
        new_table("rejects"),
    )

    with crash_before_publishing("target"):
        loads.fetch_and_merge(locations, *tables, LOAD_TIME)
    response_file.write_text(make_response_body(0, 99))
    assert collect_temperatures(
        loads.fetch_and_merge(locations, *tables, LOAD_TIME)
    ) == to_multiset([(1, DAY_1, 10)])
    assert to_multiset(rejects.read().select("location_id", "error")) == to_multiset(
        [(0, "missing_value"), (2, "FileNotFoundError")]
    )
    outputs = [
        saved_responses.read(),
        rejects.read(),
        service.build_request_log(locations),
    ]
    assert "made-up-key" not in str([output.collect() for output in outputs])

    next_hour_df = loads.fetch_and_merge(locations, *tables, at("2021-12-15 01:01"))
    assert collect_temperatures(next_hour_df) == to_multiset([(1, DAY_1, 99)])


def test_staging_preserves_column_default_and_leaves_target_unchanged(
    dataset, responses, target, new_table
):
    staging = new_table("staging")
    assert loads.stage_with_history(responses, target, staging).count() == 2
    assert target.exists()
    target.replace(dataset("weather_forecast", [(1, DAY_1, -1.0)]))
    staged = loads.stage_with_history(responses, new_table("target"), staging)
    assert to_multiset(staged.select("temp", "created_at")) == to_multiset(
        [(-1, None), (10, LOAD_TIME), (20, LOAD_TIME)]
    )
    assert staging.schema == target.schema
    assert collect_temperatures(target.read()) == to_multiset([(1, DAY_1, -1)])


def test_archive_is_idempotent_per_run_and_quarantines_invalid_bodies_unchanged(
    dataset, new_table, tmp_path
):
    fetched_at = at("2021-03-14 02:30:00.000001")
    bodies = [make_response_body(0, 1), '{"daily":\r\n[', None]
    rows = [
        (response_id, 1, fetched_at, 200, body)
        for response_id, body in enumerate(bodies)
    ]
    for run_id, batch in [
        ("00:01", rows[:1]),
        ("00:01", rows[:1]),
        ("01:01", rows[1:]),
    ]:
        archive.write_archive(
            dataset("forecast_responses", batch), f"{tmp_path}/archive", run_id
        )
    quarantine = new_table("quarantine")
    entries = archive.ingest_archive(
        f"{tmp_path}/archive", new_table("entries"), quarantine
    )
    assert to_multiset(entries.select("pos", "fetched_at")) == to_multiset(
        [(0, fetched_at), (1, fetched_at)]
    )
    assert to_multiset(quarantine.read().select("body")) == to_multiset(zip(bodies[1:]))


def test_write_lines_outputs_only_formatted_lines(responses, tmp_path):
    archive.write_lines(archive.format_text_lines(responses), f"{tmp_path}/lines")
    written = "".join(file.read_text() for file in tmp_path.rglob("*.txt"))
    assert sorted(written.splitlines()) == [
        "1970/01/01,0,-1,1",
        "1970/01/02,10,9,11",
        "1970/01/03,20,19,21",
    ]


def test_load_lines_skips_empty_and_quarantines_malformed_lines(new_table, tmp_path):
    malformed_lines = [
        " ",
        "1970/02/30,1,2,3",
        "1970/01/02,1,2",
        "1970/01/02,1,2,3,4",
        "1970/01/02,1,NaN,3",
    ]
    (tmp_path / "lines.txt").write_text(
        "\n".join(["", "1970/01/02,4,-0.5,6.25", *malformed_lines])
    )
    loaded = archive.load_lines(
        f"{tmp_path}/lines.txt", new_table("days"), new_table("quarantine")
    )
    assert to_multiset(loaded) == to_multiset([(DAY_1, 4, -0.5, 6.25)])
    assert to_multiset(new_table("quarantine").read()) == to_multiset(
        zip(malformed_lines)
    )

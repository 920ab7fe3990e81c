"""Smoke tests that run each CLI command against a small warehouse. All input is synthetic."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from quayline.cli import main
from quayline.operators.checks import DataQualityError
from quayline.sources.tables import Table
from tests.odd_data import write_datasets
from tests.support import make_arrow_table, at, make_response_body

NOON = at("2022-01-01 12:00")


@pytest.fixture
def data(spark, tmp_path):
    (tmp_path / "forecast.json").write_text(make_response_body(0, 1, 2, 3))
    (tmp_path / "names.csv").write_text("name,gender\nAda,F\n")
    feeds = make_arrow_table(
        [(1, (tmp_path / "names.csv").as_uri())], "feed_id BIGINT, url STRING"
    )
    pq.write_table(feeds, tmp_path / "feeds.parquet")
    write_datasets(
        str(tmp_path),
        {
            "session_timestamp": [("a", NOON)],
            "user_session_channel": [(1, "a", "mail")],
            "nps": [
                (1, NOON, 10),
                (2, at("2022-01-02"), 0),
                (3, at("2022-01-03"), 9),
                (4, None, 7),
            ],
            "nps_changes": [(1, NOON, 10, None, None, NOON)],
            "nps_staged_files": [(1, NOON, "5,,,,")],
            "forecast_locations": [(1, (tmp_path / "forecast.json").as_uri())],
            "forecast_responses": [
                (n, 1, NOON, 200, make_response_body(0, 10 * n)) for n in (1, 2)
            ],
        },
    )
    return tmp_path


@pytest.fixture
def run(spark, data):
    """Return a function that runs a CLI job and returns row counts for the given warehouse tables."""

    def run_and_count(command: str, *tables: str) -> list[int]:
        main([*command.split(), "--warehouse", f"{data}/warehouse"])
        return [
            Table(spark, f"{data}/warehouse/{name}").read().count() for name in tables
        ]

    return run_and_count


def test_query_result_can_be_published_and_shown(data, capsys):
    main(
        [
            "query",
            "monthly_active_users",
            "--data",
            str(data),
            "--output",
            f"{data}/result",
        ]
    )
    main(["compact", f"{data}/result"])
    main(["show", f"{data}/result"])
    assert "2022-01" in capsys.readouterr().out
    main(["unused-folders", f"{data}/result"])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_answer_jobs_run_in_sequence(run, data):
    source_arg = f"--source {data}/nps.parquet"
    with pytest.raises(DataQualityError):
        run("summarize-answers")
    assert run(f"upsert-answers {source_arg} --first 2022-01-01", "nps") == [1]
    assert run(
        f"catch-up-answers {source_arg} --first 2022-01-02 --last 2022-01-03", "nps"
    ) == [3]
    assert run(f"repair-answers {source_arg}", "nps", "nps_repairs") == [4, 1]
    assert run(f"append-answers {source_arg}", "nps") == [8]
    assert run(f"mirror-answers {source_arg}", "nps") == [4]
    assert run(f"prune-answers {source_arg} --largest-share 0.5", "nps") == [4]
    assert run("summarize-answers", "nps_summary") == [1]


def test_any_table_can_be_replicated_queried_by_name_and_validated(run, data):
    replicate_command = (
        f"replicate --source {data}/forecast_responses.parquet --into raw.calls"
    )
    assert run(
        f"{replicate_command} --keys location_id --order-by response_id", "raw/calls"
    ) == [1]
    (data / "report.sql").write_text(
        "SELECT * FROM raw.calls WHERE response_id = :wanted"
    )
    assert run(
        f'sql --sql-file {data}/report.sql --parameters {{"wanted":2}} --into mart.last',
        "mart/last",
    ) == [1]
    rules = [
        {
            "kind": "unique",
            "name": "key",
            "table": "raw.calls",
            "columns": ["location_id"],
        },
        {
            "kind": "reference",
            "name": "known",
            "table": "mart.last",
            "columns": ["body"],
            "parent": "raw.calls",
        },
        {
            "kind": "max_width",
            "name": "width",
            "table": "raw.calls",
            "column": "body",
            "width": 5,
        },
    ]
    (data / "rules.json").write_text(json.dumps(rules))
    assert run(
        f"check-tables --rules {data}/rules.json --into outcomes", "outcomes"
    ) == [3]


def test_session_reports_are_published_from_the_rollup(run, data):
    command = f"report-sessions --data {data} --since 2022-01-01"
    assert run(command, "user_days", "reports/cohort_retention") == [1, 1]


def test_forecast_and_name_jobs(run, data):
    assert run(
        f"refresh-forecasts --source {data}/forecast_responses.parquet",
        "weather_forecast",
    ) == [1]
    fetch_command = f"fetch-forecasts --source {data}/forecast_locations.parquet --load-time 2022-01-02T00:01"
    assert run(fetch_command, "weather_forecast", "forecast_rejects") == [3, 0]
    merge_command = f"merge-forecasts --source {data}/forecast_responses.parquet --load-time 2022-01-03T00:01"
    time_zone_args = (
        f"--time-zone America/Lima --zones-from {data}/forecast_locations.parquet"
    )
    assert run(f"{merge_command} {time_zone_args}", "weather_forecast") == [4]
    assert run(f"refresh-names --source {data}/feeds.parquet", "name_gender") == [1]


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        ("stream-forecasts", ["live_forecast", "forecast_alerts"]),
        ("stream-changes", ["nps", "nps_daily"]),
        ("stream-files", ["nps"]),
        ("stream-sessions", ["hourly_sessions", "monthly_users/counts"]),
    ],
)
def test_streaming_jobs_process_inbox_files(run, data, command, tables):
    for file in data.glob("*.parquet"):
        (data / "inbox" / file.stem).mkdir(parents=True)
        shutil.copy(file, data / "inbox" / file.stem)
    assert run(f"{command} --inbox {data}/inbox", *tables) == [1] * len(tables)

"""Small raw datasets sampled from few values to produce many ties, duplicates, nulls and boundary cases.

All data is synthetic, including the keys and corrupted bodies.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from quayline.sources.datasets import SCHEMAS, dataset_path
from tests.support import make_arrow_table, at

TEXTS = [
    None,
    "",
    " ",
    "a",
    "B",
    "é",
    "～",
    "𠮟",
    "NULL",
    "\\N",
    '"',
    'a,"b"\r\nc\\',
    " x\n",
    "\r",
]
SCORES = [None, -1, 0, 6, 7, 8, 9, 10, 99]
TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "2021-01-31 23:59:59.999999",
        "2021-02-01",
        "2021-03-14 02:30:00",
        "2021-11-07 01:30:00",
        "2021-11-26 23:59:59.999999",
        "2021-11-27",
        "2021-12-26 23:59:59.999999",
        "2021-12-27",
        "2021-12-27 00:04:00",
        "2021-12-27 23:59:59.999999",
        "2021-12-28",
        "2022-01-02 12:00:00",
        "2022-01-11",
        "2022-01-31 23:59:59.999999",
        "2022-02-01",
    )
]
INVALID_JSON_BODIES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "<html>",
    "{}",
    '{"daily":{}}',
    '{"daily":[]}',
    '{"Daily":[1]}',
]
INVALID_ENTRIES = [
    None,
    5,
    [],
    {"dt": 1, "temp": 3},
    {"dt": 1.5, "temp": {"day": 1, "min": 1, "max": 1}},
    {"dt": 1, "temp": {"day": "1", "min": 1, "max": 1}},
    {"dt": 1, "temp": {"day": 1, "min": True, "max": 1}},
]
NAME_LINES = [
    "Ada,F",
    "Ada,M",
    "Bo,M",
    '"Bo",m ',
    "O'Neil,Unisex",
    ",",
    "",
    "𠮟" * 32 + ",12345678",
    "Cy\r,F",
]
BAD_NAME_LINES = [
    " ",
    "Ada",
    "a,b,c",
    "x" * 33 + ",F",
    "Ada,123456789",
    "x" * 33 + ",123456789",
]
DAY_LINES = [
    "2021/12/07,1,0,2",
    "2021/12/07,8e-05,-3.0,1.50",
    "2021/12/08,5,9,1",
    "2021/11/28,-1,-1,-1",
    "",
]
BAD_DAY_LINES = [
    None,
    " ",
    "2021/11/31,1,1,1",
    "2021-12-07,1,1,1",
    "2021/12/07,1,1",
    "2021/12/07,1,1,1,",
]
BAD_DAY_LINES += [
    f"2021/12/07,1,1,{value}" for value in ("", "nan", " 1", '"1"', "1C", "1e999")
]
RECORDS = [
    "1,2021-12-01 10:00:00,9,5,fine",
    '"2","2021-12-01 10:00:00.5","-3","",""',
    '3,,,,"a ""b"",\r\n\r\nc\\"',
    "9223372036854775807,2020-02-29 23:59:59.999999,2147483647,007, ",
    "",
]
BAD_RECORDS = [
    " ",
    '""',
    "1,,,",
    "1,,,,,",
    ",,,,",
    "1,2021-02-29 00:00:00,,,",
    "1,2021-12-01T10:00:00,,,",
    "1,2021-12-01 10:00:00.1234567,,,",
    "1,,2147483648,,",
    "1,, 5,,",
    "1.0,,,,",
    '1,,,,"open',
    '1,,,,"a"b',
    '1,,,,a"b"',
]


def generate_edge_case_datasets(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return (
        _generate_sessions(rng)
        | _generate_answers(rng)
        | _generate_forecasts(rng)
        | _generate_names(rng)
    )


def write_datasets(folder: str, datasets: dict[str, list[tuple]]) -> None:
    """Write every raw dataset as Parquet, using an empty table for any not provided."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, []), schema), dataset_path(folder, name)
        )


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.6:
        return rng.choice([None, *TIMESTAMPS])
    return at("2021-09-01") + timedelta(
        days=rng.randrange(150), minutes=rng.randrange(25)
    )


def _generate_text_file(
    rng: random.Random, header: list[str], valid: list[str], invalid: list[str]
) -> str:
    lines = rng.choices(valid, k=rng.randrange(6)) + rng.choices(
        invalid, k=rng.choice([0, 0, 1, 2])
    )
    rng.shuffle(lines)
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(header + lines) + rng.choice(["", line_ending])


def _generate_sessions(rng: random.Random) -> dict:
    session_ids = [None, "", "a", "A", "a ", *map(str, range(120))]
    user_ids = [None, -7, 1, 1, 1, 1, *range(45)]
    channels = [None, "", "ads", "ads", "Ads", "mail", "mail", "～", "𠮟"]
    timestamp_rows = [
        (rng.choice(session_ids), _random_timestamp(rng)) for _ in range(250)
    ]
    timestamp_rows += [
        (session_id, _random_timestamp(rng)) for session_id in ["a"] * 60 + [None] * 3
    ]
    user_session_rows = [
        (rng.choice(user_ids), rng.choice(session_ids), rng.choice(channels))
        for _ in range(110)
    ]
    user_session_rows += [
        (1, "a", "ads"),
        (1, "a", None),
        (1, "a", "Ads"),
        (99, None, "ads"),
        (None, "june", "x"),
    ]
    return {
        "session_timestamp": [
            *timestamp_rows,
            *timestamp_rows[:20],
            ("june", at("2021-06-01")),
        ],
        "user_session_channel": user_session_rows + user_session_rows[:20],
    }


def _generate_answers(rng: random.Random) -> dict:
    def generate_answer(answer_id: int) -> tuple:
        user_id = rng.choice([None, 1, 1, *range(12)])
        return (
            answer_id,
            _random_timestamp(rng),
            rng.choice(SCORES),
            user_id,
            rng.choice(TEXTS),
        )

    def mutate_answer(row: tuple) -> tuple:
        return tuple(
            new if rng.random() < 0.25 else old
            for old, new in zip(row, generate_answer(row[0]))
        )

    answers = [generate_answer(answer_id) for answer_id in range(90)]
    extract_times = [at("2021-12-28 09:00") + timedelta(days=day) for day in range(6)]
    changes = {
        (row[0], rng.choice(extract_times)): mutate_answer(row)
        for row in rng.choices(answers[40:], k=150)
    }
    change_rows = [(*row, extracted_at) for (_, extracted_at), row in changes.items()]
    warehouse_rows = [
        mutate_answer(row) for row in rng.choices(answers[:45], k=90)
    ] + answers[45:70]
    staged_files = [
        (file_id, extract_times[0], _generate_text_file(rng, [], RECORDS, BAD_RECORDS))
        for file_id in range(-2, 60)
    ]
    return {
        "nps": answers[8:],
        "nps_warehouse": warehouse_rows + warehouse_rows[::9],
        "nps_changes": change_rows + change_rows[:20],
        "nps_staged_files": staged_files,
    }


def _generate_forecasts(rng: random.Random) -> dict:
    temperatures = [-4, -0.5, 0, 1.1, 2.5, 4.1, 100]
    start = at("2021-12-05")
    fetch_times = [
        start + timedelta(days=d, minutes=m)
        for d in (0, 1, 3, 5)
        for m in (0, 0, 1, 2, 30)
    ]

    def generate_entry() -> dict:
        dt = 1638835200 + 86400 * rng.randrange(3) + rng.choice([-1, 0, 40000])
        return {
            "temp": {key: rng.choice(temperatures) for key in ("max", "day", "min")},
            "dt": dt,
        }

    def generate_body() -> str | None:
        daily = [generate_entry() for _ in range(rng.randint(1, 5))]
        valid_body = json.dumps(
            {"daily": daily, "x": [{}]}, indent=rng.choice([None, 1])
        )
        invalid_body = json.dumps(
            {"daily": [*daily[:1], rng.choice(INVALID_ENTRIES), *daily[1:]]}
        )
        return rng.choice(
            [valid_body] * 4
            + [
                invalid_body,
                valid_body[:-1],
                valid_body + "{}",
                rng.choice(INVALID_JSON_BODIES),
            ]
        )

    def generate_warehouse_row() -> tuple:
        day = date(2021, 11, 28) + timedelta(days=rng.choice([0, 1, 4, 8, 9, 9, 10]))
        values = rng.choices([None, 1.0, 2.0], k=3)
        return (
            rng.randrange(12),
            day,
            *values,
            rng.choice([None, at("2021-12-15 00:01"), *fetch_times]),
        )

    url_templates = [
        "x",
        "{lat}{lat}/{lon}",
        "{api_key}?{skip_blocks}",
        "{Lat}",
        "{{lat}}",
        "}",
        "{l{lon}at}",
    ]
    time_zones = [
        None,
        "",
        "asia/seoul",
        "Asia/Seoul",
        "Pacific/Honolulu",
        "+09:00",
        "EST",
        "Etc/GMT+12",
    ]
    placeholder_values = [None, "", "1", "{lon}", "$1 \\"]
    warehouse_rows = [generate_warehouse_row() for _ in range(120)]
    return {
        "forecast_locations": [
            (
                location_id,
                rng.choice(url_templates),
                *rng.choices(placeholder_values, k=4),
                rng.choice(time_zones),
            )
            for location_id in range(1, 30)
        ],
        "forecast_responses": [
            (
                response_id,
                rng.choice([1, 1, 1, *range(10)]),
                rng.choice(fetch_times),
                200,
                generate_body(),
            )
            for response_id in range(200)
        ],
        "weather_forecast": warehouse_rows + warehouse_rows[:10],
        "forecast_line_batches": _generate_line_batches(random.Random(0), fetch_times),
    }


def _generate_line_batches(
    rng: random.Random, timestamps: list[datetime]
) -> list[tuple]:
    batches = [
        None,
        [],
        *[
            rng.choices(DAY_LINES * 12 + BAD_DAY_LINES, k=rng.randint(1, 4))
            for _ in range(120)
        ],
    ]
    return [
        (batch_id, rng.randrange(40), rng.choice(timestamps), lines)
        for batch_id, lines in enumerate(batches)
    ]


def _generate_names(rng: random.Random) -> dict:
    def generate_body() -> str | None:
        header = rng.choice(["name,gender", "\ufeffName,Gender", "", "a,b,c"])
        return rng.choice(
            [
                None,
                *[_generate_text_file(rng, [header], NAME_LINES, BAD_NAME_LINES)] * 9,
            ]
        )

    names = [None, "", "Ada", "Bo", "bo"]
    genders = [None, "", "F", "M", "～", "𠮟"]
    return {
        "name_files": [
            (
                file_id,
                rng.randrange(15),
                "https://lists.example",
                rng.choice(TIMESTAMPS[-3:]),
                200,
                generate_body(),
            )
            for file_id in range(60)
        ],
        "name_gender": [
            (rng.randrange(3, 20), rng.choice(names), rng.choice(genders))
            for _ in range(90)
        ],
    }

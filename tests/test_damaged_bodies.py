"""Fuzz tests that compare validation of corrupted synthetic bodies against pure Python reference parsers."""

import json
import random
import re
from datetime import datetime

from quayline.plans.forecasts.custom_rule import response_to_rows
from quayline.plans.forecasts.responses import decode
from quayline.plans.nps import staged_files
from tests.support import make_df

NUM_BODIES = 5000


def generate_corrupted_bodies(valid_body: str, fragments: list[str]) -> list[str]:
    rng = random.Random(11)
    bodies = set()
    for _ in range(NUM_BODIES):
        body = valid_body
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(body) + 1)
            body = (
                body[:start]
                + rng.choice(fragments)
                + body[start + rng.choice([0, 1, 1, 3]) :]
            )
        bodies.add(body)
    return sorted(bodies)


def expected_json_verdict(body: str) -> tuple:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(document, dict):
        return "bad_json", None, None
    if not isinstance(document.get("daily"), list):
        return "no_daily", None, None
    invalid_count = 0
    for entry in document["daily"]:
        try:
            list(response_to_rows(json.dumps({"daily": [entry]})))
        except (ValueError, TypeError, KeyError):
            invalid_count += 1
    return "bad_entry" if invalid_count else "ok", len(document["daily"]), invalid_count


def parse_csv_records(body: str) -> list[list[str]] | None:
    """Parse RFC 4180 CSV one character at a time. Return None if the quoting is malformed."""
    records, fields, state = [], [""], "record start"
    for token in re.findall(r"\r\n|.", body, re.DOTALL):
        if state == "quoted" and token == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and token == '"'):
            fields[-1], state = fields[-1] + token, "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token in ("\n", "\r\n"):
            records += [] if state == "record start" else [fields]
            fields, state = [""], "record start"
        elif token == '"' and state.endswith("start"):
            state = "quoted"
        elif token == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + token, "plain"
    if state == "quoted":
        return None
    return records if state == "record start" else [*records, fields]


def has_valid_values(record: list[str]) -> bool:
    for text, bits in [
        (record[0] or "missing", 64),
        (record[2] or "0", 32),
        (record[3] or "0", 64),
    ]:
        if not (
            re.fullmatch("[+-]?[0-9]+", text)
            and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        ):
            return False
    timestamp = record[1] or "2000-01-01 00:00:00"
    try:
        datetime.fromisoformat(timestamp)
    except ValueError:
        return False
    return bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", timestamp))


def expected_csv_verdict(body: str) -> tuple:
    records = parse_csv_records(body)
    if records is None:
        return "bad_quoting", None, None
    errors = ["bad_shape" for record in records if len(record) != 5]
    errors += [
        "bad_value"
        for record in records
        if len(record) == 5 and not has_valid_values(record)
    ]
    return errors[0] if errors else "ok", len(records), len(errors)


def test_corrupted_response_verdicts_match_reference(spark):
    entry = '{"dt":86400,"x":[{"y":"z"}],"temp":{"day":1.5,"min":-2,"max":3}}'
    fragments = ["", *'{}[]":,.-0e \n\\', "null", "NaN", "true", '"a"', "[]", "{}"]
    bodies = generate_corrupted_bodies(
        f'{{"a":1,"daily":[{entry},{entry}],"b":"c"}}', fragments
    )
    decoded_df = decode(make_df(spark, zip(bodies), "body STRING"))
    actual_rows = decoded_df.select(
        "body", "verdict", "entries", "bad_entries"
    ).collect()
    assert {row.verdict for row in actual_rows} == {
        "ok",
        "bad_json",
        "no_daily",
        "bad_entry",
    }
    assert [
        row for row in actual_rows if row[1:] != expected_json_verdict(row.body)
    ] == []


def test_corrupted_staged_file_verdicts_match_reference(spark):
    valid_body = '1,2020-02-29 23:59:59.5,9,,"a,""b""\r\nc"\r\n\n"2",,2147483647,-7,d\n'
    bodies = generate_corrupted_bodies(
        valid_body, ["", *'",\r\n 019-.:a\\', '""', "\r\n"]
    )
    validated_df = staged_files.parse_and_validate(
        make_df(spark, zip(bodies), "body STRING")
    )
    actual_rows = validated_df.select(
        "body", "verdict", "records", "bad_records", "parsed.row.remark"
    ).collect()
    assert {row.verdict for row in actual_rows} == {
        "ok",
        "bad_quoting",
        "bad_shape",
        "bad_value",
    }
    assert [
        row for row in actual_rows if row[1:4] != expected_csv_verdict(row.body)
    ] == []
    for row in actual_rows:
        if row.verdict == "ok":
            assert row.remark == [
                record[4] or None for record in parse_csv_records(row.body)
            ]

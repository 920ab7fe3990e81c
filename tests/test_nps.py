"""Tests for NPS answer jobs: idempotency, crash recovery and edge cases. Staged files are synthetic."""

import csv
import io
from datetime import date

import pytest

from quayline.operators.checks import DataQualityError
from quayline.plans.nps import drift, staged_files, summary
from quayline.plans.nps.answers import BY_DAY, answer_table
from quayline.plans.nps.catch_up import catch_up, log_table
from tests.odd_data import TEXTS
from tests.support import at, to_multiset, crash_before_publishing, list_data_files

DAYS = [date(2022, 1, day) for day in (1, 2, 3, 4)]
STORED = [
    (1, at("2021-12-30"), 1, 1, "old"),
    (2, at("2022-01-09"), 2, 1, "newer"),
    (2, None, 2, 1, None),
]
SOURCE = [
    (1, at("2022-01-01"), 9, 1, "edited"),
    (2, at("2022-01-01 23:59:59.999999"), 9, 1, "older"),
    (3, at("2022-01-03"), 0, None, ""),
    (4, at("2022-01-04"), 7, None, None),
    (5, None, 7, None, None),
]
EXPECTED_AFTER_CATCH_UP = [SOURCE[0], STORED[1], SOURCE[2], SOURCE[3]]
EXPECTED_LOG = [
    (DAYS[0], 2, 0, 2),
    (DAYS[1], 0, 0, 2),
    (DAYS[2], 1, 1, 3),
    (DAYS[3], 1, 1, 4),
]


@pytest.fixture
def source(dataset):
    return dataset("nps", SOURCE)


@pytest.fixture
def target(spark, dataset, tmp_path):
    table = answer_table(spark, f"{tmp_path}/target", BY_DAY)
    table.replace(dataset("nps", STORED))
    return table


@pytest.fixture
def log(spark, tmp_path):
    return log_table(spark, f"{tmp_path}/log")


@pytest.mark.parametrize("days_per_load", [1, 31])
def test_catch_up_logs_each_day_regardless_of_batch_size(
    source, target, log, days_per_load
):
    for _ in range(2):
        entries = catch_up(source, target, log, DAYS[0], DAYS[-1], days_per_load)
        assert to_multiset(entries) == to_multiset(
            (*entry, 1) for entry in EXPECTED_LOG
        )
    assert to_multiset(target.read()) == to_multiset(EXPECTED_AFTER_CATCH_UP)


@pytest.mark.parametrize(
    ("stopped_at", "run_numbers"), [("target", [1, 2, 2, 2]), ("log", [1, 2, 2, 3])]
)
def test_catch_up_recovers_from_crash_before_target_or_log_commit(
    source, target, log, stopped_at, run_numbers
):
    catch_up(source, target, log, DAYS[0], DAYS[0])
    with crash_before_publishing(stopped_at):
        catch_up(source, target, log, DAYS[0], DAYS[-1], days_per_load=2)
    entries = catch_up(source, target, log, DAYS[0], DAYS[-1])
    assert to_multiset(entries) == to_multiset(
        (*entry, run_no) for entry, run_no in zip(EXPECTED_LOG, run_numbers)
    )
    assert to_multiset(target.read()) == to_multiset(EXPECTED_AFTER_CATCH_UP)


def test_catch_up_backfills_gaps_before_completed_day(source, target, log):
    catch_up(source, target, log, DAYS[2], DAYS[2])
    entries = catch_up(source, target, log, DAYS[0], DAYS[-1])
    assert to_multiset(entries.select("logical_date", "run_no")) == to_multiset(
        zip(DAYS, [2, 2, 1, 2])
    )
    assert to_multiset(target.read()) == to_multiset(EXPECTED_AFTER_CATCH_UP)


def test_deletes_are_applied_unless_threshold_is_exceeded(source, target):
    remaining = source.filter("id <> 2")
    files_before = list_data_files(target, "2021-12-30")
    with pytest.raises(DataQualityError, match="2 of 3"):
        drift.apply_deletes(remaining, target, largest_share=0.5)
    assert to_multiset(target.read()) == to_multiset(STORED)
    assert to_multiset(drift.apply_deletes(remaining, target)) == to_multiset(
        STORED[:1]
    )
    assert list_data_files(target) == files_before


def test_repair_rewrites_only_drifted_partitions(dataset, target):
    source_rows = [STORED[0], (2, at("2022-01-03"), 2, 1, "moved")]
    files_before = list_data_files(target, "2021-12-30")
    report = drift.repair_drifted_days(dataset("nps", source_rows), target)
    assert to_multiset(report) == to_multiset(
        [(DAYS[2], 0, 1, 0, 1), (date(2022, 1, 9), 1, 0, 1, 0), (None, 1, 0, 1, 0)]
    )
    assert to_multiset(target.read()) == to_multiset(source_rows)
    assert list_data_files(target, "2021-12-30") == files_before
    assert drift.repair_drifted_days(dataset("nps", source_rows), target).isEmpty()


def test_drift_is_detected_when_value_moves_to_adjacent_null_column(dataset):
    # The integer and the string have the same byte representation.
    userid_df = dataset(
        "nps", [(1, None, None, int.from_bytes(b"abcdefgh", "little"), None)]
    )
    remark_df = dataset("nps", [(1, None, None, None, "abcdefgh")])
    assert to_multiset(drift.find_drifted_days(userid_df, remark_df)) == to_multiset(
        [(None,)]
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([10, 9, 9, 8, 6, 0], (6, 50, 100 / 3, 17)),
        ([10, 99, -1, None], (4, 50, 25, 25)),
        ([0] + [7] * 7, (8, 0, 12.5, -13)),
        ([9] + [7] * 7, (8, 12.5, 0, 13)),
        ([None], (1, 0, 0, 0)),
    ],
)
def test_summarize_computes_nps_metrics(dataset, scores, expected):
    answers = dataset("nps", [(1, None, score) for score in scores])
    assert summary.summarize(answers).collect() == [pytest.approx(expected)]


def test_empty_snapshot_does_not_overwrite_summary(source, new_table):
    source.createOrReplaceTempView("all_answers")
    query = "SELECT score FROM all_answers WHERE id >= :least"
    tables = new_table("snapshot"), new_table("summary")
    summary.rebuild_summary(query, {"least": 0}, *tables)
    with pytest.raises(DataQualityError):
        summary.rebuild_summary(query, {"least": 99}, *tables)
    assert to_multiset(new_table("summary").read()) == to_multiset([(40, 20, 20)])


def test_bulk_load_parses_csv_writer_output(dataset, new_table):
    remarks = [*TEXTS, 'a "long",\n' * 20_000]
    rows = [
        (answer_id, at("2021-03-14 02:30:00.000100"), -1, None, text)
        for answer_id, text in enumerate(remarks)
    ]
    bodies = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(text := io.StringIO(), quoting=quoting).writerows(rows)
        bodies.append(text.getvalue())
    bodies.append(bodies[0] + "1,,ten,,")
    files = dataset(
        "nps_staged_files",
        [(file_id, None, body) for file_id, body in enumerate(bodies)],
    )
    loaded = staged_files.bulk_load(files, new_table("loaded"), new_table("quarantine"))
    assert to_multiset(loaded) == to_multiset(
        (file_id, *row[:4], row[4] or None) for file_id in (0, 1) for row in rows
    )
    assert to_multiset(new_table("quarantine").read()) == to_multiset(
        [(2, "bad_value", bodies[2])]
    )


def test_staged_file_verdicts(dataset):
    expected = {
        "": ("ok", 0, 0),
        "\r\n\n1,,,,\n\n": ("ok", 1, 0),
        "id,created_at,score,userid,remark\n1,,,,": ("bad_value", 2, 1),
        "1,2021-12-01 24:00:00,,,\n1,2021-12-01 23:59:60,,,\n1,0000-01-01 00:00:00,,,": (
            "bad_value",
            3,
            3,
        ),
        '"1\n",,,,\n9223372036854775808,,,,\n١,,,,': ("bad_value", 3, 3),
        ",,,,\n1,2\n1,,,,": ("bad_shape", 3, 2),
        '1,2\n1,,,,"open': ("bad_quoting", None, None),
    }
    validated = staged_files.parse_and_validate(
        dataset("nps_staged_files", [(1, None, body) for body in expected])
    )
    assert {
        row.body: (row.verdict, row.records, row.bad_records)
        for row in validated.collect()
    } == expected

"""Tests for streaming jobs, including recovery from crashes between writes. All input is synthetic."""

import uuid
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from quayline.plans.nps.answers import answer_table
from quayline.plans.sessions.activity import Sessions
from quayline.plans.sessions.incremental import MonthlyUserCounts
from quayline.sources.datasets import SCHEMAS
from quayline.sources.tables import Table
from quayline.streaming import forecasts, nps, sessions
from quayline.streaming.batches import Progress, for_each_batch, read_dataset_stream
from tests.support import (
    make_arrow_table,
    at,
    to_multiset,
    crash_before_publishing,
    list_data_files,
    make_response_body,
    rows_read_from,
)

JAN = at("2022-01-31 23:10")
FEB = at("2022-02-01 00:20")


class Inbox:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def stream(self, dataset):
        (self.folder / dataset).mkdir()
        return read_dataset_stream(self.spark, str(self.folder / dataset), dataset)

    def put(self, dataset, *rows):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[dataset]),
            self.folder / dataset / f"{uuid.uuid4()}.parquet",
        )

    def work_off(self, job, checkpoint="progress"):
        job(Progress(f"{self.folder}/{checkpoint}")).awaitTermination()

    def crash_and_restart(self, job, table_name):
        with crash_before_publishing(table_name):
            self.work_off(job)
        self.work_off(job)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


def test_batches_from_new_checkpoint_are_not_treated_as_replays(inbox, new_table):
    table = new_table("copy", SCHEMAS["nps"])
    job = partial(
        for_each_batch,
        inbox.stream("nps"),
        lambda batch: batch.append_once(table, batch.rows),
    )
    inbox.put("nps", (1,))
    inbox.work_off(job)
    inbox.work_off(job, checkpoint="another")
    assert table.read().count() == 2


def test_forecast_merge_ignores_arrival_order_and_writes_rejects_exactly_once(
    spark, inbox, tmp_path
):
    target = forecasts.forecast_table_with_lineage(spark, f"{tmp_path}/target")
    rejects = forecasts.reject_table(spark, f"{tmp_path}/rejects")
    job = partial(
        forecasts.merge_responses, inbox.stream("forecast_responses"), target, rejects
    )
    inbox.put("forecast_responses", (9, 1, FEB, 200, make_response_body(0, 10)))
    inbox.work_off(job)
    inbox.put(
        "forecast_responses",
        (8, 1, FEB, 200, make_response_body(0, 50)),
        (10, 1, JAN, 200, make_response_body(0, 60, 20)),
        (11, 1, FEB, 200, None),
    )
    inbox.crash_and_restart(job, "target")
    assert to_multiset(target.read().select("temp", "created_at")) == to_multiset(
        [(10, FEB), (20, JAN)]
    )
    assert to_multiset(rejects.read().select("response_id")) == to_multiset([(11,)])


@pytest.mark.parametrize("crash_at", ["alerts", "last-temperatures"])
def test_alerts_are_written_exactly_once(spark, inbox, tmp_path, crash_at):
    alerts = forecasts.alert_table(spark, f"{tmp_path}/alerts")
    job = partial(
        forecasts.alert_on_changes, inbox.stream("forecast_responses"), alerts
    )
    inbox.put("forecast_responses", (1, 1, JAN, 200, make_response_body(0, 10, 10)))
    inbox.work_off(job)
    inbox.put("forecast_responses", (2, 1, JAN, 200, make_response_body(9, 13)))
    inbox.put("forecast_responses", (3, 1, JAN, 200, make_response_body(0, 11)))
    inbox.crash_and_restart(job, crash_at)
    inbox.put("forecast_responses", (4, 1, FEB, 200, make_response_body(0, 13, 7)))
    inbox.work_off(job)
    assert to_multiset(alerts.read().drop("location_id", "date")) == to_multiset(
        [(2, 1, 10, 13), (4, 2, 10, 7)]
    )


@pytest.mark.parametrize("crash_at", ["target", "applied-versions"])
def test_upsert_breaks_ties_by_extract_time_not_arrival_order(
    spark, inbox, tmp_path, crash_at
):
    target = answer_table(spark, f"{tmp_path}/target")
    job = partial(nps.upsert_changes, inbox.stream("nps_changes"), target)
    inbox.put(
        "nps_changes",
        (1, JAN, 1, 1, "newer extract", FEB),
        (2, JAN, 1, 1, "first", JAN),
    )
    inbox.work_off(job)
    inbox.put(
        "nps_changes",
        (1, JAN, 9, 1, "older extract", JAN),
        (2, FEB, 1, 1, "moved", FEB),
    )
    inbox.crash_and_restart(job, crash_at)
    assert not (tmp_path / "progress/checkpoint/state").exists()
    assert to_multiset(target.read().select("id", "remark")) == to_multiset(
        [(1, "newer extract"), (2, "moved")]
    )


@pytest.mark.parametrize("crash_at", ["summary", "current-versions"])
def test_daily_score_retracts_updated_answer_from_previous_date(
    spark, inbox, tmp_path, crash_at
):
    summary = nps.daily_score_table(spark, f"{tmp_path}/summary")
    job = partial(nps.track_daily_score, inbox.stream("nps_changes"), summary)
    inbox.put("nps_changes", (1, JAN, 0, 1, None, JAN))
    inbox.work_off(job)
    assert to_multiset(summary.read()) == to_multiset(
        [(date(2022, 1, 31), 1, 0, 1, -100)]
    )
    inbox.put("nps_changes", (1, FEB, 10, 1, None, FEB), (2, None, None, 1, None, FEB))
    inbox.crash_and_restart(job, crash_at)
    assert to_multiset(summary.read()) == to_multiset(
        [(date(2022, 2, 1), 1, 1, 0, 100), (None, 1, 0, 0, 0)]
    )


@pytest.mark.parametrize("crash_at", ["quarantine", "handled-files"])
def test_staged_files_are_appended_exactly_once(spark, inbox, tmp_path, crash_at):
    target = answer_table(spark, f"{tmp_path}/target")
    quarantine = nps.file_quarantine_table(spark, f"{tmp_path}/quarantine")
    job = partial(
        nps.append_staged_files, inbox.stream("nps_staged_files"), target, quarantine
    )
    inbox.put("nps_staged_files", (1, JAN, "7,,,,"))
    inbox.work_off(job)
    inbox.put(
        "nps_staged_files",
        (1, JAN, "7,,,,"),
        *[(2, JAN, "7,,,,")] * 2,
        (3, JAN, "8,,,,\nbroken"),
    )
    inbox.crash_and_restart(job, crash_at)
    assert to_multiset(target.read().select("id")) == to_multiset([(7,), (7,)])
    assert to_multiset(quarantine.read().select("object_id", "verdict")) == to_multiset(
        [(3, "bad_shape")]
    )


def test_hourly_counts_include_late_data_and_ignore_duplicates(spark, inbox, tmp_path):
    counts = sessions.hourly_count_table(spark, f"{tmp_path}/counts")
    job = partial(
        sessions.count_hourly_sessions, inbox.stream("session_timestamp"), counts
    )
    inbox.put("session_timestamp", ("a", FEB), ("a", None), (None, FEB))
    inbox.work_off(job)
    inbox.put("session_timestamp", ("a", FEB), ("a", at("2022-02-01 00:59:59.999999")))
    inbox.put("session_timestamp", ("a", at("1970-01-01")))
    inbox.crash_and_restart(job, "counts")
    assert to_multiset(counts.read()) == to_multiset(
        [(at("2022-02-01"), 2, 1), (at("1970-01-01"), 1, 1)]
    )


def test_hourly_batch_scans_prior_timestamps_once_without_rereading_its_writes(
    spark, inbox, tmp_path
):
    counts = sessions.hourly_count_table(spark, f"{tmp_path}/counts")
    job = partial(
        sessions.count_hourly_sessions, inbox.stream("session_timestamp"), counts
    )
    inbox.put("session_timestamp", ("a", FEB), ("b", FEB), ("", FEB))
    inbox.crash_and_restart(job, "stamps")
    inbox.put("session_timestamp", (None, FEB), ("a", None))
    inbox.work_off(job)
    inbox.put(
        "session_timestamp", ("", FEB), ("a", at("2022-02-01")), ("A", FEB), ("A", FEB)
    )
    with rows_read_from(spark, "stamps") as rows_read:
        inbox.work_off(job)
    assert to_multiset(counts.read()) == to_multiset([(at("2022-02-01"), 5, 4)])
    assert rows_read.value == 3


@pytest.mark.parametrize("crash_at", ["users", "session-history"])
def test_session_join_handles_either_side_arriving_first(
    spark, inbox, tmp_path, crash_at
):
    monthly_counts = MonthlyUserCounts(spark, str(tmp_path), by_channel=True)
    streams = Sessions(
        inbox.stream("session_timestamp"), inbox.stream("user_session_channel")
    )
    job = partial(sessions.count_monthly_users, streams, monthly_counts)
    inbox.put("session_timestamp", ("time first", JAN), ("together", JAN))
    inbox.put("user_session_channel", (2, "owner first", None), (3, "together", "ads"))
    inbox.work_off(job)
    assert to_multiset(monthly_counts.counts.read()) == to_multiset(
        [("2022-01", "ads", 1)]
    )
    inbox.put("session_timestamp", ("owner first", FEB), ("together", JAN))
    inbox.put(
        "user_session_channel", (1, "time first", "ads"), (None, "time first", "mail")
    )
    inbox.crash_and_restart(job, crash_at)
    assert to_multiset(monthly_counts.counts.read()) == to_multiset(
        [("2022-01", "ads", 2), ("2022-02", None, 1)]
    )


@pytest.mark.parametrize("shared_by", [0, 100])
def test_session_matched_within_one_batch_is_read_as_one_state_row(
    spark, inbox, tmp_path, shared_by
):
    monthly_counts = MonthlyUserCounts(spark, str(tmp_path))
    streams = Sessions(
        inbox.stream("session_timestamp"), inbox.stream("user_session_channel")
    )
    job = partial(sessions.count_monthly_users, streams, monthly_counts, buckets=1)
    user_sessions = [
        (user_id, f"s{user_id}" if user_id < 50 else "shared")
        for user_id in range(50 + shared_by)
    ]
    inbox.put("user_session_channel", *user_sessions)
    inbox.put(
        "session_timestamp", *[(session_id, JAN) for _, session_id in user_sessions]
    )
    inbox.work_off(job)
    inbox.put("session_timestamp", ("s1", FEB), ("shared", FEB))
    with rows_read_from(spark, "session-history") as rows_read:
        inbox.work_off(job)
    assert to_multiset(monthly_counts.counts.read()) == to_multiset(
        [("2022-01", 50 + shared_by), ("2022-02", 1 + shared_by)]
    )
    assert rows_read.value == len(user_sessions) + bool(shared_by)


def test_session_state_retains_all_months_and_users_despite_nulls_and_duplicates(
    spark, inbox, tmp_path
):
    monthly_counts = MonthlyUserCounts(spark, str(tmp_path), by_channel=True)
    streams = Sessions(
        inbox.stream("session_timestamp"), inbox.stream("user_session_channel")
    )
    job = partial(sessions.count_monthly_users, streams, monthly_counts, buckets=2)
    timestamps = [("", JAN), ("", FEB), ("", None), (None, JAN)]
    user_sessions = [
        (1, "", None),
        (2, "", "ads"),
        (None, "", "mail"),
        (9, None, "mail"),
    ]
    inbox.put(
        "session_timestamp",
        *timestamps,
        *timestamps,
        *[(f"s{i}", JAN) for i in range(100)],
    )
    inbox.put(
        "user_session_channel",
        *user_sessions,
        *user_sessions,
        (5, "owner first", "Ads"),
    )
    inbox.crash_and_restart(job, "session-history")
    inbox.put("session_timestamp", (None, None))
    inbox.work_off(job)
    inbox.put("session_timestamp", ("", at("2022-03-01")), ("owner first", FEB))
    inbox.put("user_session_channel", (1, "", None), (3, "", "ads"), (4, "s7", "ads"))
    inbox.work_off(job)
    assert to_multiset(monthly_counts.counts.read()) == to_multiset(
        [
            ("2022-01", "ads", 3),
            ("2022-02", "ads", 2),
            ("2022-03", "ads", 2),
            ("2022-02", "Ads", 1),
        ]
        + [(month, None, 1) for month in ("2022-01", "2022-02", "2022-03")]
    )


def test_monthly_batches_without_new_data_create_tables_then_skip_commits(
    spark, inbox, tmp_path
):
    monthly_counts = MonthlyUserCounts(spark, str(tmp_path))
    streams = Sessions(
        inbox.stream("session_timestamp"), inbox.stream("user_session_channel")
    )
    job = partial(sessions.count_monthly_users, streams, monthly_counts)
    inbox.put("session_timestamp", (None, JAN), ("a", None))
    inbox.work_off(job)
    assert monthly_counts.counts.exists()
    manifests_per_run = []
    for _ in range(2):
        inbox.put("session_timestamp", ("a", JAN), ("a", JAN), (None, FEB))
        inbox.put("user_session_channel", (1, "a", None), (None, "a", "ads"))
        inbox.work_off(job)
        manifests_per_run.append(set(tmp_path.rglob("_published/*.json")))
    assert manifests_per_run[0] == manifests_per_run[1]
    assert to_multiset(monthly_counts.counts.read()) == to_multiset([("2022-01", 1)])


def test_deduplicated_monthly_batch_is_materialized_before_join(spark, inbox, tmp_path):
    cache_loaded_flags = []

    class MonthlyUserCountsSpy(MonthlyUserCounts):
        def add(self, activity):
            leaves = activity._jdf.queryExecution().optimizedPlan().collectLeaves()
            cache_loaded_flags.extend(
                leaves.apply(i).cacheBuilder().isCachedColumnBuffersLoaded()
                for i in range(2)
            )

    streams = Sessions(
        inbox.stream("session_timestamp"), inbox.stream("user_session_channel")
    )
    inbox.put("session_timestamp", *[(f"s{user_id}", JAN) for user_id in range(50)])
    inbox.put(
        "user_session_channel", *[(user_id, f"s{user_id}") for user_id in range(50)]
    )
    inbox.work_off(
        partial(
            sessions.count_monthly_users,
            streams,
            MonthlyUserCountsSpy(spark, str(tmp_path)),
        )
    )
    assert cache_loaded_flags == [True, True]


def test_existing_keys_are_deduplicated_without_new_input(
    spark, inbox, dataset, tmp_path
):
    answers = answer_table(spark, f"{tmp_path}/answers")
    answers.append(dataset("nps", [(1, JAN, 3), (1, FEB, 2), (1, FEB, 2)]))
    inbox.work_off(partial(nps.upsert_changes, inbox.stream("nps_changes"), answers))
    assert to_multiset(answers.read().select("score")) == to_multiset([(2,)])

    history = forecasts.forecast_table_with_lineage(spark, f"{tmp_path}/history")
    history.append(
        dataset("weather_forecast", [(1, JAN.date(), 5.0), (1, JAN.date(), 6.0)])
    )
    rejects = forecasts.reject_table(spark, f"{tmp_path}/rejects")
    inbox.work_off(
        partial(
            forecasts.merge_responses,
            inbox.stream("forecast_responses"),
            history,
            rejects,
        )
    )
    assert to_multiset(history.read().select("temp")) == to_multiset([(6,)])


def corrupt_other_partitions(state_table: Table, condition: str) -> None:
    """Corrupt all partitions except the one matching `condition`, so a batch that reads them fails."""
    [matching_partition] = state_table.partitions_of(
        state_table.read().filter(condition)
    )
    other_files = list_data_files(state_table) - list_data_files(
        state_table, matching_partition
    )
    assert other_files
    for file_uri in other_files:
        Path(urlparse(file_uri).path).write_bytes(b"spoiled")


def test_small_batch_reads_only_affected_session_partitions(spark, inbox, tmp_path):
    monthly_counts = MonthlyUserCounts(spark, str(tmp_path))
    streams = Sessions(
        inbox.stream("session_timestamp"), inbox.stream("user_session_channel")
    )
    job = partial(sessions.count_monthly_users, streams, monthly_counts)
    inbox.put(
        "user_session_channel",
        *[(user_id, f"s{user_id}", "ads") for user_id in range(10)],
    )
    inbox.work_off(job)
    corrupt_other_partitions(
        Table(spark, f"{tmp_path}/progress/session-history"), "sessionid = 's1'"
    )
    inbox.put("session_timestamp", ("s1", JAN))
    inbox.work_off(job)
    assert to_multiset(monthly_counts.counts.read()) == to_multiset([("2022-01", 1)])


def test_small_batch_reads_only_affected_answer_partitions(spark, inbox, tmp_path):
    summary = nps.daily_score_table(spark, f"{tmp_path}/summary")
    job = partial(
        nps.track_daily_score,
        inbox.stream("nps_changes"),
        summary,
        ids_per_partition=10,
    )
    inbox.put(
        "nps_changes", *[(answer_id, JAN, 0, 1, None, JAN) for answer_id in range(40)]
    )
    inbox.work_off(job)
    corrupt_other_partitions(
        Table(spark, f"{tmp_path}/progress/current-versions"), "id = 35"
    )
    inbox.put("nps_changes", (35, JAN, 10, 1, None, FEB))
    inbox.work_off(job)
    assert to_multiset(summary.read().select("answers", "promoters")) == to_multiset(
        [(40, 1)]
    )

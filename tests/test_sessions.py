"""Tests for session reports, using small inputs with manually verifiable results."""

from datetime import date

import pytest

from quayline.plans.sessions import active_users, facts, lifecycle, sql
from quayline.plans.sessions.activity import Sessions
from quayline.plans.sessions.incremental import MonthlyUserCounts
from quayline.plans.sessions.rollup import REPORTS, Rollup, update_rollup, rollup_table
from tests.support import assert_matches_sql, at, to_multiset, list_data_files

JAN = at("2021-01-31 23:59:59.999999")
MAR = at("2021-03-01")


@pytest.fixture
def sessions(dataset):
    timestamps = [
        ("a", JAN),
        ("a", JAN),
        ("b", JAN),
        ("c", MAR),
        ("c", None),
        ("lone", MAR),
        (None, MAR),
    ]
    user_sessions = [
        (1, "a", "mail"),
        (1, "b", None),
        (None, "b", "ads"),
        (1, "c", "mail"),
        (2, None, "mail"),
    ]
    return Sessions(
        dataset("session_timestamp", timestamps),
        dataset("user_session_channel", user_sessions),
    )


def test_monthly_counts_are_sorted_with_nulls_last(sessions):
    assert active_users.count_monthly_users(sessions).collect() == [
        ("2021-01", 1),
        ("2021-03", 1),
        (None, 1),
    ]
    assert active_users.count_monthly_users(sessions, by=["channel"]).collect() == [
        ("2021-01", "ads", 0),
        ("2021-01", "mail", 1),
        ("2021-03", "mail", 1),
        (None, "mail", 1),
        ("2021-01", None, 1),
    ]


def test_null_safe_count_matches_null_join_keys(sessions):
    assert to_multiset(
        active_users.count_monthly_users_null_safe(sessions)
    ) == to_multiset([("2021-01", 1), ("2021-03", 2)])


@pytest.mark.parametrize("hot", [None, [], ["c"]])
def test_by_day_keeps_nulls_and_deduplicates_regardless_of_hot_keys(sessions, hot):
    duplicated = Sessions(
        sessions.times.union(sessions.times), sessions.owners.union(sessions.owners)
    )
    assert to_multiset(duplicated.by_day("userid", hot=hot)) == to_multiset(
        [
            ("a", JAN.date(), 1),
            ("b", JAN.date(), 1),
            ("b", JAN.date(), None),
            ("c", MAR.date(), 1),
            ("c", None, 1),
        ]
    )


def test_count_by_period_excludes_nulls_and_duplicates(sessions):
    assert to_multiset(
        active_users.count_by_period(sessions, ["day", "quarter"])
    ) == to_multiset(
        [
            ("day", JAN.date(), 1, 2),
            ("day", MAR.date(), 1, 1),
            ("quarter", date(2021, 1, 1), 1, 3),
        ]
    )
    assert active_users.count_by_period(
        Sessions(sessions.times, sessions.owners.limit(0))
    ).isEmpty()


def test_growth_accounting_reports_churn_in_inactive_month(sessions):
    assert to_multiset(lifecycle.growth_accounting(sessions)) == to_multiset(
        [
            ("2021-01", 1, 1, 0, 0, 0),
            ("2021-02", 0, 0, 0, 0, 1),
            ("2021-03", 1, 0, 0, 1, 0),
        ]
    )


def test_rolling_count_drops_user_at_window_boundary(dataset):
    timestamps = [
        ("a", at("2021-01-01")),
        ("b", at("2021-01-03")),
        ("b", at("2021-01-04")),
    ]
    user_sessions = [(1, "a"), (2, "b")]
    sessions = Sessions(
        dataset("session_timestamp", timestamps),
        dataset("user_session_channel", user_sessions),
    )
    assert to_multiset(active_users.rolling(sessions, windows=[3])) == to_multiset(
        [
            (date(2021, 1, 1), 1, 1, 1),
            (date(2021, 1, 3), 1, 2, 0.5),
            (date(2021, 1, 4), 1, 1, 1),
        ]
    )


def test_incremental_load_is_idempotent_and_does_not_rewrite_closed_months(
    spark, sessions, tmp_path
):
    monthly_counts = MonthlyUserCounts(spark, str(tmp_path))
    monthly_counts.add(sessions.active().before(MAR).by_month("userid"))
    january_files = [
        list_data_files(table, "2021-01")
        for table in (monthly_counts.users, monthly_counts.counts)
    ]
    for _ in range(2):
        counts_df = monthly_counts.add(sessions.active().since(MAR).by_month("userid"))
        assert to_multiset(counts_df) == to_multiset([("2021-01", 1), ("2021-03", 1)])
    assert [
        list_data_files(table, "2021-01")
        for table in (monthly_counts.users, monthly_counts.counts)
    ] == january_files


def test_session_skewed_on_both_sides_does_not_cause_join_explosion(spark):
    df = spark.range(300_000)
    sessions = Sessions(
        df.selectExpr(
            "'stuck' AS sessionid",
            "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL 1 SECOND AS ts",
        ),
        df.selectExpr("id AS userid", "'stuck' AS sessionid", "'ads' AS channel"),
    )
    assert to_multiset(active_users.count_monthly_users(sessions)) == to_multiset(
        [("2021-01", 300_000)]
    )
    assert [row.userid for row in facts.preview_facts(sessions).collect()] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert facts.audit_join(sessions).first().joined_rows == 300_000**2


def test_rollup_reports_match_reference_sql_after_overlapping_loads(
    spark, odd_folder, tmp_path
):
    sessions = Sessions.read(spark, odd_folder)
    table = rollup_table(spark, str(tmp_path))
    update_rollup(sessions.before(at("2021-12-27 12:00")), table)
    rollup_df = update_rollup(sessions.since(at("2021-11-01")), table)
    assert_matches_sql(rollup_df, sql.USER_DAYS_BUILD_SQL, odd_folder)
    for name, report in REPORTS.items():
        assert_matches_sql(
            report(Rollup(rollup_df)), getattr(sql, f"{name.upper()}_SQL"), odd_folder
        )


def test_preview_expands_scan_when_earliest_rows_are_unmatched(spark, odd_folder):
    preview_df = facts.preview_facts(Sessions.read(spark, odd_folder), head_rows=1)
    assert_matches_sql(preview_df, sql.SESSION_PREVIEW_SQL, odd_folder)

"""Check that sketch estimates match exact results within their stated error bounds."""

import math
from datetime import date

import pytest

from quayline.plans.sessions import estimates, queries
from quayline.plans.sessions.activity import Sessions
from quayline.plans.sessions.sql import ACTIVITY_SQL
from tests.support import at, data_folder, connect_duckdb


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    """Return the edge-case or sample data folder. The sample has enough users to make the sketches approximate."""
    return odd_folder if request.param == "odd" else data_folder("sf0.1")


def run_exact_query(folder, statement):
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"WITH activity AS ({ACTIVITY_SQL}) {statement}"
        ).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_estimates(spark, folder):
    exact_rows = run_exact_query(
        folder,
        """SELECT date, grouping(channel) = 1, channel, count(DISTINCT userid)
           FROM activity GROUP BY date, ROLLUP (channel)""",
    )
    estimated_rows = queries.approx_monthly_active_users(spark, folder).collect()
    assert len(estimated_rows) == len(exact_rows)
    assert {row[:3]: row[3] for row in estimated_rows} == {
        row[:3]: approx_count(row[3]) for row in exact_rows
    }


def test_rolling_estimates(spark, folder):
    users_by_day = dict(
        run_exact_query(
            folder, "SELECT day, list(DISTINCT userid) FROM activity GROUP BY day"
        )
    )

    def count_distinct_users(end_day, days):
        return len(
            set().union(
                *[
                    ids
                    for day, ids in users_by_day.items()
                    if 0 <= (end_day - day).days < days
                ]
            )
        )

    estimated_rows = queries.approx_rolling_active_users(spark, folder).collect()
    assert sorted(row.activity_day for row in estimated_rows) == sorted(users_by_day)
    for day, *values in estimated_rows:
        assert values == [
            approx_count(count_distinct_users(day, days)) for days in (7, 30, math.inf)
        ]


def test_sketches_support_overlapping_loads_and_arbitrary_date_ranges(
    spark, odd_folder, tmp_path
):
    sessions = Sessions.read(spark, odd_folder)
    sketches = estimates.daily_sketch_table(spark, str(tmp_path))
    estimates.add_daily_sketches(sessions.since(at("2021-11-01")), sketches)
    estimates.add_daily_sketches(sessions.before(at("2021-12-27 12:00")), sketches)
    [(count,)] = run_exact_query(
        odd_folder, "SELECT count(DISTINCT userid) FROM activity WHERE year(day) = 2021"
    )
    assert estimates.estimate_users_between(
        sketches, date(2021, 1, 1), date(2021, 12, 31)
    ).first()[0] == approx_count(count)
    assert (
        estimates.estimate_users_between(
            sketches, date(2000, 1, 1), date(2000, 1, 2)
        ).first()[0]
        == 0
    )


def test_gap_quantiles(spark, folder):
    gaps = dict(
        run_exact_query(
            folder,
            """SELECT date, list(gap ORDER BY gap) FROM (
                   SELECT date, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY userid ORDER BY ts))
                                / 1e6 AS gap
                   FROM (SELECT DISTINCT userid, ts, date FROM activity))
               WHERE gap IS NOT NULL GROUP BY date""",
        )
    )
    estimated_rows = queries.approx_return_gap_quantiles(spark, folder).collect()
    assert {row.date: row.gap_count for row in estimated_rows} == {
        month: len(gaps[month]) for month in gaps
    }
    for month, count, *quantiles in estimated_rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count + 1))
            assert gaps[month][min_rank - 1] <= value <= gaps[month][max_rank - 1]
